from collections import Counter

import pytest

import corpus_pipeline
from martforge.llm.__main__ import JOBS, main
from martforge.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS,
    document,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_records, write_parquet


def test_each_stage_transforms_the_previous_stage_output(spark):
    clean = [
        document(100 + n, prose(f"clean {n}", 30 + n), source=f"s{n % 3}")
        for n in range(90)
    ]
    passage = prose("passage", 360)
    one_line = prose("one line", 3000, per_line=3000)
    dirty = [
        document(200, "0101 ??? 42"),
        document(201, f"{passage}\n{prose(201)}"),
        document(202, f"{prose(202)}\n{passage}"),
        document(203, one_line),
        document(204, f"{one_line} thing"),
    ]
    edge_cases = [
        record for record in make_edge_case_documents() if record["doc_id"] != 7
    ]
    docs = with_conflicting_columns(documents(spark, [*edge_cases, *clean, *dirty]))
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    language_filtered, line_deduped, near_deduped, mixed, pieces = results

    def get_doc_ids(rows) -> set:
        return {row.doc_id for row in rows}

    assert get_doc_ids(language_filtered).isdisjoint(
        {3, 4, 5, 200}
    ) and 204 in get_doc_ids(line_deduped)
    lengths = {row.doc_id: row.n_chars for row in line_deduped}
    assert lengths[202] < len(passage) < lengths[201]
    assert {*range(100, 190), 201, 202, 203} <= get_doc_ids(
        near_deduped
    ) and 204 not in get_doc_ids(near_deduped)
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    token_counts = Counter()
    for row, token_ids in zip(
        mixed, reference_token_ids("word_bpe_49k.json", [row.text for row in mixed], 1)
    ):
        token_counts[row.doc_id] += len(token_ids)
    for piece in pieces:
        token_counts[piece.doc_id] -= piece.length
    assert set(token_counts.values()) == {0}


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    tables = {
        "documents": DOCUMENTS,
        "labels": {"doc_id": "bigint", "quality": "int"},
        "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    }
    for name, schema in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", schema, [])
    assert job(spark, str(tmp_path)).collect() == []


def test_job_runs_from_the_command_line(spark, small_dir, location):
    main(["url_verdicts", small_dir, location])
    assert spark.read.parquet(location).count() == len(read_records(small_dir, "pages"))
