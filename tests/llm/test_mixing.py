import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from martforge.llm import mixing, queries
from martforge.llm.corpus import or_empty, read_table, word_count
from martforge.llm.mixing import SourceMixer, weights_by_name
from martforge.llm.settings import SOURCE_MIX
from martforge.session import create_literal_df
from martforge.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, get_physical_plan, read_records


def reference_targets(records) -> dict:
    sizes = Counter()
    for record in records:
        sizes[record["source"]] += len(words(record["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 2 * sizes[source])
    return targets


def test_job_samples_each_source_near_its_target_without_python_udfs(spark, medium_dir):
    records = read_records(medium_dir, "documents")
    result = queries.source_mix(spark, medium_dir)
    rows = result.collect()
    targets = reference_targets(records)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    sizes = {record["doc_id"]: len(words(record["text"])) for record in records}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)


def test_exponentially_tilted_sampling_meets_targets_and_is_deterministic(spark):
    rng = random.Random(5)
    sources = {"hot": 6000, "up": 900, "down": 900, "full": 50, "none": 50}
    names = [name for name, count in sources.items() for _ in range(count)]
    values = [(n, name, int(rng.lognormvariate(5, 1))) for n, name in enumerate(names)]
    docs = create_literal_df(spark, values, "doc_id long, source string, words long")
    mixer = SourceMixer(
        weights_by_name({"hot": 50, "up": 22, "down": 1, "full": 9}), max_copies=3
    )
    rows = mixer.copies(docs, col("words")).collect()

    for source in sources:
        source_rows = [row for row in rows if row.doc.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=3e-3
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        expected_copies = sum(row.rate for row in source_rows)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            expected_copies, rel=0.1
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
    )
    assert {row.copies for row in rows if row.doc.source == "full"} == {3}
    assert {row.copies for row in rows if row.doc.source == "none"} == {0}

    rerun_df = mixer.apply(docs.repartition(3), col("words"))
    assert to_multiset(rerun_df, "doc_id") == +Counter(
        {(row.doc.doc_id,): row.copies for row in rows}
    )


def test_mixing_distinct_texts_avoids_a_shuffle(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    size = word_count(or_empty("text"))
    mixed_df = SOURCE_MIX.apply(docs, size)
    assert "hashpartitioning" not in get_physical_plan(
        mixed_df
    ) and "Window" not in get_physical_plan(mixed_df)
    copy_counts = SOURCE_MIX.copies(docs, size).select("doc.doc_id", "copies").collect()
    assert to_multiset(mixed_df, "doc_id") == +Counter(
        {(doc_id,): copies for doc_id, copies in copy_counts}
    )


def test_duplicate_rows_are_rounded_separately_as_batches_grow(
    spark, salting, monkeypatch
):
    monkeypatch.setattr(mixing, "LOT_ROWS", 1)
    monkeypatch.setattr(mixing, "LOTS", 10)
    values = [(0, "same", 10)] * 1000 + [
        (n, "varied", n % 19 + 1) for n in range(1, 1901)
    ]
    docs = materialize(
        create_literal_df(spark, values, "doc_id long, source string, words long")
    )
    mixed_df = SourceMixer(weights_by_name({"same": 1, "varied": 1})).apply(
        docs, col("words")
    )
    words_by_source = dict(mixed_df.groupBy("source").sum("words").collect())
    assert words_by_source == pytest.approx({"same": 14_500, "varied": 14_500}, abs=30)


def test_includes_all_edge_case_rows(spark, unshared):
    records = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, records))
    rows = SOURCE_MIX.copies(docs, word_count(or_empty("text"))).collect()
    assert to_multiset(row.doc for row in rows) == to_multiset(docs)
    assert {row.doc.source: row.target for row in rows} == pytest.approx(
        reference_targets(records)
    )
    assert {row.copies for row in rows if not row.size} == {1}
    assert {row.copies for row in rows} <= {0, 1, 2}
