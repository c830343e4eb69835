import pytest

from martforge.llm import queries
from martforge.llm.line_dedup import (
    Chunker,
    remove_repeated_chunks,
    without_repeated_chunks,
)
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, read_records


def reference_line_dedup(records) -> list[tuple]:
    """Scan documents in doc_id order, removing pairs of consecutive lines seen earlier."""
    distinct = {(record["doc_id"], record["text"]) for record in records}
    seen, results = set(), {}
    for doc_id, text in sorted(
        distinct, key=lambda pair: (pair[0] is not None, pair[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), set()
        bounds = [*(n for n, line in enumerate(lines) if words(line)), len(lines)]
        for first, last, end in zip(bounds, bounds[1:], bounds[2:]):
            if (content := tuple(lines[first : last + 1])) in seen:
                removed.update(range(first, end))
            seen.add(content)
        deduped = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = doc_id, deduped if removed else text, len(removed)
    return [results[record["doc_id"], record["text"]] for record in records]


def test_chunk_boundaries_are_shift_resistant():
    passage = prose("passage", 1200)
    baseline_hashes = {chunk[0] for chunk in Chunker().chunks(passage.encode())}
    for prefix_lines in range(1, 9):
        shifted = f"{prose(prefix_lines, 12 * prefix_lines)}\n{passage}".encode()
        missing_hashes = baseline_hashes - {
            chunk[0] for chunk in Chunker().chunks(shifted)
        }
        assert len(missing_hashes) <= 4 * Chunker().period < len(baseline_hashes) / 5


def test_job_matches_reference_implementation(spark, medium_dir):
    records = read_records(medium_dir, "documents")
    expected = reference_line_dedup(records)
    assert to_multiset(queries.deduplicated_lines(spark, medium_dir)) == to_multiset(
        expected
    )
    input_lines = {
        line for record in records for line in record["text"].split("\n") if words(line)
    }
    assert input_lines <= {line for _, text, _ in expected for line in text.split("\n")}


@pytest.mark.parametrize(
    "chunker, gap", [(Chunker(), "\n"), (Chunker(min_lines=3), "\n\n")]
)
def test_removes_whole_duplicate_passages_but_keeps_unique_and_single_lines(
    spark, chunker, gap
):
    passage = prose("passage", 480).replace("\n", gap)
    footer = "One line that all have."
    unique_lines = {n: prose(n, 12 * n).split("\n") for n in range(2, 12)}
    texts = {
        n: "\n".join([*lines[1:], passage, lines[0], "", footer])
        for n, lines in unique_lines.items()
    }
    docs = documents(spark, [document(*pair) for pair in texts.items()])
    actual = {
        row.doc_id: row.text for row in remove_repeated_chunks(docs, chunker).collect()
    }
    deduped = {
        n: "\n".join([*lines[1:], lines[0], "", footer])
        for n, lines in unique_lines.items()
    }
    assert actual == deduped | {2: texts[2]}


def make_overlapping_documents() -> list[dict]:
    """Build documents where 2n and 2n + 1 share 2 + n % 7 lines, surrounded by unique lines."""
    records = []
    for n in range(140):
        passage = prose(f"passage {n // 2}", 12 * (2 + n // 2 % 7))
        parts = prose(f"before {n}", 12 * (1 + n % 5)), passage, prose(f"after {n}", 36)
        records.append(document(n, "\n".join(parts)))
    return records


def test_removes_short_duplicate_passages_regardless_of_prefix(spark):
    records = make_overlapping_documents()
    expected = reference_line_dedup(records)
    assert all(removed == n % 2 * (2 + n // 2 % 7) for n, _, removed in expected)
    assert to_multiset(
        remove_repeated_chunks(documents(spark, records))
    ) == to_multiset(expected)


def test_hash_collisions_cause_no_false_negatives(spark):
    class CollidingChunker(Chunker):
        def chunks(self, text):
            return ((0, *span) for _, *span in Chunker.chunks(self, text))

        def smallest_chunks(self, text):
            return [
                chunk and (0, *chunk[1:])
                for chunk in Chunker.smallest_chunks(self, text)
            ]

    records = make_overlapping_documents()
    result = remove_repeated_chunks(documents(spark, records), CollidingChunker())
    assert to_multiset(result) == to_multiset(reference_line_dedup(records))


def test_hash_collisions_cause_no_false_positives(spark):
    class CollidingChunker(Chunker):
        def chunks(self, text):
            return ((0, *span) for _, *span in Chunker.chunks(self, text))

    records = [document(n, prose(n % 4)) for n in range(6)]
    result = remove_repeated_chunks(documents(spark, records), CollidingChunker())
    assert to_multiset(result) == to_multiset(reference_line_dedup(records))


def test_handles_edge_cases_and_many_duplicates(spark, unshared):
    duplicates = [document(100 + n, prose("copied")) for n in range(40)]
    records = [
        *make_edge_case_documents(),
        *duplicates,
        document(200, f"{prose('copied')}\n\nnew\nlines\nhere"),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    expected = reference_line_dedup(records)
    assert to_multiset(remove_repeated_chunks(docs)) == to_multiset(expected)

    deduped_df = without_repeated_chunks(docs)
    retained = [
        (n, text) for n, text, removed in expected if words(text) or not removed
    ]
    assert deduped_df.dtypes == docs.dtypes and [
        n for n, _ in retained if n in range(100, 200)
    ] == [100]
    expected_rows = [
        (n, text, None if text is None else len(text)) for n, text in retained
    ]
    assert to_multiset(deduped_df, "doc_id", "text", "n_chars") == to_multiset(
        expected_rows
    )
