import pytest

from martforge.llm import exact_dedup, queries, sql
from martforge.llm.corpus import read_table
from martforge.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.corpus import (
    document,
    documents,
    run_in_duckdb,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result = queries.exact_duplicates(spark, medium_dir)
    docs = read_table(spark, medium_dir, "documents")
    assert to_multiset(result) == to_multiset(
        run_in_duckdb(sql.EXACT_DUPLICATES, documents=docs)
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


@pytest.mark.parametrize("hot_share", [0.001, 0.12, 1.0])
def test_deduplicates_edge_cases_regardless_of_hot_key_threshold(spark, hot_share):
    docs = documents(spark, make_edge_case_documents())
    wide_df = with_conflicting_columns(docs)
    expected = run_in_duckdb(sql.EXACT_DUPLICATES, documents=docs)
    assert to_multiset(find_duplicate_groups(wide_df, hot_share)) == to_multiset(
        expected
    )

    deduped_df = drop_exact_duplicates(wide_df, hot_share)
    assert deduped_df.columns == wide_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(wide_df)
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        row[:1] for row in expected if row[3]
    )


def test_only_ascii_case_is_ignored(spark):
    texts = ["été A", "été a", "ÉTÉ a", "été a "]
    groups = find_duplicate_groups(
        documents(spark, [document(*pair) for pair in enumerate(texts)])
    )
    expected = [(0, 1, False), (1, 1, True), (2, 2, True), (3, 3, True)]
    assert to_multiset(groups, "doc_id", "keep_id", "kept") == to_multiset(expected)


def test_only_texts_above_hot_key_threshold_are_broadcast(spark):
    docs = documents(
        spark, [document(n, f"text {n}" if n % 3 else "same") for n in range(900)]
    )
    hot_groups = exact_dedup._find_hot_groups(
        exact_dedup._compute_row_digests(docs), 0.05
    )
    assert to_multiset(hot_groups, "winner.doc_id", "group_size") == to_multiset(
        [(897, 300)]
    )


def test_detects_hot_key_when_sketches_overflow(spark):
    text_expr = "if(id % 90 = 0, 'same', string(id)) AS text"
    docs = spark.range(90_000, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    hot_groups = exact_dedup._find_hot_groups(
        exact_dedup._compute_row_digests(docs), 0.01
    )
    assert to_multiset(hot_groups, "winner.doc_id", "group_size") == to_multiset(
        [(89_910, 1000)]
    )
