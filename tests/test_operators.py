import random
from datetime import UTC, datetime
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from martforge.errors import ConfigurationError
from martforge.operators import graphs, joins
from martforge.operators.bags import fingerprints, fingerprints_match
from martforge.operators.ranking import (
    add_row_number,
    compute_order_statistics,
    add_window_columns,
)
from martforge.operators.rows import (
    fill_nulls,
    get_latest_per_key,
    normalize_timestamps,
)
from martforge.operators.similarity import find_similar_pairs
from martforge.operators.skew import find_frequent_values
from martforge.session import create_literal_df
from martforge.sources.scratch import materialize
from tests.brute_force import components, distances, edit_distance, longest_walk_lengths
from tests.support import to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("salting")

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which half are duplicates of one row and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id)
    return spark.range(0, 6000, 1, 16).select(
        key.alias("key"), (key % 7).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_literal_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, name string"
    )
    salted_df = joins.join_skewed(skewed, right_df, ["key"], how)
    assert to_multiset(salted_df) == to_multiset(skewed.join(right_df, "key", how))


def test_salted_join_spreads_hot_key_duplicates_across_partitions(
    spark, skewed, settings
):
    settings(LARGE_TABLE_CONF)
    joined_df = joins.join_skewed(
        skewed, spark.range(6000).toDF("key"), ["key"], "left"
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000 / 3


def test_finds_frequent_values_within_and_across_partitions(spark):
    row_id = col("id")
    clustered = when(row_id >= 2000, row_id)
    spread = when(row_id % 100 == 0, -1).when(row_id % 200 == 1, -2).otherwise(row_id)
    df = spark.range(0, 200_000, 1, 20).select(clustered.alias("a"), spread.alias("b"))
    frequent_values = sorted(find_frequent_values(df, least_share=0.01).collect())
    assert [(row.value, row.total) for row in frequent_values] == [
        (None, 200_000),
        (-1, 200_000),
    ]
    assert [row["count"] for row in frequent_values] == pytest.approx(
        [2000, 2000], rel=0.25
    )


def test_lookup_is_broadcast_only_within_row_threshold(
    spark, skewed, settings, monkeypatch
):
    settings(LARGE_TABLE_CONF)
    lookup_df = spark.range(100).select(col("id").alias("key"), lit("x").alias("name"))
    broadcast_df = joins.join_lookup(skewed, lookup_df, ["key"])
    broadcast_semi_df = joins.KeySet(lookup_df, "key").within(skewed)
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df) + get_physical_plan(
        broadcast_semi_df
    )

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 99)
    shuffle_df = joins.join_lookup(skewed, lookup_df, ["key"])
    shuffle_semi_df = joins.KeySet(lookup_df, "key").within(skewed)
    assert "SortMergeJoin" in get_physical_plan(
        shuffle_df
    ) and "SortMergeJoin" in get_physical_plan(shuffle_semi_df)
    assert (to_multiset(shuffle_df), to_multiset(shuffle_semi_df)) == (
        to_multiset(broadcast_df),
        to_multiset(broadcast_semi_df),
    )


def test_latest_per_key_keeps_whole_row_and_breaks_ties_by_greatest_values(spark):
    expected = [(1, "b", None, 5), (2, None, None, None)]
    superseded = [(1, "z", "z", None), (1, "a", "z", 5), (1, None, "z", 5)]
    df = create_literal_df(
        spark, superseded + expected, "k int, a string, b string, at int"
    )
    assert to_multiset(get_latest_per_key(df, ["k"], "at")) == to_multiset(expected)


def test_fill_nulls_replaces_only_nulls_and_rejects_invalid_defaults(spark):
    df = create_literal_df(
        spark, [(None, None), ("", None), (None, "b")], "a string, b string"
    )
    filled_df = fill_nulls(df, {"a": "b", "b": col("a")}, count_as="filled")
    assert to_multiset(filled_df) == to_multiset(
        [("b", None, 1), ("", "", 1), ("b", "b", 1)]
    )
    for defaults in ({"a": None}, {"c": "x"}):
        with pytest.raises(ConfigurationError):
            fill_nulls(df, defaults)


def test_normalize_timestamps_is_independent_of_session_time_zone(spark):
    ts = datetime(2024, 3, 10, 2, 30, 0, 120000)
    values = [
        ("2024-03-10 02:30:00.12", ts.replace(tzinfo=UTC), ts),
        (None, None, None),
    ]
    df = create_literal_df(
        spark, values, "text string, zoned timestamp, plain timestamp_ntz"
    )
    assert to_multiset(normalize_timestamps(df, df.columns)) == to_multiset(
        [[ts] * 3, [None] * 3]
    )
    with pytest.raises(Exception, match="yesterday"):
        normalize_timestamps(
            df.withColumn("text", lit("yesterday")), ["text"]
        ).collect()


def test_fingerprint_detects_data_changes_and_ignores_row_order(spark):
    base = [("a", None, 1), ("b", "x", 2)]
    variants = [
        base,
        [("a", "", 1), ("b", "x", 2)],
        [(None, "a", 1), ("b", "x", 2)],
        [("a", None, 2), ("b", "x", 1)],
        [("a", None, 1), ("bx", "", 2)],
        [*base, base[0], base[0]],
        [*base, base[1], base[1]],
    ]
    tagged_rows = [
        (variant_id, *row) for variant_id, rows in enumerate(variants) for row in rows
    ]
    df = create_literal_df(spark, tagged_rows, "variant int, a string, b string, c int")
    variant_dfs = [
        df.filter(col("variant") == n).drop("variant") for n in range(len(variants))
    ]
    assert len(
        {fingerprints(variant_df).first().checksum for variant_df in variant_dfs}
    ) == len(variants)
    assert fingerprints_match(
        variant_dfs[0], variant_dfs[0].orderBy(desc("a")).repartition(3)
    )


def test_row_numbers_are_consecutive_across_chunks_of_large_group(spark, settings):
    settings(LARGE_TABLE_CONF)
    groups = {"large": range(0, 3000, 3), "small": [5], None: [-1, 9]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    numbered_df = add_row_number(
        create_literal_df(spark, rows, "g string, v int"), ["g"], "v", "n"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (g, v, n) for g in groups for n, v in enumerate(groups[g], 1)
    )


def test_order_statistics_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(500)],
        "dense": [10**6 + rng.randrange(40) for _ in range(501)],
        "single": [0],
        None: [-1, 0, 0, 1],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    result_df = compute_order_statistics(
        create_literal_df(spark, [*rows, ("no values", None)], "g string, v long"),
        ["g"],
        "v",
        lambda size: [lit(1), ceil(size / 2), size],
    )
    expected = {
        g: [min(v), sorted(v)[(len(v) - 1) // 2], max(v)] for g, v in groups.items()
    }
    assert dict(result_df.collect()) == expected


def test_lag_and_lead_cross_chunk_boundaries(spark):
    df = create_literal_df(
        spark, [(k, n) for k in (1, 2) for n in (-3, 0, 1, 5, 20)], "k int, n int"
    )
    chunk_id = when(col("k") == 1, floor(col("n") / 2))
    result_df = add_window_columns(df, "k", "n", chunk_id, col("n"), lit(1))
    expected = [
        (-3, None, 0, 1),
        (0, -3, 1, 2),
        (1, 0, 5, 3),
        (5, 1, 20, 4),
        (20, 5, None, 5),
    ]
    assert to_multiset(result_df) == to_multiset(
        (k, *row, 5) for k in (1, 2) for row in expected
    )


@pytest.fixture(scope="module")
def edges():
    """Return edges for a long shuffled path, a star, a random DAG, and a cycle with an entry and exit."""
    rng = random.Random(5)
    path = list(pairwise(rng.sample(range(1000, 1150), 150)))
    star = [(leaf, 2000) for leaf in range(2001, 2100)]
    dag = [tuple(sorted(rng.sample(range(60), 2))) for _ in range(110)]
    cycle = [
        (3001, 3002),
        (3002, 3003),
        (3003, 3001),
        (3000, 3001),
        (3003, 3004),
        (3001, 3002),
    ]
    return path + star + dag + cycle


def test_connected_components(spark, edges):
    result_df = graphs.connected_components(
        create_literal_df(spark, edges, "src long, dst long")
    )
    expected = [
        (node, min(group), len(group)) for group in components(edges) for node in group
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_shortest_distances(spark, edges):
    result_df = graphs.shortest_distances(
        create_literal_df(spark, edges, "src long, dst long")
    )
    assert to_multiset(result_df) == to_multiset(distances(edges))


def test_longest_path_lengths(spark, edges):
    result_df = graphs.longest_path_lengths(
        create_literal_df(spark, edges, "src long, dst long")
    )
    assert to_multiset(result_df) == to_multiset(longest_walk_lengths(edges).items())


@pytest.mark.parametrize("affordable_rows", [0, 250])
def test_graph_traversal_is_exact_when_row_budget_is_exceeded(
    spark, edges, monkeypatch, affordable_rows
):
    monkeypatch.setattr(graphs, "AFFORDABLE_ROWS", affordable_rows)
    monkeypatch.setattr(graphs, "AFFORDABLE_GROWTH", 0)
    subgraph = [edge for edge in edges if not 1000 <= edge[0] < 2000]
    edges_df = create_literal_df(spark, subgraph, "src long, dst long")
    assert to_multiset(graphs.shortest_distances(edges_df)) == to_multiset(
        distances(subgraph)
    )
    assert to_multiset(graphs.longest_path_lengths(edges_df)) == to_multiset(
        longest_walk_lengths(subgraph).items()
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(1, 1000), (2, 1000), (2, 3), (3, 12)]
)
def test_similar_pairs_match_brute_force_even_when_buckets_are_split(
    spark, max_edits, bucket_size
):
    rng = random.Random(7)
    suffixes = {"".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(120)}
    texts = sorted({*suffixes, *(f"common {suffix}" for suffix in suffixes)})
    df = create_literal_df(
        spark, [(1, t) for t in texts] + [(2, "ab")], "block int, text string"
    )
    similar_pairs = find_similar_pairs(df, max_edits, bucket_size).collect()
    all_pairs = ((a, b, edit_distance(a, b)) for a, b in combinations(texts, 2))
    assert to_multiset(
        (*sorted([r.text, r.other_text]), r.distance) for r in similar_pairs
    ) == to_multiset(pair for pair in all_pairs if pair[2] <= max_edits)


@pytest.mark.parametrize("partitions", [200, 20_000])
def test_hot_key_detection_avoids_window_and_single_partition(
    spark, settings, partitions
):
    keys_df = spark.range(1000)
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    plan = get_physical_plan(find_frequent_values(keys_df, max(0.5 / partitions, 1e-4)))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_salted_join_accepts_struct_keys_with_different_nullability(spark, salting):
    df = spark.range(40).select(struct((col("id") > 0).alias("hot")).alias("key"))
    counts_df = materialize(df.groupBy("key").count())
    assert to_multiset(
        joins.join_skewed(df, counts_df, ["key"]), "count"
    ) == to_multiset([(1,), *[(39,)] * 39])
