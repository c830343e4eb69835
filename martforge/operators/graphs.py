"""Graph algorithms on edge lists with columns ``src`` and ``dst``.

Long chains take a logarithmic number of iterations. On dense graphs, where self-joining paths
would produce too many rows, the algorithms run more but cheaper iterations. There is no
iteration limit, and each iteration is materialized to truncate lineage.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from martforge.operators.joins import join_skewed
from martforge.sources.scratch import materialize

# Self-join paths only if the output stays within either this row count or this growth factor.
AFFORDABLE_ROWS = 5_000_000
AFFORDABLE_GROWTH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` and that component's ``size``.

    Each component is identified by its smallest node. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node merges into the neighbour with the lowest hash, which
    shrinks the graph by a constant factor per iteration.
    """
    edges = materialize(_to_undirected(edges))
    contractions = []
    for seed in count():
        symmetric_edges = edges.unionByName(
            edges.select(col("dst").alias("src"), col("src").alias("dst"))
        )
        priorities = [
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
            for endpoint in symmetric_edges.columns
        ]
        contraction = materialize(
            symmetric_edges.groupBy(col("src").alias("node")).agg(
                F.min(least(*priorities))["id"].alias("label")
            )
        )
        contractions.append(contraction)
        edges = materialize(
            _to_undirected(_relabel(edges, ["src", "dst"], contraction))
        )
        if edges.isEmpty():
            break

    # Propagating labels back reads each contraction once, so materialize only the final result.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, ["label"], labels)
    if contractions:
        labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, ["label"]).drop("label")


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` in hops from each ``src`` to every other reachable ``dst``.

    Once all distances up to ``search_depth`` are known, any longer shortest path starts with a
    shortest path of exactly that length. Extending this frontier by all known paths doubles the
    search depth. If that is too expensive, it is extended by one edge instead. Each iteration
    materializes only the newly discovered pairs.
    """
    is_not_self_loop = col("src") != col("dst")
    edges = materialize(
        edges.filter(is_not_self_loop).distinct().withColumn("distance", lit(1))
    )
    paths, search_depth = edges, 1
    while not (
        frontier := paths.filter(col("distance") == search_depth).drop("distance")
    ).isEmpty():
        extensions, stride = (
            (paths, search_depth) if _can_extend_paths(frontier, paths) else (edges, 1)
        )
        candidates = _extend_paths(frontier, extensions).filter(is_not_self_loop)
        shortest = candidates.groupBy("src", "dst").agg(
            (F.min("distance") + search_depth).alias("distance")
        )
        paths = paths.unionByName(
            materialize(shortest.join(paths, ["src", "dst"], "left_anti"))
        )
        search_depth += stride
    return paths


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute each non-isolated ``node``'s ``depth``: the hop count of its longest outgoing path.

    Nodes that are on or lead to a cycle have unbounded depth and are omitted. A node with paths
    of exactly ``stride`` edges has a depth of ``stride`` plus the maximum depth of their
    endpoints, so each iteration resolves ``stride`` more levels. The stride doubles as long as
    the path self-join stays within the size limits.
    """
    paths = materialize(edges.distinct())
    dst_nodes = paths.select(col("dst").alias("node")).distinct()
    src_nodes = paths.select(col("src").alias("node")).distinct()
    depths = dst_nodes.join(src_nodes, "node", "left_anti").withColumn("depth", lit(0))
    resolved_depth, stride = 0, 1
    while True:
        candidates = (
            join_skewed(paths, depths.withColumnRenamed("node", "dst"), ["dst"], "left")
            .groupBy(col("src").alias("node"))
            .agg(
                F.max("depth").alias("deepest"),
                every(isnotnull("depth")).alias("settled"),
            )
            .filter("settled")
            .select("node", (col("deepest") + stride).alias("depth"))
        )
        depths = materialize(
            depths.unionByName(candidates.filter(col("depth") > resolved_depth))
        )
        resolved_depth += stride
        # Depths are contiguous, so if the last level is empty, all remaining nodes reach a cycle.
        if depths.filter(col("depth") == resolved_depth).isEmpty():
            return depths
        if _can_extend_paths(paths, paths):
            paths = materialize(_extend_paths(paths, paths).distinct())
            stride = 2 * stride


def _to_undirected(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.filter(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return normalized_edges.distinct()


def _relabel(
    materialized_df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, if any, salting high-degree nodes."""
    df = materialized_df
    for column in columns:
        df = join_skewed(
            df, labels.toDF(column, "_label"), [column], "left", keys_in=materialized_df
        )
        df = df.withColumn(column, coalesce("_label", column)).drop("_label")
    return df


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to every extension that starts at its destination."""
    left_df = paths.withColumnRenamed("dst", "via")
    right_df = extensions.withColumnRenamed("src", "via")
    return join_skewed(left_df, right_df, ["via"]).drop("via")


def _can_extend_paths(paths: DataFrame, extensions: DataFrame) -> bool:
    """Use node degrees to check whether ``_extend_paths`` would stay within the size limits."""
    in_degrees = paths.groupBy("dst").count().toDF("via", "arriving")
    out_degrees = extensions.groupBy("src").count().toDF("via", "leaving")
    degrees = out_degrees.join(in_degrees, "via", "left")
    output_count, current_count = degrees.selectExpr(
        "sum(arriving * leaving)", "sum(leaving)"
    ).first()
    return (output_count or 0) <= max(
        AFFORDABLE_ROWS, AFFORDABLE_GROWTH * current_count
    )
