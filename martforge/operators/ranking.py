"""Exact ranking and window functions for groups that are too large for one task.

A standard window sends an entire group to one task. These operators split each group into ordered
chunks, apply the window within each chunk, and combine the results using one summary row per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    lead,
    log1p,
    max_by,
    min_by,
    posexplode,
    row_number,
    signum,
    spark_partition_id,
    struct,
    zeroifnull,
)

from martforge.sources.scratch import materialize

# Each chunk spans values within about 0.1%, so a 64-bit range needs fewer than 100,000 chunks.
_CHUNKS_PER_LOG_UNIT = 1024


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, output_column: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    partitioned_df = df.repartitionByRange(*keys, order_by).withColumn(
        "_piece", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the chunks to keep both reads consistent.
    chunked_df = materialize(partitioned_df).withColumn("_group", struct(*keys))
    offsets_df = (
        chunked_df.groupBy("_group", "_piece")
        .count()
        .select(
            "_group",
            "_piece",
            _exclusive_running_sum("count", _cross_chunk_window()).alias("_offset"),
        )
    )
    chunk_window = Window.partitionBy("_group", "_piece").orderBy(order_by)
    numbered_df = chunked_df.withColumn(output_column, row_number().over(chunk_window))
    return numbered_df.join(offsets_df, ["_group", "_piece"]).select(
        *df.columns, (col(output_column) + col("_offset")).alias(output_column)
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Callable[[Column], list[Column]],
) -> DataFrame:
    """Compute exact order statistics of a numeric column as a sorted ``values`` array per group.

    ``positions`` maps the group's non-null count to the requested 1-based ranks, in ascending
    value order. A log-scale histogram locates the chunk containing each rank, and only those
    chunks are sorted. Groups with no non-null values are omitted.
    """
    numeric_value = col(value_column).cast("double")
    chunk_id = signum(numeric_value) * floor(
        log1p(F.abs(numeric_value)) * _CHUNKS_PER_LOG_UNIT
    )
    value_counts_df = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .count()
        .select(
            struct(*keys).alias("_group"),
            chunk_id.cast("int").alias("_piece"),
            value_column,
            "count",
        )
    )
    group_size = F.sum("_rows").over(Window.partitionBy("_group"))
    target_ranks_df = (
        value_counts_df.groupBy("_group", "_piece")
        .agg(F.sum("count").alias("_rows"))
        .withColumns(
            {
                "_offset": _exclusive_running_sum("_rows", _cross_chunk_window()),
                "_size": group_size,
            }
        )
        .select(
            "*", posexplode(array(*positions(col("_size")))).alias("_no", "_position")
        )
        .withColumn("_place", col("_position") - col("_offset"))
        .filter(col("_place").between(1, col("_rows")))
        .select("_group", "_piece", "_no", "_place")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group", "_no").orderBy(value_column)
    )
    return (
        value_counts_df.join(target_ranks_df, ["_group", "_piece"])
        .withColumn("_reached", cumulative_count)
        .filter(
            col("_place").between(col("_reached") - col("count") + 1, col("_reached"))
        )
        .groupBy("_group")
        .agg(array_sort(collect_list(value_column)).alias("values"))
        .select("_group.*", "values")
    )


def add_window_columns(
    df: DataFrame,
    key: str,
    order_by: str,
    chunk_id: Column,
    value: Column,
    weight: Column,
) -> DataFrame:
    """Add lag, lead, running sum and total columns per key, ordered by ``order_by``.

    ``previous`` and ``following`` are the lag and lead of the non-null ``value``. ``running`` is
    the sum of ``weight`` through the current row, and ``total`` is its sum over the whole key.
    ``order_by`` must be unique within each key. ``chunk_id`` must be non-decreasing in that order;
    it is null for all rows of a key that is small enough not to need chunking.
    """
    chunked_df = df.withColumns(
        {"_piece": chunk_id, "_value": value, "_weight": weight}
    )
    chunk_window = Window.partitionBy(key, "_piece").orderBy(order_by)
    key_window = Window.partitionBy(key).orderBy("_piece")
    chunk_summaries_df = (
        chunked_df.filter(col("_piece").isNotNull())
        .groupBy(key, "_piece")
        .agg(
            min_by("_value", order_by).alias("_first"),
            max_by("_value", order_by).alias("_last"),
            F.sum("_weight").alias("_weight"),
        )
        .select(
            key,
            "_piece",
            lag("_last").over(key_window).alias("_before"),
            lead("_first").over(key_window).alias("_after"),
            _exclusive_running_sum("_weight", key_window).alias("_offset"),
            F.sum("_weight").over(_with_unbounded_frame(key_window)).alias("_total"),
        )
    )
    return (
        chunked_df.withColumn("_piece", zeroifnull("_piece"))
        .join(chunk_summaries_df, [key, "_piece"], "left")
        .select(
            *df.columns,
            coalesce(lag("_value").over(chunk_window), "_before").alias("previous"),
            coalesce(lead("_value").over(chunk_window), "_after").alias("following"),
            (F.sum("_weight").over(chunk_window) + zeroifnull("_offset")).alias(
                "running"
            ),
            coalesce(
                "_total", F.sum("_weight").over(_with_unbounded_frame(chunk_window))
            ).alias("total"),
        )
    )


def _cross_chunk_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_piece")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - col(column)
