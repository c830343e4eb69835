"""Compact the small files that repeated loads leave in a partitioned table."""

import math
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martforge.errors import ConfigurationError, ValidationFailed
from martforge.operators.bags import fingerprints_match
from martforge.operators.merge import build_partition_filter
from martforge.operators.rows import union_all
from martforge.operators.skew import row_salt
from martforge.sources.tables import Partition, Table

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
# Duplicate rows compress to almost nothing, so file size alone would not bound the work per task.
_MAX_ROWS_PER_FILE = 20_000_000


class _RewritePlan(NamedTuple):
    partition: Partition
    files: int


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of data ``files``, ``bytes`` and ``rows`` in each partition."""
    partition_cols = table.partition_by
    by_file = table.read().groupBy(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    )
    by_partition = by_file.count().groupBy(*partition_cols)
    return by_partition.agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(
    table: Table, cluster_by: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> Table:
    """Rewrite every partition into files of about ``target_file_bytes``, sorted by ``cluster_by``.

    A partition's file count never increases. Large partitions are range-partitioned on
    ``cluster_by``, with salting to spread a value that exceeds one file across several. The new
    files are published only after validating that they contain the same rows as the originals.
    """
    if target_file_bytes < 1 or not table.partition_by:
        raise ConfigurationError(
            "compaction needs a partitioned table and a positive file size"
        )
    snapshot = table.pinned()
    partition_cols = table.partition_by
    original_df = snapshot.read()
    plans = [
        _RewritePlan(
            stats[: len(partition_cols)], _target_file_count(stats, target_file_bytes)
        )
        for stats in get_partition_file_stats(snapshot).collect()
    ]
    small_partitions = [plan.partition for plan in plans if plan.files == 1]
    dfs = [
        original_df.filter(
            build_partition_filter(partition_cols, small_partitions)
        ).repartition(len(small_partitions) or 1, *partition_cols)
    ]
    dfs += [
        original_df.filter(build_partition_filter(partition_cols, [partition]))
        .withColumn("_spread", row_salt(original_df))
        .repartitionByRange(num_files, cluster_by, "_spread")
        .drop("_spread")
        for partition, num_files in plans
        if num_files > 1
    ]

    def validate_rows_unchanged(compacted_df: DataFrame) -> None:
        if not fingerprints_match(original_df, compacted_df):
            raise ValidationFailed(
                f"compaction would change the rows of {table.location}"
            )

    clustered_table = replace(snapshot, sort_by=[cluster_by], rebalance=False)
    partitions = [plan.partition for plan in plans]
    clustered_table.replace_partitions(
        union_all(dfs), partitions, audit=validate_rows_unchanged
    )
    return table


def _target_file_count(stats: Row, target_file_bytes: int) -> int:
    num_files = math.ceil(
        max(stats.bytes / target_file_bytes, stats.rows / _MAX_ROWS_PER_FILE)
    )
    return min(num_files, stats.files)
