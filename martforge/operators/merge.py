"""Merge rows into a partitioned table by rewriting only the affected partitions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from martforge.operators.joins import KeySet
from martforge.operators.rows import union_all
from martforge.sources.tables import Audit, Partition, Table


def collect_partitions(columns: Sequence[str], *dfs: DataFrame) -> list[Partition]:
    """Collect the distinct partition values: one tuple per partition, regardless of row count."""
    partitions_df = union_all(df.select(*columns) for df in dfs).distinct()
    return [tuple(row) for row in partitions_df.collect()]


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a null-safe filter that Spark can evaluate through partition pruning alone."""
    partition_key = concat_ws(
        "/", *(coalesce(col(c).cast("string"), lit("none")) for c in columns)
    )
    return partition_key.isin(
        ["/".join(map(str, values)).lower() for values in partitions]
    )


def replace_keys(
    table: Table,
    keys: KeySet,
    source_df: DataFrame,
    metadata: Mapping | None = None,
    audit: Audit | None = None,
) -> None:
    """Replace all rows matching ``keys`` with ``source_df``, upserting and deleting in one step.

    Only the key column is scanned to find the partitions that currently contain the keys.
    Columns of ``source_df`` that are not in the table schema are ignored.
    """
    snapshot = table.pinned()
    partition_columns = table.partition_by
    target_df = snapshot.read()
    affected_partitions = collect_partitions(
        partition_columns,
        keys.within(target_df.select(keys.key, *partition_columns)),
        source_df,
    )
    unchanged_df = keys.outside(
        target_df.filter(build_partition_filter(partition_columns, affected_partitions))
    )
    snapshot.replace_partitions(
        unchanged_df.union(source_df.select(*unchanged_df.columns)),
        affected_partitions,
        metadata,
        audit,
    )
