"""Infer dependencies between legacy tables and derive the migration order.

The legacy system declares no foreign keys. By convention, a table references another table in
the same database when it has a column with the same name as that table's primary key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from martforge.migration.dictionary import base_tables, get_primary_key_columns
from martforge.migration.forms import canonical
from martforge.operators.graphs import longest_path_lengths, shortest_distances
from martforge.operators.joins import join_lookup, join_skewed
from martforge.outcome import UNTESTED, pass_if
from martforge.sources.schemas import TABLE_KEY
from martforge.sources.scratch import materialize


def infer_relationships(
    tables: DataFrame, columns: DataFrame, indices: DataFrame
) -> DataFrame:
    """Infer foreign keys, returning the child table, parent table and join column of each.

    A column name identifies a parent only if it is the full primary key of exactly one base table.
    """
    base_df = base_tables(tables)
    join_keys = ["database_name", "column_name"]
    parent_keys_df = (
        get_primary_key_columns(indices)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("column_name").alias("column_name"),
            F.max("column_name").alias("last_name"),
        )
        .filter(col("column_name") == col("last_name"))
        .join(base_df, list(TABLE_KEY), "left_semi")
        .groupBy(*join_keys)
        .agg(F.min("table_name").alias("parent_table"), count("*").alias("claimants"))
        .filter(col("claimants") == 1)
    )
    return (
        join_skewed(
            columns.select(*TABLE_KEY, "column_name"), parent_keys_df, join_keys
        )
        .filter(col("table_name") != col("parent_table"))
        .join(base_df, list(TABLE_KEY), "left_semi")
        .withColumnRenamed("table_name", "child_table")
        .select("database_name", "child_table", "parent_table", "column_name")
        .distinct()
    )


def check_relationships(relationships: DataFrame, fields: DataFrame) -> DataFrame:
    """Check referential integrity against ``unloaded_fields``, counting child values and orphans.

    Values are compared as they will be loaded, so the integers 07 and 7 are equal. Returns one
    row per relationship. If either table has no values in the unload, the status is UNTESTED and
    the orphan count is null.
    """
    join_keys = ["database_name", "column_name"]
    child_keys = [*join_keys, "child_table"]
    parent_keys = [*join_keys, "parent_table"]
    relationships = materialize(relationships)
    key_fields_df = join_lookup(
        fields, relationships.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    canonical_value = canonical(col("value"), col("form")).alias("value")
    value_counts_df = materialize(
        key_fields_df.groupBy(*join_keys, "table_name", canonical_value)
        .count()
        .dropna()
    )

    parent_df = value_counts_df.toDF(*parent_keys, "value", "in_parent")
    child_df = join_lookup(
        value_counts_df.toDF(*child_keys, "value", "rows"),
        relationships,
        child_keys,
        "inner",
    )
    orphan_sum = zeroifnull(F.sum(when(isnull("in_parent"), col("rows"))))
    child_counts_df = (
        join_skewed(child_df, parent_df, [*parent_keys, "value"], "left")
        .groupBy(*relationships.columns)
        .agg(F.sum("rows").alias("values"), orphan_sum.alias("orphans"))
    )
    parent_counts_df = parent_df.groupBy(*parent_keys).agg(
        count("*").alias("parent_values")
    )
    orphan_count = when(isnotnull("parent_values"), col("orphans"))
    status = when(orphan_count.isNull(), UNTESTED).otherwise(pass_if(orphan_count == 0))
    return (
        join_lookup(relationships, parent_counts_df, parent_keys)
        .join(child_counts_df, relationships.columns, "left")
        .select(
            *relationships.columns,
            zeroifnull("values").alias("value_count"),
            orphan_count.alias("orphan_count"),
            status.alias("status"),
        )
    )


def plan_migration_waves(tables: DataFrame, relationships: DataFrame) -> DataFrame:
    """Assign each base table to the first migration wave after all of its parents.

    Tables that are part of a cycle, or depend on one, get no wave and are marked ``blocked``.
    """
    edges = materialize(_build_edges(relationships))
    parent_counts_df = edges.groupBy(col("src").alias("node")).count()
    is_root = isnull("count")
    wave = when(is_root, 1).otherwise(col("depth") + 1)
    nodes = _build_nodes(tables).join(parent_counts_df, "node", "left")
    return nodes.join(longest_path_lengths(edges), "node", "left").select(
        "node.*",
        zeroifnull("count").alias("parent_count"),
        wave.alias("wave"),
        wave.isNull().alias("blocked"),
    )


def compute_downstream_impact(tables: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return each base table's direct and total dependent counts and maximum dependent distance."""
    nodes = materialize(
        _build_nodes(tables).withColumn("number", monotonically_increasing_id())
    )
    edges = materialize(_build_edges(relationships))
    # Paths far outnumber edges, so replace table names with numeric IDs to keep path rows small.
    for endpoint in ("src", "dst"):
        indexed_edges = join_lookup(
            edges, nodes.toDF(endpoint, "number"), [endpoint], "inner"
        )
        edges = indexed_edges.withColumn(endpoint, col("number")).drop("number")
    dependents_df = (
        shortest_distances(edges)
        .groupBy(col("dst").alias("number"))
        .agg(
            count_if(col("distance") == 1).alias("direct_dependents"),
            count("*").alias("all_dependents"),
            F.max("distance").alias("max_distance"),
        )
    )
    impact_df = nodes.join(dependents_df, "number", "left")
    return impact_df.select("node.*", *dependents_df.columns[1:]).fillna(0)


def _node_key(table_column: str) -> Column:
    return struct("database_name", col(table_column).alias("table_name"))


def _build_nodes(tables: DataFrame) -> DataFrame:
    return base_tables(tables).select(_node_key("table_name").alias("node"))


def _build_edges(relationships: DataFrame) -> DataFrame:
    return relationships.select(
        _node_key("child_table"), _node_key("parent_table")
    ).toDF("src", "dst")
