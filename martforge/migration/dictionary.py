"""Metadata queries across all databases in the legacy data dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martforge.functions.text import is_full_match, quoted_column
from martforge.migration.types import LEGACY_TYPES, legacy_type_name, with_target_types
from martforge.operators.joins import join_skewed
from martforge.operators.ranking import add_row_number
from martforge.sources.schemas import TABLE_KEY

_TABLE_KEY_COLUMNS = list(TABLE_KEY)


def filter_by_scope(
    df: DataFrame, database: str | None, table: str | None = None
) -> DataFrame:
    """Filter rows by database and table name. ``None`` disables the corresponding filter."""
    for column, value in zip(TABLE_KEY, (database, table), strict=True):
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def base_tables(tables: DataFrame) -> DataFrame:
    """Return the names of the base tables to migrate, excluding views, macros and other objects."""
    return tables.filter(col("table_kind") == "T").select(*TABLE_KEY)


def get_primary_key_columns(indices: DataFrame) -> DataFrame:
    """Return the columns of unique primary indexes, which serve as primary keys."""
    is_primary_key = (col("unique_flag") == "Y") & (col("index_type") == "P")
    return indices.filter(is_primary_key).select(
        *TABLE_KEY, "column_name", "column_position"
    )


def list_tables(tables: DataFrame, database: str | None = None) -> DataFrame:
    """List the base tables, numbered in name order within each database."""
    base_df = base_tables(filter_by_scope(tables, database))
    numbered_df = add_row_number(base_df, ["database_name"], "table_name", "table_no")
    return numbered_df.withColumn("table_no", col("table_no").cast("int"))


def column_details(
    columns: DataFrame, database: str | None = None, table: str | None = None
) -> DataFrame:
    """Return the declared column definitions, numbered consecutively within each table."""
    numbered_df = add_row_number(
        filter_by_scope(columns, database, table), TABLE_KEY, "column_id", "column_no"
    )
    return numbered_df.withColumn("column_no", col("column_no").cast("int"))


def primary_keys(
    indices: DataFrame,
    tables: DataFrame,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return the primary key columns of each object in ``tables``, in key order."""
    keys_df = get_primary_key_columns(filter_by_scope(indices, database, table)).join(
        tables, _TABLE_KEY_COLUMNS, "left_semi"
    )
    return keys_df.orderBy(*TABLE_KEY, "column_position")


def target_ddl(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Generate the lakehouse CREATE TABLE statement for each base table that has columns."""
    definition = concat_ws(
        " ",
        quoted_column("column_name"),
        coalesce("full_type", lit("STRING")),
        when(col("nullable_flag") == "N", "NOT NULL"),
    )
    sorted_columns = array_sort(
        collect_list(struct("column_id", definition.alias("text")))
    )
    ddl = format_string(
        "CREATE TABLE %s.%s (%s)",
        *map(quoted_column, TABLE_KEY),
        array_join(sorted_columns["text"], ", "),
    )
    return (
        with_target_types(
            columns.join(base_tables(tables), _TABLE_KEY_COLUMNS, "left_semi")
        )
        .groupBy(*TABLE_KEY)
        .agg(count("*").cast("int").alias("column_count"), ddl.alias("ddl"))
    )


def schema_drift(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Find missing or inconsistently defined columns in same-named tables across databases."""
    base_df = base_tables(tables)
    copy_counts_df = (
        base_df.groupBy("table_name")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    definition = struct(
        legacy_type_name(),
        "column_length",
        "decimal_total_digits",
        "decimal_fractional_digits",
        "nullable_flag",
    )
    definitions_df = columns.select(
        *TABLE_KEY, "column_name", definition.alias("definition")
    )
    return (
        definitions_df.join(
            join_skewed(base_df, copy_counts_df, ["table_name"]), _TABLE_KEY_COLUMNS
        )
        .groupBy("table_name", "column_name", "copies")
        .agg(
            count_distinct("database_name").alias("present_in"),
            count_distinct("definition").alias("definitions"),
        )
        .filter((col("present_in") < col("copies")) | (col("definitions") > 1))
    )


def assess_readiness(
    tables: DataFrame, columns: DataFrame, indices: DataFrame
) -> DataFrame:
    """Summarize each database's migration scope and the issues that need manual review."""
    lacks_precision_or_scale = isnull("decimal_total_digits") | isnull(
        "decimal_fractional_digits"
    )
    is_unsized_decimal = (
        legacy_type_name().isin(*LEGACY_TYPES["DECIMAL"]) & lacks_precision_or_scale
    )
    has_nonstandard_name = ~is_full_match(col("column_name"), "[A-Za-z_][A-Za-z0-9_]*")
    column_stats_df = columns.groupBy(*TABLE_KEY).agg(
        count("*").alias("width"),
        count_if(is_unsized_decimal).alias("unsized"),
        count_if(has_nonstandard_name).alias("awkward"),
    )
    key_counts_df = (
        get_primary_key_columns(indices)
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("key_rows"))
    )
    is_base_table = col("table_kind") == "T"

    def aggregate_base_tables(agg_func, column: str):
        return zeroifnull(agg_func(when(is_base_table, col(column))))

    table_stats_df = tables.join(column_stats_df, _TABLE_KEY_COLUMNS, "left").join(
        key_counts_df, _TABLE_KEY_COLUMNS, "left"
    )
    return table_stats_df.groupBy("database_name").agg(
        count_if(is_base_table).alias("base_tables"),
        count_if(~is_base_table).alias("other_objects"),
        count_if(is_base_table & isnull("key_rows")).alias("tables_without_key"),
        count_if(is_base_table & isnull("width")).alias("tables_without_columns"),
        aggregate_base_tables(F.sum, "width").alias("column_count"),
        aggregate_base_tables(F.max, "width").alias("widest_table"),
        aggregate_base_tables(F.sum, "unsized").alias("unsized_decimals"),
        aggregate_base_tables(F.sum, "awkward").alias("awkward_names"),
    )
