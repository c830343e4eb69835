"""Migration jobs that read the legacy data dictionary and unload files from a directory."""

from pyspark.sql import DataFrame, SparkSession

from martforge.migration import dependencies, dictionary
from martforge.sources import csv_files
from martforge.sources.readers import read_source, read_sources
from martforge.sources.schemas import TABLE_KEY
from martforge.sources.scratch import scratch_folder
from martforge.sources.tables import Table
from martforge.warehouse.environments import read_legacy_sources


def list_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """List the base tables to migrate, optionally filtered by database."""
    return dictionary.list_tables(read_source(spark, data_dir, "dict_tables"), database)


def column_details(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """List legacy columns in order, with type, length, precision, scale and nullability."""
    return dictionary.column_details(
        read_source(spark, data_dir, "dict_columns"), database, table
    )


def primary_keys(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """List the primary key columns of legacy tables, in key order."""
    indices, tables = read_sources(spark, data_dir, "dict_indices", "dict_tables")
    return dictionary.primary_keys(indices, tables, database, table)


def target_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the lakehouse DDL for each legacy base table."""
    return dictionary.target_ddl(
        *read_sources(spark, data_dir, "dict_tables", "dict_columns")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between copies of a table, such as production and test."""
    return dictionary.schema_drift(
        *read_sources(spark, data_dir, "dict_tables", "dict_columns")
    )


def export_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export customers to CSV files sorted by ID, then read the files back as a DataFrame."""
    customers = read_source(spark, data_dir, "src_customers")
    location = location or scratch_folder(spark)
    return csv_files.export_csv(customers, location, order_by=["customer_id"]).read()
