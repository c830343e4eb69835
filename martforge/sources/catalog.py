"""Register models and files as catalog views for SQL access."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martforge.functions.text import quoted

NULL_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a model as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view. ``name`` is a SQL identifier, quoted by the caller.

    This is a single catalog operation, so other sessions see either the old or the new view.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema for views if missing. Its directory at ``location`` is otherwise unused."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION '{escaped_location}'"
    )


def format_path_relation(file_format: str, path: str) -> str:
    """Return the FROM clause relation for querying the files at ``path`` directly."""
    return f"{file_format}.{quoted(path)}"


def build_folders_query(
    schema: StructType,
    file_format: str,
    partition_by: Sequence[str],
    partitions_by_folder: Mapping[str, Sequence[str]],
) -> str:
    """Build a UNION ALL query over the folders, filtering each to its listed partitions, if any."""

    def build_select(value: str) -> str:
        columns = (
            (quoted(field.name), field.dataType.simpleString()) for field in schema
        )
        return "SELECT " + ", ".join(
            f"CAST({value or c} AS {dtype}) AS {c}" for c, dtype in columns
        )

    null_marker = NULL_FOLDER_VALUE
    segments = (
        f"'{c}=' || coalesce(string({quoted(c)}), '{null_marker}')"
        for c in partition_by
    )
    partition_expr = " || '/' || ".join(segments)
    scans = [
        f"{build_select('')} FROM {format_path_relation(file_format, folder)}"
        + (
            f" WHERE {partition_expr} IN ({', '.join(map(repr, partitions))})"
            if partitions
            else ""
        )
        for folder, partitions in partitions_by_folder.items()
    ]
    return " UNION ALL ".join(scans) or f"{build_select('NULL')} WHERE false"
