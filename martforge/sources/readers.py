"""Read input tables and enforce their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martforge.errors import SchemaMismatchError
from martforge.session import run_concurrently
from martforge.sources.schemas import DECLARED, Schema

_LOSSLESS_CASTS = {("tinyint", "bigint"), ("smallint", "bigint"), ("int", "bigint")}


def conform_to_schema(df: DataFrame, schema: Schema, name: str) -> DataFrame:
    """Select the declared columns in schema order. Raise on missing columns or incompatible types.

    Passing the schema to Spark's reader instead would silently fill missing columns with nulls.
    """
    actual_types = dict(df.dtypes)
    columns, errors = [], []
    for column, expected_type in schema.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] == expected_type:
            columns.append(column)
        elif (actual_types[column], expected_type) in _LOSSLESS_CASTS:
            columns.append(col(column).cast(expected_type))
        else:
            errors.append(f"{column} is {actual_types[column]}, not {expected_type}")
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df.select(*columns)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since many databases return them in uppercase."""
    return df.toDF(*(column.lower() for column in df.columns))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and enforce the table's declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), DECLARED[name], name
    )


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read source tables from ``data_dir`` concurrently and return them in the order given."""
    return run_concurrently(
        spark, (partial(read_source, spark, data_dir, name) for name in names)
    )
