"""Profile columns ahead of a migration or when choosing partition keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from martforge.functions.dates import ntz_to_utc_timestamp
from martforge.functions.text import quoted
from martforge.operators.rows import union_labelled
from martforge.operators.skew import find_frequent_values
from martforge.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null, exact distinct, top-value and blank counts and max length.

    All statistics derive from a single count of rows per value, so each table is scanned once
    and a frequent value costs no more than a rare one.
    """
    column_key = ["table_name", "column_no"]
    text, frequency = col("text"), col("count")
    is_null = isnull("number") & text.isNull()
    stats = (
        union_labelled(
            {name: _unpivot_values(df) for name, df in tables.items()}, "table_name"
        )
        .groupBy(*column_key, "number", text)
        .count()
        .groupBy(*column_key)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, frequency)).alias("top_count"),
            F.sum(when(trim(text) == "", frequency)).alias("blank_count"),
            F.max(length(text)).alias("max_length"),
        )
    )
    column_metadata = create_literal_df(
        stats.sparkSession,
        [
            (name, column_no, column, spark_type == "string")
            for name, df in tables.items()
            for column_no, (column, spark_type) in enumerate(df.dtypes)
        ],
        "table_name string, column_no int, column_name string, is_text boolean",
    )
    count_columns = ("row_count", "null_count", "distinct_count", "top_count")
    return column_metadata.join(stats, column_key, "left").select(
        "table_name",
        "column_name",
        *(zeroifnull(column).alias(column) for column in count_columns),
        when(col("is_text"), zeroifnull("blank_count")).alias("blank_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def find_dominant_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return, as strings, values making up about ``min_share`` or more of a column, in one scan."""
    string_df = df.select(
        *(col(quoted(column)).cast("string") for column in df.columns)
    )
    return find_frequent_values(string_df, min_share).select(
        lit(df.columns)[col("column_no")].alias("column_name"),
        col("value").alias("key_value"),
        col("count").alias("approx_rows"),
        col("total").alias("table_rows"),
    )


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, encoded as an integer ``number`` if possible, else as ``text``.

    Casting timestamps and decimals to strings would cost more than the rest of the profile.
    """
    cells = []
    for column_no, field in enumerate(df.schema):
        value = col(quoted(field.name))
        int_value = _as_integer(value, field.dataType)
        cells.append(
            struct(
                lit(column_no).alias("column_no"),
                lit(int_value).cast("bigint").alias("number"),
                lit(value if int_value is None else None).cast("string").alias("text"),
            )
        )
    return df.select(inline(array(*cells)))


def _as_integer(value: Column, spark_type: DataType) -> Column | None:
    match spark_type:
        case IntegralType():
            return value
        case DateType():
            return unix_date(value)
        case TimestampNTZType():
            return unix_micros(ntz_to_utc_timestamp(value))
        case DecimalType() if spark_type.precision <= 18:
            return value * 10**spark_type.scale
    return None
