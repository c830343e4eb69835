"""Helpers for date parts, legacy timestamp conversion and audit timestamps."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    month,
    timestamp_diff,
    timestamp_micros,
    trunc,
    year,
)

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")

# The legacy system's timestamp format, with up to six fractional-second digits.
LEGACY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_EPOCH = datetime(1970, 1, 1)

# SQL to convert each source type to a UTC ``timestamp_ntz``, regardless of session time zone.
TIMESTAMP_CONVERSION_SQL = {
    "string": f"to_timestamp_ntz({{}}, '{LEGACY_TIMESTAMP_FORMAT}')",
    "timestamp": f"timestampadd(MICROSECOND, unix_micros({{}}), TIMESTAMP_NTZ '{_EPOCH}')",
}


def order_month_parts() -> dict[str, Column]:
    """Derive the order tables' year and month partition columns from ``order_date``."""
    return {"order_year": year("order_date"), "order_month": month("order_date")}


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def wall_clock(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the local time zone shift of a plain ``lit``."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def ntz_to_utc_timestamp(ntz_col: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, regardless of session time zone."""
    return timestamp_micros(timestamp_diff("MICROSECOND", wall_clock(_EPOCH), ntz_col))


def loaded_at(now: datetime | None = None) -> Column:
    """Return a mart's audit timestamp as a literal, so it is stable across task retries."""
    return lit(now or datetime.now(UTC)).alias("loaded_at")


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(col_name)
    )
