"""Classify value mismatches introduced by a data transfer, so each root cause can be fixed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_part,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_arrays,
    timestamp_diff,
    trim,
    when,
)

from martforge.reconcile.values import join_on_unique_keys

_MICROS_PER_HOUR = 3_600_000_000
_MAX_TZ_OFFSET_HOURS = 14


def classify_mismatches(
    sides: Mapping[str, DataFrame], join_key: str, dated_by: str
) -> DataFrame:
    """Count mismatches per column and mismatch type (``fault``), with the date range of each.

    Only rows whose join key occurs exactly once on each side are compared. Dates come from the
    source's ``dated_by`` column.
    """
    source, target = map(col, sides)
    column_types = {
        name: dtype
        for name, dtype in next(iter(sides.values())).dtypes
        if name != join_key
    }
    mismatch_by_column = map_from_arrays(
        lit(list(column_types)),
        array(
            *(
                _classify_mismatch(source[name], target[name], dtype)
                for name, dtype in column_types.items()
            )
        ),
    )
    return (
        join_on_unique_keys(sides, join_key)
        .filter(source != target)
        .select(
            source[dated_by].alias("day"),
            explode(mismatch_by_column).alias("column_name", "fault"),
        )
        .filter(isnotnull("fault"))
        .groupBy("column_name", "fault")
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _classify_mismatch(source: Column, target: Column, spark_type: str) -> Column:
    mismatch = (
        when(source.eqNullSafe(target), None)
        .when(source.isNull(), "null_replaced")
        .when(target.isNull(), "value_lost")
    )
    if spark_type == "string":
        mismatch = mismatch.when(trim(source) == trim(target), "padding_changed")
    elif spark_type.startswith("decimal"):
        mismatch = mismatch.when(
            target.isin(floor(source), ceil(source)), "fraction_lost"
        )
    elif spark_type.startswith("timestamp"):
        diff_micros = F.abs(timestamp_diff("MICROSECOND", source, target))
        is_whole_second = date_part(lit("SECOND"), target) % 1 == 0
        tz_offsets_micros = [
            hour * _MICROS_PER_HOUR for hour in range(1, _MAX_TZ_OFFSET_HOURS + 1)
        ]
        mismatch = mismatch.when(
            is_whole_second & (diff_micros < 1_000_000), "fraction_lost"
        )
        mismatch = mismatch.when(diff_micros.isin(tz_offsets_micros), "zone_shifted")
    return mismatch.otherwise("other_value")
