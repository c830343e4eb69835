"""Detect missing and duplicate loads from the daily order volumes of a single environment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    dayofweek,
    get,
    isnotnull,
    when,
    zeroifnull,
)

from martforge.functions.dates import build_date_spine


def load_anomalies(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    lookback_weeks: int = 8,
    low_ratio: float = 0.5,
    high_ratio: float = 1.75,
    min_baseline: int = 5,
) -> DataFrame:
    """Return the days from ``start_date`` to ``end_date`` with anomalous order counts.

    The baseline is the median count for the same weekday over the preceding ``lookback_weeks``.
    Days without orders count as 0, since a missing load produces no rows. Days with a baseline
    below ``min_baseline`` are skipped.
    """
    lookback_start = start_date - timedelta(weeks=lookback_weeks)
    daily_counts = (
        orders.filter(col("order_date").between(lookback_start, end_date))
        .groupBy("order_date")
        .count()
    )
    date_spine = build_date_spine(
        orders.sparkSession, lookback_start, end_date, "order_date"
    )
    window = Window.partitionBy(dayofweek("order_date")).orderBy("order_date")
    recent_counts = array_sort(
        collect_list("order_count").over(window.rowsBetween(-lookback_weeks, -1))
    )
    median = (
        get("recent", (lookback_weeks - 1) // 2) + get("recent", lookback_weeks // 2)
    ) / 2

    count = col("order_count")
    baseline = col("usual_count")
    anomaly = when(count <= baseline * low_ratio, "low").when(
        count >= baseline * high_ratio, "high"
    )
    return (
        date_spine.join(daily_counts, "order_date", "left")
        .withColumn("order_count", zeroifnull("count"))
        .withColumn("recent", recent_counts)
        .select("order_date", "order_count", median.alias("usual_count"))
        .withColumn("anomaly", anomaly)
        .filter(
            (col("order_date") >= start_date)
            & (baseline >= min_baseline)
            & isnotnull("anomaly")
        )
    )
