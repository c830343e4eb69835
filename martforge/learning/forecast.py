"""Forecast daily orders per region."""

import math
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    datediff,
    lit,
    posexplode,
    sin,
    when,
    zeroifnull,
)

from martforge.functions.dates import build_date_spine
from martforge.learning.training import fit, score_rows
from martforge.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25


def forecast_orders(
    daily_df: DataFrame, start: date, end: date, horizon: int, recent_days: int = 91
) -> DataFrame:
    """Forecast ``horizon`` days per region from daily order counts between ``start`` and ``end``.

    Small regions are too noisy to model individually. A single Poisson regression on total orders
    captures weekday effects, seasonality and trend, and its forecast is scaled to each region's
    order volume over the last ``recent_days``.
    """
    day = col("order_date")
    history = daily_df.filter(day.between(start, end))
    spine = build_date_spine(
        daily_df.sparkSession, start, end + timedelta(days=horizon), "order_date"
    )
    daily_totals = history.groupBy(day).agg(F.sum("order_count").alias("orders"))
    train_df = materialize(
        spine.filter(day <= end).join(daily_totals, "order_date", "left")
    )
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-4)
    model = fit(
        regression, train_df, _build_calendar_features(end), zeroifnull("orders")
    )

    is_recent = day > end - timedelta(days=recent_days)
    scored_df = score_rows(
        model, spine.filter(is_recent), _build_calendar_features(end)
    )
    predictions = dict(scored_df.select(day, "prediction").collect())
    recent_total = sum(
        orders for order_date, orders in predictions.items() if order_date <= end
    )
    ratios = [
        predictions[end + timedelta(days=n + 1)] / recent_total for n in range(horizon)
    ]
    return (
        history.groupBy("region_code")
        .agg(
            zeroifnull(F.sum(when(is_recent, col("order_count")))).alias(
                "recent_orders"
            )
        )
        .select("*", posexplode(lit(ratios)).alias("days_ahead", "share"))
        .select(
            "region_code",
            date_add(lit(end), col("days_ahead") + 1).alias("forecast_date"),
            F.round(col("recent_orders") * col("share"), 4).alias("predicted_orders"),
        )
    )


def _build_calendar_features(reference_date: date) -> list[Column]:
    years = datediff("order_date", lit(reference_date)) / _DAYS_PER_YEAR
    weekday_flags = [F.weekday("order_date") == weekday for weekday in range(1, 7)]
    fourier_terms = [
        fn(years * math.tau * cycles) for cycles in (1, 2) for fn in (sin, cos)
    ]
    return [years, *weekday_flags, *fourier_terms]
