"""Predict an order's cancellation risk at the time it is placed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    isnull,
    log,
    log1p,
    zeroifnull,
)

from martforge.functions.business import is_cancelled
from martforge.learning.training import (
    OutlierLimits,
    build_classifier,
    clip_order_total,
    fit,
    save_and_reload_model,
    with_probability,
)
from martforge.operators.joins import join_skewed
from martforge.sources.scratch import materialize
from martforge.sources.tables import Table

# At this many orders, a customer's cancellation rate has the same weight as the global rate.
_SMOOTHING_ORDER_COUNT = 10
_HOURS_PER_SHIFT = 3
_BASE_FEATURE_NAMES = ("log_total", "shift", "customer_risk")


def predict_cancellations(
    orders: DataFrame,
    cutoff: date,
    location: str,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Train on delivered or cancelled orders before ``cutoff`` and score those on or after it.

    The features are order total, time of day and the customer's pre-cutoff cancellation rate.
    Training orders are aggregated into one weighted row per feature combination, so the optimizer
    iterates over a few thousand rows regardless of order volume.
    """
    settled = orders.filter(col("order_status").isin("delivered", "cancelled")).select(
        "order_id",
        "customer_id",
        is_cancelled().alias("was_cancelled"),
        "order_date",
        "order_total",
        "created_at",
    )
    is_before_cutoff = col("order_date") < cutoff
    train_df = settled.filter(is_before_cutoff)
    test_df = settled.filter(~is_before_cutoff)
    by_customer = train_df.groupBy("customer_id").agg(
        count("*").alias("settled"), count_if("was_cancelled").alias("cancelled")
    )
    customer_stats = (
        Table(orders.sparkSession, f"{location}/customer_records")
        .replace(by_customer)
        .read()
    )
    total, cancelled = customer_stats.agg(F.sum("settled"), F.sum("cancelled")).first()
    global_rate = ((cancelled or 0) + 1) / ((total or 0) + 2)

    def add_base_features(df: DataFrame, leave_one_out: bool) -> DataFrame:
        joined = join_skewed(df, customer_stats, ["customer_id"], "left")
        return joined.withColumns(
            _build_base_features(global_rate, leave_one_out, limits)
        )

    label = col("was_cancelled")
    examples = materialize(
        add_base_features(train_df, leave_one_out=True)
        .groupBy(*_BASE_FEATURE_NAMES, label)
        .count()
    )
    model = fit(
        build_classifier(), examples, _build_features(), label, weight=col("count")
    )
    model = save_and_reload_model(model, f"{location}/cancellation")
    scored = with_probability(
        model, add_base_features(test_df, leave_one_out=False), _build_features()
    )
    return scored.select("order_id", "customer_id", "was_cancelled", "probability")


def _build_base_features(
    global_rate: float, leave_one_out: bool, limits: OutlierLimits
) -> dict[str, Column]:
    """Build base features. ``leave_one_out`` excludes a training order from its customer's rate."""
    settled = zeroifnull("settled")
    cancelled = zeroifnull("cancelled")
    if leave_one_out:
        settled = settled - 1
        cancelled = cancelled - col("was_cancelled").cast("int")
    rate = (cancelled + global_rate * _SMOOTHING_ORDER_COUNT) / (
        settled + _SMOOTHING_ORDER_COUNT
    )
    return {
        "log_total": F.round(log1p(clip_order_total(limits)), 1),
        "shift": floor(hour("created_at") / _HOURS_PER_SHIFT),
        "customer_risk": F.round(log(rate / (1 - rate)), 1),
    }


def _build_features() -> list[Column]:
    shift_indicators = [
        col("shift") == shift for shift in range(24 // _HOURS_PER_SHIFT)
    ]
    return [
        col("log_total"),
        isnull("log_total"),
        col("customer_risk"),
        *shift_indicators,
    ]
