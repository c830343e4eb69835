"""Predict customer repurchase probability and spend after a cutoff date.

The models train on quarterly snapshots from the preceding year, whose label windows end before
the cutoff. To prevent leakage, data on or after the cutoff is excluded from training and scoring.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from martforge.functions.numbers import money_sum_or_zero
from martforge.learning.training import (
    OutlierLimits,
    build_classifier,
    clip_order_total,
    fit,
    save_and_reload_model,
    score_rows,
    with_probability,
)
from martforge.sources.scratch import materialize

_LOOKBACK_DAYS = (90, 180, 365)
# The logistic distribution with this scale factor approximates the standard normal.
_PROBIT_TO_LOGIT_SCALE = 1.702


def predict_repurchase(
    orders: DataFrame,
    cutoff: date,
    months: int,
    location: str,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Predict each existing customer's ``probability`` of ordering in the next ``months``."""
    train_df, scoring_df = _build_training_and_scoring_sets(
        orders, cutoff, months, limits
    )
    scored_df = with_probability(
        _train_repurchase_model(train_df, location), scoring_df, _build_features()
    )
    return scored_df.select("customer_id", "probability")


def predict_spend(
    orders: DataFrame,
    cutoff: date,
    months: int,
    location: str,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Return each existing customer's ``predicted_value`` for the ``months`` from the cutoff.

    Uses a two-part model: repurchase probability, and log-normal spend given a repurchase. The
    prediction is the median of the mixture, which minimises absolute error. It is 0 for customers
    whose repurchase probability is at most 0.5.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        orders, cutoff, months, limits
    )
    buyers = train_df.filter(col("next_spend") > 0)
    model = fit(
        LinearRegression(regParam=1e-3), buyers, _build_features(), log1p("next_spend")
    )
    rmse = model.summary.rootMeanSquaredError

    scored_df = with_probability(
        _train_repurchase_model(train_df, location), scoring_df, _build_features()
    )
    scored_df = score_rows(
        save_and_reload_model(model, f"{location}/spend"), scored_df, _build_features()
    )
    probability = col("probability")
    log_median = (
        col("prediction") + rmse * log(2 * probability - 1) / _PROBIT_TO_LOGIT_SCALE
    )
    median = greatest(when(probability > 0.5, expm1(log_median)), lit(0.0))
    max_spend = limits.largest_growth * col("orders") * zeroifnull("usual_spend")
    predicted_value = F.round(least(median, max_spend), 2)
    return scored_df.select("customer_id", predicted_value.alias("predicted_value"))


def outcomes(orders: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Aggregate each existing customer's orders before the cutoff and in the next ``months``."""
    day = col("order_date")
    total = col("order_total")
    is_past = day < cutoff
    by_customer = orders.filter(day < add_months(lit(cutoff), months)).groupBy(
        "customer_id"
    )
    return by_customer.agg(
        count_if(is_past).alias("past_orders"),
        money_sum_or_zero(when(is_past, total)).alias("past_value"),
        bool_or(~is_past).alias("ordered_again"),
        money_sum_or_zero(when(~is_past, total)).alias("actual_value"),
    ).filter(col("past_orders") > 0)


def _train_repurchase_model(
    train_df: DataFrame, location: str
) -> LogisticRegressionModel:
    model = fit(build_classifier(), train_df, _build_features(), col("next_orders") > 0)
    return save_and_reload_model(model, f"{location}/repurchase")


def _build_training_and_scoring_sets(
    orders: DataFrame, cutoff: date, months: int, limits: OutlierLimits
) -> tuple[DataFrame, DataFrame]:
    """Return labelled customer snapshots at earlier cutoffs, and the snapshot at ``cutoff``."""
    months_back = [0, *range(months, max(months, 12) + 1, 3)]
    as_of = add_months(lit(cutoff), -col("months_back"))
    age = datediff(as_of, "order_date")
    is_past, spend = age > 0, clip_order_total(limits)
    clipped_age = when(is_past, least(age, lit(limits.memory_days)))
    snapshots = materialize(
        orders.filter(col("order_date") < cutoff)
        .withColumn("months_back", explode(lit(months_back)))
        .filter(col("order_date") < add_months(as_of, months))
        .groupBy("customer_id", "months_back")
        .agg(
            count_if(is_past).alias("orders"),
            *(
                count_if(age.between(1, days)).alias(f"orders_{days}")
                for days in _LOOKBACK_DAYS
            ),
            F.min(clipped_age).alias("recency"),
            F.max(clipped_age).alias("tenure"),
            avg(when(is_past, spend)).alias("usual_spend"),
            count_if(~is_past).alias("next_orders"),
            F.sum(when(~is_past, spend)).alias("next_spend"),
        )
        .filter(col("orders") > 0)
    )
    return snapshots.filter(col("months_back") > 0), snapshots.filter(
        col("months_back") == 0
    )


def _build_features() -> list[Column]:
    recency = col("recency")
    tenure = col("tenure")
    daily_rate = col("orders") / (tenure - recency + min(_LOOKBACK_DAYS))
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected = recency * daily_rate
    counts = ["orders", *(f"orders_{days}" for days in _LOOKBACK_DAYS)]
    return [
        log(daily_rate),
        *map(log1p, [*counts, recency, tenure, expected, "usual_spend"]),
    ]
