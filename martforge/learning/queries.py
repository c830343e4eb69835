"""Train each model on a folder of source tables and return its predictions alongside actuals.

Trained models are saved under ``location``, which defaults to a scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from martforge.analytics.customers import compute_rfm_metrics
from martforge.analytics.queries import REPORT_START_DATE, SCORING_DATE
from martforge.analytics.sales import count_daily_orders_by_region
from martforge.learning import outlook
from martforge.learning.cancellations import predict_cancellations
from martforge.learning.categories import MIN_VOTE_WEIGHT, predict_categories
from martforge.learning.clusters import assign_clusters
from martforge.learning.forecast import forecast_orders
from martforge.learning.training import OutlierLimits
from martforge.sources.readers import read_source, read_sources
from martforge.sources.scratch import materialize, scratch_folder

CUTOFF = date(2024, 7, 1)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Cluster customers into five segments, as an alternative to fixed value thresholds."""
    rfm_df = compute_rfm_metrics(read_source(spark, data_dir, "src_orders"), as_of)
    features = rfm_df.withColumnsRenamed(
        {"frequency": "order_count", "monetary": "lifetime_value"}
    )
    return assign_clusters(features, "customer_id", location or scratch_folder(spark))


def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = CUTOFF,
    largest_total: float = OutlierLimits.largest_total,
    memory_days: int = OutlierLimits.memory_days,
) -> DataFrame:
    """Predict which customers order again in the three months from the cutoff."""
    orders = read_source(spark, data_dir, "src_orders")
    months = 3
    location = location or scratch_folder(spark)
    limits = OutlierLimits(largest_total, memory_days)
    predictions = outlook.predict_repurchase(orders, cutoff, months, location, limits)
    backtest_df = outlook.outcomes(orders, cutoff, months).join(
        predictions, "customer_id"
    )
    return backtest_df.select(
        "customer_id", "past_orders", "ordered_again", "probability"
    )


def future_value_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = CUTOFF,
    largest_total: float = OutlierLimits.largest_total,
    memory_days: int = OutlierLimits.memory_days,
    largest_growth: float = OutlierLimits.largest_growth,
) -> DataFrame:
    """Predict each customer's spend in the six months from the cutoff."""
    orders = read_source(spark, data_dir, "src_orders")
    months = 6
    location = location or scratch_folder(spark)
    limits = OutlierLimits(largest_total, memory_days, largest_growth)
    predictions = outlook.predict_spend(orders, cutoff, months, location, limits)
    backtest_df = outlook.outcomes(orders, cutoff, months).join(
        predictions, "customer_id"
    )
    return backtest_df.select(
        "customer_id", "past_value", "actual_value", "predicted_value"
    )


def cancellation_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = CUTOFF,
    largest_total: float = OutlierLimits.largest_total,
) -> DataFrame:
    """Estimate the cancellation risk of each settled order placed on or after the cutoff."""
    orders = read_source(spark, data_dir, "src_orders")
    location = location or scratch_folder(spark)
    return predict_cancellations(orders, cutoff, location, OutlierLimits(largest_total))


def product_category_model(
    spark: SparkSession, data_dir: str, min_vote_weight: float = MIN_VOTE_WEIGHT
) -> DataFrame:
    """Predict every product's category, to impute unknown categories and audit existing ones."""
    catalogue = read_sources(
        spark, data_dir, "src_products", "product_category_mapping"
    )
    return predict_categories(*catalogue, least_vote=min_vote_weight)


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_START_DATE,
    last: date = date(2024, 10, 31),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each region's daily orders for the days after ``last``."""
    sources = read_sources(spark, data_dir, "src_customers", "src_orders")
    daily_df = materialize(count_daily_orders_by_region(*sources))
    forecast = forecast_orders(daily_df, first, last, horizon)
    region = col("region_code")
    day = col("forecast_date")
    join_condition = region.eqNullSafe(col("region")) & (day == col("day"))
    return forecast.join(
        daily_df.toDF("region", "day", "orders"), join_condition, "left"
    ).select(
        region, day, zeroifnull("orders").alias("actual_orders"), "predicted_orders"
    )
