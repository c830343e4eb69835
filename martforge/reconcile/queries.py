"""Reconciliation queries for legacy tables and their lakehouse copies in one data directory."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martforge.functions.dates import MONTH_PARTITION_COLUMNS, order_month_parts
from martforge.operators.bags import fingerprints
from martforge.operators.rows import union_labelled
from martforge.reconcile import counts, sketches, values, volumes
from martforge.reconcile.faults import classify_mismatches
from martforge.reconcile.repair import repair
from martforge.session import run_concurrently
from martforge.sources.readers import read_source, read_sources
from martforge.sources.scratch import scratch_folder
from martforge.sources.tables import Table
from martforge.warehouse.environments import (
    get_latest_extract,
    read_orders_by_environment,
)


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order counts and amounts by month. A month missing from either side fails."""
    return counts.reconcile_months(read_orders_by_environment(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact row-level diff of the orders in the two environments."""
    return values.diff_rows(
        read_orders_by_environment(spark, data_dir), grouped_by="order_date"
    )


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched and null values for each order column across environments."""
    return values.diff_columns(read_orders_by_environment(spark, data_dir), "order_id")


def transfer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify mismatched order values by cause, such as precision loss or a time zone shift."""
    return classify_mismatches(
        read_orders_by_environment(spark, data_dir), "order_id", dated_by="order_date"
    )


def reconcile_checksums(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare daily checksums, saved separately per environment, to find the days to reload."""
    keys = ["order_date"]
    summaries = _save_summaries(
        spark, data_dir, location, partial(fingerprints, keys=keys)
    )
    return values.compare_fingerprints(summaries, keys)


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched customers, flagging differences explained by extract lag."""
    customers, extracts = read_sources(
        spark, data_dir, "src_customers", "customer_extracts"
    )
    latest_extract, extracted_at = get_latest_extract(extracts)
    return values.diff_customers(
        {"legacy": customers, "lakehouse": latest_extract}, extracted_at
    )


def reconcile_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose lifetime metrics differ between environments."""
    customers = read_source(spark, data_dir, "src_customers")
    return values.diff_customer_metrics(
        customers, read_orders_by_environment(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str, per_month: int = 25) -> DataFrame:
    """Check a deterministic sample of each month's orders against the lakehouse for sign-off."""
    return values.audit_sample(
        *read_orders_by_environment(spark, data_dir).values(), per_month
    )


def repair_lake_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair the lakehouse orders table from the source and return the actions applied.

    The first run at a location creates the table from the migrated orders, partitioned by month.
    """
    source, lake_orders = (
        orders.withColumns(order_month_parts())
        for orders in read_orders_by_environment(spark, data_dir).values()
    )
    target = Table(
        spark, f"{location or scratch_folder(spark)}/orders", MONTH_PARTITION_COLUMNS
    )
    if not target.exists():
        target.replace(lake_orders)
    return repair(source, target, "order_id", grouped_by="order_date")


def load_anomalies(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 2, 26),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Flag days with abnormally low or high order volume in either environment."""
    orders_by_env = read_orders_by_environment(spark, data_dir)
    anomalies = {
        env: volumes.load_anomalies(orders, start_date, end_date)
        for env, orders in orders_by_env.items()
    }
    return union_labelled(anomalies, "environment")


def approx_distinct_reconcile(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare monthly distinct orders and customers using HLL sketches saved per environment."""
    summaries = _save_summaries(spark, data_dir, location, sketches.monthly_sketches)
    return sketches.compare_sketches(summaries)


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of order totals by year using approximate percentiles."""
    return sketches.compute_total_quantiles(read_orders_by_environment(spark, data_dir))


def _save_summaries(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    summarize: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Write each environment's order summary to its own table and return the saved summaries."""
    location, orders_by_env = location or scratch_folder(
        spark
    ), read_orders_by_environment(spark, data_dir)

    def save_summary(env: str) -> DataFrame:
        return (
            Table(spark, f"{location}/{env}")
            .replace(summarize(orders_by_env[env]))
            .read()
        )

    summaries = run_concurrently(
        spark, (partial(save_summary, env) for env in orders_by_env)
    )
    return dict(zip(orders_by_env, summaries, strict=True))
