"""Incremental jobs that read orders and their change log from a data directory.

Pass the ``location`` of a previous run to resume from where it stopped.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martforge.functions.dates import MONTH_PARTITION_COLUMNS
from martforge.functions.numbers import money_sum_or_zero
from martforge.maintenance.audit import audit_changes
from martforge.maintenance.fact import MergedFact, backfill, months_between
from martforge.maintenance.refresh import refresh_warehouse
from martforge.maintenance.rollups import CustomerMetrics, PeriodSales
from martforge.operators.merge import build_partition_filter
from martforge.sources.readers import read_source, read_sources
from martforge.sources.scratch import scratch_folder
from martforge.sources.tables import Table
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import (
    Target,
    get_latest_extract,
    read_legacy_sources,
)
from martforge.warehouse.models import fact_orders


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order changes per day that are redelivered, late, out of order or missing an insert."""
    return audit_changes(*read_sources(spark, data_dir, "order_changes", "src_orders"))


def fact_orders_merge(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change log into the order fact table and return the result."""
    fact = MergedFact(spark, location or scratch_folder(spark))
    _replay_changes(fact, data_dir, batches)
    return fact.table.read().drop("loaded_at")


def customer_metrics_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Update customer lifetime metrics and segments from the change log and return them."""
    location = location or scratch_folder(spark)
    customers = read_source(spark, data_dir, "src_customers")
    metrics = CustomerMetrics(customers, f"{location}/customer_metrics")
    _replay_changes(MergedFact(spark, location, [metrics]), data_dir, batches)
    return metrics.read()


def period_sales_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Update monthly sales per customer from the change log and return them."""
    location = location or scratch_folder(spark)
    period_sales = PeriodSales(spark, f"{location}/period_sales")
    _replay_changes(MergedFact(spark, location, [period_sales]), data_dir, batches)
    return period_sales.read()


def warehouse_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh the marts from the change log and current customers, and return the sales summary.

    The first run at a location builds the marts using the latest customer extract.
    """
    sources = read_legacy_sources(spark, data_dir)
    summary_name = "customer_sales_summary"
    warehouse = Warehouse(Target.LAKEHOUSE, sources, location or scratch_folder(spark))
    if not warehouse.mart(summary_name).exists():
        extracts, regions = read_sources(
            spark, data_dir, "customer_extracts", "region_mapping"
        )
        customers, _ = get_latest_extract(extracts)
        initial_warehouse = replace(
            warehouse, sources=sources._replace(customers=customers)
        )
        initial_warehouse.seed({"region_mapping": regions})
        initial_warehouse.build(["fact_orders", "dim_customers", summary_name])
    changes = read_source(spark, data_dir, "order_changes")
    return refresh_warehouse(warehouse, changes, batches).relation(summary_name)


def fact_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2023, 6, 1),
) -> DataFrame:
    """Backfill a range of months from the source and summarize every month in the fact table.

    The first run at a location builds the fact table from ``lake_orders``.
    """
    fact = Table(spark, location or scratch_folder(spark), MONTH_PARTITION_COLUMNS)
    if not fact.exists():
        fact.replace(fact_orders(read_source(spark, data_dir, "lake_orders")))
    backfill(fact, read_source(spark, data_dir, "src_orders"), start_date, end_date)
    return (
        fact.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            money_sum_or_zero("valid_order_total").alias("valid_total"),
        )
        .withColumn(
            "reloaded",
            build_partition_filter(
                MONTH_PARTITION_COLUMNS, months_between(start_date, end_date)
            ),
        )
    )


def _replay_changes(fact: MergedFact, data_dir: str, batches: int) -> None:
    orders, changes = read_sources(fact.spark, data_dir, "src_orders", "order_changes")
    fact.start_from(orders).merge_by_arrival(changes, batches)
