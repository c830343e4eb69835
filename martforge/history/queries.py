"""History jobs that run on a directory containing customer extracts and the order change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from martforge.history import replay
from martforge.history.snapshot import Snapshot
from martforge.history.statuses import build_status_intervals
from martforge.sources.readers import read_source
from martforge.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_EXTRACTS
from martforge.sources.scratch import scratch_folder
from martforge.warehouse.environments import Target
from martforge.warehouse.models import stage


def customer_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge all unprocessed extracts into the stored customer history and return it."""
    snapshot = Snapshot(spark, location or scratch_folder(spark))
    extracts = _read_extracts(spark, data_dir)
    staged_extracts = stage(extracts, CUSTOMER_EXTRACTS, Target.LAKEHOUSE.value)
    snapshot.apply_all(staged_extracts, replay.get_extract_times(extracts))
    return snapshot.read()


def snapshot_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, reinserted, updated, unchanged and deleted customers per extract."""
    return replay.count_events_per_extract(
        _read_extracts(spark, data_dir), "customer_id"
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer attribute changes between extracts and whether the timestamp reflected them."""
    return replay.build_change_log(
        _read_extracts(spark, data_dir), "customer_id", CUSTOMER_ATTRIBUTES
    )


def customers_as_of(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Count customers by region as of the start of each month in the given year."""
    history = replay.build_scd2_history(_read_extracts(spark, data_dir), "customer_id")
    monthly_snapshots = replay.as_of(
        history, [datetime(year, month, 1) for month in range(1, 13)]
    )
    return monthly_snapshots.groupBy("as_of", "region_code").agg(
        count("*").alias("customers")
    )


def orders_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid when the order was created."""
    history = replay.build_scd2_history(_read_extracts(spark, data_dir), "customer_id")
    return replay.join_as_of(
        read_source(spark, data_dir, "src_orders").select(
            "order_id", "customer_id", "created_at", "order_total"
        ),
        history.select("customer_id", "valid_from", "valid_to", "region_code"),
        key="customer_id",
        moment="created_at",
    ).drop("valid_to")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status intervals and the reason each interval ended."""
    return build_status_intervals(read_source(spark, data_dir, "order_changes"))


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "customer_extracts")
