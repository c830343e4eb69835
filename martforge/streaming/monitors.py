"""Streaming monitors for order data quality and bulk copy progress."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from martforge.functions.business import has_invalid_status
from martforge.functions.numbers import safe_divide
from martforge.operators.joins import KeySet
from martforge.outcome import pass_if
from martforge.reconcile.values import get_order_months
from martforge.sources.schemas import ORDER_CHANGES, ORDERS
from martforge.sources.scratch import staged
from martforge.sources.tables import Table
from martforge.streaming.job import StreamJob, add_to_totals, is_batch_committed


@dataclass(frozen=True)
class QualityMonitor(StreamJob):
    """Count incomplete, invalid and late records over sliding windows of arrival time.

    A window fails when its fraction of non-null order totals is below ``least_complete``.
    ``window`` must be a multiple of ``slide``: rows are pre-aggregated per slide interval, and
    only the counts are expanded into the overlapping windows.
    """

    customers: DataFrame
    window: str = "24 hours"
    slide: str = "6 hours"
    late_after: timedelta = timedelta(hours=1)
    least_complete: float = 0.95
    schema = ORDER_CHANGES

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.location}/quality_metrics")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        is_late = col("arrived_at") > col("updated_at") + self.late_after
        slot = F.window("arrived_at", self.slide).start.alias("slot")
        customer_metrics_df = batch_df.groupBy(slot, "customer_id").agg(
            count("*").alias("row_count"),
            count_if(isnull("order_total")).alias("null_totals"),
            count_if(has_invalid_status()).alias("bad_statuses"),
            count_if(is_late).alias("late_rows"),
        )
        matched_ids_df = KeySet(batch_df, "customer_id").within(
            self.customers.select("customer_id")
        )
        known_customers_df = matched_ids_df.groupBy("customer_id").count()
        row_count = col("row_count")
        deltas_df = customer_metrics_df.join(
            known_customers_df, "customer_id", "left"
        ).select(
            F.window("slot", self.window, self.slide).start.alias("window_start"),
            row_count,
            "null_totals",
            "bad_statuses",
            when(isnull("count"), row_count).otherwise(0).alias("unknown_customers"),
            "late_rows",
        )
        status = pass_if(
            safe_divide(row_count - col("null_totals"), row_count)
            >= self.least_complete
        )
        totals_df = add_to_totals(self.table, deltas_df, ["window_start"])
        self.table.replace(
            totals_df.withColumn("status", status), {"batch_id": batch_id}
        )


@dataclass(frozen=True)
class CopyProgress(StreamJob):
    """Track how many source orders have been copied, by order month, as files arrive.

    The source is read once to build an index from order ID to month. The index and the seen IDs
    are sorted by order ID, so a batch reads only the files that overlap its own IDs. The table
    of seen IDs is compacted into a single load once it exceeds ``most_loads`` loads.
    """

    source: DataFrame
    most_loads: int = 64
    schema = ORDERS

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.location}/progress")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = Table(self.spark, f"{self.location}/seen", sort_by=["order_id"])
        if is_batch_committed(seen_table, batch_id):
            return
        with staged(batch_df.groupBy("order_id").count()) as counts_df:
            order_ids = KeySet(counts_df, "order_id")
            seen_df = (
                order_ids.within(seen_table.read())
                if seen_table.exists()
                else counts_df.limit(0)
            )
            duplicates_df = seen_df.select("order_id", lit(False).alias("is_new"))
            flagged_df = counts_df.join(duplicates_df, "order_id", "left").fillna(True)
            # Commit totals first: until the IDs are recorded, a replay still treats them as new.
            if not is_batch_committed(self.table, batch_id):
                self.table.replace(
                    self._progress(flagged_df, order_ids), {"batch_id": batch_id}
                )
            seen_table.append(
                flagged_df.filter("is_new").select("order_id"), {"batch_id": batch_id}
            )
        if len(seen_table.folders()) > self.most_loads:
            seen_table.replace(
                seen_table.read().repartitionByRange("order_id"), seen_table.notes
            )

    def _progress(self, counts_df: DataFrame, order_ids: KeySet) -> DataFrame:
        index_df = self._source_index().withColumn("in_source", lit(True))
        deltas_df = counts_df.join(
            order_ids.within(index_df), "order_id", "left"
        ).select(
            isnotnull("in_source").alias("in_source"),
            "month_start",
            lit(0).cast("bigint").alias("expected_orders"),
            col("is_new").cast("bigint").alias("copied_orders"),
            col("count").alias("copied_rows"),
        )
        if not self.table.exists():
            expected_df = index_df.drop("order_id").withColumns(
                {
                    "expected_orders": lit(1),
                    "copied_orders": lit(0),
                    "copied_rows": lit(0),
                }
            )
            deltas_df = deltas_df.unionByName(expected_df)
        totals_df = add_to_totals(self.table, deltas_df, ["in_source", "month_start"])
        return totals_df.withColumn(
            "is_complete", col("copied_orders") == col("expected_orders")
        )

    def _source_index(self) -> DataFrame:
        index_table = Table(self.spark, f"{self.location}/source_index")
        if not index_table.exists():
            index_table.replace(get_order_months(self.source).orderBy("order_id"))
        return index_table.read()
