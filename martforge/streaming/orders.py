"""Ingest the order change stream, and maintain current order state and daily sales totals."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from martforge.analytics.sales import get_customer_regions
from martforge.functions.business import is_cancelled, valid_order_total
from martforge.functions.numbers import MONEY_TOTAL_TYPE
from martforge.maintenance.fact import MergedFact
from martforge.maintenance.journal import (
    ChangeJournal,
    get_last_applied_entry,
    filter_out_deletes,
)
from martforge.operators.joins import KeySet, join_skewed
from martforge.operators.merge import build_partition_filter, collect_partitions
from martforge.operators.rows import union_labelled
from martforge.quality.quarantine import broken_row_rules
from martforge.session import run_concurrently
from martforge.sources.schemas import ORDER_CHANGES
from martforge.sources.scratch import staged
from martforge.sources.tables import Table
from martforge.streaming.job import StreamJob, add_to_totals

_DAY_PARTITION = ("arrived_on",)


class OrderIngest(StreamJob):
    """Append each change exactly once, to the accepted table or to quarantine with a reason.

    A redelivered change retains its original arrival time, so deduplication only needs to scan
    that day's partition. The same lookup makes batch replays idempotent.
    """

    schema = ORDER_CHANGES

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            f"{self.location}/accepted",
            _DAY_PARTITION,
            sort_by=["change_id"],
        )

    @property
    def quarantine(self) -> Table:
        return Table(
            self.spark,
            f"{self.location}/quarantine",
            _DAY_PARTITION,
            sort_by=["change_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = when(col("change_type") != "D", coalesce(*broken_row_rules()))
        arrival_date = col("arrived_at").cast("date")
        with staged(
            batch_df.distinct().withColumns(
                {"reason": reason, "arrived_on": arrival_date}
            )
        ) as checked_df:
            change_ids = KeySet(checked_df, "change_id")
            partitions = collect_partitions(_DAY_PARTITION, checked_df)

            def append_new_changes(sink: Table, df: DataFrame) -> None:
                if sink.exists():
                    existing_df = (
                        sink.read()
                        .filter(build_partition_filter(_DAY_PARTITION, partitions))
                        .select("change_id")
                    )
                    df = df.join(
                        change_ids.within(existing_df), "change_id", "left_anti"
                    )
                sink.append(df)

            valid_df = checked_df.filter(isnull("reason"))
            invalid_df = checked_df.filter(isnotnull("reason"))
            routes = [
                (self.table, valid_df.drop("reason")),
                (self.quarantine, invalid_df),
            ]
            run_concurrently(
                self.spark, (partial(append_new_changes, *route) for route in routes)
            )

    def result(self) -> DataFrame:
        """Return accepted and quarantined changes with their ``destination`` and ``reason``."""
        sink_dfs = {
            "accepted": self.table.read().withColumn(
                "reason", lit(None).cast("string")
            ),
            "quarantine": self.quarantine.read(),
        }
        return union_labelled(sink_dfs, "destination").select(
            *ORDER_CHANGES, "destination", "reason"
        )


class FactUpsert(StreamJob):
    """Upsert the latest state of each changed order, handling late and duplicate changes."""

    schema = ORDER_CHANGES

    @property
    def fact(self) -> MergedFact:
        return MergedFact(self.spark, self.location)

    @property
    def table(self) -> Table:
        return self.fact.table

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.start_from(batch_df.limit(0), with_change_ids=True).merge(batch_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("loaded_at")


@dataclass(frozen=True)
class RegionSales(StreamJob):
    """Incrementally maintain daily sales per region.

    Each change adds the new version of its order and retracts the superseded one. Changes are
    journalled with the customer's region, so a retraction applies to the original group even if
    the customer's region has since changed.
    """

    customers: DataFrame
    schema = ORDER_CHANGES

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.location}/region_sales")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        regions_df = get_customer_regions(
            KeySet(batch_df, "customer_id").within(self.customers)
        )
        journal = ChangeJournal(self.spark, f"{self.location}/journal")
        journal.record(join_skewed(batch_df, regions_df, ["customer_id"], "left"))
        for entry in journal.entries_after(get_last_applied_entry(self.table)):
            additions_df = _compute_sales_deltas(entry.changes, sign=1)
            retractions_df = _compute_sales_deltas(
                journal.superseded_by(entry), sign=-1
            )
            group_keys = ["order_date", "region_code"]
            totals_df = add_to_totals(
                self.table, additions_df.unionByName(retractions_df), group_keys
            )
            self.table.replace(totals_df.filter(col("order_count") > 0), entry.notes)
        journal.fold_if_long()


def _compute_sales_deltas(changes_df: DataFrame, sign: int) -> DataFrame:
    return filter_out_deletes(changes_df).select(
        "order_date",
        "region_code",
        lit(sign).cast("bigint").alias("order_count"),
        (is_cancelled().cast("bigint") * sign).alias("cancelled_orders"),
        (zeroifnull(valid_order_total()) * sign)
        .cast(MONEY_TOTAL_TYPE)
        .alias("valid_sales"),
    )
