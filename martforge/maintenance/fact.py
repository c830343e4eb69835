"""Maintain the order fact table with change merges, monthly backfills and compaction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last_day, lit, struct

from martforge.errors import ConfigurationError
from martforge.functions.dates import MONTH_PARTITION_COLUMNS, loaded_at, wall_clock
from martforge.functions.numbers import money_sum
from martforge.maintenance.compaction import (
    DEFAULT_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from martforge.maintenance.journal import (
    ChangeJournal,
    JournalEntry,
    get_last_applied_entry,
    filter_out_deletes,
)
from martforge.maintenance.rollups import ChangeScope, Rollup
from martforge.operators.joins import KeySet
from martforge.operators.merge import collect_partitions, replace_keys
from martforge.sources.scratch import staged
from martforge.sources.tables import Table
from martforge.warehouse.models import fact_columns, fact_orders


@dataclass(frozen=True)
class MergedFact:
    """An order fact table and its rollups, maintained incrementally from the change log.

    The journal is stored at ``location``. So is the fact table, unless ``built`` supplies an
    existing one, such as the warehouse mart. Either way, it has the mart's schema and partitioning.
    """

    spark: SparkSession
    location: str
    rollups: Sequence[Rollup] = ()
    built: Table | None = None

    @property
    def table(self) -> Table:
        return self.built or Table(
            self.spark, f"{self.location}/fact_orders", MONTH_PARTITION_COLUMNS
        )

    @property
    def journal(self) -> ChangeJournal:
        return ChangeJournal(self.spark, f"{self.location}/journal")

    def start_from(
        self, orders: DataFrame, with_change_ids: bool = False
    ) -> "MergedFact":
        """Run the initial load if the fact table does not exist yet.

        ``with_change_ids`` adds a ``last_change_id`` column, which is null for initial rows.
        """
        if not self.table.exists():
            extra_cols = (
                {"last_change_id": lit(None).cast("bigint")} if with_change_ids else {}
            )
            self.table.replace(fact_orders(orders).withColumns(extra_cols))
        return self

    def merge(self, changes: DataFrame, metadata: Mapping | None = None) -> None:
        """Idempotently apply a batch of inserts, updates and deletes, regardless of their order."""
        self.journal.record(changes, metadata)
        self.catch_up()

    def merge_by_arrival(self, changes: DataFrame, batches: int) -> None:
        """Apply the changes that arrived since the last run, batched into equal time intervals."""
        if batches < 1:
            raise ConfigurationError("changes need at least one batch")
        arrived_at = col("arrived_at")
        if watermark := self.journal.table.notes.get("arrived_through"):
            changes = changes.filter(
                arrived_at >= wall_clock(datetime.fromisoformat(watermark))
            )
        start, end = changes.agg(F.min(arrived_at), F.max(arrived_at)).first()
        bounds = (
            [start + (end - start) * n / batches for n in range(batches + 1)]
            if start
            else []
        )
        self.catch_up()
        for batch_start, batch_end in dict.fromkeys(pairwise(bounds)):
            batch = changes.filter(
                arrived_at.between(wall_clock(batch_start), wall_clock(batch_end))
            )
            self.merge(batch, {"arrived_through": batch_end.isoformat()})

    def catch_up(self) -> None:
        """Apply pending journal entries to the rollups and the fact table.

        The fact table is updated last because the rollups need each order's previous customer and
        month. Rollups that are new or were omitted from earlier runs are rebuilt from it.
        """
        last_applied = get_last_applied_entry(self.table)
        for rollup in self.rollups:
            if get_last_applied_entry(rollup.table) < last_applied:
                rollup.rebuild(self.table.read(), last_applied)
        for entry in self.journal.entries_after(last_applied):
            order_keys = KeySet(entry.changes, "order_id")
            change_id = col("change_id").alias("last_change_id")
            upserts = filter_out_deletes(entry.changes).select(
                *fact_columns(), loaded_at(), change_id
            )
            self._refresh_rollups(entry, order_keys, upserts)
            replace_keys(self.table, order_keys, upserts, entry.notes)
        self.journal.fold_if_long()

    def _refresh_rollups(
        self, entry: JournalEntry, order_keys: KeySet, upserts: DataFrame
    ) -> None:
        stale_rollups = [
            rollup
            for rollup in self.rollups
            if get_last_applied_entry(rollup.table) < entry.number
        ]
        if not stale_rollups:
            return
        fact_df = self.table.read()
        key_cols = ["order_id", "customer_id", *MONTH_PARTITION_COLUMNS]
        affected_rows = order_keys.within(fact_df.select(*key_cols)).union(
            upserts.select(*key_cols)
        )
        with staged(affected_rows.drop("order_id").distinct()) as periods:
            customer_keys = KeySet(periods, "customer_id")
            months = collect_partitions(MONTH_PARTITION_COLUMNS, periods)
            for rollup in stale_rollups:
                rollup.refresh(
                    fact_df,
                    ChangeScope(order_keys, upserts, customer_keys, months),
                    entry.number,
                )


def months_between(start_date: date, end_date: date) -> list[tuple[int, int]]:
    """Return (year, month) for every month from ``start_date`` to ``end_date``, inclusive."""
    start, end = (day.year * 12 + day.month - 1 for day in (start_date, end_date))
    if start > end:
        raise ConfigurationError(
            f"the range of months ends before it starts: {start_date} to {end_date}"
        )
    return [
        (month_index // 12, month_index % 12 + 1)
        for month_index in range(start, end + 1)
    ]


def backfill(fact: Table, orders: DataFrame, start_date: date, end_date: date) -> Table:
    """Atomically reload the monthly partitions from ``start_date`` to ``end_date`` from the source.

    Months with no source rows end up empty. Files in all other partitions are left untouched.
    """
    in_range = col("order_date").between(
        start_date.replace(day=1), last_day(lit(end_date))
    )
    return fact.replace_partitions(
        fact_orders(orders.filter(in_range)), months_between(start_date, end_date)
    )


def compact_fact(fact: Table, target_file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Compact the fact table, clustered by customer, and return monthly metrics and file counts."""
    month = struct(*MONTH_PARTITION_COLUMNS).alias("month")
    files_before = get_partition_file_stats(fact).select(
        month, col("files").alias("files_before")
    )
    compact(fact, "customer_id", target_file_bytes)
    files_after = get_partition_file_stats(fact).select(
        month, col("files").alias("files_after")
    )
    by_month = fact.read().groupBy(month)
    metrics = by_month.agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        money_sum("order_total").alias("total_sales"),
    )
    return (
        metrics.join(files_before, "month")
        .join(files_after, "month")
        .select("month.*", "*")
        .drop("month")
    )
