"""Write-ahead journal of effective order changes, used by every incremental job.

Each batch is first reduced to the changes that are newer than any journalled change for the same
order. These are written as one numbered entry before any other table is updated. Each downstream
table records the last entry it applied. This provides three guarantees:

* Redelivered changes, replayed batches and late-arriving older changes have no effect.
* Deletes remain in the journal as tombstones, so an older change cannot restore a deleted order.
* A job interrupted between two table writes can resume from the unapplied entry.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from martforge.operators.joins import KeySet
from martforge.operators.rows import get_latest_per_key
from martforge.sources.scratch import staged
from martforge.sources.tables import Table


class JournalEntry(NamedTuple):
    """The latest change for each order affected by a batch."""

    number: int
    changes: DataFrame

    @property
    def notes(self) -> dict:
        """The metadata a table records after applying this entry."""
        return {"entry": self.number}


def get_last_applied_entry(table: Table) -> int:
    """Return the last applied entry number: 0 if none, or -1 if the table does not exist."""
    return table.notes.get("entry", 0) if table.exists() else -1


def filter_out_deletes(changes: DataFrame) -> DataFrame:
    """Return only the inserts and updates."""
    return changes.filter(col("change_type") != "D")


@dataclass(frozen=True)
class ChangeJournal:
    """A journal stored at ``location``, eligible for compaction above ``most_entries`` entries."""

    spark: SparkSession
    location: str
    most_entries: int = 64

    @property
    def table(self) -> Table:
        return Table(
            self.spark, self.location, ["entry"], sort_by=["order_id"], rebalance=False
        )

    def record(self, changes: DataFrame, metadata: Mapping | None = None) -> None:
        """Append an entry with each order's latest change, skipping duplicate and stale changes."""
        entry_number = max(get_last_applied_entry(self.table), 0) + 1
        with staged(
            get_latest_per_key(changes, ["order_id"], "change_id")
        ) as latest_changes:
            if entry_number > 1:
                journal_ids = self.table.read().select("order_id", "change_id")
                matched_ids = KeySet(latest_changes, "order_id").within(journal_ids)
                last_applied = matched_ids.groupBy("order_id").agg(
                    F.max("change_id").alias("applied")
                )
                is_new = isnull("applied") | (col("change_id") > col("applied"))
                latest_changes = latest_changes.join(
                    last_applied, "order_id", "left"
                ).filter(is_new)
            entry_df = latest_changes.select(
                *changes.columns, lit(entry_number).alias("entry")
            )
            self.table.append(entry_df, {**(metadata or {}), "entry": entry_number})

    def entries_after(self, entry_number: int) -> Iterator[JournalEntry]:
        for number in range(
            max(entry_number, 0) + 1, get_last_applied_entry(self.table) + 1
        ):
            yield JournalEntry(
                number, self.table.read().filter(col("entry") == number).drop("entry")
            )

    def superseded_by(self, entry: JournalEntry) -> DataFrame:
        """Return the latest prior change for each order in ``entry``."""
        prior_changes = (
            self.table.read().filter(col("entry") < entry.number).drop("entry")
        )
        matched_changes = KeySet(entry.changes, "order_id").within(prior_changes)
        return get_latest_per_key(matched_changes, ["order_id"], "change_id")

    def fold_if_long(self) -> None:
        """Compact the journal to the latest change per order if it exceeds ``most_entries``.

        Every downstream table must have applied the last entry first.
        """
        if self.table.exists() and len(self.table.folders()) > self.most_entries:
            latest_changes = get_latest_per_key(
                self.table.read().drop("entry"), ["order_id"], "change_id"
            )
            metadata = self.table.notes
            self.table.replace(
                latest_changes.withColumn("entry", lit(metadata["entry"])), metadata
            )
