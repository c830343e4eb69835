"""Track new orders in the change stream, and flag those that miss the shipping SLA."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, isnull, trunc, when

from martforge.functions.business import is_cancelled
from martforge.functions.dates import wall_clock
from martforge.operators.joins import KeySet
from martforge.operators.merge import replace_keys
from martforge.operators.rows import union_all
from martforge.sources.schemas import ORDER_CHANGES
from martforge.sources.scratch import staged
from martforge.sources.tables import Table
from martforge.streaming.job import StreamJob


@dataclass(frozen=True)
class ShippingDelays(StreamJob):
    """Track each order's shipping outcome: on_time, late, withdrawn, overdue or waiting.

    Deadlines are checked against the maximum event time (``updated_at``) seen so far. Milestones
    are min/max aggregates, so out-of-order and duplicate changes are safe. Milestones that
    arrive before their order's insert are stored with a null outcome until the insert arrives.
    """

    allowed: timedelta = timedelta(hours=72)
    schema = ORDER_CHANGES

    @property
    def table(self) -> Table:
        return Table(
            self.spark, f"{self.location}/outcomes", ["placed_week"], ["order_id"]
        )

    def result(self) -> DataFrame:
        placed_df = self.table.read().filter(isnotnull("placed_week"))
        return placed_df.select("order_id", "placed_at", "shipped_at", "outcome")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.filter(isnotnull("updated_at"))
        prev_event_time_iso = self.table.notes.get("clock")
        prev_event_time = prev_event_time_iso and datetime.fromisoformat(
            prev_event_time_iso
        )
        [max_event_time] = events_df.agg(
            greatest(F.max("updated_at"), wall_clock(prev_event_time))
        ).first()
        notes = {"clock": max_event_time and max_event_time.isoformat()}
        if not prev_event_time:
            self.table.replace(
                self._outcomes([_extract_milestones(events_df)], max_event_time), notes
            )
            return

        existing_df = self.table.read()
        partition_filter = col("placed_week") >= _week_start(
            wall_clock(prev_event_time) - self.allowed
        )
        is_waiting = partition_filter & (col("outcome") == "waiting")
        overdue_df = existing_df.filter(
            is_waiting & (wall_clock(max_event_time) > self._deadline())
        )
        changed_df = KeySet(events_df, "order_id").within(existing_df)
        with staged(
            self._outcomes(
                [_extract_milestones(events_df), changed_df, overdue_df], max_event_time
            )
        ) as outcomes_df:
            replace_keys(
                self.table, KeySet(outcomes_df, "order_id"), outcomes_df, notes
            )

    def _deadline(self) -> Column:
        return col("placed_at") + self.allowed

    def _outcomes(
        self, milestone_dfs: list[DataFrame], max_event_time: datetime | None
    ) -> DataFrame:
        outcome = (
            when(isnull("placed_at"), None)
            .when(col("shipped_at") <= self._deadline(), "on_time")
            .when(isnotnull("shipped_at"), "late")
            .when(col("is_withdrawn"), "withdrawn")
            .when(wall_clock(max_event_time) > self._deadline(), "overdue")
            .otherwise("waiting")
        )
        return (
            union_all(df.select(*milestone_dfs[0].columns) for df in milestone_dfs)
            .groupBy("order_id")
            .agg(
                F.min("placed_at").alias("placed_at"),
                F.min("shipped_at").alias("shipped_at"),
                bool_or("is_withdrawn").alias("is_withdrawn"),
            )
            .withColumns(
                {"outcome": outcome, "placed_week": _week_start(col("placed_at"))}
            )
        )


def _extract_milestones(changes_df: DataFrame) -> DataFrame:
    is_delete = col("change_type") == "D"
    is_shipped = ~is_delete & col("order_status").isin("shipped", "delivered")
    return changes_df.select(
        "order_id",
        when(col("change_type") == "I", col("updated_at")).alias("placed_at"),
        when(is_shipped, col("updated_at")).alias("shipped_at"),
        (is_delete | is_cancelled()).alias("is_withdrawn"),
    )


def _week_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "week")
