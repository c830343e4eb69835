"""Aggregates that are refreshed incrementally along with the order fact table.

First and last order dates cannot be updated by subtracting deltas, so affected customers are
re-aggregated from their fact rows. The result always matches a full recomputation.
"""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martforge.functions.dates import MONTH_PARTITION_COLUMNS
from martforge.operators.joins import KeySet
from martforge.operators.merge import build_partition_filter
from martforge.operators.rows import get_latest_per_key
from martforge.sources.tables import Partition, Table
from martforge.warehouse.models import customer_metrics, period_metrics

_ROLLUP_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_total",
    *MONTH_PARTITION_COLUMNS,
)


class ChangeScope(NamedTuple):
    """Changed orders, their new rows, and their customers and months before and after the change."""

    orders: KeySet
    new_rows: DataFrame
    customers: KeySet
    months: list[Partition]

    def rows_after(self, fact_df: DataFrame) -> DataFrame:
        """Return the affected customers' post-merge rows, given the pre-merge ``fact_df``."""
        customer_orders = self.customers.within(fact_df.select(*_ROLLUP_INPUT_COLUMNS))
        return self.orders.outside(customer_orders).unionByName(
            self.new_rows.select(*_ROLLUP_INPUT_COLUMNS)
        )


class Rollup(Protocol):
    """A materialized aggregate that ``MergedFact`` can maintain incrementally."""

    @property
    def table(self) -> Table:
        """The aggregate's table. Its ``notes`` record the last applied journal entry."""

    def rebuild(self, fact_df: DataFrame, entry_number: int) -> None:
        """Recompute and store the aggregate from the full fact table."""

    def refresh(
        self, fact_df: DataFrame, scope: ChangeScope, entry_number: int
    ) -> None:
        """Apply a journal entry that has not yet been merged into ``fact_df``."""


@dataclass(frozen=True)
class PeriodSales:
    """Monthly sales per customer, partitioned by month. Only affected partitions are rewritten."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.location, MONTH_PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(self, fact_df: DataFrame, entry_number: int) -> None:
        self.table.replace(period_metrics(fact_df), {"entry": entry_number})

    def refresh(
        self, fact_df: DataFrame, scope: ChangeScope, entry_number: int
    ) -> None:
        partition_filter = build_partition_filter(MONTH_PARTITION_COLUMNS, scope.months)
        unchanged_df = scope.customers.outside(self.read().filter(partition_filter))
        recomputed_df = period_metrics(
            scope.rows_after(fact_df.filter(partition_filter))
        )
        self.table.replace_partitions(
            unchanged_df.unionByName(recomputed_df),
            scope.months,
            {"entry": entry_number},
        )


@dataclass(frozen=True)
class CustomerMetrics:
    """Lifetime metrics and segment for every known customer.

    A batch's customers are spread across the whole table, so partitioning would not avoid a full
    rewrite. The table uses merge-on-read instead: new rows are appended and supersede older ones
    at read time. After ``most_loads`` appends, it is compacted to one row per customer.
    """

    customers: DataFrame
    location: str
    most_loads: int = 16

    @property
    def table(self) -> Table:
        return Table(self.customers.sparkSession, self.location)

    def read(self) -> DataFrame:
        return self._current().drop("entry")

    def rebuild(self, fact_df: DataFrame, entry_number: int) -> None:
        metrics = customer_metrics(self.customers, fact_df)
        self.table.replace(
            metrics.withColumn("entry", lit(entry_number)), {"entry": entry_number}
        )

    def refresh(
        self, fact_df: DataFrame, scope: ChangeScope, entry_number: int
    ) -> None:
        affected_customers = scope.customers.within(
            self.customers.select("customer_id")
        )
        metrics = customer_metrics(affected_customers, scope.rows_after(fact_df))
        self.table.append(
            metrics.withColumn("entry", lit(entry_number)), {"entry": entry_number}
        )
        if len(self.table.folders()) > self.most_loads:
            self.table.replace(self._current(), {"entry": entry_number})

    def _current(self) -> DataFrame:
        return get_latest_per_key(self.table.read(), ["customer_id"], "entry")
