"""Refresh an existing warehouse's order fact, customer dimension and sales summary together."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame

from martforge.errors import TableNotFoundError
from martforge.maintenance.fact import MergedFact
from martforge.maintenance.rollups import ChangeScope
from martforge.operators.bags import fingerprints, join_summaries
from martforge.sources.schemas import CUSTOMERS
from martforge.sources.scratch import materialize, staged
from martforge.sources.tables import Table
from martforge.warehouse import models
from martforge.warehouse.build import Warehouse


def refresh_warehouse(
    warehouse: Warehouse, changes: DataFrame, batches: int = 3
) -> Warehouse:
    """Merge new order changes and the current source customers into the marts.

    Customer changes are applied with the first batch. After each batch, all three marts match a
    full rebuild. An interrupted refresh is safe to rerun. A rebuilt fact table gets a new journal.
    """
    fact_table = warehouse.mart("fact_orders")
    marts = CustomerMarts(warehouse)
    if not (run_id := fact_table.notes.get("run_id")):
        raise TableNotFoundError(
            f"the warehouse at {warehouse.location} has not been built"
        )
    location = f"{warehouse.location}/changes/{quote(run_id, safe='')}"
    fact = MergedFact(warehouse.spark, location, [marts], built=fact_table)
    fact.merge_by_arrival(changes, batches)
    if marts.customers_pending:
        fact.merge(changes.limit(0))
    return warehouse


@dataclass
class CustomerMarts:
    """The customer dimension and sales summary, maintained as a single rollup of the fact table.

    Only affected customers are recomputed, across all their months. They appear in nearly every
    file, so unaffected rows are copied, without a shuffle as long as few customers are affected.
    """

    warehouse: Warehouse
    customers_pending: bool = True

    @property
    def table(self) -> Table:
        """The dimension table. It is written last, so it identifies stale customers until then."""
        return self.warehouse.mart("dim_customers")

    def rebuild(self, fact_df: DataFrame, entry_number: int) -> None:
        self._publish(
            self.warehouse.relation("stg_customers"), fact_df, entry_number, None
        )

    def refresh(
        self, fact_df: DataFrame, scope: ChangeScope, entry_number: int
    ) -> None:
        if self.customers_pending:
            scope = scope._replace(
                customers=scope.customers.including(self._stale_ids())
            )
        customers = scope.customers.within(self.warehouse.relation("stg_customers"))
        with staged(scope.rows_after(fact_df)) as orders:
            self._publish(customers, orders, entry_number, scope)

    def _publish(
        self,
        customers: DataFrame,
        orders: DataFrame,
        entry_number: int,
        scope: ChangeScope | None,
    ) -> None:
        with staged(self._dimension(customers, orders)) as dimension:
            summary = models.customer_sales_summary(dimension, orders)
            for name, df in (
                ("customer_sales_summary", summary),
                ("dim_customers", dimension),
            ):
                mart = self.warehouse.mart(name).pinned()
                if scope:
                    df = scope.customers.outside(mart.read()).unionByName(df)
                mart.replace(df, {**mart.notes, "entry": entry_number})
        self.customers_pending = False

    def _stale_ids(self) -> DataFrame:
        """Return the ids of customers whose source rows changed since the dimension was written."""
        empty_orders = self.warehouse.relation("fact_orders").limit(0)
        current_df = self._dimension(
            self.warehouse.relation("stg_customers"), empty_orders
        )
        checksums = {
            side: fingerprints(df.select(*CUSTOMERS, "region_name"), ["customer_id"])
            for side, df in (("stored", self.table.read()), ("present", current_df))
        }
        comparison = join_summaries(checksums, ["customer_id"])
        stale_customers = comparison.filter("NOT stored_checksum <=> present_checksum")
        return materialize(stale_customers.select("customer_id"))

    def _dimension(self, customers: DataFrame, orders: DataFrame) -> DataFrame:
        regions = self.warehouse.lookup("region_mapping")
        customer_orders = models.int_customer_orders(customers, orders)
        return models.dim_customers(customers, customer_orders, regions)
