"""Catalog schemas, qualified names and control totals for warehouse relations."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martforge.functions.numbers import money_sum_or_zero
from martforge.functions.text import quoted
from martforge.operators.rows import union_all, union_labelled
from martforge.sources.schemas import LOOKUPS
from martforge.warehouse.environments import Target

STAGING = ("stg_customers", "stg_orders", "stg_products")
CORE_MARTS = ("dim_customers", "fact_orders", "dim_products")
MARKETING_MARTS = ("customer_sales_summary",)
MARTS = (*CORE_MARTS, *MARKETING_MARTS)
SNAPSHOT = "customer_snapshot"

_LAYERS = {
    "staging": STAGING,
    "seeds": tuple(LOOKUPS),
    "marts": MARTS,
    "snapshots": (SNAPSHOT,),
}
# The amount column whose sum, together with the row count, verifies a relation's completeness.
_CONTROL_TOTAL_COLUMNS = {
    "stg_orders": "order_total",
    "stg_products": "price",
    "dim_customers": "lifetime_value",
    "dim_products": "price",
    "fact_orders": "order_total",
    "customer_sales_summary": "total_sales",
}


@dataclass(frozen=True)
class CatalogSchemas:
    """The catalog schema name for each warehouse layer in an environment."""

    staging: str = "staging"
    seeds: str = "seeds"
    marts: str = "marts"
    snapshots: str = "snapshots"

    @classmethod
    def of(cls, target: Target, **overrides: str) -> "CatalogSchemas":
        """Return the target environment's default schemas with ``overrides`` applied."""
        lakehouse = cls("raw_data", "reference_data", "transformed_data", "snapshots")
        return replace(cls() if target == Target.LEGACY else lakehouse, **overrides)

    def schema_of(self, relation: str) -> str:
        return next(
            getattr(self, layer)
            for layer, names in _LAYERS.items()
            if relation in names
        )

    def name_of(self, relation: str) -> str:
        """Return the relation's schema-qualified SQL name."""
        return f"{quoted(self.schema_of(relation))}.{relation}"

    def source_name(self, entity: str) -> str:
        """Return the qualified name a staging view uses to reference a published source table."""
        return f"{quoted(self.staging)}.src_{entity}"


def compute_control_totals(
    read_relation: Callable[[str], DataFrame], names: Iterable[str], label_column: str
) -> DataFrame:
    """Compute each relation's ``row_count`` and ``control_total`` (0 if it has no amounts)."""
    row_count = count("*").alias("row_count")
    sum_exprs = {
        name: money_sum_or_zero(_CONTROL_TOTAL_COLUMNS.get(name, lit(0)))
        for name in names
    }
    totals = {
        n: read_relation(n).agg(row_count, total.alias("control_total"))
        for n, total in sum_exprs.items()
    }
    return union_labelled(totals, label_column)


def compute_catalog_totals(spark: SparkSession, schemas: CatalogSchemas) -> DataFrame:
    """Compute control totals for every warehouse relation, reading each by its catalog name."""

    def read_relation(relation: str) -> DataFrame:
        return spark.table(schemas.name_of(relation))

    def compute_layer_totals(schema: str, relations: Iterable[str]) -> DataFrame:
        totals = compute_control_totals(read_relation, relations, "relation_name")
        return totals.select(lit(schema).alias("schema_name"), "*")

    return union_all(
        compute_layer_totals(getattr(schemas, layer), relations)
        for layer, relations in _LAYERS.items()
    )
