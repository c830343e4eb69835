"""Entry points that run warehouse models and builds on a directory of source tables.

Output is written under ``location``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from martforge.functions.numbers import money_sum_or_zero
from martforge.operators.rows import union_labelled
from martforge.sources import schemas
from martforge.sources.catalog import publish_view
from martforge.sources.readers import read_source, read_sources
from martforge.sources.scratch import scratch_folder
from martforge.warehouse import models
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import Target, read_legacy_sources
from martforge.warehouse.names import MARTS, STAGING, compute_control_totals


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source customers as a staging view, tagged with the environment."""
    return _publish_staging_view(spark, data_dir, "customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source orders as a staging view, tagged with the environment."""
    return _publish_staging_view(spark, data_dir, "orders")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source products as a staging view, tagged with the environment."""
    return _publish_staging_view(spark, data_dir, "products")


def int_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders into each customer's lifetime order count, value, dates and tenure."""
    return models.int_customer_orders(
        *read_sources(spark, data_dir, "src_customers", "src_orders")
    )


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by customer ID and month, including IDs missing from the dimension."""
    return models.period_metrics(
        models.fact_orders(read_source(spark, data_dir, "src_orders"))
    )


def dim_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension and return the stored rows."""
    warehouse = _create_lakehouse(spark, data_dir, location, "region_mapping")
    return warehouse.build(["dim_customers"]).relation("dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the product dimension and return the stored rows."""
    warehouse = _create_lakehouse(spark, data_dir, location, "product_category_mapping")
    return warehouse.build(["dim_products"]).relation("dim_products")


def fact_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the order fact table, partitioned by year and month, and return the stored rows."""
    return (
        _create_lakehouse(spark, data_dir, location)
        .build(["fact_orders"])
        .relation("fact_orders")
    )


def customer_sales_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension and order fact table, then monthly sales per customer."""
    warehouse = _create_lakehouse(spark, data_dir, location, "region_mapping")
    warehouse.build(["dim_customers", "fact_orders", "customer_sales_summary"])
    return warehouse.relation("customer_sales_summary")


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build all lakehouse models and return each model's row count and control total.

    Pass the ``run_id`` of a failed build to resume it, building only the remaining marts.
    """
    warehouse = _create_lakehouse(spark, data_dir, location, *schemas.LOOKUPS).build(
        run_id=run_id
    )
    return compute_control_totals(warehouse.relation, (*STAGING, *MARTS), "model")


def warehouse_build_legacy(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the legacy warehouse, which has no lookups, and return its marts' control totals."""
    sources = read_legacy_sources(spark, data_dir)
    warehouse = Warehouse(
        Target.LEGACY, sources, location or scratch_folder(spark)
    ).build()

    def compute_model_totals(
        model: str, amount_column: str, lookup_column: str | None
    ) -> DataFrame:
        is_placeholder = (
            col(lookup_column) == models.NOT_AVAILABLE if lookup_column else lit(False)
        )
        return warehouse.relation(model).agg(
            count("*").alias("row_count"),
            count_if(is_placeholder).alias("placeholder_rows"),
            money_sum_or_zero(amount_column).alias("control_total"),
        )

    columns = {
        "dim_customers": ("lifetime_value", "region_name"),
        "dim_products": ("price", "category_name"),
        "fact_orders": ("valid_order_total", None),
        "customer_sales_summary": ("total_sales", "region_name"),
    }
    return union_labelled(
        {name: compute_model_totals(name, *columns[name]) for name in columns}, "model"
    )


def _publish_staging_view(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    source = f"src_{entity}"
    target = Target.LAKEHOUSE.value
    staged_df = models.stage(
        read_source(spark, data_dir, source), schemas.DECLARED[source], target
    )
    return publish_view(staged_df, f"{target}_stg_{entity}")


def _create_lakehouse(
    spark: SparkSession, data_dir: str, location: str | None, *seeds: str
) -> Warehouse:
    sources = read_legacy_sources(spark, data_dir)
    warehouse = Warehouse(Target.LAKEHOUSE, sources, location or scratch_folder(spark))
    warehouse.seed({name: read_source(spark, data_dir, name) for name in seeds})
    return warehouse
