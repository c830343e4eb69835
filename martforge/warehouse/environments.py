"""The legacy and lakehouse environments of a migration, and readers for their source tables."""

from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martforge.functions.dates import wall_clock
from martforge.sources.readers import read_sources
from martforge.sources.schemas import LOOKUPS


class Target(StrEnum):
    """The environment whose logic a build uses. Only the lakehouse resolves names via lookups."""

    LEGACY = "legacy"
    LAKEHOUSE = "lakehouse"


class Sources(NamedTuple):
    """The three source tables that a warehouse is built from."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame


def get_latest_extract(extracts_df: DataFrame) -> tuple[DataFrame, datetime | None]:
    """Return the latest extract and its timestamp, which is collected first for file skipping."""
    [latest_time] = extracts_df.agg(F.max("extracted_at")).first()
    return (
        extracts_df.filter(col("extracted_at") == wall_clock(latest_time)).drop(
            "extracted_at"
        ),
        latest_time,
    )


def read_legacy_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the legacy system's source tables."""
    return Sources(
        *read_sources(spark, data_dir, "src_customers", "src_orders", "src_products")
    )


def read_lakehouse_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the lakehouse copies of the source tables. Products are shared rather than copied."""
    extracts_df, orders_df, products_df = read_sources(
        spark, data_dir, "customer_extracts", "lake_orders", "src_products"
    )
    customers_df, _ = get_latest_extract(extracts_df)
    return Sources(customers_df, orders_df, products_df)


def read_orders_by_environment(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read each environment's orders table, keyed by environment name."""
    order_dfs = read_sources(spark, data_dir, "src_orders", "lake_orders")
    return {target.value: df for target, df in zip(Target, order_dfs, strict=True)}


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both lookup tables from ``data_dir``, keyed by name."""
    return dict(zip(LOOKUPS, read_sources(spark, data_dir, *LOOKUPS), strict=True))
