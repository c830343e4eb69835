"""Warehouse models, implemented as DataFrame transformations.

The sources do not enforce unique keys and the models do not deduplicate them: duplicate
customers, orders and lookup rows fan out as in a plain join, and the declared data quality
checks report them. Cancelled orders are included in every sum except ``valid_order_total``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, dayofmonth, lit, zeroifnull

from martforge.functions.business import customer_segment, price_tier, valid_order_total
from martforge.functions.dates import (
    MONTH_PARTITION_COLUMNS,
    TIMESTAMP_CONVERSION_SQL,
    loaded_at,
    order_month_parts,
)
from martforge.functions.numbers import MONEY_TOTAL_TYPE, money_sum, safe_divide
from martforge.operators.joins import join_lookup, join_skewed
from martforge.operators.rows import normalize_timestamps
from martforge.sources.readers import conform_to_schema
from martforge.sources.schemas import AUDIT_TIMESTAMPS, CUSTOMER_ATTRIBUTES, Schema

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"

CUSTOMER_IDENTITY = ("customer_id", "customer_name", "email", "region_code")


def stage(source_df: DataFrame, schema: Schema, data_source: str) -> DataFrame:
    """Normalize timestamps, conform to the schema and tag rows with the source environment."""
    staged_df = conform_to_schema(
        normalize_timestamps(source_df, AUDIT_TIMESTAMPS),
        schema,
        f"{data_source} source",
    )
    return staged_df.withColumn("data_source", lit(data_source))


def build_staging_select_list(
    source_df: DataFrame, schema: Schema, data_source: str
) -> str:
    """Build the SQL select list equivalent to ``stage``, for use in a persistent view."""
    source_types = dict(source_df.dtypes)
    timestamp_exprs = {
        name: TIMESTAMP_CONVERSION_SQL.get(source_types[name], "{}").format(name)
        for name in AUDIT_TIMESTAMPS
    }
    columns = [
        f"CAST({timestamp_exprs.get(c, c)} AS {dtype}) AS {c}"
        for c, dtype in schema.items()
    ]
    return ", ".join([*columns, f"'{data_source}' AS data_source"])


def enrich(
    df: DataFrame, lookup_df: DataFrame | None, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add lookup columns, using 'Unknown' for missing values or 'N/A' if there is no lookup."""
    if lookup_df is None:
        return df.withColumns(dict.fromkeys(columns, lit(NOT_AVAILABLE)))
    return join_lookup(df, lookup_df.select(join_key, *columns), [join_key]).fillna(
        UNKNOWN, list(columns)
    )


def compute_lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer ID: count, total value, and first and last order date."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        money_sum("order_total").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def lifetime_columns() -> list[Column | str]:
    """Return the marts' lifetime metrics and segment, zero-filling totals after a left join."""
    return [
        zeroifnull("total_orders").alias("lifetime_orders"),
        zeroifnull("lifetime_value").cast(MONEY_TOTAL_TYPE).alias("lifetime_value"),
        "first_order_date",
        "last_order_date",
        customer_segment(col("lifetime_value")).alias("customer_segment"),
    ]


def customer_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lifetime metrics and the segment for each distinct customer ID."""
    customer_ids = customers.select("customer_id").distinct()
    joined = customer_ids.join(compute_lifetime_metrics(orders), "customer_id", "left")
    return joined.select("customer_id", *lifetime_columns())


def int_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lifetime metrics and tenure for each distinct ID, name, email and region.

    Orders are pre-aggregated, so a high-volume customer contributes one row to the join.
    Multiplying by the customer's row count reproduces the totals of joining first.
    """
    customer_row_count = col("count")
    identity_counts = customers.groupBy(*CUSTOMER_IDENTITY).count()
    return identity_counts.join(
        compute_lifetime_metrics(orders), "customer_id", "left"
    ).select(
        *CUSTOMER_IDENTITY,
        (zeroifnull("total_orders") * customer_row_count).alias("total_orders"),
        (col("lifetime_value") * customer_row_count)
        .cast(MONEY_TOTAL_TYPE)
        .alias("lifetime_value"),
        "first_order_date",
        "last_order_date",
        datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
    )


def dim_customers(
    customers: DataFrame,
    customer_orders: DataFrame,
    regions: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Build the customer dimension with region name, lifetime metrics and value segment."""
    metrics = customer_orders.select("customer_id", *lifetime_columns())
    customers_with_metrics = join_skewed(customers, metrics, ["customer_id"], "left")
    return enrich(
        customers_with_metrics, regions, "region_code", ["region_name"]
    ).select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "region_name",
        *metrics.columns[1:],
        *AUDIT_TIMESTAMPS,
        loaded_at(now),
    )


def dim_products(
    products: DataFrame,
    categories: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Build the product dimension with category, department and price tier."""
    return enrich(
        products, categories, "category_id", ["category_name", "department"]
    ).select(
        "product_id",
        "product_name",
        "description",
        "price",
        "category_id",
        "category_name",
        "department",
        price_tier(col("price")).alias("price_tier"),
        *AUDIT_TIMESTAMPS,
        loaded_at(now),
    )


def fact_columns() -> list[Column | str]:
    """Return the order fact table's columns, shared by full builds and merges."""
    return [
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_total",
        *(part.alias(name) for name, part in order_month_parts().items()),
        dayofmonth("order_date").alias("order_day"),
        valid_order_total().alias("valid_order_total"),
        *AUDIT_TIMESTAMPS,
    ]


def fact_orders(orders: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the order fact table with date parts and a total that excludes cancellations."""
    return orders.select(*fact_columns(), loaded_at(now))


def period_metrics(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales per customer ID and month. Null totals are counted but not averaged."""
    return fact_df.groupBy("customer_id", *MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("order_count"),
        money_sum("order_total").alias("total_sales"),
        safe_divide(F.sum("order_total"), count("order_total")).alias(
            "avg_order_value"
        ),
        F.min("order_date").alias("first_order_in_period"),
        F.max("order_date").alias("last_order_in_period"),
    )


def customer_sales_summary(
    customers: DataFrame, fact_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Join monthly sales to each customer dimension row, including its lifetime metrics."""
    attribute_columns = [*CUSTOMER_IDENTITY, "region_name", "customer_segment"]
    metric_columns = ["lifetime_orders", "lifetime_value"]
    dimension_df = customers.select(*attribute_columns, *metric_columns)
    return join_skewed(dimension_df, period_metrics(fact_df), ["customer_id"]).select(
        *MONTH_PARTITION_COLUMNS,
        *attribute_columns,
        "order_count",
        "total_sales",
        "avg_order_value",
        *metric_columns,
        loaded_at(now),
    )
