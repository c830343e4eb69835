"""Compare order tables using sketches where exact results would require a full shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    year,
)

from martforge.functions.dates import month_start
from martforge.functions.numbers import distinct_sketch
from martforge.operators.rows import union_labelled

PERCENTILES = (5, 25, 50, 75, 95, 99)


def monthly_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact row count and mergeable sketches of order and customer IDs per month."""
    return orders.groupBy(month_start("order_date").alias("month_start")).agg(
        count("*").alias("row_count"),
        distinct_sketch("order_id").alias("orders"),
        distinct_sketch("customer_id").alias("customers"),
    )


def compare_sketches(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate monthly distinct counts from ``monthly_sketches``, per side and 'combined'.

    If the combined count exceeds a side's count, that side is missing IDs present in the other.
    """
    environment = explode(array("side", lit("combined")))
    summaries = union_labelled(sides, "side").withColumn("environment", environment)
    return summaries.groupBy("environment", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def compute_total_quantiles(
    sides: Mapping[str, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate order total percentiles per side and year, within ``1 / accuracy`` rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = (col("values")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles))
    return (
        union_labelled(sides, "environment")
        .filter(isnotnull("order_total"))
        .groupBy("environment", year("order_date").alias("order_year"))
        .agg(
            count("*").alias("value_count"),
            percentile_approx("order_total", fractions, accuracy).alias("values"),
        )
        .select("environment", "order_year", "value_count", *estimates)
    )
