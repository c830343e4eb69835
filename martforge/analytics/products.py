"""Product catalogue analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from martforge.functions.numbers import safe_divide
from martforge.operators.ranking import compute_order_statistics


def price_tier_mix(products: DataFrame) -> DataFrame:
    """Compute product share, price range and exact median price by department and price tier."""
    group_cols = ["department", "price_tier"]

    def get_median_positions(row_count: Column) -> list[Column]:
        return [floor((row_count + 1) / 2), floor(row_count / 2) + 1]

    tier_stats = products.groupBy(*group_cols).agg(
        count("*").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    department_total = F.sum("products").over(Window.partitionBy("department"))
    median = (col("values")[0] + col("values")[1]).cast("double") / 2
    return tier_stats.join(
        compute_order_statistics(products, group_cols, "price", get_median_positions),
        group_cols,
        "left",
    ).select(
        *group_cols,
        "products",
        safe_divide(col("products"), department_total).alias("department_share"),
        "min_price",
        median.alias("median_price"),
        "max_price",
    )
