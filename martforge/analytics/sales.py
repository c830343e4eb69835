"""Regional sales reports. Orders are always aggregated by customer before joining to regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    isnotnull,
    row_number,
    when,
    year,
)

from martforge.functions.business import customer_segment
from martforge.functions.dates import month_index, month_start
from martforge.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero, safe_divide
from martforge.operators.rows import get_latest_per_key


def get_customer_regions(customers: DataFrame) -> DataFrame:
    """Return one row per customer ID with the region code from its latest record."""
    latest_customers = get_latest_per_key(customers, ["customer_id"], "updated_at")
    return latest_customers.select("customer_id", "region_code")


def region_segment_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll up sales by year, region and segment, from ``grouping_level`` 0 to 3 (grand total).

    The rollup input has one row per customer and year, so row counts equal distinct customer
    counts. Only the grand total spans years, so it counts just each customer's first row.
    """
    yearly_sales = _aggregate_by_customer(
        customers, orders, year("order_date").alias("order_year")
    )
    customer_window = Window.partitionBy("customer_id")
    segmented = yearly_sales.withColumns(
        {
            "customer_segment": customer_segment(
                F.sum("total_sales").over(customer_window)
            ),
            "is_first": row_number().over(customer_window.orderBy("order_year")) == 1,
        }
    )
    rollup_cols = ["order_year", "region_code", "customer_segment"]
    customer_count = when(grouping("order_year") == 1, count_if("is_first")).otherwise(
        count("*")
    )
    totals = segmented.rollup(*rollup_cols).agg(
        bit_count(grouping_id()).alias("grouping_level"),
        F.sum("order_count").alias("order_count"),
        customer_count.alias("customers"),
        money_sum_or_zero("total_sales").alias("total_sales"),
    )
    return totals.select(
        "grouping_level", *rollup_cols, "order_count", "customers", "total_sales"
    )


def monthly_sales_trend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return monthly sales by region with prior-month, prior-year and year-to-date figures."""
    monthly_sales = (
        _aggregate_by_customer_month(customers, orders)
        .groupBy("region_code", "month_start")
        .agg(money_sum_or_zero("total_sales").alias("total_sales"))
    )
    month_window = Window.partitionBy("region_code").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("region_code", year("month_start")).orderBy(
        "month_start"
    )
    sales = col("total_sales")
    prev_sales = col("previous_month_sales")
    trend = monthly_sales.withColumns(
        {
            "previous_month_sales": F.max(sales).over(
                month_window.rangeBetween(-1, -1)
            ),
            "previous_year_sales": F.max(sales).over(
                month_window.rangeBetween(-12, -12)
            ),
            "year_to_date_sales": F.sum(sales).over(ytd_window).cast(MONEY_TOTAL_TYPE),
        }
    )
    return trend.withColumn(
        "growth_percentage", safe_divide(sales - prev_sales, prev_sales) * 100
    )


def top_customers_by_month(
    customers: DataFrame, orders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by sales per region and month, breaking ties by lowest ID.

    Each task keeps only its local top N before the shuffle, so large regions do not cause skew.
    """
    monthly_sales = _aggregate_by_customer_month(
        customers, orders.filter(isnotnull("order_total"))
    )
    region_month_window = Window.partitionBy("region_code", "month_start")
    rank = row_number().over(
        region_month_window.orderBy(desc("total_sales"), "customer_id")
    )
    ranked = monthly_sales.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    return ranked.select(
        "region_code",
        "month_start",
        "sales_rank",
        "customer_id",
        "total_sales",
        "order_count",
    )


def count_daily_orders_by_region(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count orders by region and ``order_date``, excluding orders with no matching customer."""
    daily_sales = _aggregate_by_customer(customers, orders, col("order_date"))
    return daily_sales.groupBy("region_code", "order_date").agg(
        F.sum("order_count").alias("order_count")
    )


def _aggregate_by_customer_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    dated_orders = orders.filter(isnotnull("order_date"))
    return _aggregate_by_customer(
        customers, dated_orders, month_start("order_date").alias("month_start")
    )


def _aggregate_by_customer(
    customers: DataFrame, orders: DataFrame, period: Column
) -> DataFrame:
    totals = orders.groupBy("customer_id", period).agg(
        count("*").alias("order_count"),
        money_sum_or_zero("order_total").alias("total_sales"),
    )
    return totals.join(get_customer_regions(customers), "customer_id")
