"""Customer analytics: cohort retention, segmentation, RFM scores and active customer counts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from martforge.functions.business import (
    customer_segment,
    is_cancelled,
    valid_order_total,
)
from martforge.functions.dates import build_date_spine, month_index, month_start
from martforge.functions.numbers import (
    MONEY_TOTAL_TYPE,
    distinct_sketch,
    money_sum_or_zero,
    safe_divide,
)
from martforge.operators.ranking import compute_order_statistics
from martforge.sources.scratch import materialize


def cohort_retention(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first-order month."""
    month = col("month")
    cohort = col("cohort_month")
    cohort_activity = (
        orders.filter(col("order_date").between(start_date, end_date))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("order_total").alias("sales"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort, (month_index(month) - month_index(cohort)).alias("months_since")
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("sales").alias("total_sales"),
        )
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        cohort,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "total_sales",
    )


def segment_transitions(orders: DataFrame) -> DataFrame:
    """Return the dates on which a customer's cumulative spend moved them to another segment.

    Orders are pre-aggregated by day, so even a hot key has at most one row per calendar day.
    """
    running_value = col("running_value")
    cumulative_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        orders.filter(isnotnull("order_date") & isnotnull("order_total"))
        .groupBy("customer_id", "order_date")
        .agg(F.sum("order_total").alias("spent"))
        .withColumn(
            "running_value",
            F.sum("spent").over(cumulative_window).cast(MONEY_TOTAL_TYPE),
        )
        .select(
            "customer_id",
            "order_date",
            customer_segment(running_value - col("spent")).alias("from_segment"),
            customer_segment(running_value).alias("to_segment"),
            running_value,
        )
        .filter(col("from_segment") != col("to_segment"))
    )


def cancelled_value_impact(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cross-tabulate customers by their segments with and without cancelled orders."""
    lifetime_values = orders.groupBy("customer_id").agg(
        F.sum("order_total").alias("gross"), F.sum(valid_order_total()).alias("net")
    )
    measures = ("gross", "net")
    return (
        customers.select("customer_id")
        .distinct()
        .join(lifetime_values, "customer_id", "left")
        .groupBy(
            *(customer_segment(col(name)).alias(f"{name}_segment") for name in measures)
        )
        .agg(
            count("*").alias("customers"),
            *(money_sum_or_zero(name).alias(f"{name}_value") for name in measures),
        )
    )


def compute_rfm_metrics(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's recency, frequency and spend from orders before ``as_of_date``."""
    by_customer = orders.filter(col("order_date") < as_of_date).groupBy("customer_id")
    return by_customer.agg(
        datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
        count("*").alias("frequency"),
        money_sum_or_zero("order_total").alias("monetary"),
    )


def rfm_scores(orders: DataFrame, as_of_date: date, num_bins: int = 5) -> DataFrame:
    """Assign quantile scores from 1 to ``num_bins`` for recency, frequency and spend.

    No global ranking is needed. A customer outperforms at least ``k / num_bins`` of all customers
    exactly when their value exceeds that quantile, so a few exact order statistics per metric
    determine every score.
    """
    rfm_metrics = materialize(
        compute_rfm_metrics(orders.filter(~is_cancelled()), as_of_date)
    )
    metric_cols = {
        "r": -col("recency_days"),
        "f": col("frequency"),
        "m": col("monetary"),
    }

    def get_quantile_positions(row_count: Column) -> list[Column]:
        return [ceil(row_count * k / num_bins) for k in range(1, num_bins)]

    unpivoted = rfm_metrics.select(
        posexplode(array(*metric_cols.values())).alias("measure", "merit")
    )
    cutoffs = dict(
        compute_order_statistics(
            unpivoted, ["measure"], "merit", get_quantile_positions
        ).collect()
    )
    scores = {
        f"{name}_score": sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(i, [])), lit(1)
        )
        for i, (name, metric) in enumerate(metric_cols.items())
    }
    return rfm_metrics.withColumns(scores)


def active_customers(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    window_sizes: Sequence[int] = (30, 365),
) -> DataFrame:
    """Return daily order counts and approximate active customer counts for each trailing window.

    Orders are aggregated to one HyperLogLog sketch per day. The date range is then split into
    window-sized blocks, so each window is a suffix of one block plus a prefix of the next. This
    takes three sketch unions per day regardless of window size.
    """
    lookback_start = start_date - timedelta(days=max(window_sizes) - 1)
    daily_sketches = (
        orders.filter(col("order_date").between(lookback_start, end_date))
        .groupBy(col("order_date").alias("report_date"))
        .agg(count("*").alias("orders"), distinct_sketch("customer_id").alias("sketch"))
    )
    day = col("report_date")
    window_size = col("span")
    block_window = Window.partitionBy(
        window_size, floor(datediff(day, lit(lookback_start)) / window_size)
    )
    prefix = struct(
        day,
        hll_union_agg("sketch").over(block_window.orderBy(day)).alias("part"),
        "orders",
    )
    suffix = struct(
        date_add(day, window_size - 1).alias("report_date"),
        hll_union_agg("sketch").over(block_window.orderBy(day.desc())).alias("part"),
        lit(None).cast("bigint").alias("orders"),
    )

    def estimate_active(days: int) -> Column:
        merged_sketch = hll_union_agg(
            when(window_size == days, col("part")), allowDifferentLgConfigK=True
        )
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}")

    return (
        build_date_spine(orders.sparkSession, lookback_start, end_date, "report_date")
        .join(daily_sketches, "report_date", "left")
        .withColumn("span", explode(lit(list(window_sizes))))
        .select(window_size, array(prefix, suffix).alias("parts"))
        .select(window_size, inline("parts"))
        .filter(day.between(start_date, end_date))
        .groupBy(day)
        .agg(
            zeroifnull(F.max("orders")).alias("order_count"),
            *map(estimate_active, window_sizes),
        )
    )
