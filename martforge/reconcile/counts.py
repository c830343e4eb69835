"""Compare row counts and amounts between two environments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    lit,
    when,
)

from martforge.functions.dates import MONTH_PARTITION_COLUMNS, order_month_parts
from martforge.functions.numbers import money_sum_or_zero, percent_diff
from martforge.operators.bags import join_summaries
from martforge.operators.rows import union_labelled
from martforge.outcome import FAIL, pass_if

TOLERANCE_PCT = 1.0


def table_counts(tables: Mapping[str, DataFrame], environment: str) -> DataFrame:
    """Return the row count of each table, including empty tables, sorted by name."""
    counts = {
        name: df.agg(count("*").alias("record_count")) for name, df in tables.items()
    }
    labelled = union_labelled(counts, "table_name").withColumn(
        "environment", lit(environment)
    )
    return labelled.orderBy("table_name")


def reconcile_counts(
    sides: Mapping[str, DataFrame],
    tolerance_pct: float = TOLERANCE_PCT,
    strict: bool = False,
) -> DataFrame:
    """Compare two ``table_counts`` results.

    A table passes if its absolute percentage difference is strictly below the tolerance. A table
    present on only one side is omitted, or reported as failed when ``strict`` is set.
    """
    source_count, target_count = _side_columns(sides, "count")
    counts = {
        side: df.select("table_name", col("record_count").alias("count"))
        for side, df in sides.items()
    }
    joined = join_summaries(counts, ["table_name"])
    if not strict:
        joined = joined.filter(source_count.isNotNull() & target_count.isNotNull())
    return joined.withColumns(
        {
            "count_diff": target_count - source_count,
            "diff_percentage": percent_diff(source_count, target_count),
            "status": _count_status(source_count, target_count, tolerance_pct),
        }
    )


def summarize_reconciliation(comparison: DataFrame) -> DataFrame:
    """Summarize a ``reconcile_counts`` result as one row with overall status and failed tables."""
    has_failed = col("status") == FAIL
    failed_tables = array_sort(collect_list(when(has_failed, col("table_name"))))
    return comparison.agg(
        count("*").alias("tables_checked"),
        count_if(~has_failed).alias("tables_passing"),
        count_if(has_failed).alias("tables_failing"),
        array_join(failed_tables, ", ").alias("failed_tables"),
        pass_if(count_if(has_failed) == 0).alias("verdict"),
    )


def reconcile_months(
    sides: Mapping[str, DataFrame], tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Compare two order tables by month. Counts must be within tolerance and totals must match."""
    monthly = {
        side: orders.withColumns(order_month_parts())
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(count("*").alias("count"), money_sum_or_zero("order_total").alias("total"))
        for side, orders in sides.items()
    }
    counts = _side_columns(sides, "count")
    totals = _side_columns(sides, "total")
    return join_summaries(monthly, MONTH_PARTITION_COLUMNS).select(
        *MONTH_PARTITION_COLUMNS,
        *counts,
        percent_diff(*counts).alias("diff_percentage"),
        *totals,
        _count_status(*counts, tolerance_pct).alias("count_status"),
        pass_if(totals[0] == totals[1]).alias("total_status"),
    )


def _side_columns(sides: Mapping[str, DataFrame], measure: str) -> list[Column]:
    return [col(f"{side}_{measure}") for side in sides]


def _count_status(
    source_count: Column, target_count: Column, tolerance_pct: float
) -> Column:
    return pass_if(F.abs(percent_diff(source_count, target_count)) < tolerance_pct)
