"""Audit the quality of a change log before applying it to the fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, max_by

from martforge.operators.joins import join_skewed


def audit_changes(
    changes: DataFrame,
    orders: DataFrame,
    late_threshold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Count distinct, redelivered, late, out-of-order and orphaned changes per arrival date.

    A change is ``overtaken`` if it arrived after the order's highest ``change_id``, so applying
    the log in arrival order would give the wrong result. It is ``without_insert`` if its order is
    neither in ``orders`` nor inserted anywhere in the log, which indicates a lost change.
    """
    arrived_at = col("arrived_at")
    change_log = changes.select(
        "change_id", "change_type", "order_id", arrived_at, "updated_at"
    )
    existing_orders = orders.select("order_id", lit(True).alias("existed")).distinct()
    order_summary = change_log.groupBy("order_id").agg(
        max_by(arrived_at, "change_id").alias("decided_at"),
        bool_or(col("change_type") == "I").alias("inserted"),
    )
    flags = {
        "late": arrived_at > col("updated_at") + late_threshold,
        "overtaken": arrived_at > col("decided_at"),
        "without_insert": ~col("inserted") & isnull("existed"),
    }
    return (
        join_skewed(
            change_log,
            order_summary.join(existing_orders, "order_id", "left"),
            ["order_id"],
        )
        .withColumns({"arrived_on": arrived_at.cast("date"), **flags})
        .groupBy("change_id", "arrived_on", *flags)
        .count()
        .groupBy("arrived_on")
        .agg(
            count("*").alias("changes"),
            count_if(col("count") > 1).alias("redelivered"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
    )
