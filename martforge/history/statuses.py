"""Collapse the order change log into status intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from martforge.operators.ranking import add_window_columns
from martforge.operators.skew import find_hot_keys, key_hash


def build_status_intervals(
    changes: DataFrame, ids_per_bucket: int = 100_000
) -> DataFrame:
    """Return one row per run of an order's consecutive same-status changes, by ``change_id``.

    A delete closes an interval without opening a new one. To mitigate skew, hot orders are split
    into buckets of ``ids_per_bucket`` consecutive change ids.
    """
    is_hot = key_hash(["order_id"]).isin(list(find_hot_keys(changes, ["order_id"])))
    bucket = when(is_hot, floor(col("change_id") / ids_per_bucket))
    state = struct((col("change_type") == "D").alias("deleted"), "order_status")
    change_log = changes.select(
        "order_id", "change_id", "updated_at", state.alias("state")
    ).distinct()

    numbered = add_window_columns(
        change_log, "order_id", "change_id", bucket, col("state"), lit(1)
    )
    transitions = numbered.filter(~col("state").eqNullSafe(col("previous"))).select(
        *change_log.columns,
        col("running").alias("place"),
        col("total").alias("changes"),
    )

    transition = struct("place", "updated_at", "state.deleted")
    opens_interval = ~col("state.deleted")
    with_following = add_window_columns(
        transitions,
        "order_id",
        "change_id",
        bucket,
        transition,
        opens_interval.cast("int"),
    )
    following = col("following")
    ended_by = when(following.isNull(), "open").when(following.deleted, "delete")
    return with_following.filter(opens_interval).select(
        "order_id",
        col("running").cast("int").alias("spell_no"),
        "state.order_status",
        (coalesce(following.place, col("changes") + 1) - col("place")).alias(
            "change_count"
        ),
        col("updated_at").alias("valid_from"),
        following.updated_at.alias("valid_to"),
        ended_by.otherwise("change").alias("ended_by"),
    )
