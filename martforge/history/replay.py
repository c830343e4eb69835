"""Compute SCD Type 2 history from all extracts at once, without persisting it.

The results match those of merging the extracts incrementally with hard deletes. Each extract is
first deduplicated by key, so no window partition has more rows than there are extracts.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from martforge.functions.dates import wall_clock
from martforge.operators.joins import join_lookup, join_skewed
from martforge.operators.rows import get_latest_per_key
from martforge.session import create_literal_df

EVENT_TYPES = ("added", "returned", "updated", "unchanged", "skipped", "deleted")


def get_extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps in ascending order."""
    return sorted(
        row.extracted_at for row in extracts.select("extracted_at").distinct().collect()
    )


def build_scd2_history(extracts: DataFrame, key: str) -> DataFrame:
    """Return the row that opened each SCD Type 2 version, with ``valid_from`` and ``valid_to``."""
    opened_at = when(
        col("event").isin("added", "returned", "updated"), col("updated_at")
    )
    boundaries = posexplode(array(opened_at, "deleted_at")).alias("step", "moment")
    boundary_window = Window.partitionBy(key).orderBy("extracted_at", "step")
    return (
        _classify_extract_rows(extracts, key)
        .select("*", boundaries)
        .filter(isnotnull("moment"))
        .withColumn("valid_from", F.max("moment").over(boundary_window))
        .withColumn("valid_to", lead("valid_from").over(boundary_window))
        .filter(col("step") == 0)
        .select(*extracts.drop("extracted_at").columns, "valid_from", "valid_to")
    )


def count_events_per_extract(extracts: DataFrame, key: str) -> DataFrame:
    """Count, per extract, the keys for each of ``EVENT_TYPES`` and the versions left open."""
    row_event = struct("extracted_at", "event", "is_open")
    delete_event = struct(
        col("deleted_at").alias("extracted_at"),
        lit("deleted").alias("event"),
        lit(False).alias("is_open"),
    )
    return (
        _classify_extract_rows(extracts.select(key, "updated_at", "extracted_at"), key)
        .select(inline(array(row_event, delete_event)))
        .filter(isnotnull("extracted_at"))
        .groupBy("extracted_at")
        .agg(
            *(count_if(col("event") == event).alias(event) for event in EVENT_TYPES),
            count_if("is_open").alias("open_versions"),
        )
    )


def build_change_log(
    extracts: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per value in ``columns`` that changed since the key's previous appearance.

    Where ``time_advanced`` is false, a snapshot based on ``updated_at`` misses the change.
    """
    current = struct(*columns, "updated_at")
    changed_rows = (
        get_latest_per_key(extracts, [key, "extracted_at"], "updated_at")
        .withColumn("before", lag(current).over(_window_by_extract_time(key)))
        .filter(isnotnull("before") & (col("before") != current))
    )
    column_diffs = array(
        *(
            struct(
                lit(column).alias("column_name"),
                col("before")[column].alias("old_value"),
                col(column).alias("new_value"),
            )
            for column in columns
        )
    )
    is_newer = (col("updated_at") > col("before.updated_at")).eqNullSafe(True)
    changes = changed_rows.select(
        key, "extracted_at", inline(column_diffs), is_newer.alias("time_advanced")
    )
    return changes.filter(~col("old_value").eqNullSafe(col("new_value")))


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, with that timestamp in the ``as_of`` column."""
    exploded = history.withColumn("as_of", explode(array(*map(wall_clock, timestamps))))
    return exploded.filter(_is_valid_at("as_of"))


def join_as_of(df: DataFrame, history: DataFrame, key: str, moment: str) -> DataFrame:
    """Left join each row to the version of its key valid at the timestamp in column ``moment``."""
    return join_skewed(df, history, [key], "left", _is_valid_at(moment))


def _is_valid_at(moment: str) -> Column:
    has_not_ended = isnull("valid_to") | (col(moment) < col("valid_to"))
    return (col("valid_from") <= col(moment)) & has_not_ended


def _window_by_extract_time(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("extracted_at")


def _preceding_extracts_window(*keys: str) -> WindowSpec:
    return _window_by_extract_time(*keys).rowsBetween(Window.unboundedPreceding, -1)


def _classify_extract_rows(extracts: DataFrame, key: str) -> DataFrame:
    """Deduplicate each extract by key and label every row with its event type.

    ``stay`` identifies a run of consecutive extracts containing the key (gaps and islands).
    Within a run, the open version's timestamp is the running maximum of ``updated_at``; the
    version is deleted when the run ends.
    """
    next_extracts = create_literal_df(
        extracts.sparkSession,
        pairwise(get_extract_times(extracts)),
        "extracted_at timestamp_ntz, next_extract timestamp_ntz",
    )
    in_next_extract = (
        lead("extracted_at")
        .over(_window_by_extract_time(key))
        .eqNullSafe(col("next_extract"))
    )
    updated_at = col("updated_at")
    open_time = col("open_time")
    event = (
        when(updated_at.isNull(), "skipped")
        .when(count("updated_at").over(_preceding_extracts_window(key)) == 0, "added")
        .when(open_time.isNull(), "returned")
        .when(updated_at > open_time, "updated")
        .otherwise("unchanged")
    )
    is_open = updated_at.isNotNull() | open_time.isNotNull()
    deleted_at = when(is_open, col("missed_at"))
    with_next_extract = join_lookup(extracts, next_extracts, ["extracted_at"])
    return (
        get_latest_per_key(with_next_extract, [key, "extracted_at"], "updated_at")
        .withColumn("missed_at", when(~in_next_extract, col("next_extract")))
        .withColumn("stay", count("missed_at").over(_preceding_extracts_window(key)))
        .withColumn(
            "open_time",
            F.max("updated_at").over(_preceding_extracts_window(key, "stay")),
        )
        .withColumns({"event": event, "is_open": is_open, "deleted_at": deleted_at})
    )
