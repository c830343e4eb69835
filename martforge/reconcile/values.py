"""Detect value-level mismatches that row count checks can miss."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from martforge.functions.business import customer_segment
from martforge.functions.dates import month_start, wall_clock
from martforge.functions.numbers import money_sum_or_zero
from martforge.operators.bags import (
    compare_by_key,
    count_row_occurrences,
    fingerprints,
    join_summaries,
)
from martforge.operators.joins import KeySet, join_lookup
from martforge.operators.rows import union_labelled
from martforge.sources.scratch import materialize

# Maximum groups (about 27 years of days) in the IN filter that lets scans skip all other groups.
_MOST_LISTED_GROUPS = 10_000


def diff_rows(sides: Mapping[str, DataFrame], grouped_by: str) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the two sides.

    Mismatches tend to cluster, for example on the days of a bad load. The sides are therefore
    compared first by one checksum per value of ``grouped_by`` (a date, integer or string column),
    and only the mismatched groups are rescanned.
    """
    group_key = struct(grouped_by).alias("_group")
    summaries = {side: fingerprints(df, [group_key]) for side, df in sides.items()}
    comparison = compare_fingerprints(summaries, ["_group"])
    mismatched_groups = materialize(
        comparison.filter(~col("is_match")).select("_group")
    )
    group_values = [
        row[0][0] for row in mismatched_groups.take(_MOST_LISTED_GROUPS + 1)
    ]

    def filter_to_mismatched_groups(df: DataFrame) -> DataFrame:
        if len(group_values) > _MOST_LISTED_GROUPS:
            keyed_df = df.select("*", group_key)
            return join_lookup(
                keyed_df, mismatched_groups, ["_group"], "left_semi"
            ).drop("_group")
        in_groups = col(grouped_by).isin(
            [value for value in group_values if value is not None]
        )
        return df.filter(
            in_groups | isnull(grouped_by) if None in group_values else in_groups
        )

    candidates = {side: filter_to_mismatched_groups(df) for side, df in sides.items()}
    source_count, target_count = (col(f"{side}_copies") for side in sides)
    return count_row_occurrences(candidates).filter(source_count != target_count)


def join_on_unique_keys(sides: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Join on keys that occur exactly once per side, returning both rows as structs named by side.

    Duplicated keys are excluded before the join to prevent fan-out.
    """
    source, target = (
        df.groupBy(key)
        .agg(first(struct("*")).alias(side), count("*").alias("copies"))
        .filter(col("copies") == 1)
        .drop("copies")
        for side, df in sides.items()
    )
    return source.join(target, key)


def diff_columns(sides: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count matches, mismatches and nulls per column for keys that occur exactly once per side."""
    source, target = sides
    columns = [column for column in sides[source].columns if column != key]

    def build_stats(column: str) -> Column:
        left = col(source)[column]
        right = col(target)[column]
        conditions = {
            "equal_values": left == right,
            "both_null": left.isNull() & right.isNull(),
            f"{source}_null": left.isNull() & right.isNotNull(),
            f"{target}_null": left.isNotNull() & right.isNull(),
            "different_values": left != right,
        }
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return struct(
            lit(column).alias("column_name"), count("*").alias("compared"), *counts
        )

    stats = join_on_unique_keys(sides, key).agg(
        array(*map(build_stats, columns)).alias("tallies")
    )
    return stats.select(inline("tallies"))


def compare_fingerprints(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Join two ``fingerprints`` results and flag matches, without needing the underlying rows."""
    source_checksum, target_checksum = (col(f"{side}_checksum") for side in sides)
    joined_df = join_summaries(sides, keys).fillna(
        0, [f"{side}_count" for side in sides]
    )
    return joined_df.withColumn("is_match", source_checksum.eqNullSafe(target_checksum))


def diff_customers(
    sides: Mapping[str, DataFrame], extracted_at: datetime | None
) -> DataFrame:
    """Return mismatched customer IDs, flagging those changed in the source after the extract."""
    source, target = sides
    is_newer = greatest("created_at", "updated_at") > wall_clock(extracted_at)
    is_stale = (count_if((col(f"{source}_copies") > 0) & is_newer) > 0).alias(
        "explained_by_lag"
    )
    diff_type = (
        when(col(f"{target}_rows") == 0, f"{source}_only")
        .when(col(f"{source}_rows") == 0, f"{target}_only")
        .otherwise("changed")
    )
    mismatches = (
        compare_by_key(sides, "customer_id", [is_stale])
        .filter("differs")
        .drop("differs")
    )
    return mismatches.select(
        "customer_id", diff_type.alias("difference"), *mismatches.columns[1:]
    )


def diff_customer_metrics(
    customers: DataFrame, sides: Mapping[str, DataFrame]
) -> DataFrame:
    """Return customers whose order count or lifetime value differs between the order tables."""
    is_side = {side: col("side") == side for side in sides}
    by_customer = union_labelled(sides, "side").groupBy("customer_id")
    metrics = by_customer.agg(
        *(count_if(is_side[side]).alias(f"{side}_orders") for side in sides),
        *(
            money_sum_or_zero(when(is_side[s], col("order_total"))).alias(f"{s}_value")
            for s in sides
        ),
    )
    source, target = (array(f"{side}_orders", f"{side}_value") for side in sides)
    customer_ids = customers.select("customer_id").distinct()
    mismatches = metrics.filter(source != target).join(
        customer_ids, "customer_id", "left_semi"
    )
    return mismatches.withColumns(
        {f"{side}_segment": customer_segment(col(f"{side}_value")) for side in sides}
    )


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return each distinct order ID with the ``month_start`` of its earliest order date."""
    return orders.groupBy("order_id").agg(
        month_start(F.min("order_date")).alias("month_start")
    )


def audit_sample(
    source: DataFrame, target: DataFrame, per_month: int = 25
) -> DataFrame:
    """Sample ``per_month`` source orders from each month and compare them with the target.

    Orders are ranked by the MD5 hash of their ID, so any system can reproduce the sample. Each
    task keeps only its top-ranked rows per month before the shuffle.
    """
    window = Window.partitionBy("month_start").orderBy(
        md5(col("order_id").cast("string")), "order_id"
    )
    ranked_df = get_order_months(source).withColumn(
        "sample_no", row_number().over(window)
    )
    sample = materialize(ranked_df.filter(col("sample_no") <= per_month))
    sample_keys = KeySet(sample, "order_id")
    sides = {"source": sample_keys.within(source), "target": sample_keys.within(target)}
    outcome = (
        when(col("target_rows") == 0, "missing")
        .when(col("differs"), "different")
        .otherwise("same")
    )
    comparison = sample.join(compare_by_key(sides, "order_id"), "order_id")
    return comparison.select(
        "month_start", "sample_no", "order_id", outcome.alias("outcome")
    )
