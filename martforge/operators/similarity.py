"""Exact edit-distance self-join that avoids an all-pairs comparison within each block.

If two strings are at most k edits apart and the shorter is split into k + 1 segments, one segment
occurs unchanged in the longer string, at one of a few known offsets (Pass-Join: Li, Deng, Wang and
Feng, 2011). Strings are therefore bucketed by segment and compared only within a bucket.

Buckets can still be skewed, for example by a common first name. Removing the shared segment leaves
a matching pair at most k edits apart, so oversized buckets are split again on the segments of the
remaining text. Buckets are never truncated, so no matches are lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from martforge.operators.joins import join_lookup
from martforge.operators.rows import union_all
from martforge.sources.scratch import materialize


def find_similar_pairs(
    texts_df: DataFrame, max_edits: int, bucket_size: int = 64
) -> DataFrame:
    """Return the distinct pairs within each block with an edit distance of 1 to ``max_edits``.

    ``texts_df`` must contain distinct rows of ``block`` and ``text``. The result has ``block``,
    ``text``, ``other_text`` and ``distance``. ``bucket_size`` only affects performance.
    """
    # Emit one entry per candidate match length, from the string's own length down to max_edits
    # shorter. The unshifted entry segmented at its own length is the one indexed for probing.
    entries_df = (
        texts_df.withColumn("surplus", explode(sequence(lit(0), lit(max_edits))))
        .filter(col("surplus") <= F.length("text"))
        .withColumns({"bucket": xxhash64("block"), "rest": col("text")})
        .withColumn("is_indexed", col("surplus") == 0)
    )
    pair_dfs = []
    while True:
        entries_df = _split_buckets(entries_df, max_edits)
        # Indexed strings with at most max_edits characters left all match, so splitting won't help.
        splittable_df = entries_df.filter(
            col("is_indexed") & (F.length("rest") > max_edits)
        )
        sizes_df = splittable_df.groupBy("bucket").count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > bucket_size).select("bucket")
        )
        if oversized_df.isEmpty():
            return union_all([*pair_dfs, _compare(entries_df, max_edits)]).distinct()
        pair_dfs.append(
            _compare(
                join_lookup(entries_df, oversized_df, ["bucket"], "left_anti"),
                max_edits,
            )
        )
        entries_df = materialize(
            join_lookup(entries_df, oversized_df, ["bucket"], "left_semi")
        )


def _split_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode entries into one bucket per segment and shift, removing the segment from ``rest``."""
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")
    # At least one unchanged segment has no more edits than segments on each side of it.
    max_edits_after = max_edits - segment
    shifts = sequence(
        greatest(-segment, length_diff - max_edits_after),
        least(segment, length_diff + max_edits_after),
    )
    length = F.length("rest") - length_diff
    start = floor(length * segment / (max_edits + 1)).cast("int") + shift
    end = floor(length * (segment + 1) / (max_edits + 1)).cast("int") + shift
    segment_text = substr("rest", start + 1, end - start)
    return (
        entries_df.withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .filter((start >= 0) & (end <= F.length("rest")))
        .select(
            "block",
            "text",
            length_diff,
            xxhash64("bucket", length, segment, segment_text).alias("bucket"),
            concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
            (col("is_indexed") & (shift == 0)).alias("is_indexed"),
        )
    )


def _compare(entries_df: DataFrame, max_edits: int) -> DataFrame:
    probe_df = entries_df.select("bucket", "block", "text")
    index_df = entries_df.filter("is_indexed").selectExpr(
        "bucket", "block", "text AS other_text"
    )
    is_ordered = (F.length("text") > F.length("other_text")) | (
        col("text") > col("other_text")
    )
    distance = levenshtein("text", "other_text", max_edits)
    pairs_df = probe_df.join(index_df, ["bucket", "block"]).filter(is_ordered)
    return (
        pairs_df.drop("bucket")
        .withColumn("distance", distance)
        .filter(col("distance") > 0)
    )
