"""Exact deduplication that resolves hot keys before shuffling to avoid skew.

A Misra-Gries sketch finds candidate hot digests, which are then counted exactly. The id to keep
for each confirmed hot digest is broadcast, so its duplicates are resolved map-side. The remaining
digests are shuffled, and none accounts for more than ``hot_fraction`` of the rows.

Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Exactly one
row per group is kept: the one with the largest ``doc_id``. Null ids rank lowest, and ties are
broken arbitrarily. The full text is hashed, empty input produces no rows, and other columns are
ignored regardless of name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lower,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)

from martforge.functions.text import ascii_lower
from martforge.llm.corpus import document_id, or_empty
from martforge.operators.skew import find_frequent_values
from martforge.sources.scratch import materialize

HOT_KEY_FRACTION = 1e-3


def find_duplicate_groups(
    docs: DataFrame, hot_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    digests = _compute_row_digests(docs)
    joined_df = digests.join(
        broadcast(_find_hot_groups(digests, hot_fraction)), "text_sha256", "left"
    )
    window = Window.partitionBy("text_sha256")
    hot_df = joined_df.filter(col("group_size").isNotNull())
    cold_df = joined_df.filter(col("group_size").isNull()).withColumns(
        {"winner": F.max("member").over(window), "group_size": count("*").over(window)}
    )
    return hot_df.unionByName(cold_df).select(
        "member.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("member") == col("winner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Deduplicate by text, preserving all columns. Hot keys are filtered before the shuffle."""
    hot_groups = broadcast(_find_hot_groups(_compute_row_digests(docs), hot_fraction))
    window = Window.partitionBy("text_sha256").orderBy(col("doc_id").desc_nulls_last())
    return (
        docs.select(struct("*").alias("doc"), document_id(), _text_digest())
        .join(hot_groups, "text_sha256", "left")
        .filter(col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id")))
        .withColumn("place", row_number().over(window))
        .filter(col("place") == 1)
        .select("doc.*")
    )


def _text_digest() -> Column:
    text = or_empty("text")
    # On ASCII text, F.lower is equivalent to ascii_lower and several times faster.
    lowered = when(octet_length(text) == length(text), lower(text))
    return sha2(lowered.otherwise(ascii_lower(text)), 256).alias("text_sha256")


def _compute_row_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's digest with a unique row id to break ties on ``doc_id``."""
    member = struct(document_id(), monotonically_increasing_id().alias("row"))
    return materialize(docs.select(member.alias("member"), _text_digest()))


def _find_hot_groups(digests: DataFrame, hot_fraction: float) -> DataFrame:
    """Find groups with over ``hot_fraction`` of the rows; fewer than ``1 / hot_fraction`` exist."""
    hashed_df = digests.withColumn("tag", xxhash64("text_sha256"))
    # Each task keeps a Misra-Gries sketch (Anderson et al., 2017), and no task merges them all.
    # The sketches have no false negatives and yield fewer than 2 / hot_fraction candidates.
    candidates = find_frequent_values(hashed_df.select("tag"), hot_fraction).select(
        col("value").alias("tag")
    )
    return materialize(
        hashed_df.join(broadcast(candidates), "tag", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("member").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > hot_fraction * digests.count())
    )
