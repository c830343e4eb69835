"""Compare DataFrames as multisets of rows, using null-safe equality and counting duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    md5,
    when,
    xxhash64,
)

from martforge.functions.text import quoted
from martforge.operators.rows import union_all


def join_summaries(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join summaries that have one row per key, naming the output columns ``<side>_<column>``.

    Equivalent to a null-safe full outer join. A side's columns are null where it lacks the key.
    """
    measures = [
        column for column in next(iter(sides.values())).columns if column not in keys
    ]
    pivot_exprs = [
        F.max(when(col("_side") == index, col(measure))).alias(f"{side}_{measure}")
        for measure in measures
        for index, side in enumerate(sides)
    ]
    return _union_sides(sides).groupBy(*keys).agg(*pivot_exprs)


def count_row_occurrences(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with its occurrence count per side, as ``<side>_copies``.

    Uses one shuffle and no join. Duplicates are partially aggregated before the shuffle.
    """
    columns = map(quoted, next(iter(sides.values())).columns)
    count_exprs = [
        count_if(col("_side") == index).alias(f"{side}_copies")
        for index, side in enumerate(sides)
    ]
    return _union_sides(sides).groupBy(*columns).agg(*count_exprs)


def compare_by_key(
    sides: Mapping[str, DataFrame], key: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compare two sides' rows per key, returning ``<side>_rows`` counts and a ``differs`` flag.

    ``aggregates`` are computed per key over the output of ``count_row_occurrences``.
    """
    left_count, right_count = (col(f"{side}_copies") for side in sides)
    row_counts = [F.sum(f"{side}_copies").alias(f"{side}_rows") for side in sides]
    differs = bool_or(left_count != right_count).alias("differs")
    return (
        count_row_occurrences(sides).groupBy(key).agg(*row_counts, differs, *aggregates)
    )


def fingerprints(rows: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Compute the row ``count`` and an order-independent ``checksum`` for each group.

    The checksum uses the exact sums of two 64-bit row hashes, since XOR would cancel out pairs of
    duplicate rows. Spark's hash skips nulls, so each value is hashed with a null flag.
    """
    hash_inputs = [
        expr for name in map(quoted, rows.columns) for expr in (isnull(name), name)
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    checksum = md5(concat_ws(":", count("*"), *hash_sums))
    return rows.groupBy(*keys).agg(
        count("*").alias("count"), checksum.alias("checksum")
    )


def fingerprints_match(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two fingerprints match, scanning each input once without shuffling its rows."""
    fingerprints_df = fingerprints(left_df).unionByName(
        fingerprints(right_df.select(*map(quoted, left_df.columns)))
    )
    left_fingerprint, right_fingerprint = fingerprints_df.collect()
    return left_fingerprint == right_fingerprint


def _union_sides(sides: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("_side", lit(i)) for i, df in enumerate(sides.values())
    )
