"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from martforge.functions.text import quoted
from martforge.session import estimate_size_bytes, get_shuffle_partitions

# A single task can easily process a table below this size, regardless of skew.
LEAST_BYTES_TO_SPREAD = 1024 * 1024
# Detecting less frequent keys would require sketches of many megabytes per task.
_MIN_HOT_KEY_SHARE = 1e-4


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return the hash that ``find_hot_keys`` uses to identify a key."""
    return xxhash64(*keys)


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows with the same key, including exact duplicates.

    The salt is a hash of the row and its partition ID, so unlike ``rand()`` it is stable across
    task retries.
    """
    return xxhash64(spark_partition_id(), *map(quoted, df.columns))


def find_frequent_values(df: DataFrame, least_share: float) -> DataFrame:
    """Find each column's values, including null, that occur in at least ``least_share`` of rows.

    All columns must have the same type. The result has ``column_no``, ``value``, an estimated
    ``count``, and the exact row count as ``total``. The estimation error is at most
    ``least_share * total / 4``, and the threshold is lowered by that much to avoid false negatives.

    Each task builds a fixed-size sketch per column. Only the top entries of each sketch are
    summed, which avoids merging all sketches in a single task.
    """
    top_k = math.ceil(4 / least_share)
    max_tracked = math.ceil(24 / least_share)
    sketches = (
        expr(f"approx_top_k({quoted(name)}, {top_k}, {max_tracked})")
        for name in df.columns
    )
    return (
        df.groupBy(spark_partition_id())
        .agg(array(*sketches).alias("sketches"))
        .select(posexplode("sketches").alias("column_no", "entries"))
        .select("column_no", inline("entries").alias("value", "count"))
        .groupBy("column_no", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", lit(df.count()).cast("long"))
        .filter(col("count") >= 0.75 * least_share * col("total"))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each hot key to its number of salt buckets.

    A key is hot if it would fill half an average shuffle partition. Detection scans the key
    columns once without shuffling them. With ``n`` shuffle partitions there are fewer than
    ``4n`` hot keys and ``10n`` buckets, regardless of table size.
    """
    if estimate_size_bytes(df) < LEAST_BYTES_TO_SPREAD:
        return {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashes_df = df.select(key_hash(keys).alias("key"))
    hot_keys = find_frequent_values(
        hashes_df, max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).collect()
    return {
        key: math.ceil(4 * num_partitions * count / total)
        for _, key, count, total in hot_keys
    }
