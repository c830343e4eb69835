"""Skew-tolerant joins that check the size of a DataFrame before broadcasting it."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from martforge.operators.skew import find_hot_keys, key_hash, row_salt
from martforge.session import create_literal_df, estimate_size_bytes

BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024


def join_skewed(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional ``condition``, salting any hot keys in ``df``.

    Each hot key's rows are spread across salt buckets, and only the matching rows of ``other``
    are replicated, once per bucket. ``how`` must be inner, left, left_semi or left_anti. Hot key
    detection scans the key columns of ``df`` once. If that is expensive, pass a cheaper DataFrame
    with the same keys as ``keys_in``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    schema = df.schema.toNullable()
    other = other.withColumns(
        {key: col(key).cast(schema[key].dataType) for key in keys}
    )
    if hot_keys := find_hot_keys(df if keys_in is None else keys_in, keys):
        hot_keys_df = broadcast(
            create_literal_df(
                df.sparkSession, hot_keys.items(), "_hot long, _parts int"
            )
        )
        is_hot = key_hash(keys) == col("_hot")
        num_buckets = coalesce("_parts", lit(1))
        salt = (
            when(num_buckets > 1, pmod(row_salt(df), num_buckets))
            .otherwise(0)
            .cast("int")
        )
        all_salts = explode(sequence(lit(0), num_buckets - 1))
        df = df.join(hot_keys_df, is_hot, "left").select(
            *df.columns, salt.alias("_salt")
        )
        other = other.join(hot_keys_df, is_hot, "left").select(
            *other.columns, all_salts.alias("_salt")
        )
        keys = [*keys, "_salt"]
    return _join(df, other, keys, how, condition).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup table, falling back to a salted shuffle join if it is too large."""
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how)
    return join_skewed(df, lookup_df, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the row count and byte size limits for broadcasting."""
    if (
        estimate_size_bytes(df) > BROADCAST_THRESHOLD_BYTES
        and df.count() > BROADCAST_ROWS
    ):
        return False
    row_bytes = octet_length(to_json(struct("*")))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return (
        row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_THRESHOLD_BYTES
    )


def _join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join with an optional extra condition, preserving the column order of ``df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = reduce(
        and_, (col(key) == col(alias) for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return df.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


class KeySet:
    """A batch's keys, with their count and range computed once to filter large tables cheaply.

    Small sets are broadcast, so the table is scanned but not shuffled. Large sets use a salted
    shuffle join, in which case callers should select only the columns they need from the table.
    """

    def __init__(self, batch_df: DataFrame, key: str):
        self.key = key
        self._ids = batch_df.select(key)
        row_count, self._low, self._high = batch_df.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        self._is_small = row_count <= BROADCAST_ROWS

    def including(self, other: DataFrame) -> "KeySet":
        """Return a new set that also contains the keys of ``other``."""
        return KeySet(self._ids.union(other.select(self.key)), self.key)

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, skipping files outside the key range."""
        in_range = col(self.key).between(lit(self._low), lit(self._high))
        return self._probe(df.filter(in_range), "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return _join(df, broadcast(self._ids), [self.key], how)
        return join_skewed(df, self._ids.distinct(), [self.key], how)
