"""Shared corpus helpers for reading tables, counting words and joining decisions to documents.

Operators take documents with ``doc_id`` and ``text``. Null text is treated as empty. Ids may be
null or duplicated, and other columns may have any name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join ``key`` from the id and a hash of the text and ``extra_cols``."""
    content_hash = xxhash64(*map(or_empty, ("text", *extra_cols)))
    return struct(document_id(), content_hash.alias("content")).alias("key")


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and join it to ``decisions``, which is unique by ``key``.

    Decisions should list exceptions only: if their measured size is small enough to broadcast, no
    text is shuffled.
    """
    keyed_df = docs.select(struct("*").alias("doc"), key)
    return join_lookup(keyed_df, materialize(decisions), ["key"], how)
