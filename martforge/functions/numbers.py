"""Numeric expressions for monetary sums, ratios, percentages and cardinality sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    rint,
    try_divide,
    when,
    zeroifnull,
)

MONEY_TOTAL_TYPE = "decimal(20,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def non_null_ratio(column: Column | str) -> Column:
    """Return the fraction of rows with a non-null value, or null for empty input."""
    return safe_divide(count(column), count("*"))


def percent_diff(source: Column, target: Column) -> Column:
    """Return the percent change from ``source`` to ``target``, rounded half-even to two decimals.

    If ``source`` is 0, the result is 0 when ``target`` is also 0 and infinity when it is nonzero.
    """
    return (
        when((source == 0) & (target == 0), 0.0)
        .when((source == 0) & (target != 0), float("inf"))
        .otherwise(rint(safe_divide(target - source, source) * 100 * 100) / 100)
    )


def distinct_sketch(id_col: Column | str) -> Column:
    """Aggregate IDs into a mergeable HyperLogLog sketch (at most 16 KB, 0.8% standard error)."""
    return hll_sketch_agg(id_col, 14)
