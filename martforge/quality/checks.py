"""Data quality check types. Nulls only fail checks that explicitly test for them.

Each check returns its failing records through ``violations``. For batched execution it also
defines how to count them: as a single table aggregate, or from per-value row counts (``tallies``).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    when,
)

from martforge.functions.business import EMAIL_PATTERN, has_invalid_total
from martforge.functions.numbers import non_null_ratio
from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize

RelationReader = Callable[[str], DataFrame]


class ValueCountSpec(NamedTuple):
    """A specification for counting the rows of ``table`` per non-null ``value``.

    Rows count as checked rows, or as reference (parent table) rows if ``vouches`` is set.
    """

    table: str
    value: Column
    vouches: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one column of a relation. Each type has a ``name`` for reports."""

    table: str
    column: str

    @abstractmethod
    def violations(self, read_relation: RelationReader) -> DataFrame:
        """Return the violations. The check passes if the result is empty."""

    def columns_read(self) -> set[str] | None:
        """Return the columns of ``table`` that the check depends on, or None if unknown."""
        return {self.column}


class TableCheck(Check):
    """A check whose failures are counted without grouping the table."""

    @abstractmethod
    def failure_count(self) -> Column:
        """Return an aggregate expression that counts the table's violations."""


class ValueCheck(Check):
    """A check that requires row counts grouped by value."""

    @abstractmethod
    def tallies(self) -> list[ValueCountSpec]:
        """Return the value count specs needed to count violations."""

    @abstractmethod
    def failures(self, row_count: Column, reference_count: Column) -> Column:
        """Return the number of violations for one value, given its row and reference counts."""


class RowCheck(TableCheck):
    """A check that evaluates each row independently and counts one failure per invalid row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for invalid rows."""

    def violations(self, read_relation: RelationReader) -> DataFrame:
        return read_relation(self.table).filter(self.is_broken())

    def failure_count(self) -> Column:
        return count_if(self.is_broken())


class NotNull(RowCheck):
    """Values must not be null. Empty strings are allowed."""

    name = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)


class EmailFormat(RowCheck):
    """Values must match the email address pattern."""

    name = "email_format"

    def is_broken(self) -> Column:
        return ~col(self.column).rlike(EMAIL_PATTERN)


class PositiveTotal(RowCheck):
    """Orders must have a positive total unless they are cancelled."""

    name = "positive_total"

    def is_broken(self) -> Column:
        return has_invalid_total(self.column)

    def columns_read(self) -> set[str]:
        return {self.column, "order_status"}


@dataclass(frozen=True)
class InRange(RowCheck):
    """Values must be between ``at_least`` and ``at_most``, inclusive."""

    at_least: object
    at_most: object
    name = "in_range"

    def is_broken(self) -> Column:
        return ~col(self.column).between(self.at_least, self.at_most)


@dataclass(frozen=True)
class Rule(RowCheck):
    """A custom check that fails rows matching the SQL predicate ``fails_when``."""

    name: str
    fails_when: str

    def is_broken(self) -> Column:
        return expr(self.fails_when)

    def columns_read(self) -> None:
        return None


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Fails once for each duplicated key. Set ``together_with`` to check a composite key."""

    together_with: Sequence[str] = ()
    name = "unique"

    def violations(self, read_relation: RelationReader) -> DataFrame:
        key_cols = [self.column, *self.together_with]
        non_null_df = read_relation(self.table).dropna(subset=key_cols)
        return _count_per_value(non_null_df, *key_cols).filter(col("n_records") > 1)

    def tallies(self) -> list[ValueCountSpec]:
        key = col(self.column)
        for column in self.together_with:
            # Length-prefix each extra part to avoid collisions. Any null part makes the key null.
            key_part = col(column).cast("string")
            key = concat(length(key_part), lit(":"), key_part, key.cast("string"))
        return [ValueCountSpec(self.table, key)]

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return when(row_count > 1, 1)

    def columns_read(self) -> set[str]:
        return {self.column, *self.together_with}


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Fails once for each distinct value that is not in ``values``."""

    values: Sequence
    name = "accepted_values"

    def violations(self, read_relation: RelationReader) -> DataFrame:
        return _count_per_value(
            read_relation(self.table).filter(self._is_other()), self.column
        )

    def tallies(self) -> list[ValueCountSpec]:
        return [ValueCountSpec(self.table, when(self._is_other(), col(self.column)))]

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return lit(1)

    def _is_other(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """A referential integrity check against column ``field`` of the parent table ``to``.

    Fails once per orphaned row. The two columns must have the same type, or both be integers.
    """

    to: str
    field: str
    name = "relationships"

    def missing_values(self, read_relation: RelationReader) -> DataFrame:
        """Return the distinct orphaned keys. Only keys are shuffled, deduplicated per task."""
        child_keys_df = (
            read_relation(self.table).select(self.column).dropna().distinct()
        )
        parent_keys_df = (
            read_relation(self.to).select(col(self.field).alias(self.column)).distinct()
        )
        return child_keys_df.join(parent_keys_df, self.column, "left_anti")

    def violations(self, read_relation: RelationReader) -> DataFrame:
        orphan_keys_df = materialize(self.missing_values(read_relation))
        return join_lookup(
            read_relation(self.table), orphan_keys_df, [self.column], "left_semi"
        )

    def tallies(self) -> list[ValueCountSpec]:
        return [
            ValueCountSpec(self.table, col(self.column)),
            ValueCountSpec(self.to, col(self.field), vouches=True),
        ]

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return when(reference_count == 0, row_count)


@dataclass(frozen=True)
class NotNullProportion(TableCheck):
    """Fails once if the non-null ratio is below ``at_least``. An empty table passes."""

    at_least: float = 0.95
    name = "not_null_proportion"

    def violations(self, read_relation: RelationReader) -> DataFrame:
        return find_sparse_columns(
            read_relation(self.table).select(self.column), self.at_least
        )

    def failure_count(self) -> Column:
        return (
            when(non_null_ratio(self.column) < self.at_least, 1)
            .otherwise(0)
            .cast("bigint")
        )


def find_sparse_columns(df: DataFrame, min_ratio: float) -> DataFrame:
    """Return the columns whose non-null ratio is below ``min_ratio``, using a single scan."""
    ratios_df = df.agg(*(non_null_ratio(column).alias(column) for column in df.columns))
    unpivoted_df = ratios_df.unpivot(
        [], df.columns, "column_name", "not_null_proportion"
    )
    return unpivoted_df.filter(col("not_null_proportion") < min_ratio)


def _count_per_value(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"))
