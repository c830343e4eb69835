"""Run any number of checks as one Spark query.

All row-level checks on a table run in one aggregation, which shuffles only partial sums. Key and
value checks share a second scan of just their columns and one group-by on check and value. The
checked tables are never joined, and hot values are pre-aggregated before the shuffle. Equivalent
checks are deduplicated and run once.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from martforge.errors import ConfigurationError
from martforge.operators.rows import union_all
from martforge.outcome import Outcome, pass_if
from martforge.quality.checks import (
    Check,
    RelationReader,
    Relationship,
    TableCheck,
    ValueCountSpec,
    ValueCheck,
)
from martforge.session import create_literal_df
from martforge.sources.tables import Table

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class PassthroughView(NamedTuple):
    """A view with the same rows as its ``source`` that modifies only the ``changed`` columns."""

    source: str
    changed: Collection[str]


PassthroughViews = Mapping[str, PassthroughView]


def count_failures(
    read_relation: RelationReader,
    checks: Sequence[Check],
    views: PassthroughViews | None = None,
) -> DataFrame:
    """Return one row per check, with its ``failures`` count and ``status``."""
    if not checks:
        raise ConfigurationError("no checks are declared")
    read_relation = cache(read_relation)
    pushed_checks = [_push_down_check(check, views or {}) for check in checks]
    check_ids = [pushed_checks.index(check) for check in pushed_checks]
    distinct_checks = {check_id: pushed_checks[check_id] for check_id in check_ids}
    failure_counts = union_all(
        [
            *_run_table_checks(read_relation, distinct_checks),
            *_run_value_checks(read_relation, distinct_checks),
        ]
    )
    check_metadata = create_literal_df(
        failure_counts.sparkSession,
        [
            (n, c.table, c.column, c.name)
            for n, c in zip(check_ids, checks, strict=True)
        ],
        "check_no int, table_name string, column_name string, check_name string",
    )
    results = (
        check_metadata.join(failure_counts, "check_no", "left")
        .drop("check_no")
        .fillna(0, ["failures"])
    )
    return results.withColumn("status", pass_if(col("failures") == 0))


def run_suite(
    read_relation: RelationReader,
    checks: Sequence[Check],
    results_table: Table,
    views: PassthroughViews | None = None,
) -> Outcome:
    """Run all checks without stopping on failures, and publish their results."""
    results_table.replace(count_failures(read_relation, checks, views))
    return Outcome("data checks", results_table.read())


def _push_down_check(check: Check, views: PassthroughViews) -> Check:
    """Push a check down from passthrough views to their sources where the result cannot change."""

    def resolve_source(table: str, columns: set[str] | None) -> str:
        view = views.get(table)
        return (
            view.source
            if view and columns and columns.isdisjoint(view.changed)
            else table
        )

    if isinstance(check, Relationship):
        check = replace(check, to=resolve_source(check.to, {check.field}))
    return replace(check, table=resolve_source(check.table, check.columns_read()))


def _run_table_checks(
    read_relation: RelationReader, checks: Mapping[int, Check]
) -> Iterator[DataFrame]:
    aggs_by_table = defaultdict(list)
    for check_id, check in checks.items():
        if isinstance(check, TableCheck):
            fields = lit(check_id).alias("check_no"), check.failure_count().alias(
                "failures"
            )
            aggs_by_table[check.table].append(struct(*fields))
    for table, aggs in aggs_by_table.items():
        yield read_relation(table).agg(array(*aggs).alias("results")).select(
            inline("results")
        )


def _run_value_checks(
    read_relation: RelationReader, checks: Mapping[int, Check]
) -> Iterator[DataFrame]:
    checked_count = col("suspects")
    reference_count = col("witnesses")
    check_no = col("check_no")
    specs_by_table = defaultdict(list)
    failure_exprs = []
    for check_id, check in checks.items():
        if isinstance(check, ValueCheck):
            failure_exprs.append(
                when(
                    check_no == check_id, check.failures(checked_count, reference_count)
                )
            )
            for spec in check.tallies():
                specs_by_table[spec.table].append((check_id, spec))
    if specs_by_table:
        yield (
            union_all(
                _explode_check_values(read_relation(table), specs)
                for table, specs in specs_by_table.items()
            )
            .groupBy(check_no, "number", "text")
            .agg(
                count_if(~col("vouches")).alias("suspects"),
                count_if("vouches").alias("witnesses"),
            )
            .groupBy(check_no)
            .agg(F.sum(coalesce(*failure_exprs)).alias("failures"))
        )


def _explode_check_values(
    df: DataFrame, specs: list[tuple[int, ValueCountSpec]]
) -> DataFrame:
    """Emit one row per input row and spec with a non-null value, as ``number`` or ``text``.

    Keys make up most of the volume and are much cheaper to group as integers than as strings.
    """
    values = df.select(
        *(spec.value.alias(f"value_{n}") for n, (_, spec) in enumerate(specs))
    )
    spec_index = col("place")
    cases_by_type = {"bigint": [], "string": []}
    for n, (column, spark_type) in enumerate(values.dtypes):
        target_type = "bigint" if spark_type in _INTEGER_TYPES else "string"
        cases_by_type[target_type].append(
            when(spec_index == n, col(column).cast(target_type))
        )
    int_value, text_value = (
        coalesce(*cases_by_type[dtype], lit(None).cast(dtype))
        for dtype in cases_by_type
    )
    exploded = values.withColumn("place", explode(lit(list(range(len(specs)))))).select(
        lit([check_id for check_id, _ in specs])[spec_index].alias("check_no"),
        int_value.alias("number"),
        text_value.alias("text"),
        lit([spec.vouches for _, spec in specs])[spec_index].alias("vouches"),
    )
    return exploded.dropna(how="all", subset=["number", "text"])
