"""Parse data quality checks from TOML declarations.

Each section names a relation. Each entry maps a check type to either a list of columns or,
for configurable checks, a table of settings per column::

    [fact_orders]
    not_null = ["order_id", "order_date"]
    not_null_proportion.order_total = { at_least = 0.99 }
    rule.updated_at = { name = "ordered_times", fails_when = "updated_at < created_at" }
"""

import tomllib
from importlib import resources

from martforge.errors import ConfigurationError
from martforge.quality import checks

CHECK_TYPES: dict[str, type[checks.Check]] = {
    "unique": checks.Unique,
    "not_null": checks.NotNull,
    "not_null_proportion": checks.NotNullProportion,
    "accepted_values": checks.AcceptedValues,
    "in_range": checks.InRange,
    "relationships": checks.Relationship,
    "email_format": checks.EmailFormat,
    "positive_total": checks.PositiveTotal,
    "rule": checks.Rule,
}


def parse_checks(toml_text: str) -> list[checks.Check]:
    """Parse checks from a TOML string, in declaration order."""
    return [
        _build_check(
            check_type,
            table,
            column,
            {} if isinstance(columns, list) else columns[column],
        )
        for table, table_checks in tomllib.loads(toml_text).items()
        for check_type, columns in table_checks.items()
        for column in columns
    ]


def warehouse_checks() -> list[checks.Check]:
    """Load the default checks for the warehouse's sources, staging views and marts."""
    return parse_checks(
        resources.files(__package__).joinpath("warehouse_checks.toml").read_text()
    )


def _build_check(
    check_type: str, table: str, column: str, settings: dict
) -> checks.Check:
    if check_type not in CHECK_TYPES:
        raise ConfigurationError(
            f"{table}.{column}: unknown kind of check {check_type!r}"
        )
    try:
        return CHECK_TYPES[check_type](table, column, **settings)
    except TypeError as error:
        raise ConfigurationError(
            f"{table}.{column}: bad settings for {check_type}: {error}"
        ) from error
