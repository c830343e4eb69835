"""Locale-independent string expressions for exact handling of legacy data."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, translate


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column(name: Column | str) -> Column:
    """Quote the identifiers stored in a column, using the same rules as ``quoted``."""
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only. Unicode case mapping would also convert a dotless i to I."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
