"""Row-level transformations: unions, deduplication, null filling and timestamp normalization."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct

from martforge.errors import ConfigurationError
from martforge.functions.dates import TIMESTAMP_CONVERSION_SQL
from martforge.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, plus any ``aggregates``.

    Ties are broken by the highest values of the remaining columns in schema order, with nulls
    lowest, so the result is deterministic. Partial aggregation reduces hot keys before the shuffle.
    """
    aggregates = aggregates or {}
    other_cols = [column for column in df.columns if column not in (*keys, version_col)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(version_col, *other_cols)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    output_cols = [
        column if column in keys else f"_row.{column}" for column in df.columns
    ]
    return latest_df.select(*output_cols, *aggregates)


def fill_nulls(
    df: DataFrame, defaults: Mapping[str, object], count_as: str | None = None
) -> DataFrame:
    """Replace nulls with each column's default, either a literal or a column expression.

    If ``count_as`` is set, add a column of that name with the number of values filled per row.
    """
    if unknown_cols := [column for column in defaults if column not in df.columns]:
        raise ConfigurationError(
            f"cannot fill unknown columns: {', '.join(unknown_cols)}"
        )
    if missing_defaults := [
        column for column, default in defaults.items() if default is None
    ]:
        raise ConfigurationError(
            f"no default is declared for: {', '.join(missing_defaults)}"
        )
    fill_exprs = {
        column: coalesce(column, lit(default)) for column, default in defaults.items()
    }
    if count_as:
        fill_flags = (
            isnull(column) & expr.isNotNull() for column, expr in fill_exprs.items()
        )
        df = df.withColumn(
            count_as, sum((flag.cast("int") for flag in fill_flags), lit(0))
        )
    return df.withColumns(fill_exprs)


def normalize_timestamps(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert legacy string and zoned timestamps to UTC ``timestamp_ntz``. Invalid strings fail."""
    for column, spark_type in df.dtypes:
        if column in columns and spark_type in TIMESTAMP_CONVERSION_SQL:
            df = df.withColumn(
                column,
                F.expr(TIMESTAMP_CONVERSION_SQL[spark_type].format(quoted(column))),
            )
    return df
