"""Suggest data-quality checks by profiling unloaded legacy tables.

Legacy data is dirty, so a check is suggested when nearly all rows pass it. Each suggestion
reports how many rows were evaluated and how many of them currently fail.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    sqrt,
    struct,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)

from martforge.functions.dates import ntz_to_utc_timestamp
from martforge.functions.numbers import safe_divide
from martforge.migration.forms import Form, is_in_form
from martforge.migration.unload import layouts, unloaded_fields, unloaded_records
from martforge.operators.joins import join_lookup, join_skewed
from martforge.operators.rows import union_all
from martforge.sources.schemas import TABLE_KEY
from martforge.sources.scratch import materialize

_COLUMN_KEY = [*TABLE_KEY, "column_id", "column_name"]
_NUMERIC_FORMS = (Form.INT, Form.BIGINT, Form.DECIMAL, Form.DOUBLE)
_TEMPORAL_FORMS = (Form.DATE, Form.TIMESTAMP)
_IDENTIFIER_FORMS = (Form.INT, Form.BIGINT, Form.TEXT)
_ID_NAME_PATTERN = "(?i:(^|_)(id|key|no|code|sku))$|[a-z](Id|ID|Key|No|Code)$"


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds the data must meet before a check is suggested."""

    least_rows: int = 10
    least_passing_share: float = 0.95
    least_filled_share: float = 0.5
    # Nulls or values rarer than this are treated as data errors.
    fault_share: float = 0.01
    # Treat values as unique by design only if random ones would collide at least this many times.
    least_chance_repeats: float = 3
    most_accepted_values: int = 12
    least_rows_per_accepted_value: int = 5
    # Ranges exclude outliers: values more than this many interdecile ranges outside p10 to p90.
    outlier_spreads: float = 5
    # Confidence multiplier applied when the column name does not fit the suggested check.
    doubtful_name_weight: float = 0.5


def suggest_checks(
    lines: DataFrame,
    dictionary_columns: DataFrame,
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest uniqueness, not-null, accepted-values, range and relationship checks.

    ``check_name`` and the JSON ``settings`` match a check declaration. ``confidence`` is the
    estimated probability that a new row passes. It is reduced for key checks on columns without
    an ID-like name, and for accepted-values or range checks on columns with one. This naming
    heuristic affects nothing else. Values that cannot be converted are ignored.
    """
    is_convertible = is_in_form(
        col("value"), col("form"), col("precision"), col("scale")
    )
    fields = unloaded_fields(lines, dictionary_columns).filter(
        isnull("value") | is_convertible
    )
    value_counts = materialize(
        fields.groupBy(*_COLUMN_KEY, "place", "form", "value").count()
    )
    value_counts = value_counts.withColumn("magnitude", _value_as_double())
    columns = materialize(
        _compute_column_stats(value_counts).filter(
            col("filled") >= thresholds.least_rows
        )
    )
    value_counts = value_counts.filter(isnotnull("value")).drop("place", "form")

    is_key = col("form").isin(*_IDENTIFIER_FORMS) & _is_likely_key(thresholds)
    keys = columns.filter(is_key)
    records = unloaded_records(lines, layouts(dictionary_columns))
    suggestions = [
        _build_suggestions(
            keys, "unique", col("filled"), col("filled") - col("distinct")
        ),
        _suggest_composite_keys(records, columns, thresholds),
        _suggest_not_null(columns, thresholds),
        _suggest_accepted_values(
            value_counts,
            columns.filter(col("form").isin(*_IDENTIFIER_FORMS)),
            thresholds,
        ),
        _suggest_ranges(value_counts, columns.filter(~is_key), thresholds),
        _suggest_relationships(value_counts, keys),
    ]
    rows_checked = col("rows_judged")
    rows_passing = col("rows_judged") - col("rows_failing")
    meets_thresholds = (rows_checked >= thresholds.least_rows) & (
        rows_passing >= thresholds.least_passing_share * rows_checked
    )
    check_name = col("check_name")
    has_id_name = col("column_name").rlike(_ID_NAME_PATTERN)
    is_name_mismatch = when(
        has_id_name, check_name.isin("accepted_values", "in_range")
    ).otherwise(check_name.isin("unique", "relationships"))
    weight = when(is_name_mismatch, thresholds.doubtful_name_weight).otherwise(1.0)
    qualifying = union_all(suggestions).filter(meets_thresholds)
    return qualifying.withColumn(
        "confidence", safe_divide(rows_passing + 1, rows_checked + 2) * weight
    )


def _value_as_double() -> Column:
    """Convert a numeric or temporal value to a double; return null for any other value."""
    value, form = col("value"), col("form")
    epoch_micros = unix_micros(ntz_to_utc_timestamp(value.try_cast("timestamp_ntz")))
    return when(form.isin(*_NUMERIC_FORMS), value.try_cast("double")).when(
        form.isin(*_TEMPORAL_FORMS), epoch_micros
    )


def _compute_column_stats(value_counts: DataFrame) -> DataFrame:
    """Compute column stats. ``deciles`` uses distinct values, so a common sentinel counts once."""
    return value_counts.groupBy(*_COLUMN_KEY, "place", "form").agg(
        F.sum("count").alias("rows"),
        F.sum(when(isnotnull("value"), col("count"))).alias("filled"),
        count("value").alias("distinct"),
        percentile_approx("magnitude", [0.1, 0.9]).alias("deciles"),
        (F.max("magnitude") - F.min("magnitude") + 1).alias("span"),
    )


def _is_likely_key(thresholds: SuggestionThresholds) -> Column:
    """Test whether a column is nearly unique and unlikely to be so by chance.

    A few numbers from a wide range can all be distinct by chance, as foreign keys often are.
    """
    non_null_count = col("filled").cast("double")
    expected_collisions = (
        non_null_count * (non_null_count - 1) / 2 / coalesce("span", non_null_count)
    )
    is_nearly_unique = col("distinct") >= thresholds.least_passing_share * col("rows")
    return is_nearly_unique & (expected_collisions >= thresholds.least_chance_repeats)


def _suggest_composite_keys(
    records: DataFrame, columns: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Suggest composite keys from any pair of a table's columns with suitable cardinalities.

    Neither column may be unique alone. The pair needs enough combinations to identify every row,
    but few enough that random values would produce duplicates above the normal error rate. The
    actual duplicate count must be far below that expectation.
    """
    row_count = col("rows")
    distinct_count = col("distinct")
    min_share = thresholds.least_passing_share
    key_parts = columns.filter(
        col("form").isin(*_IDENTIFIER_FORMS, Form.DATE)
        & (col("filled") >= min_share * row_count)
        & (distinct_count < min_share * row_count)
    )
    other_parts = key_parts.select(
        *TABLE_KEY, struct("place", "column_name", distinct_count).alias("partner")
    )
    combinations = distinct_count.cast("double") * col("partner.distinct")
    expected_collisions = row_count + combinations * expm1(-row_count / combinations)
    min_collisions = greatest(
        lit(thresholds.least_chance_repeats), thresholds.fault_share * row_count
    )
    candidates = materialize(
        key_parts.join(other_parts, list(TABLE_KEY))
        .filter(
            (col("place") < col("partner.place"))
            & (combinations >= min_share * row_count)
        )
        .filter(expected_collisions >= min_collisions)
        .select(
            *_COLUMN_KEY, "place", "partner", expected_collisions.alias("by_chance")
        )
    )
    first, second = (get("fields", position) for position in ("place", "partner.place"))
    pair_key = [*_COLUMN_KEY, "partner", "by_chance"]
    pair_stats = (
        join_lookup(
            records.select(*TABLE_KEY, "fields"), candidates, TABLE_KEY, "inner"
        )
        .filter((first != "") & (second != ""))
        .groupBy(*pair_key, first.alias("first"), second.alias("second"))
        .count()
        .groupBy(*pair_key)
        .agg(
            F.sum("count").alias("filled"),
            (F.sum("count") - count("*")).alias("repeats"),
        )
        .filter(col("repeats") * thresholds.least_chance_repeats < col("by_chance") - 1)
    )
    other_columns = array("partner.column_name")
    return _build_suggestions(
        pair_stats, "unique", col("filled"), col("repeats"), together_with=other_columns
    )


def _suggest_not_null(
    columns: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Suggest not-null checks for columns with few or no nulls.

    Other mostly populated columns get a conservative lower bound on their non-null proportion.
    """
    row_count = col("rows")
    non_null_count = col("filled")
    fill_rate = safe_divide(non_null_count, row_count)
    is_complete = fill_rate > 1 - thresholds.fault_share
    lower_bound = (
        floor((fill_rate - 3 * sqrt(fill_rate * (1 - fill_rate) / row_count)) * 100)
        / 100
    )
    mostly_complete = columns.filter(
        ~is_complete & (lower_bound >= thresholds.least_filled_share)
    )
    return _build_suggestions(
        columns.filter(is_complete), "not_null", row_count, row_count - non_null_count
    ).unionByName(
        _build_suggestions(
            mostly_complete, "not_null_proportion", row_count, at_least=lower_bound
        )
    )


def _suggest_accepted_values(
    value_counts: DataFrame, columns: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Suggest accepted values for columns with few common values, regardless of rare ones."""
    frequency = col("count")
    non_null_count = col("filled")
    num_accepted = size("common")
    is_common = (frequency > 1) & (frequency >= thresholds.fault_share * non_null_count)
    accepted_values = (
        join_lookup(
            value_counts,
            columns.select(*_COLUMN_KEY, non_null_count),
            _COLUMN_KEY,
            "inner",
        )
        .groupBy(*_COLUMN_KEY, non_null_count)
        .agg(
            array_sort(collect_list(when(is_common, col("value")))).alias("common"),
            zeroifnull(F.sum(when(~is_common, frequency))).alias("rare"),
        )
        .filter(num_accepted <= thresholds.most_accepted_values)
        .filter(
            non_null_count >= num_accepted * thresholds.least_rows_per_accepted_value
        )
    )
    return _build_suggestions(
        accepted_values,
        "accepted_values",
        non_null_count,
        col("rare"),
        values=col("common"),
    )


def _suggest_ranges(
    value_counts: DataFrame, columns: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    """Suggest ranges from the min and max non-outlier values, counting outlier rows as failures."""
    p10 = col("deciles")[0]
    p90 = col("deciles")[1]
    margin = thresholds.outlier_spreads * (p90 - p10)
    is_inlier = col("magnitude").between(p10 - margin, p90 + margin)
    sortable_inlier = when(is_inlier, struct("magnitude", "value"))
    range_columns = columns.filter(isnotnull("deciles")).select(
        *_COLUMN_KEY, "filled", "deciles"
    )
    ranges = (
        join_lookup(value_counts, range_columns, _COLUMN_KEY, "inner")
        .groupBy(*_COLUMN_KEY, "filled")
        .agg(
            F.min(sortable_inlier)["value"].alias("least"),
            F.max(sortable_inlier)["value"].alias("greatest"),
            zeroifnull(F.sum(when(~is_inlier, col("count")))).alias("outside"),
        )
    )
    bounds = {"at_least": col("least"), "at_most": col("greatest")}
    return _build_suggestions(
        ranges, "in_range", col("filled"), col("outside"), **bounds
    )


def _suggest_relationships(value_counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Test each column as a foreign key to the same-named key, if its database has exactly one.

    One candidate parent per name keeps the cost linear. A name that is a key in several tables is
    treated as an auto-increment column, whose values overlap by coincidence.
    """
    name_key = ["database_name", "column_name"]
    parent_candidates = keys.groupBy(*name_key).agg(
        F.min("table_name").alias("parent"), count("*").alias("n")
    )
    parents = materialize(parent_candidates.filter(col("n") == 1))
    matched_values = join_lookup(value_counts, parents, name_key, "inner")
    is_parent = col("table_name") == col("parent")
    parent_values = (
        matched_values.filter(is_parent)
        .select(*name_key, "value", lit(True).alias("known"))
        .distinct()
    )
    orphan_counts = (
        join_skewed(
            matched_values.filter(~is_parent),
            parent_values,
            [*name_key, "value"],
            "left",
        )
        .groupBy(*_COLUMN_KEY, "parent")
        .agg(
            F.sum("count").alias("filled"),
            zeroifnull(F.sum(when(isnull("known"), col("count")))).alias("orphans"),
        )
    )
    settings = {"to": col("parent"), "field": col("column_name")}
    return _build_suggestions(
        orphan_counts, "relationships", col("filled"), col("orphans"), **settings
    )


def _build_suggestions(
    columns: DataFrame,
    check_name: str,
    rows_checked: Column,
    rows_failing: Column | int = 0,
    **settings: Column
) -> DataFrame:
    return columns.select(
        *_COLUMN_KEY,
        lit(check_name).alias("check_name"),
        to_json(struct(*(v.alias(name) for name, v in settings.items()))).alias(
            "settings"
        ),
        rows_checked.alias("rows_judged"),
        lit(rows_failing).cast("bigint").alias("rows_failing"),
    )
