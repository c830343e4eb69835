import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from martforge.operators.bags import count_row_occurrences
from martforge.reconcile import counts, queries, sql
from martforge.reconcile.repair import get_repair_log
from martforge.session import create_literal_df
from martforge.sources.readers import read_source
from martforge.sources.schemas import ORDERS
from martforge.sources.tables import Table
from martforge.warehouse.environments import read_orders_by_environment
from tests.support import (
    NOON,
    assert_matches_sql,
    to_multiset,
    order,
    get_physical_plan,
    run_sql,
    stopped_before_publishing,
    write_tables,
)


def compare(spark, counts_by_table: dict, **options):
    count_dfs = {
        side: create_literal_df(
            spark,
            [
                (name, pair[i])
                for name, pair in counts_by_table.items()
                if pair[i] is not None
            ],
            "table_name string, record_count long",
        )
        for i, side in enumerate(("old", "new"))
    }
    return counts.reconcile_counts(count_dfs, **options)


def test_diff_percentage_is_rounded_before_tolerance_check(spark):
    cases = [
        (0, 0, 0.0, "PASS"),
        (0, 5, math.inf, "FAIL"),
        (5, 0, -100.0, "FAIL"),
        (100, 101, 1.0, "FAIL"),
        (100000, 100994, 0.99, "PASS"),
        (100000, 100996, 1.0, "FAIL"),
        (800, 801, 0.12, "PASS"),
    ]
    comparison = compare(spark, {str(case): case for case in cases})
    assert to_multiset(
        comparison, "old_count", "new_count", "diff_percentage", "status"
    ) == to_multiset(cases)


def test_unmatched_table_fails_only_in_strict_mode(spark):
    counts_by_table = {"both": (1, 1), "lost": (0, None), "added": (None, 3)}
    assert to_multiset(
        counts.summarize_reconciliation(compare(spark, counts_by_table))
    ) == to_multiset([(1, 1, 0, "", "PASS")])
    strict_summary = counts.summarize_reconciliation(
        compare(spark, counts_by_table, strict=True)
    )
    assert to_multiset(strict_summary) == to_multiset(
        [(3, 1, 2, "added, lost", "FAIL")]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_daily_checksums_match_exactly_when_rows_match(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    checksum_columns = ["legacy_checksum", "lakehouse_checksum"]
    result = queries.reconcile_checksums(spark, data_dir)
    assert_matches_sql(result, data_dir, sql.MATCHING_DAYS, unstated=checksum_columns)


def test_flags_missing_and_duplicate_daily_loads(spark, medium_dir):
    anomalies = queries.load_anomalies(spark, medium_dir)
    assert {row.anomaly for row in anomalies.collect()} == {"low", "high"}
    assert_matches_sql(anomalies, medium_dir, sql.LOAD_ANOMALIES)


def test_count_row_occurrences_uses_one_shuffle_and_no_join(spark, small_dir):
    plan = get_physical_plan(
        count_row_occurrences(read_orders_by_environment(spark, small_dir))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_reconcile_rows_pushes_down_date_filter_before_single_shuffle(spark, small_dir):
    _, before_shuffle = get_physical_plan(
        queries.reconcile_rows(spark, small_dir)
    ).split("hashpartitioning")
    assert "Join" not in before_shuffle
    assert (
        len(re.findall(r"PushedFilters: \[(Or\()?In\(order_date", before_shuffle)) == 2
    )


def test_reconcile_rows_falls_back_to_semi_join_for_too_many_dates(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("martforge.reconcile.values._MOST_LISTED_GROUPS", 1)
    result = queries.reconcile_rows(spark, small_dir)
    _, before_shuffle = get_physical_plan(result).split("hashpartitioning")
    assert (
        before_shuffle.count("BroadcastHashJoin")
        == before_shuffle.count("LeftSemi")
        == 2
    )
    assert_matches_sql(result, small_dir, sql.RECONCILE_ROWS)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        row[:2]: row[2:] for row in run_sql(data_dir, sql.EXACT_MONTHLY_DISTINCTS)[1]
    }
    result = queries.approx_distinct_reconcile(spark, data_dir)
    actual = {row[:2]: row[2:] for row in result.collect()}
    assert actual.keys() == expected.keys()
    for group, (row_count, *estimates) in actual.items():
        assert row_count == expected[group][0]
        assert estimates == pytest.approx(expected[group][1:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    totals_sql = f"""SELECT environment, year(order_date), order_total FROM {sql.COMBINED_ORDERS}
        WHERE order_total IS NOT NULL ORDER BY order_total"""
    totals_by_group = defaultdict(list)
    for environment, year, total in run_sql(data_dir, totals_sql)[1]:
        totals_by_group[environment, year].append(total)
    actual = queries.approx_total_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*group, len(totals_by_group[group])) for group in totals_by_group
    }
    for row in actual:
        totals = totals_by_group[row[:2]]
        tolerance = 0.002 * row.value_count + 1
        for quantile, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95, 0.99), row[3:], strict=True
        ):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_repair_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, location
):
    target = Table(spark, f"{location}/orders")
    with stopped_before_publishing("orders", occurrence=2):
        queries.repair_lake_orders(spark, awkward_dir, location)
    assert to_multiset(target.read(), *ORDERS) == to_multiset(
        read_source(spark, awkward_dir, "lake_orders")
    )

    actions = queries.repair_lake_orders(spark, awkward_dir, location)
    assert_matches_sql(actions, awkward_dir, sql.REPAIR_LAKE_ORDERS)
    assert to_multiset(target.read(), *ORDERS) == to_multiset(
        read_source(spark, awkward_dir, "src_orders")
    )
    assert queries.repair_lake_orders(spark, awkward_dir, location).isEmpty()
    assert get_repair_log(target).read().count() == actions.count()


def test_classifies_transfer_faults_and_rescans_only_affected_dates(spark, tmp_path):
    # Each pair holds overrides for a source order and its copy.
    # All but the last inject one synthetic fault.
    pairs = [
        ({"total": 12.56}, {"total": 12}),
        ({"total": 12.56}, {"total": 20}),
        ({"total": None}, {"total": 0}),
        ({"order_status": " shipped"}, {}),
        ({"created_at": NOON}, {}),
        ({"created_at": NOON}, {"created_at": NOON.replace(hour=13)}),
        ({"created_at": NOON.replace(microsecond=5)}, {"created_at": NOON}),
        ({"order_date": date(2024, 2, 2)}, {"order_date": date(2024, 2, 2)}),
    ]
    source, target = (
        [order(n, **pair[side]) for n, pair in enumerate(pairs)] for side in (0, 1)
    )
    data_dir = write_tables(tmp_path, src_orders=source, lake_orders=target)
    faults = {
        "order_total": ["fraction_lost", "other_value", "null_replaced"],
        "order_status": ["padding_changed"],
        "created_at": ["value_lost", "zone_shifted", "fraction_lost"],
    }
    day = date(2024, 1, 15)
    expected = [
        (column, fault, 1, day, day) for column in faults for fault in faults[column]
    ]
    assert to_multiset(queries.transfer_faults(spark, data_dir)) == to_multiset(
        expected
    )
    assert (
        get_physical_plan(queries.reconcile_rows(spark, data_dir)).count(
            f"EqualTo(order_date,{day})"
        )
        == 2
    )
