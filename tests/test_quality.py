import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from martforge.errors import ConfigurationError, ValidationFailed
from martforge.quality import checks, queries
from martforge.quality.declarations import CHECK_TYPES, parse_checks, warehouse_checks
from martforge.quality.suite import PassthroughView, count_failures
from martforge.session import create_literal_df
from martforge.sources.readers import read_source
from martforge.sources.tables import Table
from tests.support import (
    to_multiset,
    customer,
    order,
    get_physical_plan,
    product,
    read_records,
    make_unload_tables,
    write_tables,
)


def test_warehouse_check_counts_by_type():
    assert Counter(check.name for check in warehouse_checks()) == {
        "unique": 10,
        "not_null": 32,
        "accepted_values": 6,
        "relationships": 4,
        "email_format": 1,
        "positive_total": 1,
    }


def test_example_config_covers_all_check_types():
    parsed_checks = parse_checks(
        (Path(__file__).parents[1] / "examples" / "checks.toml").read_text()
    )
    assert {type(check) for check in parsed_checks} == set(CHECK_TYPES.values())


@pytest.mark.parametrize(
    "entry", ['uniq = ["a"]', 'in_range = ["a"]', "unique.a = { to = 1 }"]
)
def test_parse_checks_rejects_invalid_declaration(entry):
    with pytest.raises(ConfigurationError, match="t.a"):
        parse_checks(f"[t]\n{entry}")


def test_failure_counts_match_per_check_violations(spark, awkward_dir):
    suite = [
        checks.Unique("src_orders", "order_total"),
        checks.Unique("src_customers", "city", together_with=["state", "zip_code"]),
        checks.NotNull("src_orders", "order_date"),
        checks.NotNullProportion("src_orders", "order_date"),
        checks.AcceptedValues("src_products", "category_id", [1, 2]),
        checks.InRange("src_orders", "order_date", date(2022, 1, 1), date(2024, 7, 1)),
        checks.Relationship(
            "src_orders", "customer_id", "src_customers", "customer_id"
        ),
        checks.Relationship("src_orders", "order_id", "src_orders", "customer_id"),
        checks.Relationship(
            "src_customers", "region_code", "region_mapping", "region_code"
        ),
        checks.EmailFormat("src_customers", "email"),
        checks.PositiveTotal("src_orders", "order_total"),
        checks.Rule(
            "src_orders", "updated_at", "ordered_times", "updated_at < created_at"
        ),
    ]

    def read_table(name):
        return read_source(spark, awkward_dir, name)

    expected = [
        (
            check.table,
            check.column,
            check.name,
            check.violations(read_table).count(),
            "FAIL",
        )
        for check in suite
    ]
    results = count_failures(read_table, suite)
    # Expect one scan per table and check category: four for value checks and two for row checks.
    assert (
        get_physical_plan(results).count("FileScan"),
        get_physical_plan(results).count("Generate explode"),
    ) == (6, 4)
    assert to_multiset(results) == to_multiset(expected)


@pytest.mark.parametrize(
    ("filled", "rows", "at_least", "failures"),
    [(19, 20, 0.95, 0), (18, 20, 0.95, 1), (0, 0, 0.95, 0), (0, 20, 0, 0)],
)
def test_not_null_proportion_threshold_is_inclusive(
    spark, filled, rows, at_least, failures
):
    df = create_literal_df(
        spark, [("",)] * filled + [(None,)] * (rows - filled), "a string"
    )
    check = checks.NotNullProportion("t", "a", at_least)
    assert check.violations({"t": df}.get).count() == failures
    assert count_failures({"t": df}.get, [check]).first().failures == failures


def test_email_format_flags_only_invalid_addresses(spark):
    # All addresses are synthetic test data.
    valid = [
        "a@b.co",
        "a.b+c%d@x-y.org",
        "a..b@c..de",
        "A@B.CO\n",
        "a@b.co\r\n",
        "a@b.co ",
        None,
    ]
    invalid = [
        "a@b.c",
        "ab.com",
        "a b@c.com",
        "é@x.com",
        "",
        "a@b.co\n\n",
        "a@b.co ",
        "\na@b.co",
    ]
    df = create_literal_df(
        spark, [(email,) for email in valid + invalid], "email string"
    )
    assert to_multiset(
        checks.EmailFormat("t", "email").violations({"t": df}.get)
    ) == to_multiset(zip(invalid))


def test_run_checks_raises_on_failure(spark, tmp_path):
    tables = {"src_customers": [customer(1)], "src_products": [product(1)]}
    valid_dir = write_tables(tmp_path / "clean", src_orders=[order(1)], **tables)
    assert queries.run_checks(spark, valid_dir, raise_on_failure=True).count() == 54
    invalid_dir = write_tables(
        tmp_path / "dirty", src_orders=[order(1, total=0)], **tables
    )
    with pytest.raises(ValidationFailed, match="1 failed"):
        queries.run_checks(spark, invalid_dir, raise_on_failure=True)


def test_quarantine_rerun_overwrites_both_tables(
    spark, tmp_path, awkward_dir, location
):
    queries.orders_quarantine(spark, awkward_dir, location)
    invalid_order = order(2, 9, total=-1, order_date=None, order_status="lost")
    orders = [order(1, order_status=None, total=0), invalid_order, order(2)]
    data_dir = write_tables(
        tmp_path, src_customers=[customer(1)] * 2, src_orders=orders
    )
    result = queries.orders_quarantine(spark, data_dir, location)
    assert to_multiset(result, "destination", "reasons") == to_multiset(
        [
            ("clean", None),
            ("quarantine", "repeated_id"),
            (
                "quarantine",
                "repeated_id,unknown_customer,null_date,bad_status,bad_total",
            ),
        ]
    )


def test_clean_orders_are_not_published_when_validation_fails(
    spark, awkward_dir, location, monkeypatch
):
    monkeypatch.setattr("martforge.quality.quarantine.broken_row_rules", list)
    with pytest.raises(ValidationFailed):
        queries.orders_quarantine(spark, awkward_dir, location)
    assert not Table(spark, f"{location}/clean").exists()


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_key_skew_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    orders = read_records(data_dir, "src_orders")
    exact_counts = Counter(
        (column, None if row[column] is None else str(row[column]))
        for row in orders
        for column in ("customer_id", "order_date", "order_status")
    )
    estimates = {
        row[:2]: row for row in queries.approx_key_skew(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(orders)
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.table_rows == len(orders) and exact_counts[key] >= 0.004 * len(
            orders
        )
        assert abs(row.approx_rows - exact_counts[key]) <= 0.0005 * len(orders)


def get_suggestions(
    spark, data_dir, layouts, lines, least_confidence: float = 0
) -> dict:
    """Return each suggestion's settings and failing row count, keyed by column and check type."""
    rows = queries.suggest_checks(
        spark, write_tables(data_dir, **make_unload_tables(layouts, lines))
    ).collect()
    return {
        (f"{row.table_name}.{row.column_name}", row.check_name): (
            json.loads(row.settings),
            row.rows_failing,
        )
        for row in rows
        if row.confidence >= least_confidence
    }


def test_suggestions_are_robust_to_column_order_names_and_outliers(spark, tmp_path):
    layouts = {
        "goods": {"article": "VARCHAR"},
        "lines": {
            "total": "DECIMAL",
            "status": "CHAR",
            "article": "VARCHAR",
            "depot": "INT",
        },
    }
    # Inject synthetic errors: 50 distinct status typos and one sentinel value in the totals.
    statuses = [
        f"typo {n}" if n < 50 else ("open", "paid", "void")[n // 1000]
        for n in range(3000)
    ]
    totals = ["99999999.99", *(f"{n % 100}.50" for n in range(1, 3000))]
    lines = [("goods", f"A{n}") for n in range(600)]
    lines += [
        ("lines", f"{totals[n]}|{statuses[n]}|A{n // 5}|{n % 5}") for n in range(3000)
    ]
    suggestions = get_suggestions(spark, tmp_path, layouts, lines)
    assert {
        key: value for key, value in suggestions.items() if key[1] != "not_null"
    } == {
        ("goods.article", "unique"): ({}, 0),
        ("lines.total", "in_range"): ({"at_least": "0.50", "at_most": "99.50"}, 1),
        ("lines.status", "accepted_values"): ({"values": ["open", "paid", "void"]}, 50),
        ("lines.article", "unique"): ({"together_with": ["depot"]}, 0),
        ("lines.article", "relationships"): ({"to": "goods", "field": "article"}, 0),
        ("lines.depot", "accepted_values"): ({"values": list("01234")}, 0),
        ("lines.depot", "in_range"): ({"at_least": "0", "at_most": "4"}, 0),
    }


def test_view_reuses_source_scans_and_row_checks_avoid_explode(spark, small_dir):
    orders = read_source(spark, small_dir, "src_orders")
    relations = {
        "source": orders,
        "view": orders.withColumn("order_total", orders.order_id + None),
    }
    check_specs = [
        (checks.Unique, "order_id"),
        *((checks.NotNull, c) for c in orders.columns[:3]),
    ]
    suite = [
        check_cls(table, column)
        for table in relations
        for check_cls, column in check_specs
    ]
    passthrough_views = {"view": PassthroughView("source", changed={"order_total"})}
    shared_scan_df = count_failures(relations.get, suite, passthrough_views)
    assert (
        get_physical_plan(shared_scan_df).count("FileScan"),
        get_physical_plan(shared_scan_df).count("Generate explode"),
    ) == (2, 1)
    assert to_multiset(shared_scan_df) == to_multiset(
        count_failures(relations.get, suite)
    )

    changed_column_df = count_failures(
        relations.get, [checks.NotNull("view", "order_total")], passthrough_views
    )
    assert (
        "Generate explode" not in get_physical_plan(changed_column_df)
        and changed_column_df.first().failures == orders.count()
    )


def test_suggests_expected_checks_despite_invalid_rows(spark, tmp_path):
    layouts = {
        "accounts": {"account_id": "BIGINT", "tier": "CHAR", "note": "VARCHAR"},
        "entries": {"entry_id": "BIGINT", "account_id": "BIGINT", "amount": "DECIMAL"},
        "parts": {"entry_id": "BIGINT", "part_no": "INT", "depot_id": "BIGINT"},
    }
    lines = [
        ("accounts", f"{n}|{'ABC'[n % 3]}|{f'note {n}' if n % 5 else ''}")
        for n in range(100)
    ]
    lines += [("entries", f"{n}|{n % 50}|{n - 9}.5") for n in range(200)]
    lines += [("parts", f"{n // 3}|{n % 3}|{n * 7919}") for n in range(30)]
    # Inject synthetic errors: a duplicate key with an invalid tier, an orphaned foreign key
    # with a malformed amount, and a line with a missing field.
    lines += [("accounts", "7|?|x"), ("entries", "200|777|1,5"), ("entries", "201|1")]
    suggestions = get_suggestions(spark, tmp_path, layouts, lines, least_confidence=0.6)
    not_null_columns = {
        column for column, check_type in suggestions if check_type == "not_null"
    }
    assert len(not_null_columns) == 8 and "accounts.note" not in not_null_columns
    assert {
        key: value for key, value in suggestions.items() if key[1] != "not_null"
    } == {
        ("accounts.account_id", "unique"): ({}, 1),
        ("accounts.tier", "accepted_values"): ({"values": ["A", "B", "C"]}, 1),
        ("accounts.note", "not_null_proportion"): ({"at_least": 0.68}, 0),
        ("entries.entry_id", "unique"): ({}, 0),
        ("entries.account_id", "relationships"): (
            {"to": "accounts", "field": "account_id"},
            1,
        ),
        ("entries.amount", "in_range"): ({"at_least": "-9.5", "at_most": "190.5"}, 0),
        ("parts.entry_id", "unique"): ({"together_with": ["part_no"]}, 0),
        ("parts.entry_id", "relationships"): (
            {"to": "entries", "field": "entry_id"},
            0,
        ),
    }
