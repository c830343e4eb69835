from datetime import date

import pytest

from martforge.analytics import queries, sql
from tests.support import (
    to_multiset,
    customer,
    order,
    get_physical_plan,
    product,
    run_sql,
    write_tables,
)

LAST_YEAR = date(2023, 2, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# Expected rows for each report, calculated by hand from the sample data below.
REPORTS = {
    "region_segment_sales": [
        (0, 2023, "N", "High Value", 1, 1, 400),
        (0, 2024, "N", "High Value", 2, 1, 700),
        (0, 2024, "N", "Low Value", 1, 1, 100),
        (1, 2023, "N", None, 1, 1, 400),
        (1, 2024, "N", None, 3, 2, 800),
        (2, 2023, None, None, 1, 1, 400),
        (2, 2024, None, None, 3, 2, 800),
        (3, None, None, None, 4, 2, 1200),
    ],
    "monthly_sales_trend": [
        ("N", LAST_YEAR, 400, None, None, 400, None),
        ("N", JANUARY, 200, None, None, 200, None),
        ("N", FEBRUARY, 600, 200, 400, 800, 200.0),
    ],
    "top_customers_by_month": [
        ("N", LAST_YEAR, 1, 1, 400, 1),
        ("N", JANUARY, 1, 1, 100, 1),
        ("N", JANUARY, 2, 2, 100, 1),
        ("N", FEBRUARY, 1, 1, 600, 1),
    ],
    "cohort_retention": [
        (LAST_YEAR, 0, 1, 1, 1.0, 400),
        (LAST_YEAR, 11, 1, 1, 1.0, 100),
        (LAST_YEAR, 12, 1, 1, 1.0, 600),
        (JANUARY, 0, 2, 2, 1.0, 105),
        (JANUARY, 1, 2, 1, 0.5, 0),
    ],
    "segment_transitions": [
        (1, LAST_YEAR, "No Orders", "Low Value", 400),
        (1, JANUARY, "Low Value", "Medium Value", 500),
        (1, FEBRUARY, "Medium Value", "High Value", 1100),
        (2, JANUARY, "No Orders", "Low Value", 100),
        (9, JANUARY, "No Orders", "Low Value", 5),
    ],
    "cancelled_value_impact": [
        ("High Value", "Medium Value", 1, 1100, 500),
        ("Low Value", "Low Value", 1, 100, 100),
        ("No Orders", "No Orders", 1, 0, 0),
    ],
    "rfm_scores": [
        (1, 366, 2, 500, 1, 2, 4),
        (2, 366, 1, 100, 1, 1, 2),
        (9, 335, 2, 5, 4, 2, 1),
    ],
    "price_tier_mix": [
        ("Unknown", "Basic", 3, 0.75, 10, 30.0, 50),
        ("Unknown", "Standard", 1, 0.25, 100, 100.0, 100),
    ],
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_rows(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        src_customers=[customer(n, region_code="N") for n in (1, 1, 2, 3)],
        src_orders=[
            order(1, 1, 400, order_date=LAST_YEAR),
            order(2, 1, 100, order_date=JANUARY),
            order(3, 1, 600, order_date=FEBRUARY, order_status="cancelled"),
            order(4, 2, 100, order_date=JANUARY),
            order(5, 9, 5, order_date=JANUARY),
            order(6, 9, None, order_date=FEBRUARY),
        ],
        src_products=[product(*pair) for pair in enumerate([10, 50, None, 100])],
    )
    assert to_multiset(getattr(queries, name)(spark, data_dir)) == to_multiset(
        REPORTS[name]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_active_customers_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = sorted(run_sql(data_dir, sql.EXACT_ACTIVE_CUSTOMERS)[1])
    approx_rows = sorted(queries.approx_active_customers(spark, data_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_tied_values_get_equal_rfm_scores(spark, tmp_path):
    totals = [1, 1, 1, 1, 1, 1, 2, 3, 3, 4]
    data_dir = write_tables(
        tmp_path, src_orders=[order(n, n, t) for n, t in enumerate(totals)]
    )
    scores = to_multiset(
        queries.rfm_scores(spark, data_dir), "monetary", "m_score", "r_score"
    )
    assert scores == to_multiset(
        [*[(1, 1, 1)] * 6, (2, 4, 1), (3, 4, 1), (3, 4, 1), (4, 5, 1)]
    )


def test_top_customers_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        queries.top_customers_by_month(spark, small_dir)
    )
