"""DuckDB reference queries that tests use to verify the end-to-end pipelines' results."""

from martforge.quality.sql import RUN_CHECKS
from martforge.reconcile.sql import DIFF_PERCENTAGE, LATEST_EXTRACT
from martforge.warehouse import sql as warehouse

# CTE prefixes that shadow the source tables so a query runs against one environment's data.
_LEGACY_CTES = """WITH region_mapping AS (FROM main.region_mapping LIMIT 0),
    product_category_mapping AS (FROM main.product_category_mapping LIMIT 0)"""
_LAKEHOUSE_CTES = (
    f"WITH src_customers AS ({LATEST_EXTRACT}), src_orders AS (FROM lake_orders)"
)

_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS record_count FROM ({query})"
    for name, query in {
        "customers": warehouse.STG_CUSTOMERS,
        "orders": warehouse.STG_ORDERS,
        "products": warehouse.STG_PRODUCTS,
        "dim_customers": warehouse.DIM_CUSTOMERS,
        "fact_orders": warehouse.FACT_ORDERS,
        "dim_products": warehouse.DIM_PRODUCTS,
    }.items()
)

TABLE_COUNTS = (
    f"{_LEGACY_CTES} SELECT *, 'legacy' AS environment FROM ({_COUNTS}) ORDER BY 1"
)

VERIFY_MIGRATION = f"""
SELECT table_name, a.record_count AS legacy_count, b.record_count AS lakehouse_count,
    lakehouse_count - legacy_count AS count_diff, {DIFF_PERCENTAGE} AS diff_percentage,
    if(abs(diff_percentage) < 1, 'PASS', 'FAIL') AS status
FROM ({_LEGACY_CTES} FROM ({_COUNTS})) a JOIN ({_LAKEHOUSE_CTES} FROM ({_COUNTS})) b USING (table_name)
"""
RECONCILE_COUNTS = VERIFY_MIGRATION

RECONCILE_SUMMARY = f"""
SELECT count(*) AS tables_checked, count(*) FILTER (status = 'PASS') AS tables_passing,
    count(*) FILTER (status = 'FAIL') AS tables_failing,
    coalesce(string_agg(table_name, ', ' ORDER BY table_name) FILTER (status = 'FAIL'), '')
        AS failed_tables,
    min(status) AS verdict
FROM ({VERIFY_MIGRATION})
"""

_SEED = """SELECT (SELECT count(*) FROM region_mapping)
    + (SELECT count(*) FROM product_category_mapping), 0"""
_BUILD = f"SELECT sum(row_count), 0 FROM ({warehouse.WAREHOUSE_BUILD}) WHERE model NOT LIKE 'stg%'"
_STATUS_COUNTS = "SELECT count(*), count(*) FILTER (status = 'FAIL') FROM"
MIGRATION_RUN = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, n::BIGINT AS items, f::BIGINT AS failures,
        if(f = 0, 'PASS', 'FAIL') AS status FROM ({counts_query}) figures(n, f)"""
    for stage_no, stage, counts_query in [
        (1, "legacy_seed", _SEED),
        (2, "legacy_build", f"{_LEGACY_CTES} {_BUILD}"),
        (3, "legacy_test", f"{_LEGACY_CTES} {_STATUS_COUNTS} ({RUN_CHECKS})"),
        (4, "lakehouse_seed", _SEED),
        (5, "lakehouse_build", f"{_LAKEHOUSE_CTES} {_BUILD}"),
        (6, "lakehouse_test", f"{_LAKEHOUSE_CTES} {_STATUS_COUNTS} ({RUN_CHECKS})"),
        (7, "compare", f"{_STATUS_COUNTS} ({VERIFY_MIGRATION})"),
    ]
)

RECONCILE_MARTS = " UNION ALL ".join(
    f"""(WITH a AS ({_LEGACY_CTES} {query}), b AS ({_LAKEHOUSE_CTES} {query})
    SELECT *, if(legacy_only_rows + lakehouse_only_rows = 0, 'PASS', 'FAIL') AS status FROM (
        SELECT '{model}' AS model,
            (SELECT count(*) FROM (FROM a INTERSECT ALL FROM b)) AS equal_rows,
            (SELECT count(*) FROM (FROM a EXCEPT ALL FROM b)) AS legacy_only_rows,
            (SELECT count(*) FROM (FROM b EXCEPT ALL FROM a)) AS lakehouse_only_rows
    ))"""
    for model, query in {
        "dim_customers": f"SELECT * EXCLUDE (region_name) FROM ({warehouse.DIM_CUSTOMERS})",
        "dim_products": f"""SELECT * EXCLUDE (category_name, department)
            FROM ({warehouse.DIM_PRODUCTS})""",
        "fact_orders": warehouse.FACT_ORDERS,
        "customer_sales_summary": f"""SELECT * EXCLUDE (region_name)
            FROM ({warehouse.CUSTOMER_SALES_SUMMARY})""",
    }.items()
)

RECONCILE_CHECKS = f"""
SELECT table_name, column_name, check_name, a.failures AS legacy_failures,
    b.failures AS lakehouse_failures, if(b.failures > a.failures, 'FAIL', 'PASS') AS status
FROM ({_LEGACY_CTES} FROM ({RUN_CHECKS})) a
JOIN ({_LAKEHOUSE_CTES} FROM ({RUN_CHECKS})) b USING (table_name, column_name, check_name)
"""
