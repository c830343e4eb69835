"""Reference DuckDB SQL that tests use to verify the results of the reconciliation queries."""

from martforge.sources.schemas import ORDERS
from martforge.warehouse.sql import ORDER_MONTH, SEGMENT

LATEST_EXTRACT = """SELECT * EXCLUDE (extracted_at) FROM customer_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts)"""

DIFF_PERCENTAGE = """CASE WHEN legacy_count = 0 THEN if(lakehouse_count = 0, 0, 'inf'::DOUBLE)
    ELSE round_even((lakehouse_count - legacy_count) / legacy_count * 100 * 100, 0) / 100 END"""

COMBINED_ORDERS = """(SELECT 'legacy' AS environment, * FROM src_orders
    UNION ALL SELECT 'lakehouse', * FROM lake_orders)"""

_DIFFERING_IDS = """(SELECT DISTINCT {0} FROM (
    (FROM {1} EXCEPT ALL FROM {2}) UNION ALL (FROM {2} EXCEPT ALL FROM {1})))"""
_DIFFERING_ORDERS = _DIFFERING_IDS.format("order_id", "src_orders", "lake_orders")

_MONTHLY_TOTALS = f"""SELECT {ORDER_MONTH}, count(*) AS n,
    coalesce(sum(order_total), 0)::DECIMAL(20,2) AS total FROM {{0}} GROUP BY ALL"""
RECONCILE_PARTITIONS = f"""
SELECT coalesce(a.order_year, b.order_year) AS order_year,
    coalesce(a.order_month, b.order_month) AS order_month,
    a.n AS legacy_count, b.n AS lakehouse_count, {DIFF_PERCENTAGE} AS diff_percentage,
    a.total AS legacy_total, b.total AS lakehouse_total,
    if(abs(diff_percentage) < 1, 'PASS', 'FAIL') AS count_status,
    if(a.total = b.total, 'PASS', 'FAIL') AS total_status
FROM ({_MONTHLY_TOTALS.format("src_orders")}) a FULL JOIN ({_MONTHLY_TOTALS.format("lake_orders")}) b
    ON a.order_year IS NOT DISTINCT FROM b.order_year
    AND a.order_month IS NOT DISTINCT FROM b.order_month
"""

RECONCILE_ROWS = f"""
SELECT * EXCLUDE (environment), count(*) FILTER (environment = 'legacy') AS legacy_copies,
    count(*) FILTER (environment = 'lakehouse') AS lakehouse_copies
FROM {COMBINED_ORDERS} GROUP BY ALL HAVING legacy_copies <> lakehouse_copies
"""

MATCHING_DAYS = f"""
SELECT order_date, count(*) FILTER (environment = 'legacy') AS legacy_count,
    count(*) FILTER (environment = 'lakehouse') AS lakehouse_count,
    NOT EXISTS (FROM ({RECONCILE_ROWS}) d WHERE d.order_date IS NOT DISTINCT FROM o.order_date)
        AS is_match
FROM {COMBINED_ORDERS} o GROUP BY order_date
"""

_COLUMN_DIFF_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS compared,
        count(*) FILTER (a.{c} = b.{c}) AS equal_values,
        count(*) FILTER (a.{c} IS NULL AND b.{c} IS NULL) AS both_null,
        count(b.{c}) FILTER (a.{c} IS NULL) AS legacy_null,
        count(a.{c}) FILTER (b.{c} IS NULL) AS lakehouse_null,
        count(*) FILTER (a.{c} <> b.{c}) AS different_values
        FROM a JOIN b USING (order_id)""" for c in list(ORDERS)[1:]
)
_UNIQUE_KEY_CTES = """WITH a AS (FROM src_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
    b AS (FROM lake_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1)"""
RECONCILE_COLUMNS = f"{_UNIQUE_KEY_CTES} {_COLUMN_DIFF_COUNTS}"

_MISMATCH_CASES = {
    "string": "WHEN trim(x, ' ') = trim(y, ' ') THEN 'padding_changed'",
    "decimal(10,2)": "WHEN y % 1 = 0 AND abs(x - y) < 1 THEN 'fraction_lost'",
    "timestamp_ntz": """WHEN y = date_trunc('second', y) AND abs(epoch_us(x) - epoch_us(y)) < 1e6
        THEN 'fraction_lost' WHEN abs(epoch_us(x) - epoch_us(y)) / 3.6e9 IN (FROM range(1, 15))
        THEN 'zone_shifted'""",
}
TRANSFER_FAULTS = _UNIQUE_KEY_CTES + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CASE WHEN x IS NULL THEN 'null_replaced'
        WHEN y IS NULL THEN 'value_lost' {_MISMATCH_CASES.get(dtype, "")} ELSE 'other_value' END AS fault,
        count(*) AS row_count, min(order_date) AS first_day, max(order_date) AS last_day
    FROM (SELECT a.order_date, a.{c} AS x, b.{c} AS y FROM a JOIN b USING (order_id))
    WHERE x IS DISTINCT FROM y GROUP BY 2""" for c, dtype in ORDERS.items()
)

RECONCILE_CUSTOMERS = f"""
WITH copied AS ({LATEST_EXTRACT}), counted AS (
    SELECT customer_id,
        (SELECT count(*) FROM src_customers s WHERE s.customer_id = d.customer_id) AS legacy_rows,
        (SELECT count(*) FROM copied c WHERE c.customer_id = d.customer_id) AS lakehouse_rows,
        customer_id IN (SELECT customer_id FROM src_customers WHERE greatest(created_at, updated_at)
            > (SELECT max(extracted_at) FROM customer_extracts)) AS explained_by_lag
    FROM {_DIFFERING_IDS.format("customer_id", "src_customers", "copied")} d
)
SELECT customer_id, CASE WHEN lakehouse_rows = 0 THEN 'legacy_only'
    WHEN legacy_rows = 0 THEN 'lakehouse_only' ELSE 'changed' END AS difference,
    * EXCLUDE (customer_id)
FROM counted
"""

RECONCILE_CUSTOMER_METRICS = f"""
SELECT *, {SEGMENT.format("legacy_value")} AS legacy_segment,
    {SEGMENT.format("lakehouse_value")} AS lakehouse_segment
FROM (
    SELECT customer_id, coalesce(a.n, 0) AS legacy_orders, coalesce(b.n, 0) AS lakehouse_orders,
        coalesce(a.total, 0)::DECIMAL(20,2) AS legacy_value,
        coalesce(b.total, 0)::DECIMAL(20,2) AS lakehouse_value
    FROM (SELECT DISTINCT customer_id FROM src_customers)
    LEFT JOIN (SELECT customer_id, count(*) n, sum(order_total) total FROM src_orders GROUP BY 1) a
        USING (customer_id)
    LEFT JOIN (SELECT customer_id, count(*) n, sum(order_total) total FROM lake_orders GROUP BY 1) b
        USING (customer_id)
)
WHERE legacy_orders <> lakehouse_orders OR legacy_value <> lakehouse_value
"""

ORDER_MONTHS = """(SELECT order_id, date_trunc('month', min(order_date))::DATE AS month_start
    FROM src_orders GROUP BY order_id)"""
AUDIT_SAMPLE = f"""
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY md5(order_id::TEXT)))::INT AS sample_no,
    order_id, CASE WHEN order_id NOT IN (SELECT order_id FROM lake_orders) THEN 'missing'
        WHEN order_id IN {_DIFFERING_ORDERS} THEN 'different' ELSE 'same' END AS outcome
FROM {ORDER_MONTHS} QUALIFY sample_no <= 25
"""

REPAIR_LAKE_ORDERS = f"""
SELECT order_id, if(rows_before = 0, 'insert', if(rows_after = 0, 'delete', 'replace')) AS action,
    rows_before, rows_after
FROM (
    SELECT order_id,
        (SELECT count(*) FROM lake_orders l WHERE l.order_id = d.order_id) AS rows_before,
        (SELECT count(*) FROM src_orders s WHERE s.order_id = d.order_id) AS rows_after
    FROM {_DIFFERING_ORDERS} d
)
"""

LOAD_ANOMALIES = f"""
WITH daily AS (
    SELECT environment, order_date, count(order_id) AS order_count
    FROM (
        SELECT unnest(['legacy', 'lakehouse']) AS environment, day::DATE AS order_date
        FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
    ) LEFT JOIN {COMBINED_ORDERS} USING (environment, order_date)
    GROUP BY ALL
), judged AS (
    SELECT *, median(order_count) OVER (PARTITION BY environment, dayofweek(order_date)
        ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM daily
)
SELECT *, if(order_count < usual_count, 'low', 'high') AS anomaly FROM judged
WHERE order_date >= '2022-02-26' AND usual_count >= 5
    AND (order_count <= usual_count / 2 OR order_count >= usual_count * 1.75)
"""

EXACT_MONTHLY_DISTINCTS = f"""
SELECT coalesce(environment, 'combined') AS environment, month_start, count(*) AS row_count,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM {COMBINED_ORDERS}) o
GROUP BY month_start, ROLLUP (o.environment)
"""
