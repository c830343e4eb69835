"""DuckDB reference queries that fully recompute each incremental job's expected test output."""

from martforge.warehouse.sql import (
    CUSTOMER_SALES_SUMMARY,
    FACT_COLUMNS,
    ORDER_MONTH,
    PERIOD_COLUMNS,
    SEGMENT,
    VALID_TOTAL,
)

LATEST_UPSERTS = """(FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND change_type <> 'D')"""

_FINAL_ORDERS = f"""(
    FROM src_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL SELECT * EXCLUDE (change_id, change_type, arrived_at) FROM {LATEST_UPSERTS}
)"""

FACT_ORDERS_MERGE = f"SELECT {FACT_COLUMNS} FROM {_FINAL_ORDERS}"

PERIOD_SALES_INCREMENTAL = f"SELECT {PERIOD_COLUMNS} FROM {_FINAL_ORDERS} GROUP BY ALL"

CUSTOMER_METRICS_INCREMENTAL = f"""
SELECT customer_id, count(order_id) AS lifetime_orders,
    coalesce(sum(order_total), 0)::DECIMAL(20,2) AS lifetime_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    {SEGMENT.format("lifetime_value")} AS customer_segment
FROM (SELECT DISTINCT customer_id FROM src_customers) LEFT JOIN {_FINAL_ORDERS} USING (customer_id)
GROUP BY customer_id
"""

_IN_BACKFILL_RANGE = "coalesce(order_date BETWEEN '2023-01-01' AND '2023-06-30', false)"
FACT_ORDERS_BACKFILL = f"""
SELECT {ORDER_MONTH}, count(*) AS row_count,
    coalesce(sum({VALID_TOTAL}), 0)::DECIMAL(20,2) AS valid_total, {_IN_BACKFILL_RANGE} AS reloaded
FROM (FROM src_orders WHERE {_IN_BACKFILL_RANGE} UNION ALL FROM lake_orders WHERE NOT {_IN_BACKFILL_RANGE})
GROUP BY ALL
"""

CHANGE_LOG_AUDIT = """
SELECT arrived_at::DATE AS arrived_on, count(*) AS changes,
    count(*) FILTER (deliveries > 1) AS redelivered,
    count(*) FILTER (arrived_at > updated_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (arrived_at > decided_at) AS overtaken,
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM src_orders
        UNION SELECT order_id FROM order_changes WHERE change_type = 'I')) AS without_insert
FROM (
    SELECT *, first(arrived_at) OVER (PARTITION BY order_id ORDER BY change_id DESC) AS decided_at
    FROM (SELECT *, count(*) AS deliveries FROM order_changes GROUP BY ALL)
)
GROUP BY arrived_on
"""

WAREHOUSE_REFRESH = f"""
WITH remaining AS {_FINAL_ORDERS}
FROM (WITH src_orders AS (FROM remaining) {CUSTOMER_SALES_SUMMARY})
"""
