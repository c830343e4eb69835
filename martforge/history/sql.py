"""Reference DuckDB SQL for the history queries, used by tests to verify their results."""

from martforge.quality.sql import LATEST_FIRST
from martforge.sources.schemas import CUSTOMER_ATTRIBUTES

DEDUPLICATED_EXTRACTS = f"""(
    FROM customer_extracts
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY {LATEST_FIRST}) = 1
)"""

# Recursively compute each customer's state after each extract.
_REPLAY_CTES = f"""WITH RECURSIVE chosen AS {DEDUPLICATED_EXTRACTS},
runs AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no
    FROM customer_extracts GROUP BY extracted_at),
steps(customer_id, run_no, extracted_at, event, open_time, boundary) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, NULL::TIMESTAMP, 'none',
        NULL::TIMESTAMP, NULL::TIMESTAMP
    FROM chosen
    UNION ALL
    SELECT s.customer_id, r.run_no, r.extracted_at,
        CASE WHEN c.customer_id IS NULL THEN if(s.open_time IS NULL, 'none', 'deleted')
            WHEN c.updated_at IS NULL THEN 'skipped' WHEN s.boundary IS NULL THEN 'added'
            WHEN s.open_time IS NULL THEN 'returned'
            WHEN c.updated_at > s.open_time THEN 'updated' ELSE 'unchanged' END AS happened,
        if(c.customer_id IS NULL, NULL, greatest(c.updated_at, s.open_time)),
        greatest(s.boundary, if(happened = 'deleted', r.extracted_at, c.updated_at))
    FROM steps s JOIN runs r ON r.run_no = s.run_no + 1
    LEFT JOIN chosen c ON c.customer_id = s.customer_id AND c.extracted_at = r.extracted_at
)"""

CUSTOMER_SNAPSHOT = f"""{_REPLAY_CTES}
SELECT chosen.* EXCLUDE (extracted_at), 'lakehouse' AS data_source,
    (row_number() OVER (PARTITION BY customer_id ORDER BY run_no))::INT AS version_no,
    boundary AS valid_from, valid_to, md5(customer_id || '|' || version_no) AS scd_id
FROM (
    SELECT *, lead(boundary) OVER (PARTITION BY customer_id ORDER BY run_no) AS valid_to
    FROM steps WHERE event IN ('added', 'returned', 'updated', 'deleted')
) JOIN chosen USING (customer_id, extracted_at)
WHERE event <> 'deleted'
"""

_EVENT_COUNTS = ", ".join(
    f"count(*) FILTER (event = '{event}') AS {event}"
    for event in ("added", "returned", "updated", "unchanged", "skipped", "deleted")
)
SNAPSHOT_RUN_COUNTS = f"""{_REPLAY_CTES}
SELECT extracted_at, {_EVENT_COUNTS}, count(open_time) AS open_versions
FROM steps WHERE run_no > 0 GROUP BY extracted_at
"""

CUSTOMER_CHANGE_LOG = " UNION ALL ".join(
    f"""(SELECT customer_id, extracted_at, '{column}' AS column_name,
        lag({column}) OVER w AS old_value, {column} AS new_value,
        coalesce(updated_at > lag(updated_at) OVER w, false) AS time_advanced
    FROM {DEDUPLICATED_EXTRACTS} WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value)"""
    for column in CUSTOMER_ATTRIBUTES
)

CUSTOMERS_AS_OF = f"""
SELECT as_of, region_code, count(*) AS customers
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(as_of)
JOIN ({CUSTOMER_SNAPSHOT}) ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""

ORDERS_AT_CUSTOMER_VERSION = f"""
SELECT o.order_id, o.customer_id, o.created_at, o.order_total, v.valid_from, v.region_code
FROM src_orders o LEFT JOIN ({CUSTOMER_SNAPSHOT}) v ON v.customer_id = o.customer_id
    AND v.valid_from <= o.created_at AND o.created_at < coalesce(v.valid_to, 'infinity')
"""

ORDER_STATUS_HISTORY = """
WITH marked AS (
    SELECT *, lead(change_type) OVER w AS next_type, lead(updated_at) OVER w AS next_time,
        lag(change_type, 1, 'D') OVER w = 'D'
            OR lag(order_status) OVER w IS DISTINCT FROM order_status AS starts
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW w AS (PARTITION BY order_id ORDER BY change_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY order_id ORDER BY change_id))::INT AS spell_no
    FROM marked WHERE change_type <> 'D'
)
SELECT order_id, spell_no, order_status, count(*) AS change_count,
    first(updated_at ORDER BY change_id) AS valid_from,
    last(next_time ORDER BY change_id) AS valid_to,
    last(if(next_type IS NULL, 'open', if(next_type = 'D', 'delete', 'change')) ORDER BY change_id)
        AS ended_by
FROM numbered GROUP BY ALL
"""
