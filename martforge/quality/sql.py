"""Reference DuckDB SQL for the data-quality queries, used by tests to verify their results."""

from martforge.sources.schemas import CUSTOMER_ATTRIBUTES, DECLARED
from martforge.warehouse import sql as warehouse

STATUSES = "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"
INVALID_TOTAL = "order_status <> 'cancelled' AND order_total <= 0"
_INVALID_EMAIL = r"""NOT regexp_full_match(email,
    '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')"""

LATEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("updated_at", *CUSTOMER_ATTRIBUTES, "created_at")
)

_REQUIRED_COLUMNS = {
    "customers": ["customer_id", "email"],
    "orders": ["order_id", "customer_id", "order_date", "order_total"],
    "products": ["product_id", "product_name", "price"],
}
_SOURCE_COLUMNS = [
    (f"src_{entity}", column, declared_type == "string")
    for entity in _REQUIRED_COLUMNS
    for column, declared_type in DECLARED[f"src_{entity}"].items()
]

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT 'src_{entity}' AS table_name, '{key}' AS column_name, {key} AS key_value,
        count(*) AS n_records FROM src_{entity} GROUP BY {key} HAVING count(*) > 1"""
    for entity, (key, *_) in _REQUIRED_COLUMNS.items()
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT 'src_{entity}' AS table_name, '{column}' AS column_name, {columns[0]} AS row_id
        FROM src_{entity} WHERE {column} IS NULL"""
    for entity, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_ACCEPTED_VALUES = f"""
SELECT order_status, count(*) AS n_records FROM src_orders
WHERE order_status NOT IN {STATUSES} GROUP BY ALL
"""

CHECK_RELATIONSHIPS = """
SELECT order_id, customer_id FROM src_orders ANTI JOIN src_customers USING (customer_id)
"""

CHECK_NOT_NULL_PROPORTION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count({column}) / count(*) AS not_null_proportion
        FROM {table} HAVING count(*) > 0 AND not_null_proportion < 0.95"""
    for table, column, _ in _SOURCE_COLUMNS
)

CHECK_EMAIL_FORMAT = (
    f"SELECT customer_id, email FROM src_customers WHERE {_INVALID_EMAIL}"
)

CHECK_ORDER_TOTAL = (
    f"SELECT order_id, order_status, order_total FROM src_orders WHERE {INVALID_TOTAL}"
)

ORDERS_QUARANTINE = f"""
SELECT * EXCLUDE (broken), if(broken = '', 'clean', 'quarantine') AS destination,
    nullif(broken, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        if(count(*) OVER (PARTITION BY order_id) > 1, 'repeated_id', NULL),
        if(customer_id NOT IN (SELECT customer_id FROM src_customers), 'unknown_customer', NULL),
        if(order_date IS NULL, 'null_date', NULL),
        if(order_total IS NULL, 'null_total', NULL),
        if(order_status NOT IN {STATUSES}, 'bad_status', NULL),
        if({INVALID_TOTAL}, 'bad_total', NULL)) AS broken
    FROM src_orders
)
"""

CUSTOMERS_DEDUPLICATE = f"""
SELECT * EXCLUDE (copies), (sum(copies) OVER id)::BIGINT AS source_rows,
    count(*) OVER id AS variants
FROM (SELECT *, count(*) AS copies FROM src_customers GROUP BY ALL)
WINDOW id AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1
"""

FILL_NULLS = """
SELECT customer_id, coalesce(c.email, 'unknown') AS email, coalesce(c.phone, 'unknown') AS phone,
    coalesce(c.country, 'unknown') AS country, coalesce(c.region_code, 'UNK') AS region_code,
    coalesce(c.updated_at, c.created_at) AS updated_at,
    (c.email IS NULL)::INT + (c.phone IS NULL)::INT + (c.country IS NULL)::INT
        + (c.region_code IS NULL)::INT
        + (c.updated_at IS NULL AND c.created_at IS NOT NULL)::INT AS filled_count
FROM src_customers c
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) n FROM {table} GROUP BY {column}))
            AS top_count,
        if({is_text}, count(*) FILTER (trim({column}::TEXT, ' ') = ''), NULL) AS blank_count,
        if({is_text}, max(length({column}::TEXT)), NULL)::INT AS max_length
        FROM {table}"""
    for table, column, is_text in _SOURCE_COLUMNS
)

_NOT_NULL = {
    **{
        f"{layer}_{entity}": _REQUIRED_COLUMNS[entity]
        for layer in ("src", "stg")
        for entity in _REQUIRED_COLUMNS
    },
    "int_customer_orders": ["customer_id", "total_orders", "lifetime_value"],
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "fact_orders": ["order_id", "customer_id", "order_date"],
}
_KEYS = {table: columns[0] for table, columns in _NOT_NULL.items()}
_NOT_NULL["customer_sales_summary"] = [
    "order_year",
    "order_month",
    "customer_id",
    "order_count",
    "total_sales",
    "avg_order_value",
]
_SEGMENTS = "('High Value', 'Medium Value', 'Low Value', 'No Orders')"
_ACCEPTED_VALUES = [
    *(
        (table, "order_status", STATUSES)
        for table in ("src_orders", "stg_orders", "fact_orders")
    ),
    ("dim_customers", "customer_segment", _SEGMENTS),
    ("dim_products", "price_tier", "('Premium', 'Standard', 'Basic')"),
    ("customer_sales_summary", "order_month", "(FROM range(1, 13))"),
]
_PARENT_TABLES = {
    "src_orders": "src_customers",
    "stg_orders": "stg_customers",
    "fact_orders": "dim_customers",
    "customer_sales_summary": "dim_customers",
}
_VIOLATION_CLAUSES = [
    *(
        (t, c, "unique", f"GROUP BY {c} HAVING count({c}) > 1")
        for t, c in _KEYS.items()
    ),
    *(
        (t, c, "not_null", f"WHERE {c} IS NULL")
        for t in _NOT_NULL
        for c in _NOT_NULL[t]
    ),
    *(
        (t, c, "accepted_values", f"WHERE {c} NOT IN {v} GROUP BY {c}")
        for t, c, v in _ACCEPTED_VALUES
    ),
    *(
        (
            child,
            "customer_id",
            "relationships",
            f"ANTI JOIN {parent} USING (customer_id)",
        )
        for child, parent in _PARENT_TABLES.items()
    ),
    ("stg_customers", "email", "email_format", f"WHERE {_INVALID_EMAIL}"),
    ("fact_orders", "order_total", "positive_total", f"WHERE {INVALID_TOTAL}"),
]
_FAILURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
        count(*) AS failures FROM (SELECT {column} FROM {table} {clause})"""
    for table, column, check_name, clause in _VIOLATION_CLAUSES
)

RUN_CHECKS = f"""
WITH stg_customers AS ({warehouse.STG_CUSTOMERS}),
    stg_orders AS ({warehouse.STG_ORDERS}),
    stg_products AS ({warehouse.STG_PRODUCTS}),
    int_customer_orders AS ({warehouse.INT_CUSTOMER_ORDERS}),
    dim_customers AS ({warehouse.DIM_CUSTOMERS}),
    dim_products AS ({warehouse.DIM_PRODUCTS}),
    fact_orders AS ({warehouse.FACT_ORDERS}),
    customer_sales_summary AS ({warehouse.CUSTOMER_SALES_SUMMARY})
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM ({_FAILURE_COUNTS})
"""
