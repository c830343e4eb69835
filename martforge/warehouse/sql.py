"""Reference DuckDB SQL that tests use to validate the results of the warehouse queries.

The mart queries omit ``loaded_at`` because it is the run timestamp.
"""

SEGMENT = """CASE WHEN {0} > 1000 THEN 'High Value' WHEN {0} >= 500 THEN 'Medium Value'
    WHEN {0} > 0 THEN 'Low Value' ELSE 'No Orders' END"""

STG_CUSTOMERS = "SELECT *, 'lakehouse' AS data_source FROM src_customers"
STG_ORDERS = "SELECT *, 'lakehouse' AS data_source FROM src_orders"
STG_PRODUCTS = "SELECT *, 'lakehouse' AS data_source FROM src_products"

INT_CUSTOMER_ORDERS = """
SELECT c.customer_id, c.customer_name, c.email, c.region_code,
    count(o.order_id) AS total_orders, sum(o.order_total)::DECIMAL(20,2) AS lifetime_value,
    min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
    (max(o.order_date) - min(o.order_date))::INT AS customer_tenure_days
FROM src_customers c LEFT JOIN src_orders o USING (customer_id)
GROUP BY ALL
"""

DIM_CUSTOMERS = f"""
SELECT c.* EXCLUDE (created_at, updated_at), coalesce(r.region_name, 'Unknown') AS region_name,
    m.total_orders AS lifetime_orders, coalesce(m.lifetime_value, 0) AS lifetime_value,
    m.first_order_date, m.last_order_date, {SEGMENT.format("m.lifetime_value")} AS customer_segment,
    c.created_at, c.updated_at
FROM src_customers c
JOIN ({INT_CUSTOMER_ORDERS}) m ON m.customer_id = c.customer_id
LEFT JOIN region_mapping r ON r.region_code = c.region_code
"""

DIM_PRODUCTS = """
SELECT p.* EXCLUDE (created_at, updated_at),
    coalesce(m.category_name, 'Unknown') AS category_name,
    coalesce(m.department, 'Unknown') AS department,
    if(p.price > 100, 'Premium', if(p.price > 50, 'Standard', 'Basic')) AS price_tier,
    p.created_at, p.updated_at
FROM src_products p LEFT JOIN product_category_mapping m ON m.category_id = p.category_id
"""

VALID_TOTAL = "if(order_status = 'cancelled', 0, order_total)::DECIMAL(10,2)"
ORDER_MONTH = (
    "year(order_date)::INT AS order_year, month(order_date)::INT AS order_month"
)
FACT_COLUMNS = f"""order_id, customer_id, order_date, order_status, order_total, {ORDER_MONTH},
    day(order_date)::INT AS order_day, {VALID_TOTAL} AS valid_order_total, created_at, updated_at"""
FACT_ORDERS = f"SELECT {FACT_COLUMNS} FROM src_orders"

PERIOD_COLUMNS = f"""customer_id, {ORDER_MONTH}, count(*) AS order_count,
    sum(order_total)::DECIMAL(20,2) AS total_sales,
    sum(order_total)::DOUBLE / count(order_total) AS avg_order_value,
    min(order_date) AS first_order_in_period, max(order_date) AS last_order_in_period"""
PERIOD_METRICS = f"SELECT {PERIOD_COLUMNS} FROM src_orders GROUP BY ALL"

CUSTOMER_SALES_SUMMARY = f"""
SELECT order_year, order_month, customer_id, customer_name, email, region_code, region_name,
    customer_segment, order_count, total_sales, avg_order_value, lifetime_orders, lifetime_value
FROM ({DIM_CUSTOMERS}) JOIN ({PERIOD_METRICS}) USING (customer_id)
"""

_CONTROL_ROW = """SELECT '{0}' AS model, count(*) AS row_count,
    coalesce(sum({1}), 0)::DECIMAL(20,2) AS control_total FROM ({2})"""
WAREHOUSE_BUILD = " UNION ALL ".join(
    [
        _CONTROL_ROW.format("stg_customers", "0", STG_CUSTOMERS),
        _CONTROL_ROW.format("stg_orders", "order_total", STG_ORDERS),
        _CONTROL_ROW.format("stg_products", "price", STG_PRODUCTS),
        _CONTROL_ROW.format("dim_customers", "lifetime_value", DIM_CUSTOMERS),
        _CONTROL_ROW.format("dim_products", "price", DIM_PRODUCTS),
        _CONTROL_ROW.format("fact_orders", "order_total", FACT_ORDERS),
        _CONTROL_ROW.format(
            "customer_sales_summary", "total_sales", CUSTOMER_SALES_SUMMARY
        ),
    ]
)

LEGACY_DIM_CUSTOMERS = f"""SELECT customer_id, lifetime_value
    FROM src_customers JOIN ({INT_CUSTOMER_ORDERS}) USING (customer_id)"""
_LEGACY_SALES_SUMMARY = (
    f"FROM ({LEGACY_DIM_CUSTOMERS}) JOIN ({PERIOD_METRICS}) USING (customer_id)"
)
WAREHOUSE_BUILD_LEGACY = f"""
SELECT model, row_count, if(model = 'fact_orders', 0, row_count) AS placeholder_rows, control_total
FROM (
    {_CONTROL_ROW.format("dim_customers", "lifetime_value", LEGACY_DIM_CUSTOMERS)}
    UNION ALL {_CONTROL_ROW.format("dim_products", "price", STG_PRODUCTS)}
    UNION ALL {_CONTROL_ROW.format("fact_orders", "valid_order_total", FACT_ORDERS)}
    UNION ALL {_CONTROL_ROW.format("customer_sales_summary", "total_sales", _LEGACY_SALES_SUMMARY)}
)
"""
