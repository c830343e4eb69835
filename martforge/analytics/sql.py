"""Reference DuckDB queries that define the expected report output in tests."""

from martforge.quality.sql import LATEST_FIRST
from martforge.warehouse.sql import DIM_PRODUCTS, SEGMENT, VALID_TOTAL

CUSTOMER_REGIONS = f"""(SELECT customer_id, region_code FROM src_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1)"""

_REGIONAL_ORDERS = f"src_orders JOIN {CUSTOMER_REGIONS} USING (customer_id)"
_MONTH = "date_trunc('month', order_date)::DATE"
_SALES = "coalesce(sum(order_total), 0)::DECIMAL(20,2)"

REGION_SEGMENT_SALES = f"""
SELECT bit_count(grouping(order_year, region_code, customer_segment))::INT AS grouping_level,
    order_year, region_code, customer_segment, count(*) AS order_count,
    count(DISTINCT customer_id) AS customers, {_SALES} AS total_sales
FROM (
    SELECT *, year(order_date)::INT AS order_year,
        sum(order_total) OVER (PARTITION BY customer_id) AS spent,
        {SEGMENT.format("spent")} AS customer_segment
    FROM {_REGIONAL_ORDERS}
)
GROUP BY ROLLUP (order_year, region_code, customer_segment) HAVING count(*) > 0
"""

_SAME_REGION = "FROM monthly p WHERE p.region_code IS NOT DISTINCT FROM m.region_code"
MONTHLY_SALES_TREND = f"""
WITH monthly AS (
    SELECT region_code, {_MONTH} AS month_start, {_SALES} AS total_sales
    FROM {_REGIONAL_ORDERS} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, (total_sales - previous_month_sales)::DOUBLE / nullif(previous_month_sales, 0)::DOUBLE
    * 100 AS growth_percentage
FROM (
    SELECT *,
        (SELECT total_sales {_SAME_REGION} AND p.month_start = m.month_start - INTERVAL 1 MONTH)
            AS previous_month_sales,
        (SELECT total_sales {_SAME_REGION} AND p.month_start = m.month_start - INTERVAL 1 YEAR)
            AS previous_year_sales,
        (SELECT sum(total_sales)::DECIMAL(20,2) {_SAME_REGION}
            AND p.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start)
            AS year_to_date_sales
    FROM monthly m
)
"""

TOP_CUSTOMERS_BY_MONTH = f"""
SELECT region_code, month_start, (row_number() OVER (PARTITION BY region_code, month_start
    ORDER BY total_sales DESC, customer_id))::INT AS sales_rank,
    customer_id, total_sales, order_count
FROM (
    SELECT region_code, {_MONTH} AS month_start, customer_id, {_SALES} AS total_sales,
        count(*) AS order_count
    FROM {_REGIONAL_ORDERS} WHERE order_date IS NOT NULL AND order_total IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM src_orders WHERE order_date BETWEEN '2022-01-01' AND '2024-12-31'
)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {_SALES} AS total_sales
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
"""

SEGMENT_TRANSITIONS = f"""
SELECT customer_id, order_date,
    lag(to_segment, 1, 'No Orders') OVER (PARTITION BY customer_id ORDER BY order_date)
        AS from_segment,
    to_segment, running_value
FROM (
    SELECT DISTINCT customer_id, order_date,
        (sum(order_total) OVER (PARTITION BY customer_id ORDER BY order_date))::DECIMAL(20,2)
            AS running_value,
        {SEGMENT.format("running_value")} AS to_segment
    FROM src_orders WHERE order_date IS NOT NULL AND order_total IS NOT NULL
)
QUALIFY from_segment <> to_segment
"""

CANCELLED_VALUE_IMPACT = f"""
SELECT {SEGMENT.format("gross")} AS gross_segment, {SEGMENT.format("net")} AS net_segment,
    count(*) AS customers, sum(gross)::DECIMAL(20,2) AS gross_value,
    sum(net)::DECIMAL(20,2) AS net_value
FROM (
    SELECT customer_id, {_SALES} AS gross, coalesce(sum({VALID_TOTAL}), 0) AS net
    FROM (SELECT DISTINCT customer_id FROM src_customers) LEFT JOIN src_orders USING (customer_id)
    GROUP BY customer_id
)
GROUP BY ALL
"""

_SCORE = "(1 + 5 * (rank() OVER (ORDER BY {0}) - 1) // count(*) OVER ())::INT"
RFM_SCORES = f"""
SELECT *, {_SCORE.format("recency_days DESC")} AS r_score, {_SCORE.format("frequency")} AS f_score,
    {_SCORE.format("monetary")} AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(*) AS frequency, {_SALES} AS monetary
    FROM src_orders WHERE order_date < '2025-01-01' AND order_status IS DISTINCT FROM 'cancelled'
    GROUP BY customer_id
)
"""

PRICE_TIER_MIX = f"""
SELECT department, price_tier, count(*) AS products,
    products / sum(products) OVER (PARTITION BY department) AS department_share,
    min(price) AS min_price, median(price::DOUBLE) AS median_price, max(price) AS max_price
FROM ({DIM_PRODUCTS}) GROUP BY department, price_tier
"""

EXACT_ACTIVE_CUSTOMERS = """
SELECT day::DATE AS report_date, count(*) FILTER (order_date = day) AS order_count,
    count(DISTINCT customer_id) FILTER (order_date > day::DATE - 30) AS active_30,
    count(DISTINCT customer_id) AS active_365
FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
LEFT JOIN src_orders ON order_date BETWEEN day::DATE - 364 AND day::DATE
GROUP BY day
"""
