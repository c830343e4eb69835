"""Reference DuckDB SQL for the identity groups query, used by tests to verify its results."""

from string import ascii_lowercase, ascii_uppercase

CUSTOMER_IDENTITY_GROUPS = rf"""
WITH RECURSIVE contacts AS (
    FROM (
        SELECT customer_id,
            translate(trim(email, E' \t\r\n'), '{ascii_uppercase}', '{ascii_lowercase}') AS contact
        FROM src_customers WHERE contains(email, '@')
        UNION
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
        FROM src_customers WHERE length(contact) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM src_customers
    UNION
    SELECT r.customer_id, b.customer_id FROM reached r
    JOIN contacts a ON a.customer_id = r.other_id JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
