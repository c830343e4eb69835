"""DuckDB SQL reference implementations that tests use to verify the migration queries."""

from string import ascii_lowercase, ascii_uppercase

_TABLE_KEY_COLUMNS = "database_name, table_name"
_BASE_TABLES = f"(SELECT {_TABLE_KEY_COLUMNS} FROM dict_tables WHERE table_kind = 'T')"
_PRIMARY_KEY_COLUMNS = (
    "(FROM dict_indices WHERE unique_flag = 'Y' AND index_type = 'P')"
)

_TYPED_COLUMNS = f"""(
    SELECT *, translate(column_type, '{ascii_lowercase}', '{ascii_uppercase}') AS type_name,
        CASE WHEN type_name IN ('DECIMAL', 'NUMERIC', 'NUMBER') THEN 'DECIMAL'
            WHEN type_name IN ('INTEGER', 'INT', 'SMALLINT', 'BYTEINT') THEN 'INT'
            WHEN type_name IN ('FLOAT', 'REAL', 'DOUBLE PRECISION') THEN 'DOUBLE'
            WHEN type_name IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'TIMESTAMP'
            WHEN type_name IN ('BLOB', 'BYTE', 'VARBYTE') THEN 'BINARY'
            WHEN type_name IN ('BIGINT', 'DATE', 'BOOLEAN') THEN type_name
            WHEN type_name IS NOT NULL THEN 'STRING' END AS target_type,
        decimal_total_digits BETWEEN 1 AND 38
            AND decimal_fractional_digits BETWEEN 0 AND decimal_total_digits AS is_sized,
        if(is_sized, decimal_total_digits, 38) AS p,
        if(is_sized, decimal_fractional_digits, 18) AS s,
        if(target_type = 'DECIMAL', 'DECIMAL(' || p || ',' || s || ')', target_type) AS full_type,
        row_number() OVER (PARTITION BY {_TABLE_KEY_COLUMNS} ORDER BY column_id) AS place,
        count(*) OVER (PARTITION BY {_TABLE_KEY_COLUMNS}) AS width
    FROM dict_columns
)"""

LIST_TABLES = f"""
SELECT *, (row_number() OVER (PARTITION BY database_name ORDER BY table_name))::INT AS table_no
FROM {_BASE_TABLES}
"""

COLUMN_DETAILS = f"""
SELECT *, (row_number() OVER (PARTITION BY {_TABLE_KEY_COLUMNS} ORDER BY column_id))::INT AS column_no
FROM dict_columns
"""

PRIMARY_KEYS = f"""
SELECT {_TABLE_KEY_COLUMNS}, column_name, column_position FROM {_PRIMARY_KEY_COLUMNS} JOIN dict_tables USING ({_TABLE_KEY_COLUMNS})
ORDER BY {_TABLE_KEY_COLUMNS}, column_position
"""

MAP_COLUMN_TYPES = f"""
SELECT {_TABLE_KEY_COLUMNS}, column_id, column_name, column_type, target_type, full_type,
    coalesce(target_type = 'STRING' AND type_name NOT IN ('VARCHAR', 'CHAR', 'CHARACTER', 'CLOB',
        'LONG VARCHAR', 'TIME', 'TIME WITH TIME ZONE', 'INTERVAL DAY TO SECOND',
        'INTERVAL YEAR TO MONTH', 'XML', 'JSON'), false) AS is_fallback
FROM {_TYPED_COLUMNS}
"""

_QUOTED_IDENTIFIER = "'`' || replace({0}, '`', '``') || '`'"
TARGET_DDL = f"""
SELECT {_TABLE_KEY_COLUMNS}, count(*)::INT AS column_count,
    'CREATE TABLE ' || {_QUOTED_IDENTIFIER.format("database_name")} || '.' || {_QUOTED_IDENTIFIER.format("table_name")}
    || ' (' || string_agg({_QUOTED_IDENTIFIER.format("column_name")} || ' ' || coalesce(full_type, 'STRING')
        || if(nullable_flag = 'N', ' NOT NULL', ''), ', ' ORDER BY column_id) || ')' AS ddl
FROM {_TYPED_COLUMNS} JOIN {_BASE_TABLES} USING ({_TABLE_KEY_COLUMNS}) GROUP BY {_TABLE_KEY_COLUMNS}
"""

SCHEMA_DRIFT = f"""
SELECT table_name, column_name, copies, count(DISTINCT database_name) AS present_in,
    count(DISTINCT row(type_name, column_length, decimal_total_digits, decimal_fractional_digits,
        nullable_flag)) AS definitions
FROM {_TYPED_COLUMNS}
JOIN (SELECT *, count(*) OVER (PARTITION BY table_name) AS copies FROM {_BASE_TABLES}) USING ({_TABLE_KEY_COLUMNS})
WHERE copies > 1 GROUP BY ALL HAVING present_in < copies OR definitions > 1
"""

MIGRATION_READINESS = f"""
WITH base AS {_BASE_TABLES}, base_columns AS (FROM {_TYPED_COLUMNS} JOIN base USING ({_TABLE_KEY_COLUMNS})),
    unkeyed AS (FROM base ANTI JOIN {_PRIMARY_KEY_COLUMNS} USING ({_TABLE_KEY_COLUMNS})),
    bare AS (FROM base ANTI JOIN dict_columns USING ({_TABLE_KEY_COLUMNS}))
SELECT d AS database_name, base_tables, other_objects,
    (SELECT count(*) FROM unkeyed WHERE database_name = d) AS tables_without_key,
    (SELECT count(*) FROM bare WHERE database_name = d) AS tables_without_columns,
    (SELECT count(*) FROM base_columns WHERE database_name = d) AS column_count,
    (SELECT coalesce(max(width), 0) FROM base_columns WHERE database_name = d) AS widest_table,
    (SELECT count(*) FROM base_columns WHERE database_name = d AND target_type = 'DECIMAL'
        AND decimal_total_digits + decimal_fractional_digits IS NULL) AS unsized_decimals,
    (SELECT count(*) FROM base_columns WHERE database_name = d
        AND NOT regexp_full_match(column_name, '[A-Za-z_][A-Za-z0-9_]*')) AS awkward_names
FROM (
    SELECT database_name AS d, count(*) FILTER (table_kind = 'T') AS base_tables,
        count(*) FILTER (table_kind <> 'T') AS other_objects
    FROM dict_tables GROUP BY ALL
)
"""

INFER_RELATIONSHIPS = f"""
SELECT DISTINCT database_name, table_name AS child_table, parent_table, column_name
FROM dict_columns JOIN {_BASE_TABLES} USING ({_TABLE_KEY_COLUMNS}) JOIN (
    FROM (
        SELECT database_name, table_name AS parent_table, min(column_name) AS column_name
        FROM {_PRIMARY_KEY_COLUMNS} k JOIN {_BASE_TABLES} USING ({_TABLE_KEY_COLUMNS})
        GROUP BY ALL HAVING count(DISTINCT k.column_name) = 1
    )
    QUALIFY count(*) OVER (PARTITION BY database_name, column_name) = 1
) USING (database_name, column_name)
WHERE table_name <> parent_table
"""

_REACHABILITY_CTES = f"""edges AS ({INFER_RELATIONSHIPS}),
reach(d, child, parent, distance) USING KEY (d, child, parent) AS (
    SELECT database_name, child_table, parent_table, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.d, r.child, e.parent_table, r.distance + 1
    FROM reach r JOIN edges e ON e.database_name = r.d AND e.child_table = r.parent
    WHERE NOT EXISTS (
        FROM recurring.reach k WHERE k.d = r.d AND k.child = r.child AND k.parent = e.parent_table
    )
)"""

MIGRATION_WAVES = f"""
WITH RECURSIVE {_REACHABILITY_CTES},
stuck AS (
    SELECT r.d AS database_name, r.child AS table_name
    FROM reach r JOIN reach c ON c.d = r.d AND c.child = r.parent AND c.parent = r.parent
),
free_edges AS (
    FROM edges e
    ANTI JOIN stuck s ON s.database_name = e.database_name AND s.table_name = e.child_table
),
walks({_TABLE_KEY_COLUMNS}, wave) AS (
    SELECT *, 1 FROM {_BASE_TABLES} ANTI JOIN stuck USING ({_TABLE_KEY_COLUMNS})
    UNION
    SELECT e.database_name, e.child_table, wave + 1 FROM walks w
    JOIN free_edges e ON e.database_name = w.database_name AND e.parent_table = w.table_name
)
SELECT {_TABLE_KEY_COLUMNS}, (SELECT count(*) FROM edges e
        WHERE e.database_name = b.database_name AND e.child_table = b.table_name) AS parent_count,
    wave, wave IS NULL AS blocked
FROM {_BASE_TABLES} b
LEFT JOIN (SELECT {_TABLE_KEY_COLUMNS}, max(wave) AS wave FROM walks GROUP BY ALL) USING ({_TABLE_KEY_COLUMNS})
"""

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_REACHABILITY_CTES}
SELECT {_TABLE_KEY_COLUMNS}, count(*) FILTER (distance = 1) AS direct_dependents,
    count(child) AS all_dependents, coalesce(max(distance), 0) AS max_distance
FROM {_BASE_TABLES} LEFT JOIN reach ON d = database_name AND parent = table_name AND child <> parent
GROUP BY ALL
"""

_IS_VALID_DATE = r"""regexp_matches(v, '^\d{4}-\d\d-\d\d') AND v[:4] <> '0000'
    AND try_cast(v[:10] AS DATE) IS NOT NULL"""
_TIME_PATTERN = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_FIELDS = rf"""(
    SELECT line_id, {_TABLE_KEY_COLUMNS}, column_id, nullable_flag, string_split(line_text, '|')[place] AS v,
        v <> '' AND NOT CASE
            WHEN target_type = 'INT'
                THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS INT) IS NOT NULL
            WHEN target_type = 'BIGINT'
                THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
            WHEN target_type = 'DECIMAL' THEN regexp_full_match(v, '-?\d+(\.\d+)?')
                AND length(split_part(v, '.', 2)) <= s
                AND length(ltrim(split_part(v, '.', 1), '-0')) <= p - s
            WHEN target_type = 'DOUBLE' THEN regexp_full_match(v, '-?\d+(\.\d+)?(E[+-]?\d+)?')
            WHEN target_type = 'DATE' THEN {_IS_VALID_DATE} AND length(v) = 10
            WHEN type_name = 'TIMESTAMP' THEN {_IS_VALID_DATE} AND regexp_full_match(v[11:], '{_TIME_PATTERN}')
            WHEN target_type = 'TIMESTAMP' THEN {_IS_VALID_DATE} AND v[-5:] <= '14:00'
                AND regexp_full_match(v[11:], '{_TIME_PATTERN}[+-]\d\d:[0-5]\d')
            WHEN target_type = 'BOOLEAN' THEN v IN ('true', 'false')
            WHEN target_type = 'BINARY' THEN regexp_full_match(v, '([[:xdigit:]][[:xdigit:]])+')
            ELSE true END AS is_invalid
    FROM unload_lines JOIN {_TYPED_COLUMNS} USING ({_TABLE_KEY_COLUMNS})
    WHERE len(string_split(line_text, '|')) = width
)"""

CONVERSION_AUDIT = f"""
SELECT {_TABLE_KEY_COLUMNS}, column_id, count(*) AS value_count, count(*) FILTER (v = '') AS null_count,
    count(*) FILTER (is_invalid) AS invalid_count
FROM {_FIELDS} GROUP BY ALL
"""

CHECK_DECLARED_KEYS = f"""
WITH line_keys AS (
    SELECT {_TABLE_KEY_COLUMNS}, list(v ORDER BY column_id) AS key, bool_or(v = '') AS is_incomplete
    FROM {_FIELDS} JOIN dict_columns USING ({_TABLE_KEY_COLUMNS}, column_id)
    SEMI JOIN {_PRIMARY_KEY_COLUMNS} USING ({_TABLE_KEY_COLUMNS}, column_name)
    GROUP BY {_TABLE_KEY_COLUMNS}, line_id
)
SELECT {_TABLE_KEY_COLUMNS}, sum(n)::BIGINT AS line_count,
    sum(if(is_incomplete, n, 0))::BIGINT AS null_key_lines,
    count(*) FILTER (n > 1 AND NOT is_incomplete) AS repeated_keys,
    if(null_key_lines + repeated_keys = 0, 'PASS', 'FAIL') AS status
FROM (SELECT *, count(*) AS n FROM line_keys GROUP BY ALL) GROUP BY {_TABLE_KEY_COLUMNS}
"""

MIGRATE_SCHEMA = f"""
WITH good AS (
    SELECT line_id FROM {_FIELDS} GROUP BY line_id
    HAVING count(*) FILTER (is_invalid OR (v = '' AND nullable_flag = 'N')) = 0
)
SELECT table_name, (SELECT count(*) FROM dict_columns c
        WHERE c.database_name = 'archive' AND c.table_name = b.table_name)::INT AS column_count,
    count(u.line_id) AS source_lines, count(good.line_id) AS loaded_rows,
    count(u.line_id) - count(good.line_id) AS rejected_rows,
    if(rejected_rows = 0 OR rejected_rows * 100 < source_lines, 'PASS', 'FAIL') AS status
FROM {_BASE_TABLES} b LEFT JOIN unload_lines u USING ({_TABLE_KEY_COLUMNS}) LEFT JOIN good ON good.line_id = u.line_id
WHERE database_name = 'archive' GROUP BY table_name
"""

_IS_INVALID_ID = r"NOT regexp_full_match(v, '-?\d+') OR try_cast(v AS BIGINT) IS NULL"
_IS_INVALID_TIMESTAMP = f"v <> '' AND NOT ({_IS_VALID_DATE} AND regexp_full_match(v[11:], '{_TIME_PATTERN}'))"
_ORDER_ERROR_CASES = " ".join(
    f"WHEN list_transform([f[{position}]], lambda v: {is_invalid})[1] THEN '{column}'"
    for position, column, is_invalid in [
        (1, "order_id", _IS_INVALID_ID),
        (2, "customer_id", _IS_INVALID_ID),
        (3, "order_date", f"v <> '' AND NOT ({_IS_VALID_DATE} AND length(v) = 10)"),
        (5, "order_total", r"NOT regexp_full_match(v, '(-?0*\d{1,8}(\.\d\d?)?)?')"),
        (6, "created_at", _IS_INVALID_TIMESTAMP),
        (7, "updated_at", _IS_INVALID_TIMESTAMP),
    ]
)
CONVERT_TABLE = f"""
WITH judged AS (
    SELECT *, CASE WHEN f IS NULL OR len(f) <> 7 THEN 'field_count' {_ORDER_ERROR_CASES} END AS fault
    FROM (SELECT *, string_split(line_text, '|') AS f FROM unload_lines)
    WHERE database_name = 'archive' AND table_name = 'orders'
)
SELECT line_id, g[1]::BIGINT AS order_id, g[2]::BIGINT AS customer_id, g[3]::DATE AS order_date,
    g[4] AS order_status, g[5]::DECIMAL(10,2) AS order_total, g[6]::TIMESTAMP AS created_at,
    g[7]::TIMESTAMP AS updated_at, fault AS rejected_for
FROM (SELECT *, [nullif(v, '') FOR v IN f IF fault IS NULL] AS g FROM judged)
"""

EXPORT_CSV = "SELECT * FROM src_customers"

_NON_EMPTY_FIELDS = f"(FROM {_FIELDS} JOIN {_TYPED_COLUMNS} USING ({_TABLE_KEY_COLUMNS}, column_id) WHERE v <> '')"

_LOADED_VALUE = r"""coalesce(CASE
    WHEN target_type IN ('INT', 'BIGINT', 'DECIMAL') AND regexp_full_match(v, '-?\d+(\.\d+)?')
        THEN try_cast(v AS DECIMAL(38,12))::VARCHAR
    WHEN target_type = 'DOUBLE' THEN try_cast(v AS DOUBLE)::VARCHAR
    WHEN target_type = 'TIMESTAMP' THEN try_cast(v AS TIMESTAMPTZ)::VARCHAR
    WHEN target_type = 'BINARY' THEN lower(v) END, v)"""
CHECK_INFERRED_RELATIONSHIPS = f"""
WITH fields AS {_NON_EMPTY_FIELDS},
    children AS (
        SELECT database_name, table_name AS child_table, column_name, {_LOADED_VALUE} AS v
        FROM fields
    ),
    parents AS (SELECT DISTINCT * RENAME (child_table AS parent_table) FROM children),
    unloaded AS (SELECT DISTINCT * EXCLUDE (v), true AS has_values FROM parents)
SELECT database_name, child_table, parent_table, column_name, count(children.v) AS value_count,
    if(value_count > 0 AND bool_or(has_values), value_count - count(found.v), NULL) AS orphan_count,
    CASE WHEN orphan_count = 0 THEN 'PASS' WHEN orphan_count > 0 THEN 'FAIL' ELSE 'UNTESTED' END
        AS status
FROM ({INFER_RELATIONSHIPS})
LEFT JOIN unloaded USING (database_name, parent_table, column_name)
LEFT JOIN children USING (database_name, child_table, column_name)
LEFT JOIN parents found USING (database_name, parent_table, column_name, v)
GROUP BY 1, 2, 3, 4
"""

SIZE_DECIMALS = rf"""
SELECT {_TABLE_KEY_COLUMNS}, column_id, column_name, full_type AS mapped_type,
    if(w + f > 38, NULL, 'DECIMAL(' || greatest(w + f, 1) || ',' || f || ')') AS needed_type, fits
FROM (
    SELECT {_TABLE_KEY_COLUMNS}, column_id, column_name, full_type, NOT bool_or(is_invalid) AS fits,
        max(length(ltrim(split_part(v, '.', 1), '-0'))) AS w,
        max(length(split_part(v, '.', 2))) AS f
    FROM {_NON_EMPTY_FIELDS} WHERE target_type = 'DECIMAL' AND regexp_full_match(v, '-?\d+(\.\d+)?')
    GROUP BY ALL
)
"""
