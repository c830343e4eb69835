"""Schemas for all input tables, declared as mappings from column name to Spark type."""

Schema = dict[str, str]

MONEY = "decimal(10,2)"
AUDIT_TIMESTAMPS: Schema = {
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "region_code",
)
CUSTOMERS: Schema = {
    "customer_id": "bigint",
    **dict.fromkeys(CUSTOMER_ATTRIBUTES, "string"),
    **AUDIT_TIMESTAMPS,
}
ORDERS: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "date",
    "order_status": "string",
    "order_total": MONEY,
    **AUDIT_TIMESTAMPS,
}
PRODUCTS: Schema = {
    "product_id": "bigint",
    "product_name": "string",
    "description": "string",
    "price": MONEY,
    "category_id": "bigint",
    **AUDIT_TIMESTAMPS,
}

LOOKUPS: dict[str, Schema] = {
    "region_mapping": {"region_code": "string", "region_name": "string"},
    "product_category_mapping": {
        "category_id": "bigint",
        "category_name": "string",
        "department": "string",
    },
}

CUSTOMER_EXTRACTS: Schema = {**CUSTOMERS, "extracted_at": "timestamp_ntz"}
ORDER_CHANGES: Schema = {
    "change_id": "bigint",
    "change_type": "string",
    "arrived_at": "timestamp_ntz",
    **ORDERS,
}

TABLE_KEY = ("database_name", "table_name")
_TABLE_NAME: Schema = dict.fromkeys(TABLE_KEY, "string")
DICT_TABLES: Schema = {**_TABLE_NAME, "table_kind": "string"}
DICT_COLUMNS: Schema = {
    **_TABLE_NAME,
    "column_name": "string",
    "column_type": "string",
    "column_length": "int",
    "decimal_total_digits": "int",
    "decimal_fractional_digits": "int",
    "column_id": "int",
    "nullable_flag": "string",
}
DICT_INDICES: Schema = {
    **_TABLE_NAME,
    "column_name": "string",
    "unique_flag": "string",
    "index_type": "string",
    "column_position": "int",
}
UNLOAD_LINES: Schema = {"line_id": "bigint", **_TABLE_NAME, "line_text": "string"}

DECLARED: dict[str, Schema] = {
    "src_customers": CUSTOMERS,
    "src_orders": ORDERS,
    "src_products": PRODUCTS,
    **LOOKUPS,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "lake_orders": ORDERS,
    "order_changes": ORDER_CHANGES,
    "dict_tables": DICT_TABLES,
    "dict_columns": DICT_COLUMNS,
    "dict_indices": DICT_INDICES,
    "unload_lines": UNLOAD_LINES,
}


def as_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in schema.items())
