"""Test helpers for building small tables, comparing results and injecting job failures.

All customers, orders and products created by the builders are synthetic.
"""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martforge.session import create_literal_df
from martforge.sources import files, schemas

NOON = datetime(2024, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def customer(customer_id, **values) -> dict:
    defaults = {
        "customer_name": f"Name {customer_id}",
        "email": f"c{customer_id}@shop.example",
    }
    return {"customer_id": customer_id, "updated_at": NOON, **defaults, **values}


def order(order_id, customer_id=1, total=10, **values) -> dict:
    fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_total": money(total),
    }
    return {
        "order_date": date(2024, 1, 15),
        "order_status": "shipped",
        **fields,
        **values,
    }


def product(product_id, price=10, **values) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Thing",
        "price": money(price),
        **values,
    }


def change(change_id, change_type, order_id, *args, **values) -> dict:
    header = {"change_id": change_id, "change_type": change_type, "arrived_at": NOON}
    return {**header, **order(order_id, *args, **values)}


def make_unload_tables(
    layouts: dict[str, dict[str, str]], lines
) -> dict[str, list[dict]]:
    """Build the data dictionary and unload of database "d" from layouts and (table, line) pairs."""
    return {
        "dict_tables": [
            {"database_name": "d", "table_name": table, "table_kind": "T"}
            for table in layouts
        ],
        "dict_columns": [
            {"database_name": "d", "table_name": table, "column_id": n}
            | {"column_name": name, "column_type": data_type}
            for table, layout in layouts.items()
            for n, (name, data_type) in enumerate(layout.items())
        ],
        "unload_lines": [
            {"line_id": n, "database_name": "d", "table_name": table, "line_text": text}
            for n, (table, text) in enumerate(lines)
        ],
    }


def make_df(spark, schema: schemas.Schema, records) -> DataFrame:
    """Create a DataFrame with the given schema from records. Missing fields are null."""
    values = [[record.get(column) for column in schema] for record in records]
    return create_literal_df(spark, values, schemas.as_ddl(schema))


def write_parquet(path: Path, schema: schemas.Schema, records) -> None:
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in schema.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), arrow_schema), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all declared tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in schemas.DECLARED.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.DECLARED:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def to_multiset(rows, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str, unstated=()) -> None:
    """Assert that the result matches the query's columns and rows, ignoring ``unstated`` columns."""
    columns, expected_rows = run_sql(data_dir, sql)
    actual_df = result.drop(*unstated)
    assert actual_df.columns == columns
    actual = to_multiset(actual_df)
    expected = to_multiset(expected_rows)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        actual == expected
    ), f"on {data_dir}: missing {missing[:3]}, extra {extra[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_before_publishing(table: str, occurrence: int = 1):
    """Inject and expect a failure just before publishing a table whose path ends in ``table``."""
    create_text = files.create_text
    attempts = count(1)

    def create_text_or_fail(spark, path, text):
        if f"{table}/published/" in path and next(attempts) == occurrence:
            raise OSError("stopped by the test")
        return create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _normalize_value(value):
    is_finite_float = isinstance(value, float) and math.isfinite(value)
    return float(f"{value:.11g}") if is_finite_float else value
