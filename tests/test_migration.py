from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from martforge.migration import queries
from martforge.sources.schemas import (
    DICT_COLUMNS,
    DICT_INDICES,
    DICT_TABLES,
    UNLOAD_LINES,
)
from martforge.sources.tables import Table
from tests.support import (
    to_multiset,
    customer,
    order,
    write_tables,
)


def to_records(schema, rows):
    return [dict(zip(schema, row, strict=True)) for row in rows]


def test_data_dictionary_queries_filter_by_database_and_table(spark, small_dir):
    assert to_multiset(
        queries.list_tables(spark, small_dir, "shop"), "table_name", "table_no"
    ) == to_multiset([("customers", 1), ("orders", 2), ("products", 3)])
    assert queries.column_details(spark, small_dir, "shop", "orders").count() == 7
    keys = queries.primary_keys(spark, small_dir, "archive", "payments").collect()
    assert [key.column_name for key in keys] == ["order_id", "attempt_no"]


def test_generated_ddl_parses_as_spark_schema(spark, awkward_dir):
    for table in queries.target_ddl(spark, awkward_dir).collect():
        assert (
            len(StructType.fromDDL(table.ddl.partition("` (")[2][:-1]))
            == table.column_count
        )


@pytest.fixture
def archive(tmp_path):
    columns = [
        ("id", "BIGINT", "N"),
        ("ID", "smallint", "Y"),
        ("net.amount", "NUMERIC", "Y"),
        ("rate", "FLOAT", "Y"),
        ("day", "DATE", "Y"),
        ("settled", "BOOLEAN", "Y"),
        ("receipt", "VARBYTE", "Y"),
        ("a `note`", None, None),
        ("local", "TIMESTAMP", "Y"),
        ("zoned", "TIMESTAMP WITH TIME ZONE", "Y"),
    ]
    # All lines are synthetic; the last four are intentionally malformed.
    lines = [
        "1|-7|12.56|1.25E+00|0001-01-01|true|0aFF| x |"
        "2024-03-10 02:30:00|2024-03-10 08:00:00+05:30",
        "2|||||||||",
        "|1||||||||",
        "3||12.567||2019-02-29|||||",
        "4|",
        None,
    ]
    primary_key = [("day", 2), ("id", 1), ("id", 1)]
    table_kinds = {"payments": "T", "empty": "T", "recent": "V"}
    return write_tables(
        tmp_path,
        dict_tables=to_records(
            DICT_TABLES, (("archive", *entry) for entry in table_kinds.items())
        ),
        dict_columns=to_records(
            DICT_COLUMNS,
            (
                ("archive", "payments", c, t, 8, 10, 2, n, f)
                for n, (c, t, f) in enumerate(columns)
            ),
        ),
        dict_indices=to_records(
            DICT_INDICES,
            (("archive", "payments", c, "Y", "P", n) for c, n in primary_key),
        ),
        unload_lines=to_records(
            UNLOAD_LINES,
            ((n, "archive", "payments", text) for n, text in enumerate(lines)),
        ),
    )
