"""End-to-end tests for the Python API and the CLI."""

import os
import uuid
from datetime import date
from pathlib import Path

import pytest

from martforge.cli import main
from martforge.errors import ConfigurationError, ValidationFailed
from martforge.plans import queries
from martforge.plans.migration import STAGES
from martforge.plans.project import load_project
from martforge.sources.readers import read_source
from martforge.sources.schemas import DECLARED, ORDER_CHANGES, ORDERS
from martforge.sources.tables import Table
from martforge.warehouse.names import MARTS
from tests.support import (
    NOON,
    to_multiset,
    change,
    customer,
    make_df,
    order,
    product,
    stopped_before_publishing,
    make_unload_tables,
    write_parquet,
    write_tables,
)


def shop(data_dir: Path, **overrides) -> str:
    """Write a valid shop dataset and a matching lakehouse copy, applying any table overrides."""
    tables = {
        "src_customers": [customer(1)],
        "src_orders": [order(1), order(2)],
        "src_products": [product(1)],
        "customer_extracts": [customer(1, extracted_at=NOON)],
        "lake_orders": [order(1), order(2)],
    }
    return write_tables(data_dir, **{**tables, **overrides})


def test_verify_rebuilds_all_marts_and_reconcile_detects_value_mismatches(
    spark, tmp_path, location
):
    data_dir = shop(tmp_path, lake_orders=[order(1), order(2, total=11)])
    queries.verify_migration(spark, data_dir, location, raise_on_failure=True)
    for environment in ("legacy", "lakehouse"):
        assert all(
            Table(spark, f"{location}/{environment}/marts/{mart}").exists()
            for mart in MARTS
        )
    assert to_multiset(queries.reconcile_marts(spark, data_dir)) == to_multiset(
        [
            ("dim_customers", 0, 1, 1, "FAIL"),
            ("fact_orders", 1, 1, 1, "FAIL"),
            ("dim_products", 1, 0, 0, "PASS"),
            ("customer_sales_summary", 0, 1, 1, "FAIL"),
        ]
    )


@pytest.mark.parametrize("job", [queries.verify_migration, queries.reconcile_summary])
def test_missing_rows_raise_validation_error(spark, tmp_path, job):
    with pytest.raises(ValidationFailed):
        job(spark, shop(tmp_path, lake_orders=[order(1)]), raise_on_failure=True)


@pytest.fixture
def project(spark, tmp_path, location, monkeypatch) -> str:
    """Create a project with legacy orders in an embedded database and return its config path."""
    data_dir = shop(tmp_path)
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    orders = read_source(spark, data_dir, "src_orders")
    orders.toDF(*map(str.upper, orders.columns)).write.jdbc(
        f"{url};create=true", "orders"
    )
    read_source(spark, data_dir, "src_products").createOrReplaceTempView("raw_products")
    monkeypatch.setenv("LEGACY_JDBC_URL", url)
    (tmp_path / "region_mapping.csv").write_text("region_code,region_name\nN,North\n")
    (tmp_path / "product_category_mapping.csv").write_text(
        "category_id,category_name,department\n"
    )
    (tmp_path / "project.toml").write_text(f"""
        location = "{location}"
        seeds = "{tmp_path}"
        legacy.database.url = "${{LEGACY_JDBC_URL}}"
        legacy.sources.customers.path = "{data_dir}/src_customers.parquet"
        legacy.sources.orders = {{ database_table = "orders", split_column = "order_id" }}
        legacy.sources.products.catalog_table = "raw_products"
        lakehouse.catalog.marts = "shop_marts"
        lakehouse.sources.customers.path = "{data_dir}/customer_extracts.parquet"
        lakehouse.sources.orders.published = "{location}/landed/orders"
        lakehouse.sources.products.catalog_table = "raw_products"
    """)
    return str(tmp_path / "project.toml")


def test_cli_extracts_migrates_and_maintains_project(spark, project, location, capsys):
    assert main(["run", project]) == 2
    assert main(["extract", project]) == 0
    assert main(["run", project]) == 0
    assert capsys.readouterr().out.count("PASS") == len(STAGES)

    landing_table = Table(spark, f"{location}/landed/orders")
    landing_table.append(landing_table.read())
    assert (
        main(["seed", project])
        == main(["build", project, "--select", "fact_orders"])
        == 0
    )
    assert main(["test", project, "--select", "dim_products"]) == 0
    assert (
        main(["test", project, "--select", "fact_orders"])
        == main(["compare", project])
        == 1
    )
    assert main(["compact", f"{location}/lakehouse/marts/fact_orders"]) == 0
    assert main(["snapshot", project, "--target", "legacy"]) == 0
    history = Table(spark, f"{location}/legacy/snapshots/customers/history").read()
    assert to_multiset(history, "customer_id", "data_source") == to_multiset(
        [(1, "legacy")]
    )


def test_cli_merges_backfills_compacts_and_validates_catalog_fact_table(
    spark, project, location, tmp_path, capsys
):
    def read_catalog_column(relation: str, column: str) -> list:
        return sorted(
            row[column] for row in spark.newSession().table(relation).collect()
        )

    for command in ("extract", "seed", "build", "snapshot"):
        assert main([command, project]) == 0
    assert read_catalog_column("reference_data.region_mapping", "region_name") == [
        "North"
    ]
    assert read_catalog_column("snapshots.customer_snapshot", "version_no") == [1]

    changes = [
        change(1, "D", 1),
        change(2, "I", 3, total=600, order_date=date(2024, 2, 1)),
    ]
    write_parquet(tmp_path / "changes.parquet", ORDER_CHANGES, changes)
    assert main(["refresh", project, str(tmp_path / "changes.parquet")]) == 0
    assert read_catalog_column("shop_marts.fact_orders", "order_id") == [2, 3]
    assert read_catalog_column(
        "shop_marts.customer_sales_summary", "lifetime_value"
    ) == [610, 610]

    fact_path = f"{location}/lakehouse/marts/fact_orders"
    landing_table = Table(spark, f"{location}/landed/orders")
    landing_table.append(make_df(spark, ORDERS, [order(4)]))
    assert read_catalog_column("raw_data.stg_orders", "order_id") == [1, 2, 4]
    assert main(["backfill", project, "2024-01-01", "2024-01-31"]) == 0
    assert read_catalog_column("shop_marts.fact_orders", "order_id") == [1, 2, 3, 4]
    assert (
        main(["compact", fact_path])
        == main(["test", project, "--select", "fact_orders"])
        == 0
    )

    capsys.readouterr()
    assert main(["retired", fact_path]) == 0
    retired_paths = capsys.readouterr().out.split()
    input_files = spark.table("shop_marts.fact_orders").inputFiles()
    assert len(retired_paths) == 3 and not [
        path for path in input_files for retired in retired_paths if retired in path
    ]


def test_history_stream_rejects_file_limit_that_could_split_extract():
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                "customer_snapshot",
                "landing",
                "history",
                "--files-per-batch",
                "1",
            ]
        )


def test_jdbc_extract_converts_types_and_reconciles_row_counts(
    spark, project, location
):
    def append_jdbc(df, name: str, **options) -> None:
        df.write.options(**options).jdbc(os.environ["LEGACY_JDBC_URL"], name, "append")

    source_types = [
        "INTEGER",
        "BIGINT",
        "DATE",
        "VARCHAR",
        "NUMBER",
        "TIMESTAMP",
        "TIMESTAMP",
    ]
    dictionary = make_unload_tables(
        {"orders": dict(zip(ORDERS, source_types)), "gone": {"id": "INT"}}, []
    )
    primary_key = dict(
        zip(DECLARED["dict_indices"], ("d", "orders", "order_id", "Y", "P", 1))
    )
    for name in ("dict_tables", "dict_columns", "dict_indices"):
        df = make_df(spark, DECLARED[name], dictionary.get(name, [primary_key]))
        append_jdbc(df, name, createTableColumnTypes="database_name VARCHAR(30)")
    append_jdbc(
        make_df(spark, ORDERS, [*map(order, range(200)), order(2**31)]), '"d"."orders"'
    )
    append_jdbc(spark.range(2), '"d"."unlisted"')
    dictionary_config = 'legacy.dictionary = { name = "d", rows_per_range = 50 }'
    Path(project).write_text(Path(project).read_text() + dictionary_config)

    with stopped_before_publishing("tables/unlisted"):
        load_project(project).extract(spark)
    append_jdbc(make_df(spark, ORDERS, [order(500)]), '"d"."orders"')
    target_types = "INT;BIGINT;DATE;STRING;DECIMAL(38,18);TIMESTAMP;TIMESTAMP"
    assert to_multiset(load_project(project).extract(spark).rows) == to_multiset(
        [
            ("orders", target_types, 0, 201, 200, 1, "PASS"),
            ("unlisted", "BIGINT", 1, 2, 2, 0, "FAIL"),
            ("gone", None, 1, 0, 0, 0, "FAIL"),
        ]
    )
    quarantine = Table(spark, f"{location}/extracted/d/quarantine/orders").read()
    assert to_multiset(quarantine, "order_id", "rejected_for") == to_multiset(
        [(2**31, "order_id")]
    )

    assert main(["extract", project]) == 1
    landing_table = Table(spark, f"{location}/landed/orders")
    assert (landing_table.read().count(), landing_table.notes["primary_key"]) == (
        201,
        ["order_id"],
    )


def test_jobs_and_streams_accept_cli_options(spark, tmp_path, location):
    data_dir = shop(tmp_path, lake_orders=[order(1)])
    assert (
        main(
            ["job", "rfm_scores", data_dir, "--day", "2024-01-25", "--output", location]
        )
        == 0
    )
    assert to_multiset(Table(spark, location).read(), "recency_days") == to_multiset(
        [(10,)]
    )
    assert main(["job", "reconcile_summary", data_dir]) == 1
    assert main(["job", "reconcile_summary", f"{data_dir}/missing"]) == 2

    write_parquet(
        tmp_path / "landing" / "1.parquet", ORDER_CHANGES, [change(1, "I", 1)]
    )
    stream_dirs = [str(tmp_path / "landing"), str(tmp_path / "sales")]
    assert main(["stream", "region_sales", *stream_dirs, "--data-dir", data_dir]) == 0
    assert to_multiset(
        Table(spark, f"{stream_dirs[1]}/region_sales").read(), "valid_sales"
    ) == to_multiset([(10,)])


def test_example_project_requires_env_vars_and_redacts_their_values(monkeypatch):
    example_path = Path(__file__).parents[1] / "examples" / "project.toml"
    monkeypatch.delenv("LEGACY_JDBC_URL", raising=False)
    with pytest.raises(ConfigurationError, match="LEGACY_JDBC_URL"):
        load_project(example_path)
    for name in ("LEGACY_JDBC_URL", "LEGACY_USER", "LEGACY_PASSWORD"):
        # Dummy credential for testing only.
        monkeypatch.setenv(name, "made-up")
    example_project = load_project(example_path)
    assert example_project.legacy.database.properties["password"] == "made-up"
    assert "made-up" not in repr(example_project)


@pytest.mark.parametrize(
    ("source", "complaint"),
    [
        ('{ path = "a", published = "b" }', "exactly one"),
        ('{ database_table = "a" }', "split_column"),
        ('{ paths = "a" }', "paths"),
        ('{ path = "a" }', "sources must be"),
    ],
)
def test_load_project_rejects_invalid_config(tmp_path, source, complaint):
    (tmp_path / "project.toml").write_text(f"legacy.sources.orders = {source}")
    with pytest.raises(ConfigurationError, match=complaint):
        load_project(tmp_path / "project.toml")
