from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from martforge.errors import ConfigurationError, SchemaMismatchError
from martforge.functions.business import customer_segment, price_tier
from martforge.session import create_literal_df
from martforge.sources.schemas import CUSTOMERS, LOOKUPS, ORDERS, PRODUCTS
from martforge.warehouse import models, queries
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import Sources, Target
from martforge.warehouse.names import MARTS, CatalogSchemas
from tests.support import (
    to_multiset,
    customer,
    make_df,
    money,
    order,
    get_physical_plan,
    product,
    stopped_before_publishing,
)


@pytest.mark.parametrize(
    ("rule", "labels"),
    [
        (
            customer_segment,
            {
                "High Value": [1000.01],
                "Medium Value": [1000, 500],
                "Low Value": [499.99, 0.01],
                "No Orders": [0, -5, None],
            },
        ),
        (
            price_tier,
            {"Premium": [100.01], "Standard": [100, 50.01], "Basic": [50, -1, None]},
        ),
    ],
)
def test_segment_and_price_tier_boundaries(spark, rule, labels):
    expected = [(money(amount), label) for label in labels for amount in labels[label]]
    amounts_df = create_literal_df(
        spark, expected, "amount decimal(10,2), label string"
    )
    assert to_multiset(
        amounts_df.withColumn("label", rule(col("amount")))
    ) == to_multiset(expected)


def test_valid_order_total_is_zeroed_only_for_exact_cancelled_status(spark):
    cases = [
        ("cancelled", 10, 0),
        ("cancelled", None, 0),
        ("Cancelled", 10, 10),
        (None, 10, 10),
    ]
    orders = [order(1, total=total, order_status=status) for status, total, _ in cases]
    fact_df = models.fact_orders(make_df(spark, ORDERS, orders))
    assert to_multiset(
        fact_df, "order_status", "order_total", "valid_order_total"
    ) == to_multiset(cases)


def test_duplicate_customer_doubles_metrics_and_no_orders_yields_null_lifetime_value(
    spark,
):
    customers_df = make_df(spark, CUSTOMERS, [customer(1), customer(1), customer(2)])
    orders = [
        order(1),
        order(2, total=None, order_date=date(2024, 1, 18)),
        order(3, customer_id=9),
    ]
    metrics_df = models.int_customer_orders(
        customers_df, make_df(spark, ORDERS, orders)
    )
    columns = ("customer_id", "total_orders", "lifetime_value", "customer_tenure_days")
    assert to_multiset(metrics_df, *columns) == to_multiset(
        [(1, 4, 20, 3), (2, 0, None, None)]
    )
    dimension_df = models.dim_customers(customers_df, metrics_df)
    assert to_multiset(dimension_df, "customer_id", "lifetime_value") == to_multiset(
        [(1, 20), (1, 20), (2, 0)]
    )


def test_orders_are_column_pruned_and_aggregated_before_join(spark, small_dir):
    plan = get_physical_plan(queries.int_customer_orders(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,order_date:date,order_total:" in plan
    assert plan.index("Join") < plan.index("partial_sum")


@pytest.fixture
def sources(spark):
    customers = [customer(1, region_code="E"), customer(2, region_code="XX")]
    orders = [
        order(1, total=1200),
        order(2, customer_id=2, order_date=date(2024, 2, 1)),
        order(3, order_date=None),
    ]
    return Sources(
        make_df(spark, CUSTOMERS, customers),
        make_df(spark, ORDERS, orders),
        make_df(spark, PRODUCTS, [product(1, category_id=2)]),
    )


@pytest.fixture
def lakehouse(spark, sources, location):
    lookups = {
        "region_mapping": [{"region_code": "E", "region_name": "East"}],
        "product_category_mapping": [{"category_id": 2, "category_name": "Inks"}],
    }
    warehouse = Warehouse(Target.LAKEHOUSE, sources, location)
    warehouse.seed(
        {name: make_df(spark, LOOKUPS[name], rows) for name, rows in lookups.items()}
    )
    return warehouse


def test_targets_differ_in_lookups_and_use_separate_tables(
    spark, lakehouse, sources, location
):
    lakehouse.build()
    legacy = Warehouse(Target.LEGACY, sources, location).build()
    for warehouse, expected_regions, expected_category in (
        (lakehouse, [("East",), ("Unknown",)], ("Inks", "Unknown")),
        (legacy, [("N/A",), ("N/A",)], ("N/A", "N/A")),
    ):
        assert to_multiset(
            warehouse.relation("dim_customers"), "region_name"
        ) == to_multiset(expected_regions)
        products_df = warehouse.relation("dim_products")
        assert to_multiset(products_df, "category_name", "department") == to_multiset(
            [expected_category]
        )
        view_df = spark.table(f"{warehouse.target}_stg_products")
        assert to_multiset(view_df, "data_source") == to_multiset([(warehouse.target,)])


def test_all_marts_set_loaded_at_to_run_timestamp(lakehouse):
    now = datetime(2025, 1, 2, tzinfo=UTC)
    lakehouse.build(now=now)
    for name in MARTS:
        loaded_at_df = (
            lakehouse.relation(name).select(unix_seconds("loaded_at")).distinct()
        )
        assert to_multiset(loaded_at_df) == to_multiset([(int(now.timestamp()),)])


def test_fact_orders_month_filter_uses_partition_pruning(lakehouse):
    fact_df = lakehouse.build(["fact_orders"]).relation("fact_orders")
    month_df = fact_df.filter("order_year = 2024 AND order_month = 2")
    assert "DataFilters: []" in get_physical_plan(
        month_df
    ) and "PartitionFilters: []" not in get_physical_plan(month_df)
    assert (month_df.count(), fact_df.count(), len(fact_df.inputFiles())) == (1, 3, 3)
    assert not lakehouse.mart("dim_customers").exists()


def test_resumed_run_builds_only_missing_marts(lakehouse):
    with stopped_before_publishing("fact_orders"):
        lakehouse.build(run_id="tonight")
    marts = {name: lakehouse.mart(name) for name in MARTS}
    committed_dirs = {
        name: mart.folders() for name, mart in marts.items() if mart.exists()
    }
    assert set(committed_dirs) == {"dim_customers", "dim_products"}

    lakehouse.build(run_id="tonight")
    assert all(
        lakehouse.mart(name).folders() == dirs for name, dirs in committed_dirs.items()
    )
    assert lakehouse.relation("customer_sales_summary").count() == 3
    assert (
        lakehouse.build(["core"]).mart("dim_products").folders()
        != committed_dirs["dim_products"]
    )


def test_build_rejects_unknown_models_and_source_schema_mismatch(sources, location):
    with pytest.raises(ConfigurationError, match="dim_suppliers"):
        Warehouse(Target.LEGACY, sources, location).build(["dim_suppliers"])
    invalid_sources = sources._replace(
        products=sources.products.withColumn("price", lit("free"))
    )
    with pytest.raises(SchemaMismatchError, match="price"):
        Warehouse(Target.LEGACY, invalid_sources, location).build()


def test_marts_can_be_registered_in_catalog(spark, sources, location):
    schemas = CatalogSchemas(marts="default")
    Warehouse(Target.LEGACY, sources, location, "orc", schemas).build(["core"])
    assert (
        spark.sql("SELECT sum(order_total) FROM default.fact_orders").first()[0] == 1220
    )


def test_persistent_staging_view_reflects_source_changes_and_normalises_timestamps(
    spark, sources, location
):
    timestamp_columns = {
        "created_at": lit("2024-03-10 02:30:00.5"),
        "updated_at": timestamp_seconds(lit(0)),
    }
    orders_df = sources.orders.withColumns(timestamp_columns)
    path = f"{location}/raw"
    orders_df.write.parquet(path)
    updated_sources = sources._replace(orders=orders_df)
    sql_relations = {"orders": f"parquet.`{path}`"}
    warehouse = Warehouse(
        Target.LEGACY,
        updated_sources,
        location,
        "parquet",
        CatalogSchemas(),
        sql_relations,
    )
    staged_df = warehouse.build(["staging"]).relation("stg_orders")
    orders_df.write.mode("append").parquet(path)
    view_df = spark.newSession().table("staging.stg_orders")
    assert (view_df.dtypes, to_multiset(view_df)) == (
        staged_df.dtypes,
        to_multiset(staged_df.union(staged_df)),
    )
