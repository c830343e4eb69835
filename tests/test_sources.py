import csv
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from martforge.errors import SchemaMismatchError, ValidationFailed
from martforge.session import create_literal_df
from martforge.sources.csv_files import export_csv
from martforge.sources.readers import conform_to_schema
from martforge.sources.schemas import CUSTOMERS, ORDERS
from martforge.sources.tables import Table
from martforge.warehouse.seeds import read_seeds, store_seeds
from tests.support import to_multiset, customer, make_df, order


def test_enforces_declared_source_schema(spark):
    orders = make_df(spark, ORDERS, [order(1)])
    compatible_df = orders.withColumns(
        {"order_id": col("order_id").cast("int"), "extra": lit(1)}
    )
    assert conform_to_schema(compatible_df, ORDERS, "orders").dtypes == orders.dtypes
    incompatible_df = orders.drop("order_date").withColumn("order_total", lit(1.5))
    with pytest.raises(
        SchemaMismatchError, match="order_date is missing; order_total is double"
    ):
        conform_to_schema(incompatible_df, ORDERS, "orders")


def test_csv_export_is_globally_sorted_and_overwrites_previous_export(
    spark, location, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [*range(300, 0, -1), *[150] * 300]
    export_csv(make_df(spark, CUSTOMERS, [customer(999)]), location)
    customers = make_df(spark, CUSTOMERS, map(customer, ids)).repartition(6)
    export_csv(customers, location, ["customer_id"])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        export_csv(
            customers.withColumn("email", raise_error("stop").cast("string")), location
        )
    ids_by_file = [
        [
            int(record["customer_id"])
            for record in csv.DictReader(path.read_text().splitlines())
        ]
        for path in sorted(Path(location, "current").glob("*.csv"))
    ]
    assert [
        customer_id for file_ids in ids_by_file for customer_id in file_ids
    ] == sorted(ids)
    assert sum(150 in file_ids for file_ids in ids_by_file) > 1


def test_single_column_csv_export_rejects_nulls_to_prevent_data_loss(spark, location):
    df = create_literal_df(spark, [("a",), (None,), ("",), (" ",)], "only string")
    assert to_multiset(export_csv(df.dropna(), location).read()) == to_multiset(
        df.dropna()
    )
    with pytest.raises(ValidationFailed):
        export_csv(df, location)


def write_seeds(
    seeds_dir: Path, regions: str, categories: str = "1,Inks,Studio\n"
) -> str:
    (seeds_dir / "region_mapping.csv").write_bytes(regions.encode())
    header = "category_id,category_name,department\n"
    (seeds_dir / "product_category_mapping.csv").write_text(header + categories)
    return str(seeds_dir)


def test_seed_loading_preserves_exact_values(spark, tmp_path, location):
    regions = '\ufeffregion_code,region_name\r\n07," Sev""en, é "\r\nNA,\r\nNA,""\r\n'
    for _ in range(2):
        tables = store_seeds(
            spark, read_seeds(spark, write_seeds(tmp_path, regions)), location
        )
    expected = [("07", ' Sev"en, é '), ("NA", None), ("NA", "")]
    assert to_multiset(tables["region_mapping"].read()) == to_multiset(expected)
    assert to_multiset(tables["product_category_mapping"].read()) == to_multiset(
        [(1, "Inks", "Studio")]
    )


# These synthetic CSV files are intentionally malformed.
@pytest.mark.parametrize(
    ("regions", "categories", "refused"),
    [
        ("region_name,region_code\nNorth,N\n", "1,a,b\n", "region_mapping"),
        ("region_code,region_name\nN,North,surplus\n", "1,a,b\n", "region_mapping"),
        ("region_code,region_name\nN\n", "1,a,b\n", "region_mapping"),
        ("region_code,region_name\nN,North\n", "one,a,b\n", "product_category_mapping"),
    ],
)
def test_rejects_malformed_seed_file(
    spark, tmp_path, location, regions, categories, refused
):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store_seeds(
            spark,
            read_seeds(spark, write_seeds(tmp_path, regions, categories)),
            location,
        )
    assert not Table(spark, f"{location}/{refused}").exists()
