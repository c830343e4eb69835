"""Data-quality jobs, run on a folder of source tables. A check passes when it returns no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from martforge.operators import rows as row_operators
from martforge.operators.rows import get_latest_per_key, union_all, union_labelled
from martforge.quality import checks, suggest
from martforge.quality.declarations import warehouse_checks
from martforge.quality.profile import find_dominant_values, profile_columns
from martforge.quality.quarantine import quarantine_orders
from martforge.sources.readers import read_source, read_sources
from martforge.sources.schemas import ORDERS
from martforge.sources.scratch import scratch_folder
from martforge.sources.tables import Table
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import Target, read_legacy_sources, read_lookups

SOURCE_TABLES = ("src_customers", "src_orders", "src_products")


def run_checks(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Build the warehouse, run all declared checks, and report the failure count per check."""
    sources = read_legacy_sources(spark, data_dir)
    warehouse = Warehouse(Target.LAKEHOUSE, sources, location or scratch_folder(spark))
    warehouse.seed(read_lookups(spark, data_dir))
    return warehouse.build().check(warehouse_checks()).report(raise_on_failure)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key values in the source tables."""
    return union_all(
        check.violations(_make_source_reader(spark, data_dir)).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("key_value"),
            "n_records",
        )
        for check in _get_declared_checks(checks.Unique, *SOURCE_TABLES)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null in a required source column, with its row id."""

    def find_nulls(name: str, df: DataFrame) -> DataFrame:
        null_columns = [
            when(c.is_broken(), c.column)
            for c in _get_declared_checks(checks.NotNull, name)
        ]
        return df.filter(coalesce(*null_columns).isNotNull()).select(
            explode(array_compact(array(*null_columns))).alias("column_name"),
            col(df.columns[0]).alias("row_id"),
        )

    tables = _read_source_tables(spark, data_dir)
    return union_labelled(
        {name: find_nulls(name, df) for name, df in tables.items()}, "table_name"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses outside the accepted values, with their row counts."""
    [check] = _get_declared_checks(checks.AcceptedValues, "src_orders")
    return check.violations(_make_source_reader(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose customer does not exist."""
    [check] = _get_declared_checks(checks.Relationship, "src_orders")
    orders, customers = read_sources(spark, data_dir, check.table, check.to)
    tables = {
        check.table: orders.select("order_id", "customer_id"),
        check.to: customers,
    }
    return check.violations(tables.get)


def check_not_null_proportion(
    spark: SparkSession, data_dir: str, at_least: float = 0.95
) -> DataFrame:
    """Find source columns whose non-null proportion is below ``at_least``."""
    tables = _read_source_tables(spark, data_dir)
    sparse_columns = {
        name: checks.find_sparse_columns(df, at_least) for name, df in tables.items()
    }
    return union_labelled(sparse_columns, "table_name")


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose email address is malformed."""
    malformed = checks.EmailFormat("src_customers", "email").violations(
        _make_source_reader(spark, data_dir)
    )
    return malformed.select("customer_id", "email")


def check_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-cancelled orders with a zero or negative total."""
    orders = checks.PositiveTotal("src_orders", "order_total").violations(
        _make_source_reader(spark, data_dir)
    )
    return orders.select("order_id", "order_status", "order_total")


def orders_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish clean and quarantined orders as two tables, and return the rows of both."""
    location = location or scratch_folder(spark)
    clean, quarantine = (
        Table(spark, f"{location}/{name}") for name in ("clean", "quarantine")
    )
    orders, customers = read_sources(spark, data_dir, "src_orders", "src_customers")
    quarantine_orders(orders, customers, clean, quarantine)
    published = {
        "clean": clean.read().withColumn("reasons", lit(None).cast("string")),
        "quarantine": quarantine.read(),
    }
    return union_labelled(published, "destination").select(
        *ORDERS, "destination", "reasons"
    )


def customers_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer id, with its total and distinct source row counts."""
    customers = read_source(spark, data_dir, "src_customers")
    variants = customers.groupBy(*customers.columns).count()
    aggregations = {"source_rows": F.sum("count"), "variants": count("*")}
    return get_latest_per_key(
        variants, ["customer_id"], "updated_at", aggregations
    ).drop("count")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null customer details with defaults, for consumers that cannot handle nulls."""
    defaults = {
        "email": "unknown",
        "phone": "unknown",
        "country": "unknown",
        "region_code": "UNK",
        "updated_at": col("created_at"),
    }
    customers = read_source(spark, data_dir, "src_customers")
    filled = row_operators.fill_nulls(customers, defaults, count_as="filled_count")
    return filled.select("customer_id", *defaults, "filled_count")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, skew, blanks and lengths."""
    return profile_columns(_read_source_tables(spark, data_dir))


def approx_key_skew(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find skewed values in the candidate partition keys of the orders table."""
    orders = read_source(spark, data_dir, "src_orders")
    return find_dominant_values(
        orders.select("customer_id", "order_date", "order_status"), min_share
    )


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest checks for every unloaded legacy table, with supporting statistics."""
    return suggest.suggest_checks(
        *read_sources(spark, data_dir, "unload_lines", "dict_columns")
    )


def _make_source_reader(spark: SparkSession, data_dir: str) -> checks.RelationReader:
    return lambda name: read_source(spark, data_dir, name)


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, data_dir, name) for name in SOURCE_TABLES}


def _get_declared_checks(check_type: type[checks.Check], *tables: str) -> list:
    return [
        c for c in warehouse_checks() if isinstance(c, check_type) and c.table in tables
    ]
