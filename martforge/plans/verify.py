"""Verify a migration by comparing the outputs of both environments."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, zeroifnull

from martforge.operators.bags import count_row_occurrences, join_summaries
from martforge.operators.rows import union_all, union_labelled
from martforge.outcome import Outcome, pass_if
from martforge.quality.checks import Check
from martforge.reconcile.counts import TOLERANCE_PCT, reconcile_counts, table_counts
from martforge.session import run_concurrently
from martforge.sources.csv_files import CsvExport, export_csv
from martforge.sources.scratch import materialize
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import Sources, Target
from martforge.warehouse.models import CUSTOMER_IDENTITY
from martforge.warehouse.names import CORE_MARTS, MARTS

_TARGET_SPECIFIC_COLUMNS = ("region_name", "category_name", "department", "loaded_at")


def export_counts(warehouse: Warehouse) -> CsvExport:
    """Export the row counts of a warehouse's sources and stored core marts to CSV."""
    marts = {name: warehouse.relation(name) for name in CORE_MARTS}
    counts_df = table_counts(
        {**warehouse.sources._asdict(), **marts}, warehouse.target.value
    )
    return export_csv(counts_df, f"{warehouse.location}/table_counts")


def compare_warehouses(
    source: Warehouse, target: Warehouse, tolerance_pct: float = TOLERANCE_PCT
) -> Outcome:
    """Export and reconcile both warehouses' row counts. Only the CSV files need to be shared."""
    warehouses = (source, target)
    exports = run_concurrently(
        source.spark, (partial(export_counts, wh) for wh in warehouses)
    )
    counts = {
        wh.target.value: export.read()
        for wh, export in zip(warehouses, exports, strict=True)
    }
    return Outcome("row counts", reconcile_counts(counts, tolerance_pct, strict=True))


def compare_marts(source: Warehouse, target: Warehouse) -> Outcome:
    """Compare each stored mart by value, counting matching, source-only and target-only rows.

    Lookup columns and the load timestamp are expected to differ, so they are excluded.
    """
    source_count, target_count = (col(f"{wh.target}_copies") for wh in (source, target))
    matched_count = least(source_count, target_count)
    metrics = {
        "equal_rows": matched_count,
        f"{source.target}_only_rows": source_count - matched_count,
        f"{target.target}_only_rows": target_count - matched_count,
    }

    def compare_mart(mart: str) -> DataFrame:
        dfs_by_env = {
            wh.target: wh.relation(mart).drop(*_TARGET_SPECIFIC_COLUMNS)
            for wh in (source, target)
        }
        return count_row_occurrences(dfs_by_env).agg(
            *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()),
            pass_if(count_if(source_count != target_count) == 0).alias("status"),
        )

    return Outcome(
        "marts",
        materialize(union_labelled({m: compare_mart(m) for m in MARTS}, "model")),
    )


def compare_checks(
    source: Warehouse, target: Warehouse, checks: Sequence[Check]
) -> Outcome:
    """Run the checks on both warehouses and fail only those with more failures in the target.

    Legacy data already fails many checks, so this isolates regressions caused by the migration.
    """

    def count_failures(warehouse: Warehouse) -> tuple[str, DataFrame]:
        return warehouse.target, warehouse.check(checks).rows.drop("status")

    results_by_env = dict(
        run_concurrently(
            source.spark, (partial(count_failures, wh) for wh in (source, target))
        )
    )
    before, after = (col(f"{env}_failures") for env in results_by_env)
    joined_df = join_summaries(
        results_by_env, ["table_name", "column_name", "check_name"]
    )
    return Outcome(
        "checks of the copy", joined_df.withColumn("status", pass_if(after <= before))
    )


def compute_expected_counts(
    target: Target, sources: Sources, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute source and mart row counts without a build, scanning each source's keys once."""

    def add_enriched_count(
        counts_df: DataFrame, lookup_name: str, join_key: str
    ) -> DataFrame:
        if lookup_name not in lookups:
            return counts_df.withColumn("enriched", col("count"))
        matches_df = (
            lookups[lookup_name].groupBy(join_key).agg(count("*").alias("matches"))
        )
        enriched_count = col("count") * coalesce("matches", lit(1))
        duplicate_keys_df = matches_df.filter("matches > 1")
        return counts_df.join(duplicate_keys_df, join_key, "left").withColumn(
            "enriched", enriched_count
        )

    def stack_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{table}', zeroifnull({expr})" for table, expr in count_exprs.items()
        )
        return df.selectExpr(f"stack(2, {stack_args}) AS (table_name, record_count)")

    identities_df = sources.customers.groupBy(*CUSTOMER_IDENTITY).count()
    # In the dimension, each row fans out to one row per distinct identity of its customer_id.
    customer_aggs = F.sum("count").alias("count"), (
        F.sum("enriched") * count("*")
    ).alias("enriched")
    grouped_customers = add_enriched_count(
        identities_df, "region_mapping", "region_code"
    ).groupBy("customer_id")
    categories_df = sources.products.groupBy("category_id").count()
    products_df = add_enriched_count(
        categories_df, "product_category_mapping", "category_id"
    )
    count_dfs = [
        stack_counts(
            grouped_customers.agg(*customer_aggs),
            customers="sum(count)",
            dim_customers="sum(enriched)",
        ),
        stack_counts(sources.orders, orders="count(*)", fact_orders="count(*)"),
        stack_counts(products_df, products="sum(count)", dim_products="sum(enriched)"),
    ]
    return union_all(count_dfs).withColumn("environment", lit(target.value))
