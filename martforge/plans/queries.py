"""End-to-end pipelines over a directory of legacy tables and their lakehouse copies."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from martforge.outcome import Outcome
from martforge.plans.migration import Migration
from martforge.plans.verify import (
    compare_checks,
    compare_marts,
    compare_warehouses,
    compute_expected_counts,
    export_counts,
)
from martforge.quality.declarations import warehouse_checks
from martforge.reconcile import counts
from martforge.session import run_concurrently
from martforge.sources.scratch import materialize, scratch_folder
from martforge.sources.tables import Table
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import (
    Target,
    read_legacy_sources,
    read_lookups,
    read_lakehouse_sources,
)


def verify_migration(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Rebuild all marts in both environments and check that row counts match within 1%."""
    return compare_warehouses(*_rebuild_warehouses(spark, data_dir, location)).report(
        raise_on_failure
    )


def reconcile_marts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Rebuild all marts in both environments and count the mismatched rows."""
    return compare_marts(*_rebuild_warehouses(spark, data_dir, location)).report(
        raise_on_failure
    )


def reconcile_checks(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Rebuild both environments, run the data quality checks, and fail any that regressed."""
    legacy, lakehouse = _rebuild_warehouses(spark, data_dir, location)
    return compare_checks(legacy, lakehouse, warehouse_checks()).report(
        raise_on_failure
    )


def table_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the legacy core marts and export the source and mart row counts to CSV."""
    sources = read_legacy_sources(spark, data_dir)
    legacy = Warehouse(Target.LEGACY, sources, location or scratch_folder(spark))
    return export_counts(legacy.build(["core"])).read().orderBy("table_name")


def reconcile_counts(
    spark: SparkSession, data_dir: str, tolerance_pct: float = counts.TOLERANCE_PCT
) -> DataFrame:
    """Compare the expected row counts of both environments without building either."""

    def count_legacy() -> DataFrame:
        return compute_expected_counts(
            Target.LEGACY, read_legacy_sources(spark, data_dir), lookups={}
        )

    def count_lakehouse() -> DataFrame:
        sources = read_lakehouse_sources(spark, data_dir)
        lookups = read_lookups(spark, data_dir)
        return compute_expected_counts(Target.LAKEHOUSE, sources, lookups)

    env_counts = zip(
        Target, run_concurrently(spark, [count_legacy, count_lakehouse]), strict=True
    )
    return counts.reconcile_counts(dict(env_counts), tolerance_pct)


def reconcile_summary(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Return the overall migration status and the tables that failed row count reconciliation."""
    summary_df = materialize(
        counts.summarize_reconciliation(reconcile_counts(spark, data_dir))
    )
    return Outcome("migration verdict", summary_df, "verdict").report(raise_on_failure)


def _create_warehouses(
    spark: SparkSession, data_dir: str, location: str
) -> tuple[Warehouse, Warehouse]:
    return (
        Warehouse(Target.LEGACY, read_legacy_sources(spark, data_dir), location),
        Warehouse(Target.LAKEHOUSE, read_lakehouse_sources(spark, data_dir), location),
    )


def _rebuild_warehouses(
    spark: SparkSession, data_dir: str, location: str | None
) -> list[Warehouse]:
    legacy, lakehouse = _create_warehouses(
        spark, data_dir, location or scratch_folder(spark)
    )
    lakehouse.seed(read_lookups(spark, data_dir))
    return run_concurrently(spark, [legacy.build, lakehouse.build])
