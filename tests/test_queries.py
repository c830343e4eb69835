"""Test batch jobs against their reference SQL, where available, and on invalid or empty input."""

from functools import partial

import pytest

from martforge.analytics import sql as analytics
from martforge.history import sql as history
from martforge.identity import sql as identity
from martforge.jobs import discover_batch_jobs
from martforge.maintenance import sql as maintenance
from martforge.migration import sql as migration
from martforge.plans import sql as plans
from martforge.quality import sql as quality
from martforge.reconcile import sql as reconcile
from martforge.session import run_concurrently
from martforge.warehouse import sql as warehouse
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_batch_jobs()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

SQL = {
    "verify_migration": plans.VERIFY_MIGRATION,
    "reconcile_marts": plans.RECONCILE_MARTS,
    "reconcile_checks": plans.RECONCILE_CHECKS,
    "table_counts": plans.TABLE_COUNTS,
    "reconcile_counts": plans.RECONCILE_COUNTS,
    "reconcile_summary": plans.RECONCILE_SUMMARY,
    "stg_customers": warehouse.STG_CUSTOMERS,
    "stg_orders": warehouse.STG_ORDERS,
    "stg_products": warehouse.STG_PRODUCTS,
    "int_customer_orders": warehouse.INT_CUSTOMER_ORDERS,
    "period_metrics": warehouse.PERIOD_METRICS,
    "dim_customers": warehouse.DIM_CUSTOMERS,
    "dim_products": warehouse.DIM_PRODUCTS,
    "fact_orders": warehouse.FACT_ORDERS,
    "customer_sales_summary": warehouse.CUSTOMER_SALES_SUMMARY,
    "warehouse_build": warehouse.WAREHOUSE_BUILD,
    "warehouse_build_legacy": warehouse.WAREHOUSE_BUILD_LEGACY,
    "run_checks": quality.RUN_CHECKS,
    "check_unique": quality.CHECK_UNIQUE,
    "check_not_null": quality.CHECK_NOT_NULL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES,
    "check_relationships": quality.CHECK_RELATIONSHIPS,
    "check_not_null_proportion": quality.CHECK_NOT_NULL_PROPORTION,
    "check_email_format": quality.CHECK_EMAIL_FORMAT,
    "check_order_total": quality.CHECK_ORDER_TOTAL,
    "orders_quarantine": quality.ORDERS_QUARANTINE,
    "customers_deduplicate": quality.CUSTOMERS_DEDUPLICATE,
    "fill_nulls": quality.FILL_NULLS,
    "column_profile": quality.COLUMN_PROFILE,
    "list_tables": migration.LIST_TABLES,
    "column_details": migration.COLUMN_DETAILS,
    "primary_keys": migration.PRIMARY_KEYS,
    "target_ddl": migration.TARGET_DDL,
    "schema_drift": migration.SCHEMA_DRIFT,
    "export_csv": migration.EXPORT_CSV,
    "reconcile_partitions": reconcile.RECONCILE_PARTITIONS,
    "reconcile_rows": reconcile.RECONCILE_ROWS,
    "reconcile_columns": reconcile.RECONCILE_COLUMNS,
    "transfer_faults": reconcile.TRANSFER_FAULTS,
    "reconcile_customers": reconcile.RECONCILE_CUSTOMERS,
    "reconcile_customer_metrics": reconcile.RECONCILE_CUSTOMER_METRICS,
    "audit_sample": reconcile.AUDIT_SAMPLE,
    "repair_lake_orders": reconcile.REPAIR_LAKE_ORDERS,
    "load_anomalies": reconcile.LOAD_ANOMALIES,
    "customer_snapshot": history.CUSTOMER_SNAPSHOT,
    "snapshot_run_counts": history.SNAPSHOT_RUN_COUNTS,
    "customer_change_log": history.CUSTOMER_CHANGE_LOG,
    "customers_as_of": history.CUSTOMERS_AS_OF,
    "orders_at_customer_version": history.ORDERS_AT_CUSTOMER_VERSION,
    "order_status_history": history.ORDER_STATUS_HISTORY,
    "change_log_audit": maintenance.CHANGE_LOG_AUDIT,
    "fact_orders_merge": maintenance.FACT_ORDERS_MERGE,
    "customer_metrics_incremental": maintenance.CUSTOMER_METRICS_INCREMENTAL,
    "period_sales_incremental": maintenance.PERIOD_SALES_INCREMENTAL,
    "warehouse_refresh": maintenance.WAREHOUSE_REFRESH,
    "fact_orders_backfill": maintenance.FACT_ORDERS_BACKFILL,
    "region_segment_sales": analytics.REGION_SEGMENT_SALES,
    "monthly_sales_trend": analytics.MONTHLY_SALES_TREND,
    "top_customers_by_month": analytics.TOP_CUSTOMERS_BY_MONTH,
    "cohort_retention": analytics.COHORT_RETENTION,
    "segment_transitions": analytics.SEGMENT_TRANSITIONS,
    "cancelled_value_impact": analytics.CANCELLED_VALUE_IMPACT,
    "rfm_scores": analytics.RFM_SCORES,
    "price_tier_mix": analytics.PRICE_TIER_MIX,
    "customer_identity_groups": identity.CUSTOMER_IDENTITY_GROUPS,
}


@pytest.fixture(scope="module")
def sessions(spark):
    """Create sessions with isolated temp views so a job can run on several datasets at once."""
    return [spark.newSession() for _ in range(3)]


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(
    spark, sessions, small_dir, awkward_dir, empty_dir, name
):
    def verify_job(session, data_dir):
        result = JOBS[name](session, data_dir)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_physical_plan(result)
        ]
        assert_matches_sql(result, data_dir, SQL[name], unstated=["loaded_at"])

    runs = zip(sessions, (small_dir, awkward_dir, empty_dir), strict=True)
    run_concurrently(spark, (partial(verify_job, *run) for run in runs))


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL])
def test_job_without_sql_returns_same_schema_for_edge_case_and_empty_input(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result = JOBS[name](spark, awkward_dir)
    empty_input_result = JOBS[name](spark, empty_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(edge_case_result)
    ]
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(edge_case_result.collect()) >= max(1, len(empty_input_result.collect()))
