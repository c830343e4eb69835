from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from martforge.errors import ConfigurationError, ValidationFailed
from martforge.functions.dates import MONTH_PARTITION_COLUMNS
from martforge.maintenance import compaction, queries, sql
from martforge.maintenance.fact import (
    MergedFact,
    backfill,
    compact_fact,
    months_between,
)
from martforge.maintenance.journal import ChangeJournal
from martforge.maintenance.rollups import CustomerMetrics, PeriodSales
from martforge.sources.schemas import CUSTOMERS, ORDER_CHANGES, ORDERS
from martforge.sources.tables import Table
from martforge.warehouse.models import fact_orders
from tests.support import (
    NOON,
    assert_matches_sql,
    to_multiset,
    change,
    customer,
    make_df,
    order,
    stopped_before_publishing,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


def get_partition_files(table: Table, month: int) -> set[str]:
    return {
        path for path in table.read().inputFiles() if f"order_month={month}/" in path
    }


@pytest.fixture
def orders(spark):
    later_orders = [
        order(2, order_date=FEBRUARY),
        order(3, customer_id=3, order_date=MARCH),
    ]
    return make_df(spark, ORDERS, [order(1), order(1, total=11), *later_orders])


def merge(fact: MergedFact, *changes) -> None:
    fact.merge(make_df(fact.spark, ORDER_CHANGES, changes))


def test_merge_ignores_stale_and_duplicate_changes(spark, orders, location):
    fact = MergedFact(spark, location).start_from(orders, with_change_ids=True)
    march_files = get_partition_files(fact.table, 3)
    batch = [
        change(5, "U", 1, total=50, order_date=None),
        change(7, "D", 2),
        change(9, "D", 8),
    ]
    merge(fact, *batch)
    merge(
        fact, change(4, "U", 1, total=40), change(6, "U", 2), change(8, "I", 8), *batch
    )
    columns = ("order_id", "order_month", "order_total", "last_change_id")
    assert to_multiset(fact.table.read(), *columns) == to_multiset(
        [(1, None, 50, 5), (3, 3, 10, None)]
    )
    merge(fact, change(10, "I", 2))
    assert (2, 1, 10, 10) in to_multiset(fact.table.read(), *columns)
    assert get_partition_files(fact.table, 3) == march_files


def test_compacted_journal_retains_latest_change_per_order(spark, location):
    journal = ChangeJournal(spark, location, most_entries=1)
    for batch in ([change(1, "I", 1), change(2, "I", 2)], [change(5, "D", 1)]):
        journal.record(make_df(spark, ORDER_CHANGES, batch))
        journal.fold_if_long()
    assert to_multiset(journal.table.read(), "entry", "change_id") == to_multiset(
        [(2, 2), (2, 5)]
    )

    journal.record(
        make_df(spark, ORDER_CHANGES, [change(3, "U", 1), change(4, "U", 2)])
    )
    [entry] = journal.entries_after(2)
    assert to_multiset(entry.changes, "change_id") == to_multiset([(4,)])
    assert to_multiset(journal.superseded_by(entry), "change_id") == to_multiset([(2,)])


def test_incremental_run_merges_only_new_changes(spark, orders, location):
    change_log = [
        change(n, "I", 10 + n, arrived_at=datetime(2025, 1, n)) for n in range(1, 6)
    ]
    fact = MergedFact(spark, location).start_from(orders)
    fact.merge_by_arrival(make_df(spark, ORDER_CHANGES, change_log[:3]), batches=2)
    fact.merge_by_arrival(make_df(spark, ORDER_CHANGES, change_log), batches=1)
    journal_rows = to_multiset(fact.journal.table.read(), "entry", "change_id")
    assert journal_rows == to_multiset([(1, 1), (1, 2), (2, 3), (3, 4), (3, 5)])
    assert fact.table.read().count() == 9


def test_reassigned_order_updates_only_old_and_new_customer(spark, orders, location):
    customers_df = make_df(spark, CUSTOMERS, map(customer, (1, 2, 3)))
    metrics = CustomerMetrics(customers_df, f"{location}/metrics", most_loads=2)
    fact = MergedFact(spark, location, [metrics]).start_from(orders)
    merge(fact, change(1, "U", 2, customer_id=2, order_date=FEBRUARY))
    columns = ("customer_id", "lifetime_orders", "last_order_date")
    assert to_multiset(metrics.read(), *columns) == to_multiset(
        [(1, 2, JANUARY), (2, 1, FEBRUARY), (3, 1, MARCH)]
    )
    assert to_multiset(
        metrics.table.read().filter("entry = 1"), "customer_id"
    ) == to_multiset([(1,), (2,)])

    merge(fact, change(2, "D", 2, customer_id=2))
    compacted_df = metrics.table.read()
    assert to_multiset(compacted_df, *columns) == to_multiset(
        [(1, 2, JANUARY), (2, 0, None), (3, 1, MARCH)]
    )


def test_rollup_is_rebuilt_after_missed_batches(spark, orders, location):
    period_sales = PeriodSales(spark, f"{location}/periods")
    MergedFact(spark, location, [period_sales]).start_from(orders).catch_up()
    merge(MergedFact(spark, location), change(1, "D", 1))
    merge(MergedFact(spark, location, [period_sales]), change(2, "D", 2))
    assert to_multiset(
        period_sales.read(), "customer_id", "order_month"
    ) == to_multiset([(3, 3)])


@pytest.mark.parametrize(
    ("job", "expected", "stopped_table"),
    [
        (queries.fact_orders_merge, sql.FACT_ORDERS_MERGE, "journal"),
        (
            queries.period_sales_incremental,
            sql.PERIOD_SALES_INCREMENTAL,
            "period_sales",
        ),
        (
            queries.customer_metrics_incremental,
            sql.CUSTOMER_METRICS_INCREMENTAL,
            "fact_orders",
        ),
    ],
    ids=["before the journal", "before a rollup", "between a rollup and the fact"],
)
def test_interrupted_job_resumes_with_different_batch_count(
    spark, awkward_dir, location, job, expected, stopped_table
):
    with stopped_before_publishing(stopped_table, occurrence=3):
        job(spark, awkward_dir, location, batches=4)
    assert_matches_sql(
        job(spark, awkward_dir, location, batches=1), awkward_dir, expected
    )


def test_months_between():
    assert months_between(date(2023, 11, 30), JANUARY) == [
        (2023, 11),
        (2023, 12),
        (2024, 1),
    ]
    with pytest.raises(ConfigurationError):
        months_between(FEBRUARY, JANUARY)


def test_backfill_overwrites_only_month_partitions_in_range(spark, orders, location):
    fact = Table(spark, location, MONTH_PARTITION_COLUMNS).replace(fact_orders(orders))
    march_files = get_partition_files(fact, 3)
    days = [
        date(2023, 12, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        None,
    ]
    source_df = make_df(spark, ORDERS, [order(9, order_date=day) for day in days])
    with stopped_before_publishing("stored"):
        backfill(fact, source_df, JANUARY, FEBRUARY)
    assert to_multiset(fact.read(), *ORDERS) == to_multiset(orders)
    for _ in range(2):
        backfill(fact, source_df, JANUARY, FEBRUARY)
        assert to_multiset(fact.read(), "order_date") == to_multiset(
            zip([days[1], days[2], MARCH])
        )
    assert get_partition_files(fact, 3) == march_files


@pytest.fixture
def fragmented(spark, orders, location):
    """Return a fact table with a few single-row partitions and a fragmented January partition.

    January spans many files and is skewed: one customer has half of its rows.
    """
    fact = Table(spark, location, MONTH_PARTITION_COLUMNS, rebalance=False).replace(
        fact_orders(orders), {"entry": 7}
    )
    row_id = col("id")
    bulk_df = spark.range(0, 40_000, 1, 12).select(
        row_id.alias("order_id"),
        when(row_id % 2 == 0, 500).otherwise(row_id % 997).alias("customer_id"),
        when(row_id > 0, JANUARY).alias("order_date"),
    )
    return fact.append(
        fact_orders(orders.limit(0).unionByName(bulk_df, allowMissingColumns=True))
    )


def test_compaction_preserves_rows_in_fewer_sorted_files(fragmented):
    before = to_multiset(fragmented.read())
    report = {
        row.order_month: row for row in compact_fact(fragmented, 70_000).collect()
    }
    assert to_multiset(fragmented.read()) == before and fragmented.notes == {"entry": 7}
    assert 3 <= report[1].files_after < report[1].files_before
    assert [report[month].files_after for month in (2, 3, None)] == [1, 1, 1]

    ids_by_file = [
        pq.ParquetFile(path.removeprefix("file://")).read()["customer_id"].to_pylist()
        for path in sorted(get_partition_files(fragmented, 1))
    ]
    customer_ids = [customer_id for file_ids in ids_by_file for customer_id in file_ids]
    assert customer_ids == sorted(customer_ids)
    assert max(map(len, ids_by_file)) < len(customer_ids) * 0.45


def test_compaction_that_would_change_rows_is_not_published(fragmented, monkeypatch):
    folders = fragmented.folders()
    monkeypatch.setattr(compaction, "union_all", lambda dfs: dfs[0].limit(9))
    with pytest.raises(ValidationFailed):
        compact_fact(fragmented)
    assert fragmented.folders() == folders


def test_change_log_audit_counts_each_anomaly_type(spark, tmp_path):
    late_change = change(2, "U", 1, updated_at=NOON, arrived_at=NOON.replace(day=2))
    changes = [
        change(3, "U", 1),
        late_change,
        late_change,
        change(4, "I", 2),
        change(5, "D", 3),
    ]
    data_dir = write_tables(tmp_path, order_changes=changes, src_orders=[order(1)])
    expected = [(date(2024, 1, 1), 3, 0, 0, 0, 1), (date(2024, 1, 2), 1, 1, 1, 1, 0)]
    assert to_multiset(queries.change_log_audit(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("stopped_at", ["marts/dim_customers", "marts/fact_orders"])
def test_resumed_refresh_recomputes_only_affected_rows(
    spark, tmp_path, location, stopped_at
):
    data_dir = write_tables(
        tmp_path,
        customer_extracts=[customer(n, extracted_at=NOON) for n in (1, 2, 3, 4, 5)],
        src_customers=[
            *map(customer, (1, 2, 3, 6)),
            customer(4, customer_name="Renamed"),
        ],
        src_orders=[
            order(3, 3, order_date=MARCH),
            *(order(n, n) for n in (1, 2, 4, 5, 6)),
        ],
        order_changes=[
            change(1, "U", 1, customer_id=2, total=990, order_date=FEBRUARY)
        ],
    )
    with stopped_before_publishing(stopped_at, occurrence=2):
        queries.warehouse_refresh(spark, data_dir, location)
    fact = Table(spark, f"{location}/lakehouse/marts/fact_orders")
    dim_customers = Table(spark, f"{location}/lakehouse/marts/dim_customers")
    march_files, [[initial_loaded_at]] = (
        get_partition_files(fact, 3),
        fact.read().select("loaded_at").distinct().collect(),
    )

    summary_df = queries.warehouse_refresh(spark, data_dir, location)
    is_unchanged = col("loaded_at") == initial_loaded_at
    assert to_multiset(
        summary_df.select(
            "customer_name", "order_month", "lifetime_value", is_unchanged
        )
    ) == to_multiset(
        [
            ("Name 2", 1, 1000, False),
            ("Name 2", 2, 1000, False),
            ("Name 3", 3, 10, True),
            ("Renamed", 1, 10, False),
            ("Name 6", 1, 10, False),
        ]
    )
    lifetime_values = [(1, 0), (2, 1000), (3, 10), (4, 10), (6, 10)]
    assert to_multiset(
        dim_customers.read(), "customer_id", "lifetime_value"
    ) == to_multiset(lifetime_values)
    assert get_partition_files(fact, 3) == march_files
