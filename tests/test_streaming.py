"""Streaming job tests. Input batches are processed in separate runs to also exercise restarts."""

import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from martforge.errors import ConfigurationError
from martforge.sources.schemas import CUSTOMERS, ORDERS
from martforge.streaming.extracts import CustomerHistory
from martforge.streaming.job import StreamJob
from martforge.streaming.monitors import CopyProgress, QualityMonitor
from martforge.streaming.orders import FactUpsert, OrderIngest, RegionSales
from martforge.streaming.shipping import ShippingDelays
from tests.support import (
    NOON,
    to_multiset,
    change,
    customer,
    make_df,
    order,
    stopped_before_publishing,
    write_parquet,
)


def at_hour(offset_hours: float) -> datetime:
    return NOON + timedelta(hours=offset_hours)


def get_landing_dir(job: StreamJob) -> str:
    Path(f"{job.location}_landing").mkdir(exist_ok=True)
    return f"{job.location}_landing"


def land_and_run(job: StreamJob, *records, stop_before: str | None = None):
    """Write the records to a file in the landing directory and run the job.

    If ``stop_before`` is set, simulate a failure before that table is published, then retry.
    """
    write_parquet(
        Path(get_landing_dir(job), f"{uuid.uuid4().hex}.parquet"), job.schema, records
    )
    if stop_before:
        with stopped_before_publishing(stop_before):
            job.drain(get_landing_dir(job))
    return job.drain(get_landing_dir(job))


@pytest.fixture
def customers(spark):
    return make_df(
        spark,
        CUSTOMERS,
        [customer(1, region_code="N"), customer(2, region_code="S")] * 2,
    )


def test_ingest_writes_each_change_exactly_once(spark, location):
    job = OrderIngest(spark, location)
    valid = change(1, "I", 1)
    invalid = change(2, "U", 1, total=None, order_status="lost")
    land_and_run(job, valid, valid, invalid)
    new_changes = [
        change(3, "D", 1, total=None, arrived_at=at_hour(900)),
        change(4, "I", 2, total=0),
    ]
    result = land_and_run(job, valid, invalid, *new_changes, stop_before="quarantine")
    assert to_multiset(result, "change_id", "destination", "reason") == to_multiset(
        [
            (1, "accepted", None),
            (2, "quarantine", "null_total"),
            (3, "accepted", None),
            (4, "quarantine", "bad_total"),
        ]
    )


def test_upsert_ignores_stale_changes_and_preserves_deletes(spark, location):
    job = FactUpsert(spark, location)
    land_and_run(job, change(5, "U", 1, total=50), change(6, "D", 2), change(7, "I", 3))
    late_changes = [change(1, "I", 1), change(2, "I", 2), change(8, "U", 3, total=None)]
    result = land_and_run(job, *late_changes, stop_before="fact_orders")
    expected = [(1, 50, 5), (3, None, 8)]
    assert to_multiset(
        result, "order_id", "order_total", "last_change_id"
    ) == to_multiset(expected)


def test_region_sales_retracts_superseded_values(spark, customers, location):
    job = RegionSales(spark, location, customers)
    land_and_run(
        job,
        change(1, "I", 1),
        change(2, "I", 2, 2),
        change(4, "I", 3, 9, order_date=None),
    )
    corrections = [
        change(5, "U", 1, 2, 30),
        change(6, "U", 2, 2, order_status="cancelled"),
    ]
    totals = land_and_run(
        job, *corrections, change(3, "D", 3), stop_before="region_sales"
    )
    assert to_multiset(totals) == to_multiset(
        [(date(2024, 1, 15), "S", 2, 1, 30), (None, None, 1, 0, 10)]
    )

    new_region_job = RegionSales(
        spark, location, make_df(spark, CUSTOMERS, [customer(2, region_code="W")])
    )
    totals = land_and_run(new_region_job, change(7, "D", 1, 2), change(8, "D", 2, 2))
    assert to_multiset(totals) == to_multiset([(None, None, 1, 0, 10)])


def test_quality_monitor_counts_each_event_in_four_sliding_windows(
    spark, customers, location
):
    job = QualityMonitor(spark, location, customers)
    land_and_run(job, *[change(1, "I", 1, updated_at=at_hour(-1))] * 19)
    invalid = change(
        2,
        "U",
        1,
        9,
        None,
        order_status="",
        arrived_at=at_hour(6),
        updated_at=at_hour(4.9),
    )
    metrics = land_and_run(job, invalid, stop_before="quality_metrics")
    assert to_multiset(metrics) == to_multiset(
        [
            (at_hour(-18), 19, 0, 0, 0, 0, "PASS"),
            *((at_hour(start), 20, 1, 1, 1, 1, "PASS") for start in (-12, -6, 0)),
            (at_hour(6), 1, 1, 1, 1, 1, "FAIL"),
        ]
    )

    replayed_df = make_df(spark, job.schema, [invalid])
    job.process(replayed_df, batch_id=1)
    assert to_multiset(job.result()) == to_multiset(metrics)
    with pytest.raises(ConfigurationError, match="ahead of the stream's checkpoint"):
        job.process(replayed_df, batch_id=0)


def test_shipping_outcomes_update_with_event_time_and_late_data(spark, location):
    job = ShippingDelays(spark, location)

    def make_event(change_type, order_id, status, offset_hours):
        updated_at = None if offset_hours is None else at_hour(offset_hours)
        return change(
            0, change_type, order_id, order_status=status, updated_at=updated_at
        )

    def process_events(*events, **options):
        return dict(
            land_and_run(job, *events, **options)
            .select("order_id", "outcome")
            .collect()
        )

    inserts = [make_event("I", order_id, "pending", 0) for order_id in (1, 2, 3)]
    assert process_events(*inserts, make_event("U", 4, "shipped", 72)) == dict.fromkeys(
        (1, 2, 3), "waiting"
    )
    assert process_events(
        make_event("I", 4, "pending", 0),
        make_event("D", 2, "shipped", 73),
        make_event("U", 3, "shipped", None),
        stop_before="outcomes",
    ) == {1: "overdue", 2: "withdrawn", 3: "overdue", 4: "on_time"}
    corrected_outcomes = process_events(
        make_event("U", 1, "delivered", 5), make_event("U", 3, "shipped", 72.5)
    )
    assert corrected_outcomes == {1: "on_time", 2: "withdrawn", 3: "late", 4: "on_time"}


@pytest.mark.parametrize("stopped_table", ["progress", "seen"])
def test_copy_progress_counts_each_order_once(spark, location, stopped_table):
    source = [
        order(1),
        order(1, order_date=date(2024, 5, 1)),
        order(2),
        order(3, order_date=None),
    ]
    job = CopyProgress(spark, location, make_df(spark, ORDERS, source))
    january = date(2024, 1, 1)
    null_date_row = (True, None, 1, 0, 0, False)
    assert to_multiset(land_and_run(job, order(1), order(1))) == to_multiset(
        [(True, january, 2, 1, 2, False), null_date_row]
    )
    assert to_multiset(
        land_and_run(job, order(1), order(2), order(9), stop_before=stopped_table)
    ) == to_multiset(
        [(True, january, 2, 2, 4, True), null_date_row, (False, None, 0, 1, 1, False)]
    )


def test_history_applies_each_extract_and_rejects_late_part_file(spark, location):
    job = CustomerHistory(spark, location)

    def write_extract(extract_hour: int, *records):
        for record in records:
            path = Path(
                get_landing_dir(job), str(extract_hour), f"{uuid.uuid4().hex}.parquet"
            )
            write_parquet(
                path, job.schema, [{**record, "extracted_at": at_hour(extract_hour)}]
            )

    write_extract(
        20, customer(1, city="c", updated_at=at_hour(5)), customer(3, updated_at=None)
    )
    write_extract(
        10, customer(1, city="a"), customer(1, city="b"), customer(2, city="a")
    )
    with stopped_before_publishing("history", occurrence=2):
        job.drain(get_landing_dir(job))
    write_extract(30, customer(1, city="d", updated_at=at_hour(5)))
    assert to_multiset(
        job.drain(get_landing_dir(job)), "customer_id", "city", "valid_from", "valid_to"
    ) == to_multiset(
        [
            (1, "b", at_hour(0), at_hour(5)),
            (1, "c", at_hour(5), None),
            (2, "a", at_hour(0), None),
        ]
    )
    write_extract(30, customer(4))
    with pytest.raises(Exception, match="landed after the rest"):
        job.drain(get_landing_dir(job))


def test_jobs_return_result_for_empty_landing_dir(spark, customers, tmp_path):
    jobs = [
        *(
            job_cls(spark, str(tmp_path / job_cls.__name__))
            for job_cls in (OrderIngest, FactUpsert)
        ),
        *(
            job_cls(spark, str(tmp_path / job_cls.__name__))
            for job_cls in (ShippingDelays, CustomerHistory)
        ),
        RegionSales(spark, str(tmp_path / "sales"), customers),
        QualityMonitor(spark, str(tmp_path / "monitor"), customers),
        CopyProgress(spark, str(tmp_path / "copy"), make_df(spark, ORDERS, [order(1)])),
    ]
    assert [job.drain(get_landing_dir(job)).count() for job in jobs] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert land_and_run(jobs[-1], order(1)).first().is_complete


def test_running_stream_ingests_new_files(spark, location):
    job = FactUpsert(spark, location)
    query = job.start(get_landing_dir(job), every="100 milliseconds")
    try:
        for file_number in (1, 2):
            staging_path = Path(get_landing_dir(job), f"_{file_number}.parquet")
            write_parquet(
                staging_path, job.schema, [change(file_number, "I", file_number)]
            )
            staging_path.rename(staging_path.with_name(f"{file_number}.parquet"))
            query.processAllAvailable()
            assert job.result().count() == file_number
    finally:
        query.stop()
