from datetime import datetime

import pytest
from pyspark.sql.functions import dayofmonth

from martforge.errors import ValidationFailed
from martforge.history import queries, replay, sql
from martforge.history.snapshot import Snapshot
from martforge.history.statuses import build_status_intervals
from martforge.session import create_literal_df
from martforge.sources.readers import read_source
from martforge.sources.schemas import CUSTOMERS
from tests.support import assert_matches_sql, to_multiset, stopped_before_publishing


def day(day_of_month):
    return day_of_month and datetime(2024, 1, day_of_month)


def apply(snapshot: Snapshot, extract_day: int, *rows) -> None:
    values = [(key, city, day(updated_day)) for key, city, updated_day in rows]
    schema = "customer_id long, city string, updated_at timestamp_ntz"
    snapshot.apply(create_literal_df(snapshot.spark, values, schema), day(extract_day))


def read_versions(snapshot: Snapshot):
    validity_days = (dayofmonth(column) for column in ("valid_from", "valid_to"))
    return to_multiset(
        snapshot.read().select("customer_id", "version_no", "city", *validity_days)
    )


@pytest.fixture
def snapshot(spark, location):
    snapshot = Snapshot(spark, location)
    apply(
        snapshot,
        10,
        (1, "a", 1),
        (2, "a", 2),
        (3, "a", 3),
        (4, "a", 25),
        (5, "a", None),
    )
    return snapshot


def test_snapshot_tracks_updates_deletes_and_reinserts(snapshot):
    apply(
        snapshot, 20, (1, "b", 15), (2, "unnoticed", 2), (5, "a", None), (None, "a", 1)
    )
    apply(snapshot, 30, (1, "c", None), (2, "older", 1), (3, "back", 3), (5, "a", 5))
    assert read_versions(snapshot) == to_multiset(
        [
            (1, 1, "a", 1, 15),
            (1, 2, "b", 15, None),
            (2, 1, "a", 2, None),
            (3, 1, "a", 3, 20),
            (3, 2, "back", 20, None),
            (4, 1, "a", 25, 25),
            (5, 1, "a", 5, None),
        ]
    )
    quarantined = to_multiset(snapshot.set_aside.read(), "run_no", "customer_id")
    assert quarantined == to_multiset([(1, 5), (2, 5), (2, None), (3, 1)])


def test_missing_keys_stay_current_when_hard_deletes_disabled(
    spark, snapshot, location
):
    before = read_versions(snapshot)
    apply(Snapshot(spark, location, hard_deletes=False), 20)
    assert read_versions(snapshot) == before


def test_apply_is_idempotent_and_rejects_out_of_order_extracts(snapshot):
    before = to_multiset(snapshot.read())
    apply(snapshot, 10, (1, "a", 1))
    assert to_multiset(snapshot.read()) == before
    with pytest.raises(ValidationFailed):
        apply(snapshot, 9, (1, "a", 1))


def test_interrupted_run_preserves_history_and_can_be_retried(snapshot):
    before = read_versions(snapshot)
    scd_ids = to_multiset(snapshot.read(), "scd_id")
    extract = [(1, "b", 15), (6, "a", None)]
    with stopped_before_publishing("history"):
        apply(snapshot, 20, *extract)
    assert read_versions(snapshot) == before
    apply(snapshot, 20, *extract)
    assert (1, 2, "b", 15, None) in read_versions(snapshot)
    assert scd_ids < to_multiset(snapshot.read(), "scd_id")
    assert snapshot.set_aside.read().count() == 2


def test_superseded_versions_are_never_rewritten(snapshot):
    apply(snapshot, 20, (1, "b", 15))
    superseded_files = {
        path for path in snapshot.read().inputFiles() if "is_latest=false" in path
    }
    apply(snapshot, 30, (1, "c", 25))
    assert superseded_files and superseded_files < set(snapshot.read().inputFiles())


def test_full_replay_matches_incremental_merge(spark, awkward_dir):
    replayed_df = replay.build_scd2_history(
        read_source(spark, awkward_dir, "customer_extracts"), "customer_id"
    )
    merged_df = queries.customer_snapshot(spark, awkward_dir)
    assert to_multiset(replayed_df) == to_multiset(
        merged_df, *CUSTOMERS, "valid_from", "valid_to"
    )


@pytest.mark.parametrize("ids_per_piece", [1, 500_000, 10**12])
def test_status_intervals_are_independent_of_chunk_size(
    spark, awkward_dir, ids_per_piece
):
    intervals_df = build_status_intervals(
        read_source(spark, awkward_dir, "order_changes"), ids_per_piece
    )
    assert_matches_sql(intervals_df, awkward_dir, sql.ORDER_STATUS_HISTORY)
