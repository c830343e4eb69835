import dataclasses
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from martforge.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    SchemaMismatchError,
    TableNotFoundError,
    ValidationFailed,
)
from martforge.operators.joins import KeySet
from martforge.operators.merge import build_partition_filter, replace_keys
from martforge.session import create_literal_df, run_concurrently
from martforge.sources import files
from martforge.sources.scratch import scratch_folder, get_checkpoint_dir, staged
from martforge.sources.tables import FileFormat, Table
from tests.support import to_multiset, get_physical_plan, stopped_before_publishing


def rows(spark, *values):
    return create_literal_df(spark, values, "part int, id long")


@pytest.fixture
def table(spark, location):
    initial_df = rows(spark, (1, 10), (1, 11), (2, 20), (None, 30))
    return Table(spark, location, ["part"]).replace(initial_df, {"step": 1})


def test_reading_unpublished_table_raises(spark, location):
    table = Table(spark, location)
    assert not table.exists() and table.notes == {}
    with pytest.raises(TableNotFoundError):
        table.read()


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert to_multiset(table.read()) == to_multiset(
        [(1, 11), (1, 12), (2, 21), (None, 31)]
    )
    assert to_multiset(snapshot_df) == to_multiset(
        [(1, 10), (1, 11), (2, 20), (None, 30)]
    )


def test_replace_partitions_clears_target_partitions_and_preserves_other_files(
    spark, table
):
    unaffected_files = [path for path in table.read().inputFiles() if "part=2" in path]
    table.replace_partitions(rows(spark, (3, 40)), [(1,), (None,)], {"other": 2})
    assert to_multiset(Table(spark, table.location).read()) == to_multiset(
        [(2, 20), (3, 40)]
    )
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert table.notes == {"step": 1, "other": 2}


def test_interrupted_write_leaves_data_and_metadata_unchanged(spark, table):
    with stopped_before_publishing("stored"):
        table.append(rows(spark, (1, 99)), {"step": 2})
    assert (table.read().count(), table.notes) == (4, {"step": 1})


def test_retired_folders_lists_only_superseded_and_orphaned_directories(spark, table):
    with stopped_before_publishing("stored"):
        table.append(rows(spark, (1, 98)))
    assert table.retired_folders() == []
    table.replace_partitions(rows(spark, (1, 99)), [(1,)])
    superseded_dir, orphaned_dir = table.retired_folders()
    assert superseded_dir.endswith("part=1") and Path(orphaned_dir).name.startswith(
        "load=2"
    )


def test_audit_receives_full_candidate_table_and_can_abort_commit(spark, table):
    def fail_audit(candidate_df):
        raise ValidationFailed(f"{candidate_df.count()} rows")

    with pytest.raises(ValidationFailed, match="3 rows"):
        table.replace_partitions(rows(spark, (1, 99)), [(1,)], audit=fail_audit)
    assert table.read().count() == 4


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(ConcurrentWriteError):
        table.replace(
            rows(spark, (1, 1)), audit=lambda _: table.replace(rows(spark, (2, 2)))
        )
    assert to_multiset(table.read()) == to_multiset([(2, 2)])


def test_overwrite_from_stale_snapshot_is_rejected(spark, table):
    snapshot = table.pinned()
    table.append(rows(spark, (1, 12)))
    with pytest.raises(ConcurrentWriteError):
        snapshot.replace(snapshot.read())
    assert table.read().count() == 5


def test_append_rejects_partitioning_or_schema_mismatch(spark, table):
    with pytest.raises(ConfigurationError):
        Table(spark, table.location).append(rows(spark, (1, 1)))
    with pytest.raises(SchemaMismatchError):
        table.append(rows(spark, (1, 1)).withColumn("id", lit("one")))


def test_empty_partitioned_table_preserves_schema(spark, table):
    assert table.replace(rows(spark)).read().dtypes == [
        ("part", "int"),
        ("id", "bigint"),
    ]
    assert to_multiset(table.append(rows(spark, (None, 1))).read()) == to_multiset(
        [(None, 1)]
    )


def test_orc_format_persists_when_table_is_reopened(spark, location):
    table = Table(spark, location, ["part"], file_format=FileFormat("orc"))
    assert to_multiset(table.replace(rows(spark, (1, 2))).read()) == to_multiset(
        [(1, 2)]
    )
    Table.existing(spark, location).append(rows(spark, (1, 3)))
    paths = Table(spark, location).read().inputFiles()
    assert len(paths) == 2 and all(path.endswith(".orc") for path in paths)


def test_partition_filter_uses_partition_pruning(table):
    filtered_df = table.read().filter(build_partition_filter(["part"], [(2,), (None,)]))
    assert to_multiset(filtered_df) == to_multiset([(2, 20), (None, 30)])
    assert "DataFilters: []" in get_physical_plan(
        filtered_df
    ) and "PartitionFilters: []" not in get_physical_plan(filtered_df)


def test_replace_keys_upserts_and_deletes_across_partitions(spark, table):
    unaffected_files = [path for path in table.read().inputFiles() if "part=2" in path]
    keys = KeySet(create_literal_df(spark, [(10,), (30,), (50,)], "id long"), "id")
    replace_keys(table, keys, rows(spark, (4, 10), (4, 50)))
    assert to_multiset(table.read()) == to_multiset(
        [(1, 11), (2, 20), (4, 10), (4, 50)]
    )
    assert set(unaffected_files) < set(table.read().inputFiles())


@pytest.mark.parametrize("values", [[(1, 1), (None, 2)], [(None, 2)], []])
def test_registered_table_is_queryable_by_name(spark, table, values):
    dataclasses.replace(table, views={"default.registered": "*"}).replace(
        rows(spark, *values)
    )
    view_df = spark.table("default.registered")
    assert (view_df.dtypes, to_multiset(view_df)) == (
        table.read().dtypes,
        to_multiset(values),
    )


def test_catalog_view_reflects_later_commits_but_not_failed_writes(spark, table):
    table.replace(rows(spark, (1, 1), (2, 2), (None, 3)))
    dataclasses.replace(table, views={"default.followed": "*"}).refresh_views()
    table.replace_partitions(rows(spark, (2, 20)), [(2,)]).append(rows(spark, (1, 4)))
    with stopped_before_publishing(table.location):
        table.replace(rows(spark, (9, 9)))
    view_df = spark.newSession().table("default.followed")
    assert to_multiset(view_df) == to_multiset([(1, 1), (None, 3), (2, 20), (1, 4)])


def test_find_last_file_number_returns_latest_version(spark, tmp_path):
    for version in range(1, 20):
        assert files.find_last_file_number(spark, str(tmp_path)) == version - 1
        Path(files.numbered_path(str(tmp_path), version)).touch()


def test_scratch_folder_is_under_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    assert scratch_folder(spark).startswith(get_checkpoint_dir(spark))
    with staged(rows(spark, (1, 1))) as staged_df:
        paths = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_run_concurrently_runs_remaining_tasks_after_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: completed.append(1)], at_once=1)
    assert completed == [1]
