"""Tests for published tables, scratch storage and the run lease."""

import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from ledgermart.functions.times import DateRange
from ledgermart.parallel import run_in_parallel
from ledgermart.relational.keys import check_unique_key
from ledgermart.sinks import table as tables
from ledgermart.sinks.files import ConcurrentWriteError, VersionLog
from ledgermart.sinks.lease import RunInProgressError, exclusive_run
from ledgermart.sinks.scratch import (
    ScratchSlot,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Warehouse
from tests.support import make_df, to_sorted_tuples

NOTES_LAYOUT = TableSpec("notes", "id string, note string", key=("id",))
DIARY_LAYOUT = TableSpec(
    "diary", "at timestamp, note string", key=("at",), dated_by="at"
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES_LAYOUT.schema, rows)


@pytest.fixture
def diary(spark):
    """Return a DataFrame factory that creates a row at 23:00 UTC on each given January day."""

    def make_diary_df(note: str, *days: int):
        rows = [
            (datetime(2024, 1, day, 23, tzinfo=UTC), f"{note} {day}") for day in days
        ]
        return make_df(spark, DIARY_LAYOUT.schema, rows)

    return make_diary_df


def test_reader_keeps_its_snapshot_after_replace(warehouse, notes):
    table = warehouse[NOTES_LAYOUT]
    assert to_sorted_tuples(table.read()) == []
    table.replace(notes(("a", "old")))
    snapshot_df = table.read()
    table.replace(notes(("b", "new")))
    assert to_sorted_tuples(snapshot_df) == [("a", "old")]
    assert to_sorted_tuples(table.read()) == [("b", "new")]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(warehouse, notes):
    table = warehouse[NOTES_LAYOUT]
    table.replace(notes(("a", "old")), cutoff=1)
    failing_col = when(col("id") == "c", raise_error("lost")).otherwise("new")
    with pytest.raises(Exception, match="lost"):
        table.replace(
            notes(("b", ""), ("c", "")).withColumn("note", failing_col), cutoff=2
        )
    assert (to_sorted_tuples(table.read()), table.marks()) == (
        [("a", "old")],
        {"cutoff": 1},
    )


def test_second_commit_from_same_base_version_fails(warehouse):
    log = VersionLog(warehouse.location)
    base_version = log.current()
    log.commit(base_version, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.commit(base_version, {"by": "second"})
    assert log.current().content == {"by": "first"}


def test_insert_new_skips_existing_keys_including_null(warehouse, notes):
    table = warehouse[NOTES_LAYOUT]
    table.insert_new(notes(("a", "first"), (None, "first")))
    table.insert_new(notes(("a", "second"), (None, "second"), ("b", "second")))
    folders = table.folders()
    table.insert_new(notes(("b", "third")))
    assert to_sorted_tuples(table.read()) == [
        (None, "first"),
        ("a", "first"),
        ("b", "second"),
    ]
    assert table.folders() == folders


def test_merge_replaces_or_deletes_all_rows_for_a_key(warehouse, notes):
    table = warehouse[NOTES_LAYOUT]
    table.merge(notes(("a", "1"), ("a", "2"), ("b", "1"), ("c", "1"), (None, "1")))
    table.merge(notes(("a", "3"), (None, "2")), cleared=notes(("a", ""), ("b", "")))
    assert to_sorted_tuples(table.read()) == [(None, "2"), ("a", "3"), ("c", "1")]
    table.append(notes(("b", "again")))
    assert ("b", "again") in to_sorted_tuples(table.read())


def test_compacts_only_partitions_over_folder_limit(warehouse, diary, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DAY", 2)
    table = warehouse[DIARY_LAYOUT]
    unchanged_dates = [date(2024, 1, 1)]
    table.merge(diary("first", 1, 2))
    original_folders = table.folders(unchanged_dates)
    for note in ("second", "third"):
        table.merge(diary(note, 2))
    assert (len(table.folders()), table.folders(unchanged_dates)) == (
        2,
        original_folders,
    )
    table.merge(diary("fourth", 2))
    assert to_sorted_tuples(table.read(), "note") == [("first 1",), ("fourth 2",)]


def test_replace_overwrites_only_partitions_in_date_range(warehouse, diary):
    table = warehouse[DIARY_LAYOUT]
    date_range = DateRange(date(2024, 1, 2), date(2024, 1, 3))
    table.replace(diary("old", 1, 2, 3, 4))
    table.replace(diary("new", 2), date_range)
    with pytest.raises(ValueError, match="outside"):
        table.replace(diary("stray", 4), date_range)
    assert to_sorted_tuples(table.read(), "note") == [
        ("new 2",),
        ("old 1",),
        ("old 4",),
    ]


def test_key_conflicts_block_publishing_until_resolved(warehouse, notes):
    assert warehouse.publish(NOTES_LAYOUT, check_unique_key(notes(("a", "old")), "id"))
    assert not warehouse.publish(
        NOTES_LAYOUT, check_unique_key(notes(("a", "x"), ("b", "x"), ("b", "y")), "id")
    )
    assert to_sorted_tuples(warehouse[NOTES_LAYOUT].read()) == [("a", "old")]
    assert to_sorted_tuples(warehouse.conflicts(NOTES_LAYOUT).read(), "key") == [("b",)]
    assert not warehouse.may_write(DIARY_LAYOUT, after=[NOTES_LAYOUT])

    assert warehouse.publish(NOTES_LAYOUT, check_unique_key(notes(("b", "x")), "id"))
    assert to_sorted_tuples(warehouse.conflicts(NOTES_LAYOUT).read()) == []
    assert warehouse.may_write(DIARY_LAYOUT, after=[NOTES_LAYOUT])
    assert not warehouse.blocked


def test_incomplete_edition_does_not_become_current(warehouse):
    with warehouse.new_edition("export") as completed_edition:
        pass
    with pytest.raises(OSError), warehouse.new_edition("export"):
        raise OSError
    assert warehouse.current_edition("export") == completed_edition


def test_expires_only_folders_unreferenced_by_retained_versions(spark, warehouse):
    table = warehouse[TableSpec("numbers", "id bigint", key=("id",))]
    written_folders = []
    for write in (table.replace, table.replace, table.append, table.replace):
        write(spark.range(1))
        written_folders.append(table.folders()[-1])
    assert table.expired_folders(keep_versions=2) == written_folders[:1]
    assert table.expired_folders(keep_versions=1, since_version=2) == sorted(
        written_folders[1:3]
    )


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_slot_deletes_previous_files_on_reuse(spark):
    slot = ScratchSlot(spark)
    df = spark.range(3)
    files = []
    for _ in range(2):
        with scratch_scope(spark), slot.refilling():
            df = materialize(df)
        files.append(get_first_input_file(df))
    assert [file.exists() for file in files] == [False, True]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_in_parallel(
            spark, [lambda: get_first_input_file(materialize(spark.range(3)))]
        )
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(conf={}, **{"sparkContext.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_lease_is_renewed_while_held_and_released_on_failure(warehouse):
    lease_duration = timedelta(seconds=2)
    with pytest.raises(OSError), exclusive_run(warehouse.location, lease_duration):
        time.sleep(3)
        with pytest.raises(RunInProgressError), exclusive_run(
            warehouse.location, lease_duration
        ):
            pass
        raise OSError
    with exclusive_run(warehouse.location, lease_duration) as check_lease:
        check_lease()


def test_expired_lease_is_acquired_and_lost_lease_is_detected(warehouse):
    lease_log = VersionLog(warehouse.location)
    lease_log.commit(lease_log.current(), {"expires": time.time() - 1})
    with exclusive_run(warehouse.location, timedelta(seconds=4)) as check_lease:
        lease_log.commit(lease_log.current(), {"expires": time.time() + 60})
        time.sleep(2.5)
        with pytest.raises(RunInProgressError):
            check_lease()
