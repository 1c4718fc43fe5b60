"""Tests for day partitions and snapshots: idempotent writes, range reads, merges and recovery."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.plans import maintenance
from clickmill.plans.compaction import run_compaction
from clickmill.plans.features import run_range_features
from clickmill.plans.storage import (
    SnapshotCounts,
    StorageCounts,
    run_event_storage,
    run_storage,
    run_user_snapshot,
    store_datasets,
)
from clickmill.queries.tables import get_archived_lake, path, restore_lake
from clickmill.sources import files
from clickmill.sources.days import read_event_partitions, write_event_partitions
from clickmill.sources.inputs import read_features
from clickmill.sources.lake import Lake
from clickmill.sources.snapshots import read_latest_snapshot, write_snapshot
from tests.builders import (
    HEADER,
    NOW,
    data_file_mtimes,
    events,
    january,
    line,
    rows,
    users,
    values,
    write_file,
)
from tests.compare import assert_same_table
from tests.faults import stopped_at

TODAY = NOW.date()


@pytest.fixture
def lake(folder) -> Lake:
    return Lake(f"{folder}/lake")


def events_on_days(spark, *days: int, **overrides):
    return events(spark, *[{"event_time": january(day), **overrides} for day in days])


def test_write_skips_existing_partitions(spark, lake):
    write_event_partitions(events_on_days(spark, 5), lake.events)
    initial_mtimes = data_file_mtimes(lake.events)
    report_df = write_event_partitions(
        events_on_days(spark, 5, 5, 6, user_id=2), lake.events
    )
    assert rows(report_df, "folder", "status", "incoming_rows") == [
        ("year=2025/month=01/day=05", "skipped", 2),
        ("year=2025/month=01/day=06", "written", 1),
    ]
    assert initial_mtimes.items() < data_file_mtimes(lake.events).items()
    assert Path(lake.events, "year=2025/month=01/day=06").is_dir()


def test_store_datasets_is_idempotent(spark, lake):
    args = events_on_days(spark, 5, 6, 6), users(spark, {"id": 1}), lake.root, TODAY
    first_df = store_datasets(*args)
    mtimes = data_file_mtimes(lake.root)
    second_df = store_datasets(*args)
    assert rows(first_df) == [
        ("events", 2, 3, 0),
        ("total", 3, 4, 0),
        ("users", 1, 1, 0),
    ]
    assert rows(second_df) == [
        ("events", 0, 0, 3),
        ("total", 0, 0, 4),
        ("users", 0, 0, 1),
    ]
    assert data_file_mtimes(lake.root) == mtimes


def test_no_partition_or_snapshot_is_created_without_valid_rows(spark, lake):
    summary_df = store_datasets(
        events(spark, {"event_time": None}), users(spark), lake.root, TODAY
    )
    assert rows(summary_df) == [
        ("events", 0, 0, 1),
        ("total", 0, 0, 1),
        ("users", 0, 0, 0),
    ]
    with pytest.raises(FileNotFoundError, match="No user snapshot"):
        read_latest_snapshot(spark, lake.users)


@pytest.mark.parametrize(
    "step, call, visible", [("mark_complete", 1, []), ("move", 2, [5, 5])]
)
def test_retry_completes_interrupted_write(spark, lake, step, call, visible):
    incoming_df = events_on_days(spark, 5, 5, 6, 7)
    with stopped_at(files, step, call):
        write_event_partitions(incoming_df, lake.events)
    assert values(read_event_partitions(spark, lake.events), "day") == visible
    write_event_partitions(incoming_df, lake.events)
    assert values(read_event_partitions(spark, lake.events), "day") == [5, 5, 6, 7]


def test_incomplete_partitions_are_rewritten(spark, lake):
    month_dir = f"{lake.events}/year=2025/month=01"
    events_on_days(spark, 5).write.parquet(f"{month_dir}/day=05")
    Path(month_dir, "day=05/_temporary").mkdir()
    Path(month_dir, "day=06").mkdir()
    report_df = write_event_partitions(events_on_days(spark, 5, 5, 6), lake.events)
    assert values(report_df, "status") == ["written", "written"]
    assert values(read_event_partitions(spark, lake.events), "day") == [5, 5, 6]


def test_range_read_prunes_partitions_and_aligns_columns_by_name(spark, lake):
    year_boundary_df = events(
        spark, {"event_time": datetime(2024, 12, 31)}, {"event_time": january(3)}
    )
    write_event_partitions(year_boundary_df, lake.events)
    external_df = events_on_days(spark, 9).select("price", "user_id")
    external_df.write.parquet(f"{lake.events}/year=2025/month=1/day=1")
    # Inject a corrupt file so the read fails unless this partition is pruned.
    write_file(f"{lake.events}/year=2025/month=01/day=04/part-0.parquet", "not Parquet")

    def read_range(start, end):
        return rows(
            read_event_partitions(spark, lake.events, start, end),
            "day",
            "brand",
            "price",
        )

    assert read_range(None, date(2025, 1, 3)) == [
        (1, None, 5.0),
        (3, "Acme", 5.0),
        (31, "Acme", 5.0),
    ]
    assert read_range(date(2025, 1, 2), date(2025, 1, 3)) == [(3, "Acme", 5.0)]
    assert read_range(date(2025, 1, 5), None) == []


def test_restored_and_archived_lakes_return_same_data(spark, awkward_tables, folder):
    restored_lake = restore_lake(
        spark, awkward_tables, "stored_events", "user_snapshots"
    )
    lakes = restored_lake, get_archived_lake(awkward_tables)
    date_range = (date(2024, 12, 28), date(2025, 1, 4))
    master_path = path(awkward_tables, "product_master")
    assert_same_table(
        *[read_event_partitions(spark, lake.events, *date_range) for lake in lakes]
    )
    assert_same_table(*[read_latest_snapshot(spark, lake.users) for lake in lakes])
    for index, lake in enumerate(lakes):
        run_range_features(
            spark, lake, master_path, f"{folder}/{index}", *date_range, NOW
        )
    assert_same_table(
        read_features(spark, f"{folder}/0"), read_features(spark, f"{folder}/1")
    )


def test_read_latest_snapshot_returns_only_latest_complete_snapshot(spark, lake):
    write_snapshot(users(spark, {"id": 2}), lake.users, date(2025, 1, 10))
    write_snapshot(users(spark, {"id": 1}, {"id": 2}), lake.users, date(2024, 12, 31))
    Path(lake.users, "snapshot_date=2025-01-20").mkdir()
    assert values(read_latest_snapshot(spark, lake.users), "id") == [2]


def test_user_snapshot_is_idempotent_and_records_malformed_documents(
    spark, folder, lake
):
    write_file(f"{folder}/in/good.json", json.dumps([{"id": 1}, {"id": 1}], indent=1))
    write_file(f"{folder}/in/cut.json", '[{"id": 2}, {"i')
    assert run_user_snapshot(spark, f"{folder}/in", lake.root, TODAY) == SnapshotCounts(
        2, 1
    )
    initial_mtimes = data_file_mtimes(lake.root)
    assert run_user_snapshot(spark, f"{folder}/in", lake.root, TODAY) == SnapshotCounts(
        0, 1
    )
    assert data_file_mtimes(lake.root) == initial_mtimes
    (export_id,) = values(spark.read.parquet(lake.unreadable_documents), "export_id")
    assert export_id.endswith("cut.json")


def test_user_upsert_is_idempotent_and_preserves_older_snapshots(spark, folder, lake):
    write_snapshot(
        users(spark, {"id": 1}, {"id": 1}, {"id": None}), lake.users, date(2025, 1, 1)
    )
    initial_mtimes = data_file_mtimes(lake.users)
    updates_path = write_file(
        f"{folder}/new.json", '[{"id": 1, "age": 9}, {"id": 1}, {"id": 2}]'
    )
    merged_df = maintenance.run_user_upsert(spark, updates_path, lake.root, TODAY)
    assert rows(merged_df, "id", "action") == [
        (None, "kept"),
        (1, "updated"),
        (2, "inserted"),
    ]
    merged_mtimes = data_file_mtimes(lake.users)
    maintenance.run_user_upsert(spark, updates_path, lake.root, TODAY)
    assert (
        initial_mtimes.items()
        < merged_mtimes.items()
        == data_file_mtimes(lake.users).items()
    )
    assert rows(read_latest_snapshot(spark, lake.users), "id", "age") == [
        (None, 30),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_late_merge_inserts_new_rows_exactly_once_after_interruption(
    spark, configure, folder, lake, broadcast_limit
):
    configure({BROADCAST_LIMIT_KEY: broadcast_limit})
    write_event_partitions(events_on_days(spark, 4, 5, 5, brand=None), lake.events)
    initial_mtimes = data_file_mtimes(lake.events)
    duplicate_lines = [line(event_time=january(day), brand="") for day in (4, 5)]
    late_lines = [line(event_time=january(day), user_id=2) for day in (5, 5, 6)]
    feed_path = write_file(f"{folder}/feed.csv", HEADER, *duplicate_lines, *late_lines)

    with stopped_at(files, "move", 2):
        maintenance.run_late_merge(spark, feed_path, lake.root, NOW)
    maintenance.run_late_merge(spark, feed_path, lake.root, NOW)
    merged_mtimes = data_file_mtimes(lake.events)
    assert (
        values(
            maintenance.run_late_merge(spark, feed_path, lake.root, NOW), "rows_added"
        )
        == [0] * 3
    )
    assert rows(read_event_partitions(spark, lake.events), "day", "user_id") == [
        (4, 1),
        (5, 1),
        (5, 1),
        (5, 2),
        (6, 2),
    ]
    assert (
        initial_mtimes.items()
        < merged_mtimes.items()
        == data_file_mtimes(lake.events).items()
    )
    assert not any(
        "day=04" in name for name in merged_mtimes.keys() - initial_mtimes.keys()
    )


def test_day_repair_overwrites_only_target_partition(spark, folder, lake):
    write_event_partitions(events_on_days(spark, 4, 5, 6), lake.events)
    day4_mtimes = {
        name: mtime
        for name, mtime in data_file_mtimes(lake.events).items()
        if "day=04" in name
    }
    feed_path = write_file(
        f"{folder}/feed.csv",
        HEADER,
        *[line(event_time=january(day), user_id=2) for day in (4, 5)],
    )
    with stopped_at(files, "move", 2):
        maintenance.run_day_repair(spark, feed_path, lake.root, date(2025, 1, 5), NOW)
    for day, row_count in [(5, 1), (5, 1), (6, 0)]:
        assert (
            maintenance.run_day_repair(
                spark, feed_path, lake.root, date(2025, 1, day), NOW
            )
            == row_count
        )
    assert rows(read_event_partitions(spark, lake.events), "day", "user_id") == [
        (4, 1),
        (5, 2),
    ]
    assert day4_mtimes.items() < data_file_mtimes(lake.events).items()


def test_day_repair_is_not_reverted_by_earlier_interrupted_write(spark, folder, lake):
    with stopped_at(files, "move"):
        write_event_partitions(events_on_days(spark, 5), lake.events)
    feed_path = write_file(
        f"{folder}/feed.csv", HEADER, line(event_time=january(5), user_id=2)
    )
    maintenance.run_day_repair(spark, feed_path, lake.root, date(2025, 1, 5), NOW)
    write_event_partitions(events_on_days(spark, 6), lake.events)
    assert rows(read_event_partitions(spark, lake.events), "day", "user_id") == [
        (5, 2),
        (6, 1),
    ]


def test_incremental_product_upsert_does_not_rescan_stored_events(spark, folder, lake):
    def upsert_product(name: str, **overrides) -> list[tuple]:
        feed_path = write_file(f"{folder}/{name}.csv", HEADER, line(**overrides))
        return rows(
            maintenance.run_product_upsert(spark, feed_path, lake.root, NOW),
            "price",
            "action",
        )

    write_event_partitions(events_on_days(spark, 5), lake.events)
    assert upsert_product("newer", event_time=january(7), price=7) == [(7.0, "updated")]
    # Inject a corrupt file so any rescan of the stored events fails.
    write_file(f"{lake.events}/year=2025/month=01/day=05/part-9.parquet", "not Parquet")
    assert upsert_product("replayed", event_time=january(7), price=7) == [
        (7.0, "unchanged")
    ]
    assert upsert_product("late", event_time=january(6), price=99) == [
        (7.0, "unchanged")
    ]


def test_storage_rejects_batch_with_unparseable_timestamp_and_counts_other_rows(
    spark, folder, lake
):
    write_event_partitions(events_on_days(spark, 5), lake.events)
    initial_mtimes = data_file_mtimes(lake.root)
    valid_lines = [
        line(event_time=time) for time in (january(5), january(6), january(6), "NA")
    ]
    invalid_path = write_file(
        f"{folder}/faulty.csv", HEADER, *valid_lines, line(event_time="06/01/2025")
    )
    users_path = write_file(f"{folder}/users.json", '{"id": 1}')
    with pytest.raises(
        ValueError, match="1 of 5 event times are unreadable, such as '06/01/2025'"
    ):
        run_storage(spark, invalid_path, users_path, lake.root, TODAY)
    assert data_file_mtimes(lake.root) == initial_mtimes
    corrected_path = write_file(f"{folder}/corrected.csv", HEADER, *valid_lines)
    assert run_event_storage(spark, corrected_path, lake.root) == StorageCounts(
        4, 1, 1, 2, 1
    )


def test_user_upsert_fails_on_conflicting_snapshot(spark, folder, lake):
    write_snapshot(users(spark, {"id": 1}), lake.users, TODAY)
    updates_path = write_file(f"{folder}/new.json", '[{"id": 2}]')
    with pytest.raises(FileExistsError, match="exists with other profiles"):
        maintenance.run_user_upsert(spark, updates_path, lake.root, TODAY)


@pytest.mark.parametrize("step, call", [("mark_complete", 1), ("move", 2)])
def test_compaction_preserves_all_rows_after_interruption(spark, lake, step, call):
    for day, row_counts in {4: [2], 5: [1, 1, 1, 1], 6: [7], 7: [1, 1]}.items():
        for row_count in row_counts:
            batch_df = events_on_days(spark, *[9] * row_count).withColumn(
                "channel", lit("web")
            )
            batch_df.write.mode("append").parquet(
                f"{lake.events}/year=2025/month=01/day=0{day}"
            )
    expected_rows = rows(spark.read.parquet(lake.events))
    day4_mtimes = {
        name: mtime
        for name, mtime in data_file_mtimes(lake.events).items()
        if "day=04" in name
    }
    with stopped_at(files, step, call):
        run_compaction(spark, lake.root, rows_per_file=3)
    report_df = run_compaction(spark, lake.root, rows_per_file=3)
    assert rows(report_df, "day", "files_after") == [(4, 1), (5, 2), (6, 3), (7, 1)]
    assert rows(spark.read.parquet(lake.events)) == expected_rows
    compacted_mtimes = data_file_mtimes(lake.events)
    run_compaction(spark, lake.root, rows_per_file=3)
    assert (
        day4_mtimes.items()
        < compacted_mtimes.items()
        == data_file_mtimes(lake.events).items()
    )
