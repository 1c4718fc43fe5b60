"""Tests for finding incoming rows not yet in the lake, at a cost that scales with batch size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, sha2

from clickmill.sources.days import IncomingBatch, append_day_partitions, find_new_rows
from tests.builders import data_file_mtimes, events, rows
from tests.work import measure


def store(incoming_df, table_path: str) -> None:
    batch = IncomingBatch(incoming_df)
    append_day_partitions(batch.rows, table_path, batch.days)


@pytest.mark.parametrize("name", ["events", "100% new événts+1"])
def test_full_rows_are_read_only_from_files_with_matching_keys(spark, folder, name):
    table_path = f"{folder}/{name}"
    store(events(spark, {"user_id": 1}, {"user_id": None}), table_path)
    (first_file,) = data_file_mtimes(table_path)
    store(events(spark, {"user_id": 2}), table_path)

    duplicates = {"user_id": 1}, {"user_id": None}
    new_rows = {"user_id": 1, "price": 7.5}, {"user_id": 3, "price": 8.5}
    new_df = find_new_rows(
        IncomingBatch(events(spark, *duplicates, *new_rows, *new_rows)), table_path
    )
    assert rows(new_df, "user_id", "price") == [(1, 7.5), (3, 8.5)]
    assert [Path(path).name for path in new_df.inputFiles()] == [Path(first_file).name]


def test_late_row_does_not_trigger_full_partition_scan(spark, configure, folder):
    # Spark doesn't count the bytes of vectored reads.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    events_df = events(spark, {}).withColumn(
        "user_id", expr("explode(sequence(1L, 50000L))")
    )
    store(
        events_df.withColumn("user_session", sha2(col("user_id").cast("string"), 256)),
        folder,
    )
    stored_bytes = sum(
        Path(folder, name).stat().st_size for name in data_file_mtimes(folder)
    )
    batch = IncomingBatch(events(spark, {"user_id": -1}))

    def check_new_rows() -> None:
        assert rows(find_new_rows(batch, folder), "user_id") == [(-1,)]

    assert measure(spark, check_new_rows).read_bytes < stored_bytes / 4
