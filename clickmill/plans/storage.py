"""The storage jobs: adding clean events and user snapshots to the lake, each written once."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clickmill.functions.aggregates import total
from clickmill.operators.documents import parse_profiles, unreadable_documents
from clickmill.operators.frames import union_batches
from clickmill.operators.metering import MetricsObserver
from clickmill.operators.parsing import conform_to_schema
from clickmill.schemas import EVENT_SCHEMA, USER_COLUMNS
from clickmill.session import run_concurrently
from clickmill.sources import files
from clickmill.sources.days import write_event_partitions
from clickmill.sources.inputs import read_events, read_user_documents, read_users
from clickmill.sources.json_files import JsonLayout
from clickmill.sources.lake import Lake
from clickmill.sources.parquet_files import write_parquet
from clickmill.sources.snapshots import snapshot_folder, write_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotCounts:
    """Counts of rows written and malformed documents for a user snapshot."""

    rows_written: int
    unreadable_documents: int


@dataclass(frozen=True)
class StorageCounts:
    """Row and partition counts for an event storage run. Each input row has exactly one outcome."""

    rows_read: int
    missing_times: int
    rows_skipped: int
    rows_written: int
    partitions_written: int


def run_storage(
    spark: SparkSession,
    events: str,
    users: str,
    lake: str,
    snapshot_date: date,
    json_layout: JsonLayout = "lines",
    multi_line: bool = True,
) -> DataFrame:
    """Write clean events to the lake's day partitions and user profiles to a dated snapshot.

    Existing partitions and snapshots are skipped, so the job is idempotent and resumable. Because
    a rerun cannot correct them, an unparseable timestamp fails the job before it writes.
    """
    clean_events = _read_input_events(spark, events, multi_line)
    return store_datasets(
        clean_events, read_users(spark, users, json_layout), lake, snapshot_date
    )


def run_event_storage(
    spark: SparkSession, events: str, lake: str, multi_line: bool = True
) -> StorageCounts:
    """Write only events to the lake's write-once day partitions, and count rows by outcome.

    A rerun cannot correct an existing partition, so any unparseable timestamp fails the batch.
    """
    clean_events = _read_input_events(spark, events, multi_line)
    write_results = write_event_partitions(clean_events, Lake(lake).events).collect()
    totals = Counter()
    for result in write_results:
        totals[result.status] += result.incoming_rows
    return StorageCounts(
        rows_read=totals.total(),
        missing_times=totals["undated"],
        rows_skipped=totals["skipped"],
        rows_written=totals["written"],
        partitions_written=sum(result.status == "written" for result in write_results),
    )


def store_datasets(
    events: DataFrame, users: DataFrame, lake: str, snapshot_date: date
) -> DataFrame:
    """Write events and users and return a summary. Events with no timestamp count as skipped."""
    event_results, user_results = run_concurrently(
        events.sparkSession,
        lambda: write_event_partitions(events, Lake(lake).events),
        lambda: write_snapshot(users, Lake(lake).users, snapshot_date),
    )
    return summarize_writes(events=event_results, users=user_results)


def summarize_writes(**write_results: DataFrame) -> DataFrame:
    """Count partitions written, rows written and rows skipped, per dataset and in total."""
    is_written = col("status") == "written"
    row_count = col("incoming_rows")
    metrics = (
        count_if(is_written).alias("partitions_written"),
        total(row_count, is_written).alias("rows_written"),
        total(row_count, ~is_written).alias("rows_skipped"),
    )
    datasets = write_results | {"total": union_batches(*write_results.values())}
    return union_batches(
        *[df.agg(lit(name).alias("dataset"), *metrics) for name, df in datasets.items()]
    )


def run_user_snapshot(
    spark: SparkSession, documents: str, lake: str, snapshot_date: date
) -> SnapshotCounts:
    """Store every profile in fetched JSON documents as one write-once snapshot."""
    raw_documents = read_user_documents(spark, documents)
    profiles = parse_profiles(raw_documents).select(*USER_COLUMNS)
    write_results, malformed_count = run_concurrently(
        spark,
        lambda: write_snapshot(profiles, Lake(lake).users, snapshot_date).collect(),
        lambda: report_malformed_documents(raw_documents, lake, snapshot_date),
    )
    rows_written = sum(
        result.incoming_rows for result in write_results if result.status == "written"
    )
    return SnapshotCounts(rows_written, malformed_count)


def report_malformed_documents(
    documents: DataFrame, lake: str, snapshot_date: date
) -> int:
    """Count malformed documents and write a report of them, unless one exists for the date."""
    spark = documents.sparkSession
    malformed = unreadable_documents(documents).select("export_id", "fetched_at")
    report_path = f"{Lake(lake).unreadable_documents}/{snapshot_folder(snapshot_date)}"
    if files.list_complete_folders(spark, report_path):
        count = malformed.count()
    else:
        observer = MetricsObserver(malformed, {"documents": F.count("*")})
        write_parquet(observer.rows, report_path)
        count = observer.read()["documents"]
    if count:
        log.warning("Skipped %d unreadable documents; see %s", count, report_path)
    return count


def _read_input_events(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    events = read_events(
        spark, path, ["event_time"], strict=True, multi_line=multi_line
    )
    return conform_to_schema(events, EVENT_SCHEMA)
