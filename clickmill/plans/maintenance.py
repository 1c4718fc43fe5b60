"""Lake maintenance jobs: partition repair, late-event merges and upserts. All are safe to rerun."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickmill.functions.nested import row_fingerprint
from clickmill.operators.cleaning import get_valid_events
from clickmill.operators.dedup import dedup_rows
from clickmill.operators.documents import parse_profiles
from clickmill.operators.metering import MetricsObserver
from clickmill.operators.products import (
    merge_product_state,
    product_changes,
    build_product_state,
)
from clickmill.operators.users import merge_profiles, get_latest_profiles
from clickmill.plans.storage import report_malformed_documents
from clickmill.schemas import DAY_PARTITION_COLUMNS, PRODUCT_STATE_SCHEMA, USER_SCHEMA
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently
from clickmill.sources.days import (
    Day,
    IncomingBatch,
    append_day_partitions,
    compare_partition_counts,
    read_event_partitions,
    overwrite_day_partition,
    find_new_rows,
)
from clickmill.sources.inputs import read_raw_events, read_user_documents
from clickmill.sources.lake import Lake
from clickmill.sources.snapshots import (
    read_latest_snapshot,
    read_snapshot,
    write_snapshot,
)
from clickmill.sources.versions import VersionedTable


def run_day_repair(
    spark: SparkSession,
    source: str,
    lake: str,
    day: date,
    as_of: datetime,
    multi_line: bool | None = None,
) -> int:
    """Rebuild one day partition from the raw events, leaving other partitions unchanged.

    Returns the partition's new row count. The rows are fully written before the partition is
    replaced, so an unreadable source cannot cause data loss.
    """
    events = get_valid_events(read_raw_events(spark, source, multi_line), as_of)
    day_events = dedup_rows(events.filter(col("event_time").cast("date") == day))
    observer = MetricsObserver(day_events, {"rows": count("*")})
    overwrite_day_partition(observer.rows, Lake(lake).events, Day.of(day))
    return observer.read()["rows"]


def run_late_merge(
    spark: SparkSession,
    source: str,
    lake: str,
    as_of: datetime,
    multi_line: bool | None = None,
) -> DataFrame:
    """Merge late-arriving and redelivered raw events into the lake, appending only new rows.

    Returns the before, added and after row counts per partition. Existing rows are never modified.
    """
    table_path = Lake(lake).events
    batch = IncomingBatch(
        get_valid_events(read_raw_events(spark, source, multi_line), as_of)
    )
    new_rows = find_new_rows(batch, table_path)
    # A DataFrame's file listing is fixed at creation, so `before` excludes the appended files.
    before = read_event_partitions(spark, table_path)
    append_day_partitions(new_rows, table_path, batch.days)
    return compare_partition_counts(
        before, read_event_partitions(spark, table_path)
    ).selectExpr(
        *DAY_PARTITION_COLUMNS,
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def run_product_upsert(
    spark: SparkSession,
    source: str,
    lake: str,
    as_of: datetime,
    multi_line: bool | None = None,
) -> DataFrame:
    """Upsert products from a batch of raw events into the lake's product table.

    The first run initializes the table from the stored events; later runs do not rescan them.
    Returns every product with the ``action`` applied to it.
    """
    events = get_valid_events(read_raw_events(spark, source, multi_line), as_of)
    products = VersionedTable(spark, Lake(lake).products, PRODUCT_STATE_SCHEMA)
    if products.current() is None:
        initialize_product_table(read_event_partitions(spark, Lake(lake).events), lake)
    before = products.read()
    products.write(merge_product_state(before, events))
    return product_changes(before, products.read())


def initialize_product_table(events: DataFrame, lake: str) -> None:
    """Build the lake's product table from scratch using ``events``."""
    products = VersionedTable(
        events.sparkSession, Lake(lake).products, PRODUCT_STATE_SCHEMA
    )
    products.write(build_product_state(events))


def run_user_upsert(
    spark: SparkSession, documents: str, lake: str, snapshot_date: date
) -> DataFrame:
    """Make the next user snapshot by merging fetched JSON documents into the latest one.

    Of an id's fetched profiles the newest wins whole. Returns every row with its ``action``.
    Snapshots are written once, so it fails if that date has one already that differs from this.
    """
    table_path = Lake(lake).users
    raw_documents = read_user_documents(spark, documents)
    latest_snapshot = read_latest_snapshot(spark, table_path)
    profiles = parse_profiles(raw_documents, "fetched_at", "export_id")
    updates, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            get_latest_profiles(profiles, ["fetched_at", "export_id", "position"])
        ),
        lambda: report_malformed_documents(raw_documents, lake, snapshot_date),
    )
    merged = merge_profiles(latest_snapshot, updates)
    write_result = write_snapshot(
        merged.drop("action"), table_path, snapshot_date
    ).first()
    if write_result and write_result.status == "skipped":
        if not _profiles_equal(merged, read_snapshot(spark, table_path, snapshot_date)):
            raise FileExistsError(
                f"The snapshot of {snapshot_date} exists with other profiles"
            )
    return merged


def _profiles_equal(left: DataFrame, right: DataFrame) -> bool:
    digest = row_fingerprint(USER_SCHEMA).alias("digest")
    combined = left.select(digest, lit(1).alias("sign")).union(
        right.select(digest, lit(-1))
    )
    return (
        combined.groupBy("digest")
        .agg(F.sum("sign").alias("excess"))
        .filter("excess <> 0")
        .isEmpty()
    )
