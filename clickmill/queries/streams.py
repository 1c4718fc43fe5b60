"""Queries that run each streaming job by replaying the full raw feed in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, unhex
from pyspark.sql.streaming import StreamingQuery

from clickmill.operators.cleaning import drop_partition_columns
from clickmill.operators.frames import union_batches
from clickmill.plans.features import run_encoding_fit
from clickmill.queries import shared_sql as sql
from clickmill.queries.ingestion import INGEST_EVENTS_SQL, READ_EVENT_CSV_SQL
from clickmill.queries.tables import CUTOFF, SEED, TODAY, get_feature_input_paths, load
from clickmill.schemas import FEATURE_SCHEMA
from clickmill.scratch import create_scratch_folder
from clickmill.sources.days import read_event_partitions
from clickmill.sources.feed import restore_feed_files, write_feed
from clickmill.streaming import counts, dimensions, events
from clickmill.streaming.runner import Pace

REPLAY_BATCHES = 3


def stream_ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feed through streaming ingestion and return the stored, cleaned events."""
    table_path = _replay_feed(spark, sf_dir, events.stream_ingest_events, as_of=CUTOFF)
    return drop_partition_columns(read_event_partitions(spark, table_path))


STREAM_INGEST_EVENTS_SQL = f"WITH {sql.INGESTED_CTE} SELECT * FROM ingested"


def stream_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events and the quarantined records, once all delivered files have run through."""
    scratch_dir = create_scratch_folder(spark, "deliveries")
    source_path, table_path, quarantine_path, checkpoint_path = (
        f"{scratch_dir}/{subdir}"
        for subdir in ("deliveries", "table", "quarantine", "checkpoint")
    )
    num_files = restore_feed_files(load(spark, sf_dir, "event_lines"), source_path)
    trigger = Pace(files_per_batch=math.ceil(num_files / REPLAY_BATCHES))
    query = events.stream_deliveries(
        spark,
        source_path,
        table_path,
        quarantine_path,
        checkpoint_path,
        CUTOFF,
        trigger,
    )
    query.awaitTermination()

    file_name = unhex(regexp_extract("file_name", r"/delivery=x(\w*)/[^/]*$", 1)).cast(
        "string"
    )
    malformed_df = events.read_quarantine(spark, quarantine_path).withColumn(
        "file_name", file_name
    )
    stored_df = drop_partition_columns(read_event_partitions(spark, table_path))
    return union_batches(
        malformed_df.select(lit("malformed").alias("status"), "file_name", "line"),
        stored_df.withColumn("status", lit("stored")),
    )


STREAM_DELIVERIES_SQL = f"""
SELECT 'malformed' AS status, file_name, line
FROM ({READ_EVENT_CSV_SQL}) JOIN event_lines USING (file_name, line_no) WHERE malformed
UNION ALL BY NAME SELECT 'stored' AS status, * FROM ({INGEST_EVENTS_SQL})
"""


def stream_event_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit encodings on the event extract, then replay the feed and return its feature rows."""
    (extract_path, products_path), encodings_path = get_feature_input_paths(
        sf_dir
    ), create_scratch_folder(spark, "encodings")
    run_encoding_fit(spark, extract_path, products_path, encodings_path)
    table_path = _replay_feed(
        spark,
        sf_dir,
        events.stream_event_features,
        products=products_path,
        encodings=encodings_path,
        as_of=CUTOFF,
    )
    return drop_partition_columns(
        read_event_partitions(spark, table_path, schema=FEATURE_SCHEMA)
    )


STREAM_EVENT_FEATURES_SQL = f"""
WITH {sql.ACCEPTED_CTE}, {sql.JOINED_CTE},
{sql.joined("arrived", "accepted")}, {sql.prepared("arrived", "joined")}
SELECT DISTINCT * FROM prepared
"""


def stream_refresh_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feed through the streaming user refresh and return the user table."""
    table_path = _replay_feed(
        spark, sf_dir, dimensions.stream_refresh_users, seed=SEED, today=TODAY
    )
    return dimensions.read_streamed_users(spark, table_path)


def stream_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feed and return the resulting product table."""
    table_path = _replay_feed(spark, sf_dir, dimensions.stream_products, as_of=CUTOFF)
    return dimensions.read_streamed_products(spark, table_path)


STREAM_PRODUCTS_SQL = f"""
WITH {sql.INGESTED_CTE}
SELECT * FROM ({sql.latest_products("ingested")})
JOIN (SELECT product_id, max(event_time) AS last_event_time FROM ingested GROUP BY ALL)
USING (product_id)
"""


def stream_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feed and return the running count of each validation issue per load."""
    table_path = _replay_feed(spark, sf_dir, counts.stream_quality_counts, as_of=CUTOFF)
    return counts.read_quality_counts(spark, table_path)


STREAM_QUALITY_COUNTS_SQL = f"""
WITH {sql.TYPED_CTE}
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (NOT {sql.IS_VALID_TYPE}) AS invalid_event_type_count,
    count(*) - count(price) AS missing_price_count,
    count(*) - count(event_time) AS missing_time_count,
    count(*) FILTER (price <= 0) AS invalid_price_count,
    count(*) FILTER (event_time > {sql.CUTOFF_TIMESTAMP}) AS future_event_count,
    count(*) - count(user_session) AS empty_session_count
FROM typed GROUP BY load_date
"""


def stream_hourly_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feed and return running counts of cleaned events by hour and event type."""
    table_path = _replay_feed(spark, sf_dir, counts.stream_hourly_events, as_of=CUTOFF)
    return counts.read_hourly_events(spark, table_path)


STREAM_HOURLY_EVENTS_SQL = f"""
WITH {sql.INGESTED_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, {sql.NORMALIZED_EVENT_TYPE} AS event_type,
    count(*) AS event_count
FROM ingested GROUP BY 1, 2
"""


def _replay_feed(
    spark: SparkSession,
    sf_dir: str,
    stream: Callable[..., StreamingQuery],
    **stream_kwargs,
) -> str:
    """Write the archived feed to files, run ``stream`` on them, and return the output table path."""
    scratch_dir = create_scratch_folder(spark, "stream")
    source_path, table_path, checkpoint_path = (
        f"{scratch_dir}/{subdir}" for subdir in ("feed", "table", "checkpoint")
    )
    num_files = write_feed(load(spark, sf_dir, "raw_events"), source_path)
    trigger = Pace(files_per_batch=math.ceil(num_files / REPLAY_BATCHES))
    query = stream(
        spark,
        source=source_path,
        table=table_path,
        checkpoint=checkpoint_path,
        pace=trigger,
        **stream_kwargs,
    )
    query.awaitTermination()
    return table_path
