"""Streaming jobs that append cleaned events and their features to day-partitioned tables."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill import scratch
from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.rules import VALID_EVENT_TYPES, has_positive_price
from clickmill.functions.times import date_parts
from clickmill.operators.cleaning import (
    filter_event_types,
    filter_nonempty_session,
    get_valid_events,
)
from clickmill.operators.features import FeatureEncoder, select_interactions
from clickmill.operators.frames import create_literal_df
from clickmill.operators.parsing import parse_events
from clickmill.plans.ingestion import IngestCounts
from clickmill.schemas import LONG, STRING, build_schema
from clickmill.sources import files
from clickmill.sources.days import IncomingBatch, append_day_partitions, find_new_rows
from clickmill.sources.encodings import load_encodings
from clickmill.sources.inputs import PRODUCT_MASTER_ORDER, read_products
from clickmill.sources.parquet_files import append_parquet, recover_pending_appends
from clickmill.streaming.runner import ONCE, Batch, Pace, start_stream

log = logging.getLogger(__name__)

QUARANTINE = build_schema(file_name=STRING, line=STRING)
BATCH_REPORTS = build_schema(**{field.name: LONG for field in fields(IngestCounts)})


def stream_ingest_events(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Clean and deduplicate incoming events, then append them to day partitions."""

    def process_batch(batch: Batch) -> None:
        incoming = batch.load(lambda raw_df: get_valid_events(raw_df, as_of))
        append_day_partitions(find_new_rows(incoming, table), table, incoming.days)

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def stream_deliveries(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Ingest incoming files, quarantine malformed records and report record counts by outcome.

    Each batch's counts are logged and stored under ``quarantine``. Counts and malformed records are
    written once, before the events, so a replay doesn't report the batch's events as duplicates.
    """

    def process_batch(batch: Batch) -> None:
        incoming = IncomingBatch(get_valid_events(batch.raw, as_of))
        new_df = scratch.checkpoint(find_new_rows(incoming, table))
        parsed_df = parse_events(batch.raw)
        parsed_count, priced_count = parsed_df.agg(
            count("*"), count_if(has_positive_price())
        ).first()
        valid_count = sum(incoming.days.values())
        new_count = new_df.count()
        counts = IngestCounts(
            batch.malformed,
            parsed_count - priced_count,
            priced_count - valid_count,
            valid_count - new_count,
            new_count,
        )
        log.info("Batch %d: %s", batch.number, counts)
        report_df = create_literal_df(spark, [astuple(counts)], BATCH_REPORTS)
        _append_batch_if_absent(report_df, f"{quarantine}/_batches/reports", batch)
        if batch.malformed:
            malformed_df = batch.records.filter("malformed").select(*QUARANTINE.names)
            _append_batch_if_absent(malformed_df, quarantine, batch)
        append_day_partitions(new_df, table, incoming.days)

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the records quarantined by ``stream_deliveries``, with their file name and ``batch``."""
    return _read_batches(spark, quarantine, QUARANTINE)


def read_batch_reports(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the record counts by outcome for each ``batch`` of ``stream_deliveries``."""
    return _read_batches(spark, f"{quarantine}/_batches/reports", BATCH_REPORTS)


def stream_event_features(
    spark: SparkSession,
    source: str,
    products: str,
    encodings: str,
    table: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
    allowed: Collection[str] = VALID_EVENT_TYPES,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> StreamingQuery:
    """Turn arriving valid events into feature rows with saved encodings, each row once."""
    fitted_encodings = load_encodings(spark, encodings)
    encoder = FeatureEncoder(
        fitted_encodings, read_products(spark, products), PRODUCT_MASTER_ORDER, weights
    )

    def extract_interactions(raw_df: DataFrame) -> DataFrame:
        valid_df = filter_event_types(get_valid_events(raw_df, as_of), allowed)
        return select_interactions(filter_nonempty_session(valid_df))

    def process_batch(batch: Batch) -> None:
        incoming = batch.load(extract_interactions)
        features_df = encoder.features(
            scratch.checkpoint(find_new_rows(incoming, table)), distinct=False
        )
        append_day_partitions(
            features_df.withColumns(date_parts(col("event_time"))), table, incoming.days
        )

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def _append_batch_if_absent(rows: DataFrame, table: str, batch: Batch) -> None:
    recover_pending_appends(rows.sparkSession, table, ["batch"])
    if not files.exists(rows.sparkSession, f"{table}/batch={batch.name}"):
        append_parquet(rows.withColumn("batch", lit(batch.name)), table, ["batch"])


def _read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    schema = build_schema(schema, batch=STRING)
    if not files.has_data(spark, table):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(table)
