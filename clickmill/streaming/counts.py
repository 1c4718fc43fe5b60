"""Streaming aggregations: data quality issues per load, and valid events per hour."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from clickmill.functions.labels import normalize_event_type
from clickmill.functions.rules import VALID_EVENT_TYPES
from clickmill.functions.times import hour_start
from clickmill.operators.cleaning import get_valid_events
from clickmill.operators.profiling import load_quality_counts
from clickmill.schemas import LONG, STRING, TIME, build_schema
from clickmill.sources.days import (
    IncomingBatch,
    append_day_partitions,
    read_day_partitions,
    read_event_partitions,
    find_new_rows,
)
from clickmill.sources.versions import VersionedTable
from clickmill.streaming.runner import ONCE, Batch, Pace, start_stream

LOAD_QUALITY = build_schema(
    load_date=DateType(),
    row_count=LONG,
    invalid_event_type_count=LONG,
    missing_price_count=LONG,
    missing_time_count=LONG,
    invalid_price_count=LONG,
    future_event_count=LONG,
    empty_session_count=LONG,
)
HOURLY_EVENTS = build_schema(hour_start=TIME, event_type=STRING, event_count=LONG)

_COUNTED = build_schema(event_time=TIME, event_type=STRING, batch=STRING)


def stream_quality_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
    allowed: Collection[str] = VALID_EVENT_TYPES,
) -> StreamingQuery:
    """Maintain running counts of each validation issue per load date of the incoming feed."""
    totals = _IdempotentCounts(spark, table, LOAD_QUALITY)

    def process_batch(batch: Batch) -> None:
        totals.add(load_quality_counts(batch.raw, as_of, allowed), ["load_date"], batch)

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def read_quality_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``stream_quality_counts``."""
    return _IdempotentCounts(spark, table, LOAD_QUALITY).read()


def stream_hourly_events(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Maintain counts of deduplicated valid events per clock hour and normalized event type.

    Events are stored in day partitions under ``table`` to detect arbitrarily late duplicates. Each
    is tagged with the batch that first delivered it, so a replayed batch produces the same counts.
    """
    totals = _IdempotentCounts(spark, table, HOURLY_EVENTS)
    seen_events_path = f"{table}/counted_events"

    def process_batch(batch: Batch) -> None:
        incoming = IncomingBatch(get_valid_events(batch.raw, as_of))
        new_df = find_new_rows(incoming, seen_events_path).withColumn(
            "batch", lit(batch.name)
        )
        append_day_partitions(new_df, seen_events_path, incoming.days)
        hour = hour_start(col("event_time")).alias("hour_start")
        event_type = normalize_event_type(col("event_type")).alias("event_type")
        if batch.number:
            added_df = read_day_partitions(
                spark, seen_events_path, incoming.days, _COUNTED
            ).filter(col("batch") == batch.name)
        else:
            added_df = read_event_partitions(spark, seen_events_path, schema=_COUNTED)
        totals.add(
            added_df.groupBy(hour, event_type).count(),
            ["hour_start", "event_type"],
            batch,
        )

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def read_hourly_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``stream_hourly_events``."""
    return _IdempotentCounts(spark, table, HOURLY_EVENTS).read()


class _IdempotentCounts:
    """Persisted counts that track the last applied batch to avoid double counting on replay."""

    def __init__(self, spark: SparkSession, table: str, schema: StructType):
        self._table = VersionedTable(spark, table, build_schema(schema, batch=STRING))
        self._names = schema.names

    def read(self) -> DataFrame:
        """Read the running totals."""
        return self._table.read().drop("batch")

    def add(self, counts: DataFrame, keys: Sequence[str], batch: Batch) -> None:
        """Add a batch's ``counts`` to the totals. A stream's first batch resets the totals."""
        counts = counts.toDF(*self._names)
        if batch.number:
            stored_row = self._table.read().first()
            if stored_row and stored_row.batch == batch.name:
                return
            sum_exprs = [
                F.sum(name).alias(name) for name in self._names if name not in keys
            ]
            counts = counts.union(self.read()).groupBy(*keys).agg(*sum_exprs)
        self._table.write(counts.withColumn("batch", lit(batch.name)))
