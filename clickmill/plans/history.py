"""Product history, point-in-time and sessionization jobs. Each overwrites its Parquet output."""

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.rules import VALID_EVENT_TYPES
from clickmill.operators import timelines
from clickmill.operators.cleaning import validate_events
from clickmill.scratch import checkpoint
from clickmill.sources import files
from clickmill.sources.days import read_event_partitions
from clickmill.sources.inputs import read_events
from clickmill.sources.lake import Lake
from clickmill.sources.parquet_files import write_parquet
from clickmill.sources.snapshots import read_snapshots


def run_product_history(
    spark: SparkSession, lake: str | Lake, output: str
) -> DataFrame:
    """Write an SCD Type 2 history of each product's known category, brand and price."""
    stored_events = _read_stored_events(spark, Lake.at(lake), output)
    return write_parquet(timelines.product_history(stored_events), output)


def run_point_in_time(
    spark: SparkSession,
    lake: str | Lake,
    output: str,
    as_of: datetime,
    allowed: Collection[str] = VALID_EVENT_TYPES,
) -> DataFrame:
    """Write each valid event with the product attributes and user profile as of its event time.

    Unlike the feature table, the output does not leak future data into a model.
    """
    lake = Lake.at(lake)
    stored_events = _read_stored_events(spark, lake, output)
    snapshots = read_snapshots(spark, lake.users)
    valid_events = checkpoint(
        validate_events(stored_events, as_of, allowed).drop("category_id")
    )
    enriched_events = timelines.with_products_as_of(valid_events, stored_events)
    return write_parquet(
        timelines.with_users_as_of(enriched_events, snapshots, keys=valid_events),
        output,
    )


def run_sessions(
    spark: SparkSession,
    events: str,
    output: str,
    pause_minutes: float = 30,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Sessionize each user's events by inactivity gap, for data without session ids.

    Writes an "events" table with session numbers and a "sessions" table, and returns the latter.
    """
    files.require_no_overlap(spark, output, events)
    max_gap = timedelta(minutes=pause_minutes)
    session_events = timelines.assign_session_numbers(
        read_events(spark, events), max_gap
    )
    written_events = write_parquet(session_events, f"{output}/events")
    return write_parquet(
        timelines.summarize_sessions(written_events, weights), f"{output}/sessions"
    )


def _read_stored_events(spark: SparkSession, lake: Lake, output: str) -> DataFrame:
    files.require_input(spark, lake.events, "stored events")
    files.require_no_overlap(spark, output, lake.events, lake.users)
    return read_event_partitions(spark, lake.events)
