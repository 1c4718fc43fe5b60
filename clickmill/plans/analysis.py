"""Profiling and analysis jobs that go beyond validation. Each writes one table per analysis."""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import SparkSession

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.rules import VALID_EVENT_TYPES, user_rules, validation_rules
from clickmill.operators import accounting, behaviour, profiling, sketches, users
from clickmill.operators.cleaning import validate_events
from clickmill.operators.features import FREQUENCY_COLUMNS
from clickmill.schemas import EVENT_COLUMNS, PRODUCT_SCHEMA, require_columns
from clickmill.scratch import checkpoint
from clickmill.sources import files
from clickmill.sources.days import read_event_partitions
from clickmill.sources.inputs import read_features, read_raw_events
from clickmill.sources.lake import Lake
from clickmill.sources.outputs import Format, write_tables
from clickmill.sources.snapshots import read_latest_snapshot, read_snapshots


def run_feed_profile(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    file_format: Format = "text",
    multi_line: bool | None = None,
) -> list[str]:
    """Profile the daily feed for unparseable values, rows dropped per load and event lateness."""
    raw_events = require_columns(
        read_raw_events(spark, source, multi_line), ["load_date"], "raw events"
    )
    tables = {
        "cell_types": profiling.profile_cell_types(raw_events),
        "drop_reasons": accounting.count_outcomes_by_load(raw_events, as_of),
        "lateness": accounting.event_lateness(raw_events, as_of),
    }
    return write_tables(tables, output, file_format)


def run_event_profile(
    spark: SparkSession,
    lake: str | Lake,
    output: str,
    as_of: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    file_format: Format = "text",
    allowed: Collection[str] = VALID_EVENT_TYPES,
) -> list[str]:
    """Profile stored events day by day, to find the days that need repair, and sketch them."""
    lake = Lake.at(lake)
    files.require_input(spark, lake.events, "stored events")
    events = read_event_partitions(spark, lake.events, first_day, last_day)
    categorical_cols = ["product_id", *FREQUENCY_COLUMNS]
    tables = {
        "daily_quality": profiling.daily_quality_metrics(events, as_of, allowed),
        "missing_by_day": profiling.missing_values_by_day(events),
        "invalid_types": profiling.profile_event_types(events, allowed),
        "column_types": profiling.profile_numeric_types(events, ["price", "user_id"]),
        "duplicates": profiling.duplicate_rows(events),
        "drop_reasons": accounting.drop_reasons(
            events, validation_rules(as_of, allowed)
        ),
        "active_users": sketches.approx_active_users(events, as_of),
        "price_quantiles": sketches.approx_price_quantiles(events),
        "cardinality": sketches.approx_column_cardinality(events, EVENT_COLUMNS),
        "frequent_values": sketches.approx_frequent_values(events, categorical_cols),
    }
    return write_tables(tables, output, file_format)


def run_snapshot_profile(
    spark: SparkSession,
    lake: str | Lake,
    output: str,
    as_of: datetime,
    file_format: Format = "text",
    allowed: Collection[str] = VALID_EVENT_TYPES,
) -> list[str]:
    """Profile the user snapshots: their gaps, repeats and changes, and how they fit the events."""
    lake = Lake.at(lake)
    latest = read_latest_snapshot(spark, lake.users)
    snapshots = read_snapshots(spark, lake.users)
    valid_events = validate_events(
        read_event_partitions(spark, lake.events), as_of, allowed
    )
    events = checkpoint(
        valid_events.select("user_id", "event_time", "event_type", "price")
    )
    tables = {
        "missing_fields": profiling.missing_user_fields(snapshots),
        "duplicate_ids": users.find_duplicate_user_ids(snapshots),
        "changes": users.snapshot_changes(snapshots),
        "drop_reasons": accounting.drop_reasons(
            latest, user_rules(), deduplicate=False
        ),
        "without_profile": users.users_without_profile(events, latest),
        "demographics": users.activity_by_demographic(events, latest),
    }
    return write_tables(tables, output, file_format)


def run_behaviour(
    spark: SparkSession,
    features: str,
    output: str,
    file_format: Format = "text",
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> list[str]:
    """Aggregate the feature table per user, per user and product, and into the purchase funnel."""
    features_df = require_columns(
        read_features(spark, features), ["user_session"], "features"
    )
    products = checkpoint(features_df.select(*PRODUCT_SCHEMA.names).distinct())
    tables = {
        "users": behaviour.user_features(features_df),
        "interactions": behaviour.user_product_interactions(features_df, weights),
        "funnel": behaviour.intent_funnel(features_df, products),
    }
    return write_tables(tables, output, file_format)
