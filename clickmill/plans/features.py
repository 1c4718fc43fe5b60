"""The feature jobs: preparing the model-ready table, in one go or from saved encodings."""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.rules import VALID_EVENT_TYPES
from clickmill.functions.times import instant
from clickmill.operators.cleaning import validate_events
from clickmill.operators.features import (
    FeatureCounts,
    FeatureEncoder,
    FeatureRun,
    select_interactions,
)
from clickmill.operators.statistics import ColumnStats
from clickmill.schemas import PRODUCT_ATTRIBUTES
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently
from clickmill.sources import files
from clickmill.sources.days import read_event_partitions
from clickmill.sources.encodings import load_encodings, save_encodings
from clickmill.sources.inputs import (
    PRODUCT_MASTER_ORDER,
    is_parquet,
    read_events,
    read_products,
)
from clickmill.sources.lake import Lake
from clickmill.sources.outputs import Format, write_and_count


def run_features(
    spark: SparkSession,
    events: str,
    products: str,
    output: str,
    file_format: Format = "text",
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> FeatureCounts:
    """Join events to the product master, encode, impute and scale, and write the feature table.

    Fails if an input or a required column is missing, or if no event has a parseable price.
    """
    files.require_no_overlap(spark, output, events, products)
    run = start_feature_run(spark, events, products, weights)
    return run.counts(write_and_count(run.features(), output, file_format))


def start_feature_run(
    spark: SparkSession,
    events: str,
    products: str,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> FeatureRun:
    """Start a feature run on stored inputs.

    A run scans a few event columns several times. That is cheap in Parquet, but text must be
    parsed in full, so text input is checkpointed to parse it only once.
    """
    events_df, products_df = run_concurrently(
        spark,
        lambda: read_events(spark, events),
        lambda: read_products(spark, products),
    )
    if not is_parquet(spark, events):
        events_df = checkpoint(events_df.drop("category_id", *PRODUCT_ATTRIBUTES))
    return FeatureRun(events_df, products_df, PRODUCT_MASTER_ORDER, weights)


def run_range_features(
    spark: SparkSession,
    lake: str | Lake,
    products: str,
    output: str,
    first_day: date,
    last_day: date,
    as_of: datetime,
    file_format: Format = "text",
    allowed: Collection[str] = VALID_EVENT_TYPES,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> FeatureCounts:
    """Validate events and build features for a date range, reading only the partitions in it."""
    lake = Lake.at(lake)
    files.require_input(spark, lake.events, "stored events")
    files.require_no_overlap(spark, output, products)
    products_df = read_products(spark, products)
    stored_events = read_event_partitions(spark, lake.events, first_day, last_day)
    events = checkpoint(
        select_interactions(validate_events(stored_events, as_of, allowed))
    )
    run = FeatureRun(events, products_df, PRODUCT_MASTER_ORDER, weights)
    return run.counts(write_and_count(run.features(), output, file_format))


def run_encoding_fit(
    spark: SparkSession,
    events: str,
    products: str,
    encodings: str,
    until: datetime | None = None,
) -> ColumnStats:
    """Fit and save frequency encodings and the price median and range on events before ``until``."""
    training_events = read_events(spark, events)
    if until:
        training_events = training_events.filter(col("event_time") < instant(until))
    fitted = FeatureRun(
        training_events, read_products(spark, products), PRODUCT_MASTER_ORDER
    ).encodings
    save_encodings(fitted, encodings)
    return fitted.price


def run_encoding(
    spark: SparkSession,
    events: str,
    products: str,
    encodings: str,
    output: str,
    since: datetime | None = None,
    file_format: Format = "text",
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> int:
    """Encode the events from ``since`` on with saved encodings, and write them as CSV.

    Returns the number of rows, one per event with a time.
    """
    files.require_no_overlap(spark, output, events, products)
    features = encode_with_saved_encodings(
        spark, events, products, encodings, since, weights
    )
    return write_and_count(features, output, file_format)


def encode_with_saved_encodings(
    spark: SparkSession,
    events: str,
    products: str,
    encodings: str,
    since: datetime | None = None,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Return one feature row per event at or after ``since``, including duplicates."""
    events_df = read_events(spark, events)
    if since:
        events_df = events_df.filter(col("event_time") >= instant(since))
    fitted = load_encodings(spark, encodings)
    encoder = FeatureEncoder(
        fitted, read_products(spark, products), PRODUCT_MASTER_ORDER, weights
    )
    return encoder.features(events_df, distinct=False)
