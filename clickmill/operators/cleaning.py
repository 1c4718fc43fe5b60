"""Cleaning of events and users: individual filters and the three pipelines built from them."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl

from clickmill.functions import rules
from clickmill.functions.labels import UNKNOWN, extract_city, fill_unknown
from clickmill.functions.nested import is_floating
from clickmill.functions.rules import MAX_AGE, MIN_AGE, VALID_EVENT_TYPES
from clickmill.operators.dedup import dedup_rows
from clickmill.operators.parsing import parse_events
from clickmill.schemas import DAY_PARTITION_COLUMNS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level floating-point column."""
    float_columns = [field.name for field in df.schema if is_floating(field.dataType)]
    return df.withColumns({name: nanvl(name, lit(None)) for name in float_columns})


def filter_positive_price(events: DataFrame) -> DataFrame:
    """Keep events whose price is above 0."""
    return events.filter(rules.has_positive_price())


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``event_time``."""
    return events.filter(col("event_time").isNotNull())


def filter_not_future(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Keep events with a timestamp at or before ``as_of``."""
    return events.filter(rules.is_not_future(as_of))


def filter_event_types(
    events: DataFrame, allowed: Collection[str] = VALID_EVENT_TYPES
) -> DataFrame:
    """Keep events whose type exactly matches one of ``allowed``."""
    return events.filter(rules.has_valid_type(allowed))


def filter_nonempty_session(events: DataFrame) -> DataFrame:
    """Keep events whose session is neither null nor empty."""
    return events.filter(rules.has_session())


def filter_user_id_present(users: DataFrame) -> DataFrame:
    """Keep profiles that have a user ID."""
    return users.filter(rules.has_user_id())


def filter_age_range(
    users: DataFrame, lo: int = MIN_AGE, hi: int = MAX_AGE
) -> DataFrame:
    """Keep profiles with an age between ``lo`` and ``hi``."""
    return users.filter(rules.has_plausible_age(lo, hi))


def drop_partition_columns(events: DataFrame) -> DataFrame:
    """Drop the date partition columns."""
    return events.drop(*DAY_PARTITION_COLUMNS)


def get_valid_events(
    raw_events: DataFrame, as_of: datetime | None, *extra_columns: str
) -> DataFrame:
    """Parse raw events and filter to positive prices and non-future times, keeping duplicates."""
    parsed = parse_events(raw_events, *extra_columns)
    return parsed.transform(filter_positive_price).transform(filter_not_future, as_of)


def ingest_events(raw_events: DataFrame, as_of: datetime) -> DataFrame:
    """Parse, filter and deduplicate raw events, comparing parsed values rather than raw text."""
    return dedup_rows(get_valid_events(raw_events, as_of))


def validate_events(
    events: DataFrame, as_of: datetime, allowed: Collection[str] = VALID_EVENT_TYPES
) -> DataFrame:
    """The validated clickstream: stored events that meet all rules, each once per folder."""
    return (
        events.transform(filter_event_types, allowed)
        .transform(filter_positive_price)
        .transform(filter_not_future, as_of)
        .transform(filter_nonempty_session)
        .transform(dedup_rows)
        .transform(drop_partition_columns)
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Keep profiles with an ID and a plausible age, fill missing gender and extract ``city``.

    Duplicate IDs are kept: the quality checks report them, and no rule says which one is correct.
    """
    city = extract_city(col("address")) if "address" in users.columns else lit(UNKNOWN)
    return (
        users.transform(filter_user_id_present)
        .transform(filter_age_range)
        .withColumns({"gender": fill_unknown(col("gender")), "city": city})
    )
