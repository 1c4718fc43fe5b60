"""Queries that run each cleaning step in isolation so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import cleaning, dedup, frames
from clickmill.operators.parsing import parse_events
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import CUTOFF, load


def filter_positive_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events with a price above 0."""
    return cleaning.filter_positive_price(load(spark, sf_dir, "stored_events"))


FILTER_POSITIVE_PRICE_SQL = f"SELECT * FROM stored_events WHERE {sql.IS_VALID_PRICE}"


def filter_valid_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw feed and return the rows with a parseable timestamp."""
    return cleaning.filter_valid_time(
        parse_events(load(spark, sf_dir, "raw_events"), "load_date")
    )


FILTER_VALID_TIME_SQL = (
    f"WITH {sql.TYPED_CTE} SELECT * FROM typed WHERE event_time IS NOT NULL"
)


def filter_not_future(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events that happened by the cut-off time."""
    return cleaning.filter_not_future(load(spark, sf_dir, "stored_events"), CUTOFF)


FILTER_NOT_FUTURE_SQL = f"SELECT * FROM stored_events WHERE {sql.IS_VALID_TIME}"


def filter_event_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events of an accepted type."""
    return cleaning.filter_event_types(load(spark, sf_dir, "stored_events"))


FILTER_EVENT_TYPES_SQL = f"SELECT * FROM stored_events WHERE {sql.IS_VALID_TYPE}"


def filter_nonempty_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events that belong to a session."""
    return cleaning.filter_nonempty_session(load(spark, sf_dir, "stored_events"))


FILTER_NONEMPTY_SESSION_SQL = (
    f"SELECT * FROM stored_events WHERE {sql.IS_VALID_SESSION}"
)


def filter_user_id_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return profiles with a non-null id across all snapshots."""
    return cleaning.filter_user_id_present(load(spark, sf_dir, "user_snapshots"))


FILTER_USER_ID_PRESENT_SQL = "SELECT * FROM user_snapshots WHERE id IS NOT NULL"


def filter_age_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return profiles with an age in the valid range across all snapshots."""
    return cleaning.filter_age_range(load(spark, sf_dir, "user_snapshots"))


FILTER_AGE_RANGE_SQL = "SELECT * FROM user_snapshots WHERE age BETWEEN 0 AND 100"


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stored events within and across daily partitions."""
    return dedup.dedup_rows(
        cleaning.drop_partition_columns(load(spark, sf_dir, "stored_events"))
    )


DEDUP_ROWS_SQL = f"SELECT DISTINCT {sql.EVENT_COLUMNS_SQL} FROM stored_events"


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union stored events with the parsed feed, preserving partition columns and load dates."""
    parsed_events = parse_events(load(spark, sf_dir, "raw_events"), "load_date")
    return frames.union_batches(load(spark, sf_dir, "stored_events"), parsed_events)


UNION_BATCHES_SQL = (
    f"WITH {sql.TYPED_CTE} FROM stored_events UNION ALL BY NAME FROM typed"
)
