"""Data profiling queries for missing, duplicate and out-of-range values in the lake."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.nested import field_paths
from clickmill.operators import profiling, users
from clickmill.operators.cleaning import validate_events
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import CUTOFF, read_current_users, load
from clickmill.queries.validation import VALIDATE_DATASETS_SQL
from clickmill.schemas import DOUBLE, EVENT_COLUMNS, USER_SCHEMA

_EVENTS_SQL = (
    f"(SELECT * REPLACE ({sql.null_if_nan('price')} AS price) FROM stored_events)"
)


def invalid_event_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The event types that validation rejects, with the stored events that carry each."""
    return profiling.profile_event_types(load(spark, sf_dir, "stored_events"))


INVALID_EVENT_TYPES_SQL = f"""
SELECT event_type, count(*) AS row_count FROM stored_events WHERE NOT {sql.IS_VALID_TYPE} GROUP BY ALL
"""


def profile_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The missing values of each column, over all stored events."""
    return profiling.profile_missing(load(spark, sf_dir, "stored_events"))


PROFILE_MISSING_SQL = f"""
SELECT metric AS column_name, value AS missing_count FROM ({VALIDATE_DATASETS_SQL})
WHERE section = 'missing_values' AND dataset = 'events'
"""


def missing_values_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per event column and partition, to show when a field went missing."""
    return profiling.missing_values_by_day(load(spark, sf_dir, "stored_events"))


MISSING_VALUES_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT year, month, day, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, missing_count / row_count AS missing_share
    FROM {_EVENTS_SQL} GROUP BY year, month, day""" for name in EVENT_COLUMNS
)


def profile_missing_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current users with a null or empty city."""
    return profiling.profile_missing_city(read_current_users(spark, sf_dir))


PROFILE_MISSING_CITY_SQL = f"""
WITH {sql.LATEST_USERS_CTE}
SELECT count(*) - count(nullif(address.city, '')) AS missing_count FROM latest_users
"""


def missing_user_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per snapshot for each profile field, including nested fields."""
    return profiling.missing_user_fields(load(spark, sf_dir, "user_snapshots"))


_USER_FIELD_TYPES = {
    ".".join(path): data_type for path, data_type in field_paths(USER_SCHEMA)
}
_USER_FIELD_EXPRS = {
    name: sql.null_if_nan(f"u.{name}") if data_type == DOUBLE else f"u.{name}"
    for name, data_type in _USER_FIELD_TYPES.items()
} | {"city_from_address": "nullif(u.address.city, '')"}
MISSING_USER_FIELDS_SQL = " UNION ALL ".join(
    f"""SELECT snapshot_date, '{name}' AS field_path, count(*) - count({expr}) AS missing_count
    FROM user_snapshots u GROUP BY snapshot_date"""
    for name, expr in _USER_FIELD_EXPRS.items()
)


def profile_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many stored events are surplus copies of another."""
    return profiling.profile_duplicate_rows(load(spark, sf_dir, "stored_events"))


PROFILE_DUPLICATE_ROWS_SQL = (
    f"SELECT count(*) - count(DISTINCT e) AS surplus_rows FROM {_EVENTS_SQL} e"
)


def duplicate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each duplicated event in the lake with its number of extra copies."""
    return profiling.duplicate_rows(load(spark, sf_dir, "stored_events"))


DUPLICATE_EVENTS_SQL = f"""
SELECT *, count(*) - 1 AS surplus_copies FROM {_EVENTS_SQL} GROUP BY ALL HAVING count(*) > 1
"""


def profile_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count product master rows with a duplicate id, excluding the first occurrence of each."""
    return profiling.profile_duplicate_keys(
        load(spark, sf_dir, "product_master"), "product_id"
    )


PROFILE_DUPLICATE_KEYS_SQL = """
SELECT count(*) - count(DISTINCT [product_id]) AS surplus_rows FROM product_master
"""


def duplicate_user_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate user ids per snapshot, with distinct profile counts to show conflicts."""
    return users.find_duplicate_user_ids(load(spark, sf_dir, "user_snapshots"))


DUPLICATE_USER_IDS_SQL = """
SELECT snapshot_date, id, count(*) - 1 AS surplus_rows, count(DISTINCT u) AS distinct_profiles
FROM user_snapshots u GROUP BY snapshot_date, id HAVING count(*) > 1
"""


def profile_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many stored events and current users hold a value out of range."""
    events = load(spark, sf_dir, "stored_events")
    return profiling.profile_ranges(events, read_current_users(spark, sf_dir), CUTOFF)


PROFILE_RANGES_SQL = f"""
SELECT metric, value AS row_count FROM ({VALIDATE_DATASETS_SQL}) WHERE section = 'range_issues'
"""


def daily_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute data quality metrics per event partition, to identify days to reprocess."""
    return profiling.daily_quality_metrics(load(spark, sf_dir, "stored_events"), CUTOFF)


DAILY_QUALITY_METRICS_SQL = f"""
SELECT year, month, day, count(*) AS row_count,
    count(*) FILTER (NOT {sql.IS_VALID_TYPE}) AS invalid_event_type_count,
    count(*) FILTER (price <= 0) AS invalid_price_count,
    count(*) FILTER (event_time > {sql.CUTOFF_TIMESTAMP}) AS future_event_count,
    count(*) FILTER (NOT {sql.IS_VALID_SESSION}) AS empty_session_count,
    count(*) FILTER (year(event_time) <> year OR month(event_time) <> month
        OR day(event_time) <> day) AS misfiled_count,
    count(*) - count(DISTINCT e) AS duplicate_count
FROM {_EVENTS_SQL} e GROUP BY year, month, day
"""


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who was added, removed or changed in each user snapshot."""
    return users.snapshot_changes(load(spark, sf_dir, "user_snapshots"))


SNAPSHOT_CHANGES_SQL = """
WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM user_snapshots) QUALIFY earlier IS NOT NULL),
old AS (SELECT later, u.* EXCLUDE (snapshot_date) FROM user_snapshots u
        JOIN steps ON snapshot_date = earlier WHERE id IS NOT NULL),
new AS (SELECT later, u.* EXCLUDE (snapshot_date) FROM user_snapshots u
        JOIN steps ON snapshot_date = later WHERE id IS NOT NULL),
differing AS ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
SELECT DISTINCT later AS snapshot_date, id, CASE
    WHEN NOT EXISTS (FROM old o WHERE o.later = d.later AND o.id = d.id) THEN 'added'
    WHEN NOT EXISTS (FROM new n WHERE n.later = d.later AND n.id = d.id) THEN 'removed'
    ELSE 'changed' END AS change_type
FROM differing d
"""


def users_without_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users with valid events but no valid profile in the latest snapshot."""
    events = validate_events(load(spark, sf_dir, "stored_events"), CUTOFF)
    return users.users_without_profile(events, read_current_users(spark, sf_dir))


USERS_WITHOUT_PROFILE_SQL = f"""
WITH {sql.VALIDATED_CTE}, {sql.LATEST_USERS_CTE}
SELECT user_id,
    if(EXISTS (FROM latest_users WHERE id = user_id), 'invalid_age', 'absent') AS reason,
    count(*) AS event_count, max(event_time) AS last_event_time
FROM validated
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM latest_users WHERE {sql.IS_VALID_USER})
GROUP BY user_id
"""
