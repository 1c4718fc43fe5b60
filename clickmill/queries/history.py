"""Temporal queries: SCD Type 2 product history, point-in-time joins and sessionization."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans import history
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import CUTOFF, get_archived_lake, path
from clickmill.schemas import PRODUCT_ATTRIBUTES
from clickmill.scratch import create_scratch_folder

_FORWARD_FILL_SQL = ", ".join(
    f"last({name} IGNORE NULLS) OVER w AS {name}" for name in PRODUCT_ATTRIBUTES
)
_TIMELINE_CTE = f"""instants AS (
    SELECT product_id, event_time, max(category_code) AS category_code, max(brand) AS brand,
        max({sql.null_if_nan("price")}) AS price
    FROM stored_events WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
timeline AS (
    SELECT product_id, event_time, {_FORWARD_FILL_SQL} FROM instants
    WINDOW w AS (PARTITION BY product_id ORDER BY event_time))"""


def product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's last known category, brand and price."""
    output_dir = create_scratch_folder(spark, "product-history")
    return history.run_product_history(spark, get_archived_lake(sf_dir), output_dir)


PRODUCT_HISTORY_SQL = f"""
WITH {_TIMELINE_CTE}, changes AS (
    SELECT * FROM timeline QUALIFY (category_code, brand, price) IS DISTINCT FROM
        lag((category_code, brand, price)) OVER (PARTITION BY product_id ORDER BY event_time))
SELECT product_id, row_number() OVER w AS version, event_time AS valid_from,
    lead(event_time) OVER w AS valid_to, category_code, brand, price
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY event_time)
"""


def point_in_time_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each valid event to its product attributes and user profile as of the event time."""
    output_dir = create_scratch_folder(spark, "point-in-time")
    return history.run_point_in_time(
        spark, get_archived_lake(sf_dir), output_dir, CUTOFF
    )


POINT_IN_TIME_EVENTS_SQL = f"""
WITH {_TIMELINE_CTE}, {sql.VALIDATED_CTE}, people AS (
    SELECT snapshot_date, id AS user_id, age, coalesce(gender, 'unknown') AS sex,
        if(address IS NULL, 'unknown', address.city) AS city
    FROM user_snapshots WHERE {sql.IS_VALID_USER}
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY age, sex, city) = 1),
dated AS (
    SELECT event_time, event_type, product_id, user_id, user_session,
        (SELECT max(snapshot_date) FROM user_snapshots WHERE snapshot_date <= event_time::DATE)
            AS snapshot_date
    FROM validated)
SELECT event_time, event_type, product_id, user_id, user_session, category_code, brand, price,
    snapshot_date, age, sex AS gender, city
FROM dated LEFT JOIN timeline USING (product_id, event_time)
LEFT JOIN people USING (snapshot_date, user_id)
"""


def sessionize_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity gaps over 30 minutes."""
    output_dir = create_scratch_folder(spark, "sessions")
    return history.run_sessions(spark, path(sf_dir, "event_extract"), output_dir)


SESSIONIZE_EVENTS_SQL = f"""
WITH events AS (
    SELECT DISTINCT user_id, event_time, product_id, {sql.NORMALIZED_EVENT_TYPE} AS event_type
    FROM event_extract WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM events),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM gaps)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(DISTINCT product_id) AS product_count,
    sum({sql.EVENT_WEIGHT})::BIGINT AS total_weight
FROM numbered GROUP BY ALL
"""
