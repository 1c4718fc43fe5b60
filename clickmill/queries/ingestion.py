"""Ingestion queries that parse and clean raw events and report dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import accounting, parsing, profiles, profiling
from clickmill.operators.records import parse_records
from clickmill.plans.ingestion import run_ingestion, run_user_profiles
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import CUTOFF, SEED, TODAY, load, path
from clickmill.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from clickmill.scratch import create_scratch_folder
from clickmill.sources.csv_files import read_written_csv
from clickmill.sources.json_files import read_users_json


def read_event_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the source CSV into typed rows with file name, line number and a malformed flag."""
    metadata_cols = ("file_name", "line_no", "malformed")
    records = parse_records(load(spark, sf_dir, "event_lines"))
    return parsing.parse_events(records, *metadata_cols).select(
        *metadata_cols, *EVENT_COLUMNS
    )


_CELL_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_COLUMNS_BY_HEADER_SQL = ", ".join(
    f"if(malformed, NULL, parts[list_position(names, '{name}')]) AS {name}"
    for name in EVENT_COLUMNS
)
READ_EVENT_CSV_SQL = f"""
WITH split AS (
    SELECT *, regexp_full_match(line, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') AS well_quoted,
        [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',{_CELL_PATTERN}', 1)] AS parts
    FROM event_lines),
headers AS (
    SELECT file_name, line AS first_line, parts AS names FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
cells AS (
    SELECT file_name, line_no, NOT well_quoted OR len(parts) > len(names) AS malformed, {_COLUMNS_BY_HEADER_SQL}
    FROM split JOIN headers USING (file_name) WHERE line <> '' AND line <> first_line)
SELECT file_name, line_no, malformed, {sql.TYPED_COLUMNS_SQL} FROM cells
"""


def ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ingestion job on the source files and read back the cleaned events."""
    output_dir = create_scratch_folder(spark, "clean-events")
    run_ingestion(spark, path(sf_dir, "event_lines"), output_dir, CUTOFF)
    return read_written_csv(spark, output_dir, EVENT_SCHEMA)


INGEST_EVENTS_SQL = f"""
SELECT DISTINCT {sql.EVENT_COLUMNS_SQL} FROM ({READ_EVENT_CSV_SQL})
WHERE {sql.IS_VALID_PRICE} AND {sql.IS_VALID_TIME}
"""


def parse_event_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's timestamps, prices and user ids as raw strings and parsed values."""
    return parsing.parse_event_fields(load(spark, sf_dir, "raw_events"))


_PARSED_FIELDS_SQL = f"""r.event_time AS time_text, r.price AS price_text, r.user_id AS user_text,
    {sql.time_cell("r.event_time")} AS event_time, {sql.price_cell("r.price")} AS price,
    {sql.integer_cell("r.user_id")} AS user_id"""
PARSE_EVENT_FIELDS_SQL = f"SELECT {_PARSED_FIELDS_SQL} FROM raw_events r"


def profile_cell_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, unparseable and parseable timestamps, prices and user ids per load."""
    return profiling.profile_cell_types(load(spark, sf_dir, "raw_events"))


PROFILE_CELL_TYPES_SQL = f"""
WITH parsed AS (SELECT load_date, {_PARSED_FIELDS_SQL} FROM raw_events r),
cells AS (
    SELECT load_date, 'event_time' AS column_name, time_text AS cell, event_time IS NOT NULL AS read
    FROM parsed
    UNION ALL SELECT load_date, 'price', price_text, price IS NOT NULL FROM parsed
    UNION ALL SELECT load_date, 'user_id', user_text, user_id IS NOT NULL FROM parsed)
SELECT load_date, column_name,
    count(*) FILTER ({sql.text_cell("cell")} IS NULL) AS missing_count,
    count({sql.text_cell("cell")}) FILTER (NOT read) AS unreadable_count,
    count(*) FILTER (read) AS readable_count, unreadable_count > 0 AS wrong_type
FROM cells GROUP BY load_date, column_name
"""


def ingest_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per load by outcome: invalid price, invalid timestamp, duplicate or kept."""
    return accounting.count_outcomes_by_load(load(spark, sf_dir, "raw_events"), CUTOFF)


INGEST_DROP_REASONS_SQL = f"""
WITH {sql.TYPED_CTE}, judged AS (
    SELECT load_date, CASE WHEN NOT {sql.IS_VALID_PRICE} THEN 'price'
        WHEN NOT {sql.IS_VALID_TIME} THEN 'time'
        WHEN row_number() OVER (PARTITION BY {sql.EVENT_COLUMNS_SQL} ORDER BY load_date) > 1 THEN 'repeat'
        ELSE 'kept' END AS fate
    FROM typed)
SELECT load_date, count(*) AS rows_read, count(*) FILTER (fate = 'price') AS dropped_price,
    count(*) FILTER (fate = 'time') AS dropped_time,
    count(*) FILTER (fate = 'repeat') AS dropped_duplicate, count(*) FILTER (fate = 'kept') AS kept
FROM judged GROUP BY load_date
"""


def event_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by arrival delay in days, to show how long to wait for late data."""
    return accounting.event_lateness(load(spark, sf_dir, "raw_events"), CUTOFF)


EVENT_LATENESS_SQL = f"""
WITH {sql.TYPED_CTE}, arrivals AS (
    SELECT (min(load_date) - event_time::DATE)::INT AS days_late FROM typed
    WHERE {sql.IS_VALID_PRICE} AND {sql.IS_VALID_TIME} GROUP BY {sql.EVENT_COLUMNS_SQL})
SELECT days_late, count(*) AS event_count, any_value(share) AS cumulative_share
FROM (SELECT days_late, cume_dist() OVER (ORDER BY days_late) AS share FROM arrivals)
GROUP BY days_late
"""


def distinct_user_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct user ids in the raw feed."""
    return profiles.distinct_user_ids(load(spark, sf_dir, "raw_events"))


DISTINCT_USER_IDS_SQL = f"""
WITH {sql.TYPED_CTE} SELECT DISTINCT user_id AS id FROM typed WHERE user_id IS NOT NULL
"""


def build_user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the user profile job on the raw feed and read back the synthetic profiles."""
    output_dir = create_scratch_folder(spark, "users")
    run_user_profiles(spark, path(sf_dir, "raw_events"), output_dir, SEED, TODAY)
    return read_users_json(spark, output_dir)
