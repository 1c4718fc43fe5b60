"""Storage queries that write, read, repair and export the lake's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from clickmill.operators.cleaning import ingest_events
from clickmill.operators.documents import parse_profiles
from clickmill.plans import maintenance, storage
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import (
    CUTOFF,
    TODAY,
    get_archived_lake,
    read_current_users,
    load,
    path,
    restore_lake,
)
from clickmill.schemas import (
    DAY_PARTITION_COLUMNS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    USER_COLUMNS,
)
from clickmill.scratch import create_scratch_folder
from clickmill.sources import snapshots
from clickmill.sources.csv_files import read_csv, write_csv
from clickmill.sources.days import read_event_partitions, write_event_partitions
from clickmill.sources.json_files import read_users_json, write_users_json
from clickmill.sources.lake import Lake

_PARTITION_COLUMNS = list(DAY_PARTITION_COLUMNS)

_INCOMING_CTE = f"""{sql.INGESTED_CTE},
incoming AS (SELECT *, {sql.DATE_PARTITION_EXPRS} FROM ingested),
folders AS (SELECT year, month, day, count(*) AS size FROM stored_events GROUP BY ALL)"""


def store_event_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the feed in write-once daily partitions and report which were written or skipped."""
    lake = restore_lake(spark, sf_dir, "stored_events")
    events = ingest_events(load(spark, sf_dir, "raw_events"), CUTOFF)
    write_results = write_event_partitions(events, lake.events)
    counts_after = _count_partition_rows(
        read_event_partitions(spark, lake.events), "rows_after"
    )
    return write_results.join(counts_after, _PARTITION_COLUMNS).drop(
        *DAY_PARTITION_COLUMNS
    )


STORE_EVENT_DAYS_SQL = f"""
WITH {_INCOMING_CTE}
SELECT printf('year=%04d/month=%02d/day=%02d', year, month, day) AS folder,
    if(size IS NULL, 'written', 'skipped') AS status, count(*) AS incoming_rows,
    coalesce(size, count(*)) AS rows_after
FROM incoming LEFT JOIN folders USING (year, month, day) GROUP BY year, month, day, size
"""


def store_user_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fetched profiles to an empty lake as today's snapshot and read it back."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    storage.run_user_snapshot(spark, path(sf_dir, "user_exports"), lake.root, TODAY)
    snapshot = snapshots.read_snapshot(spark, lake.users, TODAY)
    return snapshot.withColumn("snapshot_date", lit(TODAY))


STORE_USER_SNAPSHOT_SQL = f"""
WITH {sql.FETCHED_CTE} SELECT {sql.USER_COLUMNS_SQL}, DATE '2025-02-01' AS snapshot_date FROM fetched
"""


def store_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned events and fetched profiles to the lake and return a write summary."""
    lake = restore_lake(spark, sf_dir, "stored_events", "user_snapshots")
    events = ingest_events(load(spark, sf_dir, "raw_events"), CUTOFF)
    users = parse_profiles(load(spark, sf_dir, "user_exports")).select(*USER_COLUMNS)
    return storage.store_datasets(events, users, lake.root, TODAY)


STORE_DATASETS_SQL = f"""
WITH writes AS (
    SELECT 'events' AS dataset, status, incoming_rows FROM ({STORE_EVENT_DAYS_SQL})
    UNION ALL
    SELECT 'users',
        if(snapshot_date IN (SELECT snapshot_date FROM user_snapshots), 'skipped', 'written'), n
    FROM (SELECT snapshot_date, count(*) AS n FROM ({STORE_USER_SNAPSHOT_SQL}) GROUP BY ALL))
SELECT name AS dataset, count(*) FILTER (status = 'written') AS partitions_written,
    coalesce(sum(incoming_rows) FILTER (status = 'written'), 0)::BIGINT AS rows_written,
    coalesce(sum(incoming_rows) FILTER (status = 'skipped'), 0)::BIGINT AS rows_skipped
FROM (VALUES ('events'), ('users'), ('total')) names(name)
LEFT JOIN writes ON name IN (writes.dataset, 'total') GROUP BY name
"""


def read_event_range(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = date(2024, 12, 28),
    end_date: date = date(2025, 1, 3),
) -> DataFrame:
    """The stored events of a range of day folders, by default the week around New Year."""
    return read_event_partitions(
        spark, get_archived_lake(sf_dir).events, start_date, end_date
    )


READ_EVENT_RANGE_SQL = """
SELECT * FROM stored_events
WHERE (year = 2024 AND [month, day] >= [12, 28]) OR (year = 2025 AND [month, day] <= [1, 3])
"""


def read_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the full current user table from the lake's latest snapshot."""
    return snapshots.read_latest_snapshot(spark, get_archived_lake(sf_dir).users)


READ_LATEST_SNAPSHOT_SQL = f"WITH {sql.LATEST_USERS_CTE} SELECT * FROM latest_users"


def export_events_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all stored events as CSV and return what the next stage reads from those files."""
    output_dir = create_scratch_folder(spark, "events-csv")
    write_csv(load(spark, sf_dir, "stored_events").select(*EVENT_COLUMNS), output_dir)
    return read_csv(spark, output_dir, EVENT_SCHEMA)


_TEXT_ROUND_TRIP_SQL = ", ".join(
    f"{sql.text_cell(name)} AS {name}"
    for name in EVENT_COLUMNS
    if name not in ("event_time", "price", "user_id")
)
EXPORT_EVENTS_CSV_SQL = f"""
SELECT * EXCLUDE (year, month, day)
    REPLACE ({_TEXT_ROUND_TRIP_SQL}, {sql.finite_or_null("price")} AS price)
FROM stored_events
"""


def export_users_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the current users to JSON and read them back as the downstream stage would."""
    output_dir = create_scratch_folder(spark, "users-json")
    write_users_json(read_current_users(spark, sf_dir), output_dir)
    return read_users_json(spark, output_dir)


def _sanitize_coordinates(address: str) -> str:
    lat, lng = (
        sql.finite_or_null(f"{address}.coordinates.{axis}") for axis in ("lat", "lng")
    )
    return f"""if({address}.coordinates IS NULL, {address},
        struct_update({address}, coordinates := struct_pack(lat := {lat}, lng := {lng})))"""


EXPORT_USERS_JSON_SQL = f"""
WITH {sql.LATEST_USERS_CTE}
SELECT * REPLACE (
    {sql.finite_or_null("height")} AS height, {sql.finite_or_null("weight")} AS weight,
    {_sanitize_coordinates("address")} AS address,
    CASE WHEN company IS NOT NULL
        THEN struct_update(company, address := {_sanitize_coordinates("company.address")})
    END AS company)
FROM latest_users
"""


def reprocess_event_day(
    spark: SparkSession, sf_dir: str, partition_date: date = date(2025, 1, 10)
) -> DataFrame:
    """Rebuild one partition from the feed and return per-partition row counts before and after."""
    lake = restore_lake(spark, sf_dir, "stored_events")
    maintenance.run_day_repair(
        spark, path(sf_dir, "raw_events"), lake.root, partition_date, CUTOFF
    )
    stats_after = (
        read_event_partitions(spark, lake.events)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            count("*").alias("rows_after"), F.max("event_time").alias("last_event_time")
        )
    )
    counts_before = _count_partition_rows(
        load(spark, sf_dir, "stored_events"), "rows_before"
    )
    return counts_before.join(stats_after, _PARTITION_COLUMNS, "full").fillna(0)


REPROCESS_EVENT_DAY_SQL = f"""
WITH {_INCOMING_CTE}, repaired AS (
    SELECT year, month, day, count(*) AS n, max(event_time) AS last_event_time
    FROM (SELECT * FROM stored_events WHERE [year, month, day] <> [2025, 1, 10]
          UNION ALL SELECT * FROM incoming WHERE [year, month, day] = [2025, 1, 10])
    GROUP BY ALL)
SELECT year, month, day, coalesce(size, 0) AS rows_before, coalesce(n, 0) AS rows_after,
    last_event_time
FROM folders FULL JOIN repaired USING (year, month, day)
"""


def merge_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed into the lake and count existing, added and total rows per partition."""
    lake = restore_lake(spark, sf_dir, "stored_events")
    return maintenance.run_late_merge(
        spark, path(sf_dir, "raw_events"), lake.root, CUTOFF
    )


MERGE_LATE_EVENTS_SQL = f"""
WITH {_INCOMING_CTE}, gained AS (
    SELECT year, month, day, count(*) AS n
    FROM (SELECT * FROM incoming EXCEPT SELECT * FROM stored_events) GROUP BY ALL)
SELECT year, month, day, coalesce(size, 0) AS rows_before, coalesce(n, 0) AS rows_added,
    rows_before + rows_added AS rows_after
FROM folders FULL JOIN gained USING (year, month, day)
"""


def upsert_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed into the stored events' product table, and show what that did to each."""
    lake_root = create_scratch_folder(spark, "lake")
    maintenance.initialize_product_table(
        load(spark, sf_dir, "stored_events"), lake_root
    )
    return maintenance.run_product_upsert(
        spark, path(sf_dir, "raw_events"), lake_root, CUTOFF
    )


UPSERT_PRODUCTS_SQL = f"""
WITH {sql.INGESTED_CTE},
together AS (SELECT {sql.EVENT_COLUMNS_SQL} FROM stored_events UNION ALL SELECT * FROM ingested)
SELECT n.*, CASE WHEN o.product_id IS NULL THEN 'inserted'
    WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS action
FROM ({sql.latest_products("together")}) n
LEFT JOIN ({sql.latest_products("stored_events")}) o ON n.product_id = o.product_id
"""


def upsert_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the fetched profiles into the latest snapshot and return the new snapshot."""
    lake = restore_lake(spark, sf_dir, "user_snapshots")
    return maintenance.run_user_upsert(
        spark, path(sf_dir, "user_exports"), lake.root, TODAY
    )


UPSERT_USERS_SQL = f"""
WITH {sql.LATEST_USERS_CTE}, {sql.FETCHED_CTE}, newest AS (
    SELECT {sql.USER_COLUMNS_SQL} FROM fetched WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, export_id DESC, place DESC) = 1)
SELECT *, 'kept' AS action FROM latest_users ANTI JOIN newest USING (id)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN latest_users USING (id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN latest_users USING (id)
"""


def _count_partition_rows(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy(*DAY_PARTITION_COLUMNS).agg(count("*").alias(count_col))
