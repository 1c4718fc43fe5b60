"""The user table, stored as one full snapshot per ``snapshot_date=YYYY-MM-DD`` partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType

from clickmill.operators.frames import create_literal_df
from clickmill.operators.metering import MetricsObserver
from clickmill.schemas import LONG, STRING, USER_SCHEMA, build_schema
from clickmill.sources import files
from clickmill.sources.parquet_files import append_parquet, recover_pending_appends
from clickmill.sources.stored import read_with_schema

SNAPSHOTS = build_schema(USER_SCHEMA, snapshot_date=DateType())
SNAPSHOT_WRITES = build_schema(folder=STRING, status=STRING, incoming_rows=LONG)

_PARTITION = ("snapshot_date",)


def snapshot_folder(snapshot_date: date) -> str:
    """Return a snapshot's partition path, relative to the table root."""
    return f"snapshot_date={snapshot_date.isoformat()}"


def append_snapshots(snapshots: DataFrame, table: str) -> None:
    """Append rows to their ``snapshot_date`` partitions."""
    append_parquet(snapshots, table, _PARTITION)


def write_snapshot(users: DataFrame, table: str, snapshot_date: date) -> DataFrame:
    """Write ``users`` as an immutable snapshot, unless one already exists for that date.

    Returns a one-row report with the folder, ``status`` (written or skipped) and input row count.
    If ``users`` is empty, no snapshot is created and the report is empty.
    """
    spark = users.sparkSession
    folder = snapshot_folder(snapshot_date)
    recover_pending_appends(spark, table, _PARTITION)
    if files.has_data(spark, f"{table}/{folder}"):
        status, row_count = "skipped", users.count()
    else:
        observer = MetricsObserver(users, {"rows": count("*")})
        append_snapshots(
            observer.rows.withColumn("snapshot_date", lit(snapshot_date)), table
        )
        status = "written"
        row_count = observer.read()["rows"]
    return create_literal_df(
        spark, [(folder, status, row_count)] if row_count else [], SNAPSHOT_WRITES
    )


def read_snapshot(spark: SparkSession, table: str, snapshot_date: date) -> DataFrame:
    """Read the snapshot for a date, or return an empty DataFrame if there is none."""
    folder = f"{table}/{snapshot_folder(snapshot_date)}"
    if not files.has_data(spark, folder):
        return create_literal_df(spark, [], USER_SCHEMA)
    return read_with_schema(spark, [folder], USER_SCHEMA)


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Read all snapshots, including the ``snapshot_date`` column."""
    files.require_input(spark, table, "user snapshot")
    return read_with_schema(spark, [table], SNAPSHOTS)


def list_snapshot_dates(spark: SparkSession, table: str) -> list[date]:
    """Return the dates of non-empty snapshot partitions in ascending order."""
    folders = files.glob(spark, f"{table}/snapshot_date=????-??-??")
    nonempty_folders = [folder for folder in folders if files.has_data(spark, folder)]
    return [
        date.fromisoformat(folder.rpartition("=")[2]) for folder in nonempty_folders
    ]


def read_latest_snapshot(
    spark: SparkSession, table: str, keep_others: bool = False
) -> DataFrame:
    """Read only the latest snapshot, raising ``FileNotFoundError`` if there is none.

    Columns are cast as in ``read_with_schema``. ``table`` may also be an archive that stores
    ``snapshot_date`` as a regular column.
    """
    if dates := list_snapshot_dates(spark, table):
        folder = f"{table}/{snapshot_folder(dates[-1])}"
        return read_with_schema(
            spark, [folder], USER_SCHEMA, keep_others=keep_others
        ).drop(*_PARTITION)
    if files.has_data(spark, table) and not files.exists(
        spark, f"{table}/snapshot_date=*"
    ):
        latest_df = filter_latest_snapshot(
            read_with_schema(spark, [table], SNAPSHOTS, keep_others=keep_others)
        )
        if not latest_df.isEmpty():
            return latest_df
    raise FileNotFoundError(f"No user snapshot found at {table}")


def filter_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``snapshot_date``, dropping that column.

    The date is collected first, because predicate pushdown requires a literal.
    """
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    return snapshots.filter(col("snapshot_date") == lit(latest_date)).drop(*_PARTITION)
