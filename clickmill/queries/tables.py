"""The shop's input tables, stored as ``<name>.parquet`` in one folder, and their reference dates."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from clickmill.operators.features import FeatureRun
from clickmill.schemas import (
    DAY_PARTITION_SCHEMA,
    EVENT_SCHEMA,
    LONG,
    RAW_EVENT_SCHEMA,
    STRING,
    TIME,
    USER_SCHEMA,
    build_schema,
)
from clickmill.scratch import create_scratch_folder
from clickmill.session import run_concurrently
from clickmill.sources.days import append_day_partitions, count_rows_per_day
from clickmill.sources.inputs import PRODUCT_MASTER_ORDER
from clickmill.sources.lake import Lake
from clickmill.sources.snapshots import append_snapshots, filter_latest_snapshot

# The extraction time of the tables, and the start of the last week they cover.
CUTOFF = datetime(2025, 2, 1)
TODAY = CUTOFF.date()
LAST_WEEK_START = datetime(2025, 1, 25)
SEED = 42

SCHEMAS = {
    # The lines of delivered CSV files.
    "event_lines": build_schema(file_name=STRING, line_no=LONG, line=STRING),
    # The daily feed, parsed into string columns but not yet cast.
    "raw_events": build_schema(RAW_EVENT_SCHEMA, load_date=DateType()),
    # The lake's events, with their partition columns.
    "stored_events": build_schema(EVENT_SCHEMA, DAY_PARTITION_SCHEMA),
    # The event and product inputs to feature preparation.
    "event_extract": EVENT_SCHEMA,
    "product_master": build_schema(
        row_no=LONG, product_id=STRING, category_code=STRING, brand=STRING, price=STRING
    ),
    # The lake's user snapshots, and fetched JSON documents of newer profiles.
    "user_snapshots": build_schema(USER_SCHEMA, snapshot_date=DateType()),
    "user_exports": build_schema(export_id=LONG, fetched_at=TIME, body=STRING),
}


def path(sf_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{sf_dir}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path(sf_dir, name))


def get_archived_lake(sf_dir: str) -> Lake:
    """The stored events and user snapshots where they lie, for jobs that only read the lake."""
    return Lake(
        sf_dir, events_name="stored_events.parquet", users_name="user_snapshots.parquet"
    )


def read_current_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest user snapshot."""
    return filter_latest_snapshot(load(spark, sf_dir, "user_snapshots"))


def get_feature_input_paths(sf_dir: str) -> tuple[str, str]:
    """Return the event and product input paths for feature preparation."""
    return path(sf_dir, "event_extract"), path(sf_dir, "product_master")


def build_feature_run(spark: SparkSession, sf_dir: str) -> FeatureRun:
    """Build a ``FeatureRun`` from the event extract and the product master."""
    events = load(spark, sf_dir, "event_extract")
    products = load(spark, sf_dir, "product_master")
    return FeatureRun(events, products, PRODUCT_MASTER_ORDER)


def restore_lake(spark: SparkSession, sf_dir: str, *names: str) -> Lake:
    """Copy "stored_events", "user_snapshots" or both into a writable scratch lake."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    writers = {
        "stored_events": lambda events: append_day_partitions(
            events, lake.events, count_rows_per_day(events)
        ),
        "user_snapshots": lambda snapshots: append_snapshots(snapshots, lake.users),
    }
    run_concurrently(
        spark, *[partial(writers[name], load(spark, sf_dir, name)) for name in names]
    )
    return lake
