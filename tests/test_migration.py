"""Tests for reading, validating and migrating lakes written by pandas. All profiles are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickmill.plans.migration import run_event_migration, run_user_migration
from clickmill.plans.validation import run_validation
from clickmill.schemas import EVENT_SCHEMA, USER_SCHEMA
from clickmill.sources import files, snapshots
from clickmill.sources.lake import Lake
from tests.builders import NOW, data_file_mtimes, rows
from tests.faults import stopped_at

TIME = datetime(2025, 1, 5, 2, 30, 0, 123456)


def write(folder: str, **columns) -> None:
    Path(folder).mkdir(parents=True)
    pq.write_table(pa.table(columns), f"{folder}/data.parquet")


@pytest.fixture
def old(folder) -> Lake:
    lake = Lake(f"{folder}/old lake")
    timestamps_ns = pa.array([1736044200123456789, -1], pa.timestamp("ns"))
    common_columns = {
        "event_time": timestamps_ns,
        "event_type": ["click"] * 2,
        "product_id": ["NA", ""],
    }
    for day, day_columns in {
        5: {
            "price": ["0.30000000000000004", "free"],
            "user_id": [1.0, 2.5],
            "day": [5, 5],
        },
        6: {"price": [2.0, math.nan], "user_id": [3, 4], "user_session": ["s"] * 2},
    }.items():
        write(
            f"{lake.events}/year=2025/month=01/day=0{day}",
            brand=[None] * 2,
            **common_columns,
            **day_columns,
        )
    company = {"title": "Cook", "address": {"postalCode": "007", "city": "Reno"}}
    write(f"{lake.users}/snapshot_date=2025-01-01", id=[1], firstName=["Ada"])
    write(
        f"{lake.users}/snapshot_date=2025-01-10",
        id=[1.0, 2.0],
        age=[30.0, 31.0],
        firstName=["Ada", ""],
        company=[company, None],
    )
    return lake


def test_validation_flags_string_prices_and_preserves_all_fields(spark, old, folder):
    results_df = run_validation(
        spark, old.root, f"{folder}/out", NOW, file_format="parquet"
    )
    metrics = dict(
        rows(results_df.filter("section = 'schema_issues'"), "metric", "value")
    )
    assert (metrics["price_not_numeric"], metrics["age_not_numeric"]) == (1, 0)
    assert rows(spark.read.parquet(f"{folder}/out/events"), "event_time", "price") == [
        (TIME, 2.0)
    ]
    users_df = spark.read.parquet(f"{folder}/out/users")
    assert rows(
        users_df, "id", "first_name", "company.address.postal_code", "company.title"
    ) == [
        (1, "Ada", "007", "Cook"),
        (2, "", None, None),
    ]


def test_event_migration_resumes_without_duplicates_and_reports_lost_values(
    spark, old, folder
):
    initial_mtimes = data_file_mtimes(old.root)
    new_lake = Lake(f"{folder}/new")
    with stopped_at(files, "move", 2):
        run_event_migration(spark, old.root, new_lake.root)
    report_df = run_event_migration(spark, old.root, new_lake.root)
    migrated_df = spark.read.parquet(new_lake.events, mergeSchema=True)
    assert migrated_df.dtypes[:9] == [
        (field.name, field.dataType.simpleString()) for field in EVENT_SCHEMA
    ]
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert rows(migrated_df, "day", "event_time", "product_id", "price", "user_id") == [
        (5, pre_epoch, "", None, None),
        (5, TIME, "NA", 0.1 + 0.2, 1),
        (6, pre_epoch, "", None, 4),
        (6, TIME, "NA", 2.0, 3),
    ]
    changed_df = report_df.filter("column_name IN ('price', 'user_id', 'user_session')")
    assert rows(changed_df.drop("year", "month")) == [
        (5, "price", "string", 1),
        (5, "user_id", "double", 1),
        (5, "user_session", "absent", 0),
        (6, "price", "double", 1),
    ]
    assert data_file_mtimes(old.root) == initial_mtimes


def test_snapshot_migration_resumes_without_duplicates(spark, old, folder):
    new_lake = Lake(f"{folder}/new")
    with stopped_at(snapshots, "append_snapshots", 2):
        run_user_migration(spark, old.root, new_lake.root)
    report_df = run_user_migration(spark, old.root, new_lake.root)
    assert rows(report_df, "status", "incoming_rows") == [
        ("skipped", 1),
        ("written", 2),
    ]
    migrated_df = spark.read.parquet(new_lake.users, mergeSchema=True)
    assert migrated_df.dtypes[:-1] == [
        (field.name, field.dataType.simpleString()) for field in USER_SCHEMA
    ]
    assert rows(
        migrated_df.selectExpr("id", "age", "company IS NULL", "company.address.city")
    ) == [
        (1, None, True, None),
        (1, 30, False, "Reno"),
        (2, 31, True, None),
    ]
