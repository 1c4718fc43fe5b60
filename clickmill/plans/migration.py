"""Migrate a lake written by another tool to a single schema, leaving the source unchanged.

Day partitions and snapshots are written atomically, and those already in the target lake are
skipped, so rerunning an interrupted migration completes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct
from pyspark.sql.types import StructField

from clickmill.functions.cells import finite_or_null
from clickmill.operators.frames import create_literal_df, union_batches
from clickmill.operators.parsing import (
    conform_to_schema,
    resolve_field,
    find_matching_fields,
)
from clickmill.schemas import (
    DAY_PARTITION_SCHEMA,
    DAY_PARTITION_COLUMNS,
    DOUBLE,
    EVENT_SCHEMA,
)
from clickmill.scratch import checkpoint
from clickmill.sources import days, files, snapshots
from clickmill.sources.lake import Lake
from clickmill.sources.parquet_files import recover_pending_appends
from clickmill.sources.stored import read_schema_groups


def run_event_migration(spark: SparkSession, old_lake: str, lake: str) -> DataFrame:
    """Copy all events from a legacy lake to the same day partitions, cast to the declared types.

    Source timestamps may be in nanoseconds, and types and columns may vary by day. Non-finite
    prices become null. Returns a per-day report of columns that were missing, changed type or had
    values set to null.
    """
    source_path = Lake(old_lake).events
    target_path = Lake(lake).events
    files.require_input(spark, source_path, "stored events")
    files.require_no_overlap(spark, target_path, source_path)
    schema_groups = read_schema_groups(spark, [source_path], source_path, exact=True)

    recover_pending_appends(spark, target_path, DAY_PARTITION_COLUMNS)
    migrated_days = map(
        days.Day.in_path, days.list_partition_paths(spark, target_path, lambda _: True)
    )
    events_df = union_batches(
        *[
            conform_to_schema(group, EVENT_SCHEMA, *DAY_PARTITION_COLUMNS)
            for group in schema_groups
        ]
    )
    events_df = days.exclude_stored_partitions(
        events_df,
        create_literal_df(spark, migrated_days, DAY_PARTITION_SCHEMA),
        DAY_PARTITION_COLUMNS,
    )
    if row_counts := days.count_rows_per_day(events_df):
        days.append_day_partitions(
            events_df.withColumn("price", finite_or_null(col("price"))),
            target_path,
            row_counts,
        )
    return checkpoint(union_batches(*map(_summarize_type_conversions, schema_groups)))


def run_user_migration(spark: SparkSession, old_lake: str, lake: str) -> DataFrame:
    """Copy every user snapshot of an old lake, with the declared names, types and field order.

    Names may be in camel case at any depth. Returns each snapshot's status and rows.
    """
    source_path = Lake(old_lake).users
    target_path = Lake(lake).users
    files.require_no_overlap(spark, target_path, source_path)
    snapshot_dates = snapshots.list_snapshot_dates(spark, source_path)
    if not snapshot_dates:
        raise FileNotFoundError(f"No user snapshot found at {source_path}")
    return union_batches(
        *[
            snapshots.write_snapshot(
                snapshots.read_snapshot(spark, source_path, day), target_path, day
            )
            for day in snapshot_dates
        ]
    )


def _summarize_type_conversions(group: DataFrame) -> DataFrame:
    """Report the source type and nulled value count per day and changed column of a schema group."""

    def summarize_field(field: StructField) -> Column:
        source_fields = find_matching_fields(group.schema, field.name)
        value = resolve_field(col, group.schema, field)
        migrated_value = finite_or_null(value) if field.dataType == DOUBLE else value
        source_value = coalesce(
            *[col(source_field.name).cast("string") for source_field in source_fields],
            lit(None),
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(
                source_fields[0].dataType.simpleString() if source_fields else "absent"
            ).alias("stored_as"),
            lit(field.dataType.simpleString()).alias("declared"),
            count_if(migrated_value.isNull() & source_value.isNotNull()).alias(
                "nulled_values"
            ),
        )

    daily_stats_df = group.groupBy(*DAY_PARTITION_COLUMNS).agg(
        array(*map(summarize_field, EVENT_SCHEMA)).alias("columns")
    )
    column_stats_df = daily_stats_df.select(*DAY_PARTITION_COLUMNS, inline("columns"))
    return column_stats_df.filter("stored_as <> declared OR nulled_values > 0").drop(
        "declared"
    )
