"""Parquet event tables partitioned by day, ``year=YYYY/month=MM/day=DD``.

Partition lists and daily counts stay on the driver: they grow with the date range, not data volume.
"""

import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickmill.functions.times import date_parts, zero_pad
from clickmill.operators.frames import create_literal_df, union_batches
from clickmill.operators.joins import bloom_prefilter
from clickmill.schemas import (
    DAY_PARTITION_SCHEMA,
    DAY_PARTITION_COLUMNS,
    EVENT_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from clickmill.scratch import checkpoint
from clickmill.sources import files
from clickmill.sources.parquet_files import append_parquet, recover_pending_appends
from clickmill.sources.stored import read_with_schema

PARTITION_WRITE_SCHEMA = build_schema(
    DAY_PARTITION_SCHEMA, folder=STRING, status=STRING, incoming_rows=LONG
)

_LEAST_FILE_ROWS = 50_000
_MOST_FILE_ROWS = 2_000_000
_DAY_PARTITION_GLOB = "year=*/month=*/day=*"

# Two fixed-width columns that form a nearly unique event key.
_PREFILTER_KEY = ("event_time", "user_id")


class Day(NamedTuple):
    """The key of a day partition, ordered by year, then month, then day."""

    year: int
    month: int
    day: int

    @classmethod
    def of(cls, day: date) -> "Day":
        """Return the partition key for a calendar date."""
        return cls(day.year, day.month, day.day)

    @classmethod
    def in_path(cls, path: str) -> "Day":
        """Parse the partition key from a partition path or any path below it."""
        return cls(
            *map(int, re.findall(r"year=(-?\d+)/month=(-?\d+)/day=(-?\d+)", path)[-1])
        )

    @property
    def folder(self) -> str:
        """The zero-padded partition path, relative to the table root."""
        return f"year={self.year:04d}/month={self.month:02d}/day={self.day:02d}"


class IncomingBatch:
    """A checkpointed batch of incoming rows, with partition columns derived from ``event_time``.

    Rows with a null timestamp have no partition. They count as ``undated`` and aren't in ``rows``.
    """

    def __init__(self, rows: DataFrame):
        self.schema = rows.drop(*DAY_PARTITION_COLUMNS).schema
        batch_df = checkpoint(rows.withColumns(date_parts(col("event_time"))))
        self.rows = batch_df.dropna(subset="event_time")
        self.days = count_rows_per_day(batch_df)
        self.undated = self.days.pop(Day(None, None, None), 0)

    def rows_of(self, days: Collection[Day]) -> DataFrame:
        """Return the rows whose ``event_time`` falls on one of ``days``."""
        return self.rows.filter(is_in_days("event_time", days))


def count_rows_per_day(rows: DataFrame) -> dict[Day, int]:
    """Count the rows in each day partition."""
    return {
        Day(*key): count
        for *key, count in rows.groupBy(*DAY_PARTITION_COLUMNS).count().collect()
    }


def is_in_days(timestamp_column: str, days: Collection[Day]) -> Column:
    """Return a predicate that is true when ``timestamp_column`` falls on one of ``days``."""
    dates = ", ".join(f"make_date{tuple(day)}" for day in days)
    return expr(f"date({timestamp_column}) IN ({dates})" if days else "false")


def list_partition_paths(
    spark: SparkSession, table: str, predicate: Callable[[Day], bool]
) -> list[str]:
    """List non-empty partitions matching ``predicate``, without listing other partitions' files."""
    paths = files.glob(spark, f"{table}/{_DAY_PARTITION_GLOB}")
    return [
        path
        for path in paths
        if predicate(Day.in_path(path)) and files.has_data(spark, path)
    ]


def read_day_partitions(
    spark: SparkSession,
    table: str,
    days: Collection[Day],
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Read the partitions for ``days``, including the partition columns."""
    return _read_partition_paths(
        spark, table, list_partition_paths(spark, table, days.__contains__), schema
    )


def read_event_partitions(
    spark: SparkSession,
    table: str,
    start: date | None = None,
    end: date | None = None,
    schema: StructType = EVENT_SCHEMA,
    keep_others: bool = False,
) -> DataFrame:
    """Read the partitions from ``start`` to ``end``. Both bounds are inclusive and optional.

    Filters on partition values, not ``event_time``. Missing partitions yield no rows. Partitions
    may differ in their columns and types, which are converted as in ``read_with_schema``.

    ``table`` may also be an unpartitioned archive with year, month and day columns. Days outside
    the range are then skipped using file statistics.
    """
    all_paths = [table] if files.has_data(spark, table) else []
    if start is None and end is None:
        return _read_partition_paths(spark, table, all_paths, schema, keep_others)
    first_day = Day.of(start or date.min)
    last_day = Day.of(end or date.max)
    if files.exists(spark, f"{table}/year=*"):
        partition_paths = list_partition_paths(
            spark, table, lambda day: first_day <= day <= last_day
        )
        return _read_partition_paths(spark, table, partition_paths, schema, keep_others)
    bound_template = "(year {0} {1} OR year = {1} AND (month {0} {2} OR month = {2} AND day {0}= {3}))"
    in_range = f"{bound_template.format('>', *first_day)} AND {bound_template.format('<', *last_day)}"
    return _read_partition_paths(spark, table, all_paths, schema, keep_others).filter(
        in_range
    )


def compare_partition_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` per day partition for two states of a table."""
    combined = union_batches(
        before.withColumn("old", lit(1)), after.withColumn("new", lit(1))
    )
    return combined.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("old").alias("rows_before"), F.count("new").alias("rows_after")
    )


def exclude_stored_partitions(
    df: DataFrame, stored_partitions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``df`` that fall in ``stored_partitions`` (one row per partition)."""
    return df.join(broadcast(stored_partitions), list(keys), "left_anti").select(
        *df.columns
    )


def format_partition_values(rows: DataFrame) -> DataFrame:
    """Zero-pad the year, month and day columns to match the partition paths."""
    widths = {"year": 4, "month": 2, "day": 2}
    return rows.withColumns(
        {name: zero_pad(col(name), width) for name, width in widths.items()}
    )


def append_day_partitions(
    rows: DataFrame, table: str, row_counts: Mapping[Day, int]
) -> None:
    """Append rows to their day partitions. ``row_counts`` gives an upper bound for each day."""
    append_parquet(
        format_partition_values(_repartition_for_write(rows, row_counts)),
        table,
        DAY_PARTITION_COLUMNS,
    )


def overwrite_day_partition(rows: DataFrame, table: str, day: Day) -> None:
    """Overwrite one day partition with ``rows``. The operation is idempotent."""
    spark = rows.sparkSession
    recover_pending_appends(spark, table, DAY_PARTITION_COLUMNS)
    with files.replacing(spark, f"{table}/{day.folder}") as target:
        rows.drop(*DAY_PARTITION_COLUMNS).write.mode("append").parquet(target)
    # Another tool may have written the same partition without zero-padding its path.
    for path in list_partition_paths(spark, table, day.__eq__):
        if not path.endswith(day.folder):
            files.move_to_replaced(spark, path)


def write_event_partitions(events: DataFrame, table: str) -> DataFrame:
    """Write events to write-once day partitions, skipping days that are already stored.

    Returns one row per incoming day with its ``status`` (written or skipped) and row count. Rows
    with a null timestamp aren't stored; if there are any, an extra row counts them as "undated".
    """
    spark = events.sparkSession
    recover_pending_appends(spark, table, DAY_PARTITION_COLUMNS)
    batch = IncomingBatch(events)
    # Spark keeps a _temporary folder inside any folder that it has not finished writing.
    incomplete_days = {
        Day.in_path(p)
        for p in files.glob(spark, f"{table}/{_DAY_PARTITION_GLOB}/_temporary")
    }
    stored_days = set(
        map(Day.in_path, list_partition_paths(spark, table, batch.days.__contains__))
    )

    for day in incomplete_days & batch.days.keys():
        overwrite_day_partition(batch.rows_of([day]), table, day)
    if batch.days.keys() - stored_days - incomplete_days:
        stored_partitions = create_literal_df(
            spark, stored_days | incomplete_days, DAY_PARTITION_SCHEMA
        )
        append_day_partitions(
            exclude_stored_partitions(
                batch.rows, stored_partitions, DAY_PARTITION_COLUMNS
            ),
            table,
            batch.days,
        )

    skipped_days = stored_days - incomplete_days
    write_results = [
        (*day, day.folder, "skipped" if day in skipped_days else "written", row_count)
        for day, row_count in sorted(batch.days.items())
    ]
    if batch.undated:
        write_results.append((None, None, None, None, "undated", batch.undated))
    return create_literal_df(spark, write_results, PARTITION_WRITE_SCHEMA)


def find_new_rows(batch: IncomingBatch, table: str) -> DataFrame:
    """Return the distinct rows of ``batch`` not yet in their partition, using null-safe equality.

    Unlike an anti-join, grouping the union of both sides also collapses duplicates before the
    shuffle, so a heavily duplicated row doesn't cause skew.
    """
    spark = batch.rows.sparkSession
    columns = batch.rows.columns
    recover_pending_appends(spark, table, DAY_PARTITION_COLUMNS)
    stored = _read_duplicate_candidates(batch, table).select(*columns)
    return (
        batch.rows.withColumn("_stored", lit(False))
        .unionByName(stored.withColumn("_stored", lit(True)))
        .groupBy(*columns)
        .agg(bool_or("_stored").alias("_stored"))
        .filter(~col("_stored"))
        .drop("_stored")
    )


def _read_duplicate_candidates(batch: IncomingBatch, table: str) -> DataFrame:
    """Read the stored rows that match a row of ``batch``, plus a few false positives.

    A few late-arriving rows shouldn't trigger a full scan of their partitions. The
    ``_PREFILTER_KEY`` columns act as an index that, being part of the data, can't go stale. Full
    rows are read only from files that contain one of the batch's keys.
    """
    spark = batch.rows.sparkSession
    partition_paths = list_partition_paths(spark, table, batch.days.__contains__)
    stored = _read_partition_paths(spark, table, partition_paths, batch.schema)
    if not partition_paths:
        return stored
    overlapping_days = set(map(Day.in_path, partition_paths))
    late_rows = batch.rows_of(overlapping_days)
    late_count = sum(map(batch.days.get, overlapping_days))

    key_hash = xxhash64(
        *[name for name in _PREFILTER_KEY if name in late_rows.columns]
    ).alias("key")
    file_index = stored.select(key_hash, input_file_name().alias("file"))
    late_keys = late_rows.select(key_hash)
    candidates = bloom_prefilter(file_index, late_keys, late_count).distinct()
    matched_files = (
        candidates.join(late_keys.distinct(), "key", "left_semi")
        .select("file")
        .distinct()
    )
    file_paths = sorted(unquote(row.file) for row in matched_files.collect())
    return bloom_prefilter(
        _read_partition_paths(spark, table, file_paths, batch.schema),
        late_rows,
        late_count,
    )


def _repartition_for_write(rows: DataFrame, row_counts: Mapping[Day, int]) -> DataFrame:
    """Repartition rows so that a small day gets one file and a large day is salted across tasks.

    Sizing by bytes instead would leave a single task writing the files of hundreds of small days.
    """
    parallelism = 2 * rows.sparkSession.sparkContext.defaultParallelism
    total_rows = sum(row_counts.values())
    rows_per_file = min(
        max(total_rows // parallelism, _LEAST_FILE_ROWS), _MOST_FILE_ROWS
    )
    num_partitions = max(
        min(len(row_counts), parallelism) + total_rows // rows_per_file, 1
    )
    large_days = [
        (*day, math.ceil(count / rows_per_file))
        for day, count in row_counts.items()
        if count > rows_per_file
    ]
    if not large_days:
        return rows.repartition(num_partitions, *DAY_PARTITION_COLUMNS)
    salt_counts = broadcast(
        create_literal_df(
            rows.sparkSession,
            large_days,
            build_schema(DAY_PARTITION_SCHEMA, _parts=LONG),
        )
    )
    salt = pmod(xxhash64("event_time", spark_partition_id()), "_parts")
    salted = rows.join(salt_counts, list(DAY_PARTITION_COLUMNS), "left").withColumn(
        "_part", salt
    )
    return salted.repartition(num_partitions, *DAY_PARTITION_COLUMNS, "_part").select(
        *rows.columns
    )


def _read_partition_paths(
    spark: SparkSession,
    table: str,
    paths: Sequence[str],
    schema: StructType,
    keep_others: bool = False,
) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], build_schema(schema, DAY_PARTITION_SCHEMA))
    base_path = None if paths == [table] else table
    return read_with_schema(
        spark, paths, build_schema(schema, DAY_PARTITION_SCHEMA), base_path, keep_others
    )
