"""Compaction of the small files that streaming and late-data merges leave in day partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clickmill.operators.frames import create_literal_df
from clickmill.operators.joins import Dimension
from clickmill.schemas import (
    DAY_PARTITION_SCHEMA,
    DAY_PARTITION_COLUMNS,
    LONG,
    build_schema,
)
from clickmill.scratch import checkpoint
from clickmill.sources import files
from clickmill.sources.days import Day, list_partition_paths, format_partition_values
from clickmill.sources.lake import Lake
from clickmill.sources.parquet_files import recover_pending_appends, replace_partitions

COMPACTION_SCHEMA = build_schema(
    DAY_PARTITION_SCHEMA, files_before=LONG, files_after=LONG, row_count=LONG
)


def run_compaction(
    spark: SparkSession, lake: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact each day partition into the fewest files of at most ``rows_per_file`` rows.

    Rows are unchanged, and already compact partitions are skipped. Old files are swapped out only
    once all new ones are complete, and any later writer finishes an interrupted swap. Returns each
    day's file counts before and after. A lake with inconsistent column types across files must be
    migrated first.
    """
    table = Lake(lake).events
    recover_pending_appends(spark, table, DAY_PARTITION_COLUMNS)
    files.require_input(spark, table, "stored events")
    paths = list_partition_paths(spark, table, lambda _: True)
    if nonstandard_paths := [
        path for path in paths if not path.endswith(Day.in_path(path).folder)
    ]:
        raise ValueError(
            f"Another tool named the folder {nonstandard_paths[0]}; migrate the lake first"
        )
    day_paths = {Day.in_path(path): path for path in paths}

    def count_files(day: Day) -> int:
        return files.count(spark, f"{day_paths[day]}/{files.DATA_FILES}")

    file_row_counts = checkpoint(
        _read_with_file_positions(spark, table, paths)
        .groupBy(*DAY_PARTITION_COLUMNS, "_file")
        .count()
    )
    day_stats = (
        file_row_counts.groupBy(*DAY_PARTITION_COLUMNS)
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    day_stats = {
        Day(*day): (row_count, max_file_rows)
        for *day, row_count, max_file_rows in day_stats
    }
    files_before = {day: count_files(day) for day in day_stats}
    target_files = {
        day: -(-row_count // rows_per_file) for day, (row_count, _) in day_stats.items()
    }
    days_to_compact = [
        day
        for day in day_stats
        if files_before[day] > target_files[day] or day_stats[day][1] > rows_per_file
    ]
    if days_to_compact:
        numbered_df = _number_rows_per_day(
            _read_with_file_positions(
                spark, table, [day_paths[day] for day in days_to_compact]
            ),
            file_row_counts,
        )
        file_index = expr(f"_number DIV {rows_per_file}")
        repartitioned_df = numbered_df.repartition(
            sum(map(target_files.get, days_to_compact)),
            *DAY_PARTITION_COLUMNS,
            file_index,
        ).drop("_number")
        replace_partitions(
            format_partition_values(repartitioned_df),
            table,
            DAY_PARTITION_COLUMNS,
            rows_per_file,
        )
    report = [
        (*day, files_before[day], count_files(day), day_stats[day][0])
        for day in sorted(day_stats)
    ]
    return create_literal_df(spark, report, COMPACTION_SCHEMA)


def _read_with_file_positions(
    spark: SparkSession, table: str, paths: list[str]
) -> DataFrame:
    """Read all columns as stored, adding each row's ``_file`` and its index in it, ``_number``."""
    df = spark.read.option("basePath", table).parquet(*paths, mergeSchema=True)
    return df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _number"
    )


def _number_rows_per_day(df: DataFrame, file_row_counts: DataFrame) -> DataFrame:
    """Convert ``_number`` to a per-day row index, sorting only the per-file counts, not the rows."""
    running_total = F.sum("count").over(
        Window.partitionBy(*DAY_PARTITION_COLUMNS).orderBy("_file")
    )
    file_offsets = file_row_counts.select(
        "_file", (running_total - col("count")).alias("_start")
    )
    joined = Dimension.measured(file_offsets, "_file").add_to(
        df, file_row_counts, "count"
    )
    return joined.withColumn("_number", col("_number") + col("_start")).drop(
        "_file", "_start"
    )
