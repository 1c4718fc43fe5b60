"""Ranking and row numbering without sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clickmill.scratch import checkpoint

Ordering = Sequence[Column | str]


def get_top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank`` as the first column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_row_index(df: DataFrame, order_by: Ordering, index_column: str) -> DataFrame:
    """Add a consecutive 0-based row index as ``index_column``.

    The table is range-partitioned and sorted, and each partition is offset by the rows before it.
    Only the partition sizes, one row each, are processed in a single task and broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("base")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = sizes.select("_range", (rows_before - col("base")).alias("_shift"))
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(index_column)
    )
