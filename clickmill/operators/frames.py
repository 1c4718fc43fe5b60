"""DataFrame helpers shared by the other operators."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.functions.quoting import quote_identifier
from clickmill.scratch import checkpoint


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union ``batches`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small literal DataFrame, such as a job summary, that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive ``columns`` so that each is evaluated once per row.

    After ``withColumns``, predicate pushdown inlines an expression into every filter that
    references it. Spark doesn't inline across a generator, so a single-row one acts as a barrier.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    other_columns = [
        quote_identifier(name) for name in df.columns if name not in columns
    ]
    return df.select(*other_columns, inline(array(values)))


def estimated_size(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` in bytes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_tasks(df: DataFrame, row_cost: Column, per_task: int) -> int:
    """Estimate the number of tasks needed for the total ``row_cost``, at about ``per_task`` each.

    By default, Spark sizes tasks by input bytes, which ignores downstream row expansion. To avoid
    idle cores, a task may be as small as 1% of ``per_task``.
    """
    full_tasks = (df.agg(F.sum(row_cost)).first()[0] or 1) / per_task
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(full_tasks, min(full_tasks * 100, num_cores)))


def repartition_by_cost(df: DataFrame, row_cost: Column, per_task: int) -> DataFrame:
    """Repartition round-robin, deriving the partition count from the total ``row_cost``."""
    df = checkpoint(df)
    return df.repartition(estimate_num_tasks(df, row_cost, per_task))


def expand_rows(
    df: DataFrame, num_copies: Column, index: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 0 in the column ``index``.

    Copies are distributed in blocks, so a row with billions of them is expanded by many tasks.
    """
    block_starts = sequence(lit(0).cast("bigint"), col("_times") - 1, lit(block_size))
    block_end = least(col("_start") + block_size, col("_times")) - 1
    rows_to_expand = df.withColumn("_times", num_copies.cast("bigint")).filter(
        col("_times") > 0
    )
    blocks = rows_to_expand.withColumn("_start", explode(block_starts))
    blocks = repartition_by_cost(
        blocks, block_end - col("_start") + 1, per_task=100 * block_size
    )
    return blocks.withColumn(index, explode(sequence("_start", block_end))).drop(
        "_times", "_start"
    )
