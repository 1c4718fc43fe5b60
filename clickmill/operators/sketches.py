"""Approximate lake-wide aggregates from fixed-size sketches, avoiding a full shuffle.

A 100 TB scan has about a million tasks, too many sketches for a single task to merge. Sketches are
therefore merged in two stages: first within each shard of the scan's tasks, then across shards.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickmill.functions.aggregates import total
from clickmill.functions.labels import fill_unknown
from clickmill.functions.quoting import quote_identifier, sql_text
from clickmill.operators.cleaning import filter_not_future, nan_to_null

_NUM_SHARDS = 512

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8000

# A frequent-items sketch of this size estimates a value's share with an error below 0.0005.
_MAX_ITEMS_TRACKED = 6000


def approx_active_users(events: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Estimate distinct users per event date, both daily and over a rolling window of ``days``."""
    user_events = filter_not_future(events, as_of).dropna(subset="user_id")
    daily_sketches = (
        _with_shard_id(user_events)
        .groupBy(col("event_time").cast("date").alias("seen_on"), "_shard")
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("users"))
        .groupBy("seen_on")
        .agg(hll_union_agg("users").alias("users"))
    )
    same_day_users = when(col("age") == 0, hll_sketch_estimate("users"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("seen_on", "age").alias("event_date"))
        .agg(
            F.max(same_day_users).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .dropna(subset="daily_users")
    )


def approx_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs, merge_aggs, stack_args = [], [], []
    for i, name in enumerate(columns):
        # Hashing converts every type to one the sketch accepts, and keeps "" from being skipped.
        sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS)
        partial_aggs += [count(name).alias(f"n{i}"), sketch.alias(f"s{i}")]
        merge_aggs += [
            total(col(f"n{i}")).alias(f"n{i}"),
            hll_union_agg(f"s{i}").alias(f"s{i}"),
        ]
        stack_args.append(f"{sql_text(name)}, n{i}, hll_sketch_estimate(s{i})")
    sketches = (
        _with_shard_id(nan_to_null(df.select(*columns)))
        .groupBy("_shard")
        .agg(*partial_aggs)
    )
    estimates = sketches.agg(*merge_aggs).selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
    )
    return estimates.toDF("column_name", "present_count", "distinct_estimate")


def approx_price_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the positive, finite prices in each category.

    Each estimate is an observed price with a rank error within 0.1%.
    """
    priced_events = events.filter((col("price") > 0) & (col("price") < math.inf))
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        _with_shard_id(priced_events)
        .groupBy(fill_unknown(col("category_code")).alias("category_code"), "_shard")
        .agg(kll_sketch_agg_double("price", _KLL_SIZE).alias("sketch"))
        .groupBy("category_code")
        .agg(expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE})").alias("sketch"))
        .select(
            "category_code",
            kll_sketch_get_n_double("sketch").alias("row_count"),
            posexplode(kll_sketch_get_quantile_double("sketch", ranks)).alias(
                "n", "price"
            ),
        )
        .withColumn("percentile", get(lit(list(percentiles)), "n"))
        .select("category_code", "percentile", "row_count", "price")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of each string column's non-null rows.

    There are no false negatives, but values up to 0.001 below that share may also be returned.
    """
    threshold = min_share - 0.0005
    if threshold < 0.001:
        raise ValueError(
            "min_share must be at least 0.0015 to stand out from the sketch's error"
        )
    k = math.ceil(1 / (threshold - 0.0005))
    stack_args = ", ".join(
        f"{sql_text(name)}, {quote_identifier(name)}" for name in columns
    )
    return (
        _with_shard_id(df.select(*columns))
        .selectExpr(
            "_shard", f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .dropna(subset="value")
        .groupBy("column_name", "_shard")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            expr("approx_top_k_combine(sketch)").alias("sketch"),
        )
        .selectExpr(
            "column_name", "rows", f"inline(approx_top_k_estimate(sketch, {k}))"
        )
        .selectExpr("column_name", "item AS value", "count / rows AS share_estimate")
        .filter(col("share_estimate") >= threshold)
    )


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_shard", pmod(spark_partition_id(), lit(_NUM_SHARDS)))
