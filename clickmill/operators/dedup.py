"""Deduplication by full row or by key. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from clickmill.operators.ranking import get_top_k_per_group


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Each task deduplicates map-side before the shuffle."""
    return df.distinct()


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``."""
    return get_top_k_per_group(df, keys, order_by, 1).drop("rank")


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``, including any null values in it."""
    return get_top_k_per_group(df, keys, [desc(name) for name in order_by], 1).drop(
        "rank"
    )
