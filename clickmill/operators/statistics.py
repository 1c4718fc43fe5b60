"""Exact median and range for columns of any size.

Spark's ``median`` collects every distinct value in one task. Instead, a histogram locates the
bucket containing the median, and finer histograms narrow that bucket down to one value. Histogram
size is bounded; two passes usually suffice, and at most five are needed.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, signum, when

from clickmill.functions.aggregates import row_weight

_BUCKETS_PER_DOUBLING = 16
_FINE_BUCKETS = 8192


@dataclass(frozen=True)
class ColumnStats:
    """The minimum, median and maximum of a column."""

    low: float
    median: float
    high: float

    def scale(self, value: Column) -> Column:
        """Min-max scale ``value`` so ``low`` is 0 and ``high`` is 1; return 0 if they are equal."""
        if self.low == self.high:
            return when(value.isNotNull(), 0.0)
        if math.isinf(self.high - self.low):
            return (value / 2 - self.low / 2) / (self.high / 2 - self.low / 2)
        return (value - self.low) / (self.high - self.low)


def require_stats(stats: ColumnStats | None, column: str) -> ColumnStats:
    """Return ``stats``, or raise ``ValueError`` if ``column`` had no values to fit them on."""
    if stats is None:
        raise ValueError(f"No row has a readable {column}")
    return stats


def compute_column_stats(
    df: DataFrame, column: str, weight: str | None = None
) -> ColumnStats | None:
    """Compute statistics over the finite values in ``column``, or return None if there are none.

    With an even number of rows, the median is the mean of the middle two.
    """
    x = col("x")
    values = df.select(
        col(column).cast("double").alias("x"), row_weight(weight).alias("rows")
    )
    values = values.filter((F.abs(x) < math.inf) & (col("rows") > 0))

    # Logarithmic buckets avoid an extra pass for the range. No double is as small as 2^-1100.
    magnitude = floor((log2(F.abs(x)) + 1100) * _BUCKETS_PER_DOUBLING)
    buckets = _histogram(values, signum(x) * magnitude)
    if not buckets:
        return None
    low, high = buckets[0].low, buckets[-1].high
    row_count = sum(bucket.rows for bucket in buckets)

    rows_below = 0
    while True:
        cum_counts = list(
            accumulate((bucket.rows for bucket in buckets), initial=rows_below)
        )
        lower, upper = (
            bisect_left(cum_counts, rank) - 1
            for rank in ((row_count + 1) // 2, row_count // 2 + 1)
        )
        bucket = buckets[lower]
        if lower != upper:
            return ColumnStats(low, _midpoint(bucket.high, buckets[upper].low), high)
        if bucket.low == bucket.high:
            return ColumnStats(low, bucket.low, high)
        rows_below = cum_counts[lower]
        fine_bucket = floor(
            (x - bucket.low) / (bucket.high - bucket.low) * _FINE_BUCKETS
        )
        buckets = _histogram(
            values.filter(x.between(bucket.low, bucket.high)), fine_bucket
        )


def _histogram(values: DataFrame, bucket: Column) -> list[Row]:
    counts = values.groupBy(bucket.alias("bucket")).agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.sum("rows").alias("rows")
    )
    return sorted(counts.collect(), key=lambda row: row.low)


def _midpoint(a: float, b: float) -> float:
    return (a + b) / 2 if math.isfinite(a + b) else a / 2 + b / 2
