"""Aggregations for the exploratory charts.

Operators with a ``weight`` accept pre-aggregated rows, such as one row per product with its event
count, and return the same result as for the individual events.
"""

import math
from collections.abc import Sequence
from itertools import combinations, product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from clickmill.functions.aggregates import row_weight
from clickmill.functions.quoting import quote_identifier, sql_text
from clickmill.functions.times import hour_of_day
from clickmill.operators.frames import create_literal_df
from clickmill.operators.profiling import profile_missing
from clickmill.operators.ranking import get_top_k
from clickmill.operators.statistics import (
    ColumnStats,
    compute_column_stats,
    require_stats,
)
from clickmill.schemas import DOUBLE, INT, build_schema

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39
_MIN_HEIGHT = 1e-12


def numeric_summary(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the minimum, maximum and mean of each of ``columns``."""

    def build_summary(name: str) -> Column:
        value = col(name).cast("double")
        weight_col = row_weight(weight)
        mean = try_divide(
            F.sum(value * weight_col), F.sum(when(value.isNotNull(), weight_col))
        )
        return struct(
            lit(name).alias("feature"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            mean.alias("mean_value"),
        )

    return df.agg(array(*map(build_summary, columns)).alias("rows")).select(
        inline("rows")
    )


def histogram(
    df: DataFrame,
    column: str,
    num_bins: int = 50,
    weight: str | None = None,
    stats: ColumnStats | None = None,
) -> DataFrame:
    """Count rows in ``num_bins`` equal-width bins over the column's range, including empty bins.

    The last bin includes its upper edge. For a constant column, the range is its value +/- 0.5.
    """
    stats = require_stats(stats or compute_column_stats(df, column, weight), column)
    if stats.low == stats.high:
        stats = ColumnStats(stats.low - 0.5, stats.median, stats.high + 0.5)
    bin_index = least(floor(stats.scale(col(column)) * num_bins), lit(num_bins - 1))

    def get_bin_edge(index: Column) -> Column:
        return stats.low + index * (stats.high - stats.low) / num_bins

    return _count_by_bin(
        _filter_finite(df, column), bin_index, num_bins, weight
    ).select(
        col("slot").cast("int").alias("bin"),
        get_bin_edge(col("slot")).alias("bin_start"),
        get_bin_edge(col("slot") + 1).alias("bin_end"),
        "event_count",
    )


def density_curve(
    df: DataFrame,
    column: str,
    num_points: int = 200,
    num_bins: int = 50,
    weight: str | None = None,
    stats: ColumnStats | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at ``num_points`` grid points.

    The curve is scaled to overlay a histogram with ``num_bins`` bins, and the bandwidth follows
    Scott's rule. The result is empty if there are fewer than two distinct values.
    """
    spark = df.sparkSession
    stats = stats or compute_column_stats(df, column, weight)
    if stats is None or stats.low == stats.high:
        return create_literal_df(
            spark, [], build_schema(grid_index=INT, **{column: DOUBLE}, height=DOUBLE)
        )

    # Scale to [0, 1] so squares don't overflow, and centre on the median to preserve precision.
    x = col("x")
    weight_col = col("rows")
    last_index = num_points - 1
    scaled_df = _filter_finite(df, column).select(
        stats.scale(col(column)).alias("x"), row_weight(weight).alias("rows")
    )
    centred = x - stats.scale(lit(stats.median))
    n, sum_x, sum_squares = scaled_df.agg(
        *[F.sum(weight_col * centred**power) for power in range(3)]
    ).first()
    bandwidth = math.sqrt((sum_squares - sum_x**2 / n) / (n - 1)) * n ** (-1 / 5)

    kernel_radius = _KERNEL_CUTOFF * bandwidth
    grid_indices = sequence(
        greatest(floor((x - kernel_radius) * last_index), lit(0)),
        least(ceil((x + kernel_radius) * last_index), lit(last_index)),
    )
    z = (col("id") / last_index - x) / bandwidth
    kernels = (
        scaled_df.groupBy("x")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("id", explode(grid_indices))
        .select("id", (weight_col * exp(-z * z / 2)).alias("mass"))
    )
    height = F.sum("mass") / (num_bins * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels.union(
            spark.range(num_points, numPartitions=1).withColumn("mass", lit(0.0))
        )
        .groupBy(col("id").cast("int").alias("grid_index"))
        .agg(when(height < _MIN_HEIGHT, 0.0).otherwise(height).alias("height"))
        .select(
            "grid_index",
            (
                stats.low + col("grid_index") * (stats.high - stats.low) / last_index
            ).alias(column),
            "height",
        )
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events per hour of the day, including hours with no events."""
    hourly_counts = _count_by_bin(
        events.dropna(subset="event_time"), hour_of_day(col("event_time")), 24
    )
    return hourly_counts.select(
        col("slot").cast("tinyint").alias("hour_of_day"), "event_count"
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events per type, excluding null types."""
    events_with_type = events.dropna(subset="event_type")
    return events_with_type.groupBy("event_type").agg(count("*").alias("event_count"))


def top_categories(df: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """Return the top ``k`` categories by event count, breaking ties by ascending name."""
    counts = df.groupBy("category_code").agg(
        F.sum(row_weight(weight)).alias("event_count")
    )
    return get_top_k(
        counts.filter("event_count > 0"), [desc("event_count"), "category_code"], k
    )


def top_missing_columns(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` columns by missing value count, breaking ties by ascending name."""
    return get_top_k(profile_missing(df), [desc("missing_count"), "column_name"], k)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of ``columns``, skipping nulls pairwise.

    The correlation is null if either column is constant, a case where Spark's ``corr`` would fail.
    """
    indices = range(len(columns))
    value_exprs = [f"double({quote_identifier(name)})" for name in columns]
    non_constant_exprs = [
        f"min({expr}) < max({expr}) AS varies_{i}" for i, expr in enumerate(value_exprs)
    ]

    def build_pearson_sql(i: int, j: int) -> str:
        x, y = value_exprs[i], value_exprs[j]
        stddevs = [
            f"stddev_pop(IF({v} IS NULL, NULL, {u}))" for u, v in ((x, y), (y, x))
        ]
        return f"try_divide(covar_pop({x}, {y}), {' * '.join(stddevs)}) AS r_{i}_{j}"

    def build_cell_sql(i: int, j: int) -> str:
        value = "1D" if i == j else f"r_{min(i, j)}_{max(i, j)}"
        names = f"{sql_text(columns[i])}, {sql_text(columns[j])}"
        return f"{names}, IF(varies_{i} AND varies_{j}, {value}, NULL)"

    cells = [build_cell_sql(i, j) for i, j in product(indices, indices)]
    return df.selectExpr(
        *non_constant_exprs, *starmap(build_pearson_sql, combinations(indices, 2))
    ).selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (feature_a, feature_b, correlation)"
    )


def _filter_finite(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.abs(column) < math.inf)


def _count_by_bin(
    df: DataFrame, bin_index: Column, num_bins: int, weight: str | None = None
) -> DataFrame:
    """Return the ``event_count`` per bin (``slot``) from 0 to ``num_bins`` - 1, including zeros."""
    empty_bins = df.sparkSession.range(num_bins, numPartitions=1).select("id", lit(0))
    binned_df = df.select(
        bin_index.alias("slot"), row_weight(weight).alias("rows")
    ).union(empty_bins)
    return binned_df.groupBy("slot").agg(F.sum("rows").alias("event_count"))
