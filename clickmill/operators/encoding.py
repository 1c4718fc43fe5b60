"""Encoding, imputation and scaling of individual columns.

Each operator fits its statistics on the input DataFrame unless fitted values are passed in.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickmill.functions.aggregates import row_weight
from clickmill.functions.cells import coerce_numeric, finite_or_null
from clickmill.operators.joins import Dimension
from clickmill.operators.statistics import (
    ColumnStats,
    compute_column_stats,
    require_stats,
)
from clickmill.scratch import checkpoint

MAX_ONE_HOT_COLUMNS = 1000


def value_frequencies(
    df: DataFrame,
    column: str,
    weight: str | None = None,
    non_null_count: int | None = None,
) -> DataFrame:
    """Return each non-null ``value`` with its ``event_count`` and relative frequency, ``encoded``.

    Pass ``non_null_count``, the number of rows with a value in ``column``, to skip counting them.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(F.sum(row_weight(weight)).alias("event_count"))
    )
    if non_null_count is None:
        counts = checkpoint(counts)
        non_null_count = counts.agg(F.sum("event_count")).first()[0]
    return counts.withColumn("encoded", col("event_count") / lit(non_null_count or 1))


def frequency_encode(
    df: DataFrame,
    column: str,
    frequencies: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add ``<column>_encoded``, the value's relative frequency, or 0 for null and unseen values.

    Pass ``size``, an upper bound in bytes on the fitted ``frequencies``, to skip measuring them.
    """
    if frequencies is None:
        frequencies = value_frequencies(df, column)
    encoded_column = f"{column}_encoded"
    lookup_df = frequencies.select(
        col("value").alias(column), col("encoded").alias(encoded_column)
    )
    dimension = (
        Dimension.of(lookup_df, column)
        if size is None
        else Dimension(lookup_df, column, size)
    )
    return dimension.add_to(df).fillna({encoded_column: 0.0})


def one_hot(
    df: DataFrame, column: str, values: Iterable[str] | None = None
) -> DataFrame:
    """Add a 0/1 indicator ``<column>_<value>`` for each value, lowercased and sorted by name.

    If ``values`` is omitted, the distinct values are used, so the schema depends on the data.
    """
    if values is None:
        distinct_rows = (
            df.select(column)
            .dropna()
            .distinct()
            .limit(MAX_ONE_HOT_COLUMNS + 1)
            .collect()
        )
        if len(distinct_rows) > MAX_ONE_HOT_COLUMNS:
            raise ValueError(
                f"{column} has too many values for one-hot; use frequency encoding"
            )
        values = [value for (value,) in distinct_rows]
    values = set(values)
    value_by_name = {f"{column}_{str(value).lower()}": value for value in values}
    if len(value_by_name) < len(values):
        raise ValueError(
            f"Values of {column} differ only in case, so their columns would clash"
        )
    source = col(column)
    indicators = {
        name: source.eqNullSafe(value_by_name[name]).cast("tinyint")
        for name in sorted(value_by_name)
    }
    return df.withColumns(indicators)


def impute_median(
    df: DataFrame, column: str, stats: ColumnStats | None = None
) -> DataFrame:
    """Impute missing values in ``column`` with its exact median. Raises if all are missing."""
    stats = require_stats(stats or compute_column_stats(df, column), column)
    return df.withColumn(
        column, coalesce(finite_or_null(col(column)), lit(stats.median))
    )


def minmax_scale(
    df: DataFrame, column: str, stats: ColumnStats | None = None
) -> DataFrame:
    """Add ``<column>_normalized``, mapping the fitted range to [0, 1] without clipping."""
    stats = require_stats(stats or compute_column_stats(df, column), column)
    return df.withColumn(f"{column}_normalized", stats.scale(col(column)))


def impute_and_scale_text(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as numeric, impute missing values and min-max scale it.

    The original text is kept in ``<column>_text``; ``imputed`` flags rows filled with the median.
    """
    text_column = f"{column}_text"
    df = df.withColumnRenamed(column, text_column)
    numeric_value = coerce_numeric(col(text_column))
    value_counts = checkpoint(
        df.groupBy(text_column).count().select(numeric_value.alias(column), "count")
    )
    stats = require_stats(
        compute_column_stats(value_counts, column, weight="count"), column
    )
    numeric_df = df.withColumn(column, numeric_value).withColumn(
        "imputed", col(column).isNull()
    )
    return minmax_scale(impute_median(numeric_df, column, stats), column, stats)
