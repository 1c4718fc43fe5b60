"""Chart data for a feature run, computed from the prepared events before deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from clickmill.functions.times import scale_hour
from clickmill.operators import explore
from clickmill.operators.encoding import impute_median, minmax_scale
from clickmill.operators.features import FeatureRun

CORRELATED_FEATURES = (
    "price",
    "event_weight",
    "hour_of_day",
    "category_code_encoded",
    "brand_encoded",
)


def feature_summary(run: FeatureRun) -> DataFrame:
    """Return the min, max and mean of price and hour, both raw and scaled."""
    hours = (
        explore.hourly_activity(run.interactions)
        .filter("event_count > 0")
        .withColumn("hour_normalized", scale_hour(col("hour_of_day")))
    )
    prices = minmax_scale(_impute_prices(run), "price", run.price)
    return explore.numeric_summary(
        prices, ["price", "price_normalized"], "event_count"
    ).union(
        explore.numeric_summary(
            hours, ["hour_of_day", "hour_normalized"], "event_count"
        )
    )


def price_histogram(run: FeatureRun) -> DataFrame:
    """Count events in 50 equal-width price bins."""
    return explore.histogram(
        _impute_prices(run), "price", weight="event_count", stats=run.price
    )


def price_density(run: FeatureRun) -> DataFrame:
    """Return the density curve to overlay on the price histogram."""
    prices = _impute_prices(run) if run.price else run.activity
    return explore.density_curve(prices, "price", weight="event_count", stats=run.price)


def top_categories(run: FeatureRun) -> DataFrame:
    """Return the top ten categories by event count, treating "unknown" as a regular category."""
    return explore.top_categories(run.activity, weight="event_count")


def feature_correlations(run: FeatureRun) -> DataFrame:
    """Return the correlation matrix of the five numeric features.

    Uses the scaled price, which gives the same correlations and cannot overflow when squared.
    """
    features = run.features(distinct=False).withColumn("price", col("price_normalized"))
    # Features are never null. Marking them non-nullable lets all pairs reuse each feature's stddev.
    return explore.correlation_matrix(
        features.fillna(0, CORRELATED_FEATURES), CORRELATED_FEATURES
    )


def _impute_prices(run: FeatureRun) -> DataFrame:
    return impute_median(run.activity, "price", run.price)


def _to_sorted_partition(df: DataFrame, order_by: str) -> DataFrame:
    """Repartition a fixed-size chart table into a single sorted partition."""
    return df.repartition(1).sortWithinPartitions(order_by)


# Maps each chart name to a function that builds its table, with rows in plotting order.
CHARTS: dict[str, Callable[[FeatureRun], DataFrame]] = {
    "price_distribution": lambda run: _to_sorted_partition(price_histogram(run), "bin"),
    "price_density": lambda run: _to_sorted_partition(price_density(run), "grid_index"),
    "hourly_activity": lambda run: _to_sorted_partition(
        explore.hourly_activity(run.interactions), "hour_of_day"
    ),
    "event_type_counts": lambda run: explore.event_type_counts(
        run.interactions
    ).orderBy(desc("event_count"), "event_type"),
    "top_categories": top_categories,
    "correlation_heatmap": feature_correlations,
    "numeric_summary": lambda run: _to_sorted_partition(
        feature_summary(run), "feature"
    ),
}
