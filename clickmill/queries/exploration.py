"""Exploratory analysis queries: chart data and approximate statistics over the whole lake."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import charts, explore, sketches
from clickmill.operators.behaviour import valid_events_by_category
from clickmill.operators.cleaning import ingest_events
from clickmill.operators.features import select_interactions
from clickmill.operators.frames import union_batches
from clickmill.plans.exploration import run_exploration
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import (
    CUTOFF,
    get_feature_input_paths,
    build_feature_run,
    load,
)
from clickmill.schemas import EVENT_COLUMNS
from clickmill.scratch import create_scratch_folder


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the min, max and mean of raw and scaled price and hour, to check normalisation."""
    return charts.feature_summary(build_feature_run(spark, sf_dir))


NUMERIC_SUMMARY_SQL = f"WITH {sql.PREPARED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value, avg({name}) AS mean_value FROM prepared"""
    for name in ("price", "price_normalized", "hour_of_day", "hour_normalized")
)


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the prepared events in 50 equal-width price bins."""
    return charts.price_histogram(build_feature_run(spark, sf_dir))


PRICE_HISTOGRAM_SQL = f"""
WITH {sql.PREPARED_CTE}, span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS pad, min(price) - pad AS lo,
        max(price) + pad AS hi FROM prepared),
binned AS (SELECT least(floor((price - lo) / (hi - lo) * 50), 49) AS bin FROM prepared, span)
SELECT n::INT AS bin, lo + n * (hi - lo) / 50 AS bin_start,
    lo + (n + 1) * (hi - lo) / 50 AS bin_end,
    (SELECT count(*) FROM binned WHERE binned.bin = n) AS event_count
FROM range(50) bins(n), span
"""


def price_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on the price histogram."""
    return charts.price_density(build_feature_run(spark, sf_dir))


PRICE_DENSITY_SQL = f"""
WITH {sql.PREPARED_CTE}, span AS (
    SELECT min(price) AS lo, max(price) AS hi, stddev_samp(price) * pow(count(*), -0.2) AS h
    FROM prepared HAVING lo < hi),
curve AS (
    SELECT n, lo + n * (hi - lo) / 199 AS x,
        sum(exp(-pow((lo + n * (hi - lo) / 199 - price) / h, 2) / 2))
            * (hi - lo) / (50 * h * sqrt(2 * pi())) AS y
    FROM prepared, span, range(200) grid(n) GROUP BY n, lo, hi, h)
SELECT n::INT AS grid_index, x AS price, if(y < 1e-12, 0, y) AS height FROM curve
"""


def hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by hour of day."""
    return explore.hourly_activity(load(spark, sf_dir, "event_extract"))


HOURLY_ACTIVITY_SQL = """
SELECT n::TINYINT AS hour_of_day, count(event_time) AS event_count
FROM range(24) hours(n) LEFT JOIN event_extract ON hour(event_time) = n GROUP BY n
"""


def event_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by normalised event type."""
    return explore.event_type_counts(
        select_interactions(load(spark, sf_dir, "event_extract"))
    )


EVENT_TYPE_COUNTS_SQL = f"""
SELECT {sql.NORMALIZED_EVENT_TYPE} AS event_type, count(*) AS event_count FROM event_extract
WHERE event_time IS NOT NULL AND event_type IS NOT NULL GROUP BY 1
"""


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten categories by event count."""
    return charts.top_categories(build_feature_run(spark, sf_dir))


TOP_CATEGORIES_SQL = f"""
WITH {sql.JOINED_CTE}, counts AS (SELECT category_code, count(*) AS event_count FROM joined GROUP BY 1)
{sql.top_ten("counts", "category_code", "event_count")}
"""


def top_categories_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten categories by valid event count, computed directly from raw events."""
    events = ingest_events(load(spark, sf_dir, "raw_events"), CUTOFF)
    return explore.top_categories(
        valid_events_by_category(events), weight="event_count"
    )


TOP_CATEGORIES_FROM_RAW_SQL = f"""
WITH {sql.ACCEPTED_CTE}, derived AS ({sql.latest_products("ingested")}),
{sql.joined("joined", "accepted", "derived")},
counts AS (SELECT category_code, count(*) AS event_count FROM joined GROUP BY 1)
{sql.top_ten("counts", "category_code", "event_count")}
"""


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of the five numeric features."""
    return charts.feature_correlations(build_feature_run(spark, sf_dir))


FEATURE_CORRELATIONS_SQL = f"WITH {sql.PREPARED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM prepared"""
    for a in charts.CORRELATED_FEATURES
    for b in charts.CORRELATED_FEATURES
)


def top_missing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten columns of the final feature table with the most missing values."""
    return explore.top_missing_columns(build_feature_run(spark, sf_dir).features())


TOP_MISSING_FEATURES_SQL = f"""
WITH {sql.PREPARED_CTE}, counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT DISTINCT * FROM prepared))
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
{sql.top_ten("counts", "column_name", "missing_count")}
"""

# (label, value) SQL expressions for the data points of each chart.
_CHART_COLUMNS = {
    "price_distribution": ("bin", "event_count"),
    "hourly_activity": ("hour_of_day", "event_count"),
    "event_type_counts": ("event_type", "event_count"),
    "top_categories": ("category_code", "event_count"),
    "correlation_heatmap": ("feature_a || '|' || feature_b", "correlation"),
}


def explore_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the exploration job and return the data points of all five charts that it wrote."""
    outputs = run_exploration(
        spark, *get_feature_input_paths(sf_dir), create_scratch_folder(spark, "charts")
    )
    points = [
        outputs.tables[chart].selectExpr(
            f"'{chart}' AS chart",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )
        for chart, (label, value) in _CHART_COLUMNS.items()
    ]
    return union_batches(*points)


EXPLORE_FEATURES_SQL = f"""
SELECT 'price_distribution' AS chart, bin::VARCHAR AS label, event_count::DOUBLE AS value
FROM ({PRICE_HISTOGRAM_SQL})
UNION ALL SELECT 'hourly_activity', hour_of_day::VARCHAR, event_count FROM ({HOURLY_ACTIVITY_SQL})
UNION ALL SELECT 'event_type_counts', event_type, event_count FROM ({EVENT_TYPE_COUNTS_SQL})
UNION ALL SELECT 'top_categories', category_code, event_count FROM ({TOP_CATEGORIES_SQL})
UNION ALL SELECT 'correlation_heatmap', feature_a || '|' || feature_b, correlation
FROM ({FEATURE_CORRELATIONS_SQL})
"""


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users across the whole lake."""
    return sketches.approx_active_users(load(spark, sf_dir, "stored_events"), CUTOFF)


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quantiles per category across the whole lake."""
    return sketches.approx_price_quantiles(load(spark, sf_dir, "stored_events"))


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values of each event column, to choose one-hot or frequency encoding."""
    return sketches.approx_column_cardinality(
        load(spark, sf_dir, "stored_events"), EVENT_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lake's most frequent products, categories and brands, with estimated shares."""
    columns = ["product_id", "category_code", "brand"]
    return sketches.approx_frequent_values(
        load(spark, sf_dir, "stored_events"), columns
    )
