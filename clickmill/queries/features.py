"""Feature engineering queries for the full feature table and its individual encodings."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.labels import event_weight, normalize_event_type
from clickmill.operators import encoding, products
from clickmill.operators.cleaning import filter_valid_time
from clickmill.operators.features import add_time_features
from clickmill.operators.frames import create_literal_df
from clickmill.plans import features
from clickmill.plans.end_to_end import run_end_to_end
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import (
    CUTOFF,
    LAST_WEEK_START,
    SEED,
    get_archived_lake,
    get_feature_input_paths,
    build_feature_run,
    load,
    path,
)
from clickmill.schemas import DOUBLE, LONG, build_schema
from clickmill.scratch import create_scratch_folder
from clickmill.sources.inputs import PRODUCT_MASTER_ORDER, read_features


def prepare_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the feature job on the event extract and return the output table."""
    output_dir = create_scratch_folder(spark, "features")
    features.run_features(spark, *get_feature_input_paths(sf_dir), output_dir)
    return read_features(spark, output_dir)


PREPARE_FEATURES_SQL = f"WITH {sql.PREPARED_CTE} SELECT DISTINCT * FROM prepared"


def raw_to_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the raw feed, starting with an empty lake, and return the feature table."""
    work_dir = create_scratch_folder(spark, "end-to-end")
    return run_end_to_end(spark, path(sf_dir, "raw_events"), work_dir, CUTOFF, SEED)


RAW_TO_FEATURES_SQL = f"""
WITH {sql.ACCEPTED_CTE}, derived AS ({sql.latest_products("ingested")}),
{sql.joined("joined", "accepted", "derived")}, {sql.prepared("joined", "joined")}
SELECT DISTINCT * FROM prepared
"""


def features_last_week(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = date(2025, 1, 4),
    end_date: date = date(2025, 1, 10),
) -> DataFrame:
    """Validate the lake's last week and return its feature table, fitted on that week only."""
    lake = get_archived_lake(sf_dir)
    output_dir = create_scratch_folder(spark, "features")
    master_path = path(sf_dir, "product_master")
    features.run_range_features(
        spark, lake, master_path, output_dir, start_date, end_date, CUTOFF
    )
    return read_features(spark, output_dir)


FEATURES_LAST_WEEK_SQL = f"""
WITH {sql.VALIDATED_CTE}, {sql.PRODUCT_MASTER_CTE},
recent AS (SELECT * FROM validated WHERE year = 2025 AND month = 1 AND day BETWEEN 4 AND 10),
{sql.joined("joined", "recent")}, {sql.prepared("joined", "joined")}
SELECT DISTINCT * FROM prepared
"""

_ENCODED_COLUMNS = (
    "user_id",
    "product_id",
    "event_time",
    "category_code",
    "category_code_encoded",
    "brand",
    "brand_encoded",
    "price",
    "price_normalized",
)


def apply_saved_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save encodings on earlier events, then apply them to the last week."""
    inputs = get_feature_input_paths(sf_dir)
    model_dir = create_scratch_folder(spark, "encodings")
    features.run_encoding_fit(spark, *inputs, model_dir, until=LAST_WEEK_START)
    encoded = features.encode_with_saved_encodings(
        spark, *inputs, model_dir, since=LAST_WEEK_START
    )
    return encoded.select(*_ENCODED_COLUMNS)


APPLY_SAVED_ENCODINGS_SQL = f"""
WITH {sql.JOINED_CTE}, history AS (SELECT * FROM joined WHERE event_time < {sql.WEEK_START}),
recent AS (SELECT * FROM joined WHERE event_time >= {sql.WEEK_START}),
{sql.prepared("recent", "history")}
SELECT {", ".join(_ENCODED_COLUMNS)} FROM prepared
"""


def feature_run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with a feature run's row counts and the median price used for imputation."""
    counts = asdict(build_feature_run(spark, sf_dir).counts())
    schema = build_schema(**dict.fromkeys(counts, LONG) | {"median_price": DOUBLE})
    return create_literal_df(spark, [counts.values()], schema)


FEATURE_RUN_COUNTS_SQL = f"""
WITH {sql.JOINED_CTE}, written AS (SELECT count(DISTINCT j) AS n FROM joined j)
SELECT count(*) AS rows_read, count(*) - count(m.price) AS unmatched_rows,
    count(*) - count(event_time) AS invalid_time_rows,
    count(event_time) FILTER (m.price IS NULL) AS imputed_rows,
    count(event_time) - (FROM written) AS duplicate_rows, (FROM written) AS rows_written,
    (SELECT median(price) FROM joined) AS median_price
FROM event_extract e LEFT JOIN master m ON e.product_id IS NOT DISTINCT FROM m.product_id
"""


def enrich_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the event extract with category, brand and price from the product master."""
    events = load(spark, sf_dir, "event_extract")
    master = load(spark, sf_dir, "product_master")
    return products.enrich_events(events, master, PRODUCT_MASTER_ORDER)


ENRICH_EVENTS_SQL = f"""
WITH {sql.PRODUCT_MASTER_CTE}
SELECT e.* REPLACE (m.category_code AS category_code, m.brand AS brand, m.price AS price)
FROM event_extract e LEFT JOIN master m ON e.product_id IS NOT DISTINCT FROM m.product_id
"""


def count_unmatched_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events with no price after joining to the product master."""
    return products.count_unmatched_products(enrich_events(spark, sf_dir))


COUNT_UNMATCHED_PRODUCTS_SQL = f"""
SELECT count(*) - count(price) AS unmatched_rows FROM ({ENRICH_EVENTS_SQL})
"""


def unmatched_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products in the extract with no price in the product master, and the reason."""
    events = load(spark, sf_dir, "event_extract")
    master = load(spark, sf_dir, "product_master")
    return products.find_unmatched_products(events, master, PRODUCT_MASTER_ORDER)


UNMATCHED_PRODUCTS_SQL = f"""
WITH {sql.PRODUCT_MASTER_CTE}
SELECT e.product_id, if(row_no IS NULL, 'not_in_master', 'no_price') AS reason,
    count(*) AS event_count
FROM event_extract e LEFT JOIN master m ON e.product_id IS NOT DISTINCT FROM m.product_id
WHERE m.price IS NULL GROUP BY ALL
"""


def frequency_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the relative frequency of each category and brand in the prepared events."""
    return build_feature_run(spark, sf_dir).shares


FREQUENCY_ENCODINGS_SQL = f"""
WITH {sql.JOINED_CTE}
SELECT column_name, value, count(*) AS event_count,
    count(*) / (SELECT count(*) FROM joined) AS encoded
FROM (SELECT 'category_code' AS column_name, category_code AS value FROM joined
      UNION ALL SELECT 'brand', brand FROM joined)
GROUP BY column_name, value
"""


def frequency_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency-encode the event extract's own brand column, without product enrichment."""
    return encoding.frequency_encode(load(spark, sf_dir, "event_extract"), "brand")


FREQUENCY_ENCODE_SQL = """
SELECT *, if(brand IS NULL, 0, count(*) OVER (PARTITION BY brand) / count(brand) OVER ())
    AS brand_encoded
FROM event_extract
"""


def event_type_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw event type with its normalized value, weight and event count."""
    type_counts = load(spark, sf_dir, "event_extract").groupBy("event_type").count()
    normalized = normalize_event_type(col("event_type"))
    return type_counts.select(
        "event_type", normalized, event_weight(normalized), "count"
    ).toDF("raw_type", "event_type", "event_weight", "event_count")


EVENT_TYPE_WEIGHTS_SQL = f"""
SELECT raw_type, event_type, {sql.EVENT_WEIGHT} AS event_weight, count(*) AS event_count
FROM (SELECT event_type AS raw_type, {sql.NORMALIZED_EVENT_TYPE} AS event_type FROM event_extract)
GROUP BY ALL
"""


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's weekday, hour, scaled hour and one-hot columns for all seven days."""
    return add_time_features(_read_event_times(spark, sf_dir))


TIME_FEATURES_SQL = f"""
SELECT user_id, product_id, event_time, dayname(event_time) AS day_of_week,
    hour(event_time)::TINYINT AS hour_of_day, hour(event_time) / 23 AS hour_normalized,
    {sql.DAY_FLAGS}
FROM event_extract WHERE event_time IS NOT NULL
"""


def one_hot_observed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each event's weekday, using only the weekdays present in the data."""
    encoded = add_time_features(_read_event_times(spark, sf_dir), weekdays=None)
    return encoded.drop("hour_of_day", "hour_normalized")


def impute_and_scale_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw feed's prices, impute nulls with the median and apply min-max scaling."""
    prices = encoding.impute_and_scale_text(load(spark, sf_dir, "raw_events"), "price")
    return prices.select(
        "product_id", "load_date", "price_text", "imputed", "price", "price_normalized"
    )


IMPUTE_AND_SCALE_PRICES_SQL = f"""
SELECT product_id, load_date, price_text, x IS NULL AS imputed,
    coalesce(x, median(x) OVER ()) AS price,
    coalesce((coalesce(x, median(x) OVER ()) - min(x) OVER ())
        / nullif(max(x) OVER () - min(x) OVER (), 0), 0) AS price_normalized
FROM (SELECT product_id, load_date, price AS price_text, {sql.price_cell("price")} AS x
      FROM raw_events)
"""


def _read_event_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = filter_valid_time(load(spark, sf_dir, "event_extract"))
    return events.select("user_id", "product_id", "event_time")
