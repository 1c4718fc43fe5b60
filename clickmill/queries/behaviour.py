"""Queries for user behaviour analytics and behavioural models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clickmill.models import neighbors, related, segments
from clickmill.models.points import product_points
from clickmill.operators import behaviour, users
from clickmill.operators.cleaning import validate_events
from clickmill.plans import modelling
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import (
    CUTOFF,
    LAST_WEEK_START,
    SEED,
    read_current_users,
    build_feature_run,
    load,
    path,
)
from clickmill.scratch import checkpoint, create_scratch_folder
from clickmill.sources.inputs import PRODUCT_MASTER_ORDER

log = logging.getLogger(__name__)

_INTERACTIONS_CTE = f"""interactions AS (
    SELECT DISTINCT user_id, product_id, event_time, user_session, {sql.NORMALIZED_EVENT_TYPE} AS event_type
    FROM event_extract
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL)"""


def activity_by_demographic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate valid events, users, purchases and revenue by gender and city."""
    events = validate_events(load(spark, sf_dir, "stored_events"), CUTOFF)
    return users.activity_by_demographic(events, read_current_users(spark, sf_dir))


ACTIVITY_BY_DEMOGRAPHIC_SQL = f"""
WITH {sql.VALIDATED_CTE}, {sql.LATEST_USERS_CTE}, profiles AS (
    SELECT id, coalesce(gender, 'unknown') AS sex, coalesce(address.city, 'unknown') AS town
    FROM latest_users WHERE {sql.IS_VALID_USER}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sex, town) = 1)
SELECT coalesce(sex, 'unknown') AS gender, coalesce(town, 'unknown') AS city,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM validated LEFT JOIN profiles ON id = user_id GROUP BY 1, 2
"""


def user_product_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interaction strength of each user-product pair as the sum of event weights."""
    return behaviour.user_product_interactions(load(spark, sf_dir, "event_extract"))


USER_PRODUCT_INTERACTIONS_SQL = f"""
WITH {_INTERACTIONS_CTE}
SELECT user_id, product_id, count(*) AS event_count, sum({sql.EVENT_WEIGHT})::BIGINT AS total_weight,
    max({sql.EVENT_WEIGHT}) AS max_weight, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM interactions GROUP BY user_id, product_id
"""


def user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build per-user features: activity, intent, price level, time of day and top category."""
    return behaviour.user_features(build_feature_run(spark, sf_dir).features())


USER_FEATURES_SQL = f"""
WITH {sql.PREPARED_CTE}, features AS (
    SELECT *, sum(event_weight) OVER (PARTITION BY user_id, category_code) AS liking
    FROM (SELECT DISTINCT * FROM prepared) WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS event_count, count(DISTINCT nullif(user_session, '')) AS session_count,
    count(DISTINCT product_id) AS product_count, sum(event_weight)::BIGINT AS total_weight,
    avg(price_normalized) AS mean_price_normalized, avg(hour_normalized) AS mean_hour_normalized,
    first(category_code ORDER BY liking DESC, category_code) AS top_category,
    max(event_time) AS last_event_time
FROM features GROUP BY user_id
"""


def intent_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count visits at each funnel stage (view, cart, purchase) per category."""
    events = load(spark, sf_dir, "event_extract")
    product_master = load(spark, sf_dir, "product_master")
    return behaviour.intent_funnel(events, product_master, PRODUCT_MASTER_ORDER)


INTENT_FUNNEL_SQL = f"""
WITH {sql.PRODUCT_MASTER_CTE}, {_INTERACTIONS_CTE}, views AS (
    SELECT *, min(event_time) FILTER (event_type IN ('page_view', 'view'))
        OVER (PARTITION BY user_id, user_session, product_id) AS first_view
    FROM interactions WHERE user_session <> '' QUALIFY first_view IS NOT NULL),
carts AS (
    SELECT *, min(event_time)
        FILTER (event_type IN ('add_to_cart', 'cart') AND event_time >= first_view)
        OVER (PARTITION BY user_id, user_session, product_id) AS first_cart
    FROM views),
visits AS (
    SELECT product_id, count(first_cart) > 0 AS has_cart,
        bool_or(event_type = 'purchase' AND event_time >= first_cart) AS has_purchase
    FROM carts GROUP BY user_id, user_session, product_id)
SELECT coalesce(category_code, 'unknown') AS category_code, count(*) AS viewed,
    count(*) FILTER (has_cart) AS carted, count(*) FILTER (has_purchase) AS purchased,
    purchased / viewed AS conversion
FROM visits LEFT JOIN master USING (product_id) GROUP BY 1
"""


def related_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's top ten related products by session co-occurrence."""
    return related.related_products(load(spark, sf_dir, "event_extract"))


RELATED_PRODUCTS_SQL = f"""
WITH {_INTERACTIONS_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions FROM (
        SELECT DISTINCT user_id, user_session, product_id FROM interactions
        WHERE user_session <> ''))
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
        AS rank,
    b.product_id AS related_id, count(*) AS shared_sessions,
    count(*) / sqrt(a.sessions * b.sessions) AS similarity
FROM members a JOIN members b USING (user_id, user_session) WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions QUALIFY rank <= 10
"""


def nearest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's five nearest neighbors in the scaled feature space."""
    points = checkpoint(product_points(build_feature_run(spark, sf_dir).products))
    return neighbors.nearest_products(points)


def cluster_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster products into eight segments by price, category frequency and brand frequency."""
    return segments.cluster_products(
        product_points(build_feature_run(spark, sf_dir).products), SEED
    )


def train_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the embedding job and return the user and product embeddings that it wrote."""
    output = create_scratch_folder(spark, "embeddings")
    return modelling.run_embeddings(spark, path(sf_dir, "event_extract"), output, SEED)


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out the last week for evaluation."""
    output = create_scratch_folder(spark, "recommendations")
    hit_rates = modelling.run_recommendations(
        spark, path(sf_dir, "event_extract"), output, LAST_WEEK_START
    )
    log.info("Recommendations: %s", hit_rates)
    return spark.read.parquet(output)


def session_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict purchase probability for the last week's sessions, training on earlier sessions."""
    features = build_feature_run(spark, sf_dir).features()
    output = create_scratch_folder(spark, "purchases")
    metrics = modelling.train_and_score(
        features, f"{output}/model", f"{output}/scores", LAST_WEEK_START
    )
    log.info("Purchase model: %s", metrics)
    return spark.read.parquet(f"{output}/scores")
