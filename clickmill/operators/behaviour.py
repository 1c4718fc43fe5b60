"""User behaviour aggregations: weighted interactions, user features and the conversion funnel."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from clickmill.functions.aggregates import latest_non_null
from clickmill.functions.labels import (
    CART_TYPES,
    EVENT_WEIGHTS,
    PURCHASE,
    VIEW_TYPES,
    event_weight,
    fill_unknown,
)
from clickmill.functions.rules import VALID_EVENT_TYPES, has_session, has_valid_type
from clickmill.operators.cleaning import filter_nonempty_session, filter_valid_time
from clickmill.operators.dedup import dedup_rows
from clickmill.operators.features import select_interactions
from clickmill.operators.frames import union_batches
from clickmill.operators.joins import null_safe_join, lookup_join
from clickmill.operators.products import build_product_lookup
from clickmill.scratch import checkpoint

_VISIT_KEYS = ("user_id", "user_session", "product_id")


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Keep events that have a timestamp, a user and a product. Duplicates are not removed."""
    return filter_valid_time(events).filter(
        "user_id IS NOT NULL AND product_id IS NOT NULL"
    )


def valid_events_by_category(
    events: DataFrame, allowed_types: Collection[str] = VALID_EVENT_TYPES
) -> DataFrame:
    """Return each product's latest category and its ``event_count`` of valid events.

    Computing both in one aggregation avoids joining the events to a lookup derived from them.
    """
    category = when(col("product_id").isNotNull(), col("latest.value"))
    products = events.groupBy("product_id").agg(
        latest_non_null("category_code", "event_time").alias("latest"),
        count_if(has_valid_type(allowed_types) & has_session()).alias("event_count"),
    )
    return products.select(fill_unknown(category).alias("category_code"), "event_count")


def user_product_interactions(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Aggregate distinct interactions per user and product into a count, weights and time range."""
    weight = event_weight(col("event_type"), weights)
    return (
        dedup_rows(filter_attributed_events(select_interactions(events)))
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("event_count"),
            F.sum(weight).alias("total_weight"),
            F.max(weight).alias("max_weight"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def user_features(features: DataFrame) -> DataFrame:
    """Roll the feature table up to one row per user.

    Each product has one category in that table, so distinct product counts are additive across a
    user's categories. The table is scanned once into per-visit aggregates that feed all the rest.
    """
    visits = checkpoint(
        features.filter(col("user_id").isNotNull())
        .groupBy(*_VISIT_KEYS, "category_code")
        .agg(
            count("*").alias("events"),
            F.sum("event_weight").alias("weight"),
            F.sum("price_normalized").alias("prices"),
            F.sum("hour_normalized").alias("hours"),
            F.max("event_time").alias("last_time"),
        )
    )
    by_category = visits.groupBy("user_id", "category_code").agg(
        count_distinct("product_id").alias("products"),
        *[F.sum(name).alias(name) for name in ("events", "weight", "prices", "hours")],
        F.max("last_time").alias("last_time"),
    )
    top_category = F.min(struct((-col("weight")).alias("order"), "category_code"))
    users = by_category.groupBy("user_id").agg(
        F.sum("events").alias("event_count"),
        F.sum("products").alias("product_count"),
        F.sum("weight").alias("total_weight"),
        (F.sum("prices") / F.sum("events")).alias("mean_price_normalized"),
        (F.sum("hours") / F.sum("events")).alias("mean_hour_normalized"),
        top_category["category_code"].alias("top_category"),
        F.max("last_time").alias("last_event_time"),
    )
    session_counts = (
        filter_nonempty_session(visits)
        .groupBy("user_id")
        .agg(count_distinct("user_session").alias("session_count"))
    )
    return (
        users.join(session_counts, "user_id", "left")
        .fillna({"session_count": 0})
        .select("user_id", "event_count", "session_count", *users.columns[2:])
    )


def intent_funnel(
    events: DataFrame, products: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Count the visits per category that reach each funnel stage in order: view, cart, purchase.

    A visit is one product within one session. It converts if and only if a cart event falls
    between its first view and last purchase, so its events never need to be collected or sorted.
    """
    interactions = filter_nonempty_session(
        filter_attributed_events(select_interactions(events))
    )
    event_type = col("event_type")
    event_time = col("event_time")
    visits = (
        interactions.filter(event_type.isin(*VIEW_TYPES, *CART_TYPES, PURCHASE))
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.min(when(event_type.isin(*VIEW_TYPES), event_time)).alias("first_view"),
            F.max(when(event_type.isin(*CART_TYPES), event_time)).alias("last_cart"),
            F.max(when(event_type == PURCHASE, event_time)).alias("last_purchase"),
        )
        .dropna(subset="first_view")
    )
    # Only visits with a purchase are joined back to cart events. Aggregate the rest per product.
    visit_details = struct("user_id", "user_session", "first_view", "last_purchase")
    candidate_visit = when(expr("last_purchase >= first_view"), visit_details).alias(
        "visit"
    )
    view_cart_counts = checkpoint(
        visits.groupBy("product_id", candidate_visit).agg(
            count("*").alias("viewed"),
            expr("count_if(last_cart >= first_view) AS carted"),
        )
    )
    purchase_visits = view_cart_counts.dropna(subset="visit").select(
        "product_id", "visit.*"
    )
    purchase_counts = (
        null_safe_join(
            interactions.filter(event_type.isin(*CART_TYPES)),
            purchase_visits,
            _VISIT_KEYS,
            "inner",
        )
        .filter(event_time.between(col("first_view"), col("last_purchase")))
        .groupBy("product_id")
        .agg(count_distinct("user_id", "user_session").alias("purchased"))
    )
    stage_counts = union_batches(
        view_cart_counts.drop("visit"), purchase_counts
    ).fillna(0)
    return (
        lookup_join(
            stage_counts, build_product_lookup(products, order_by), "product_id"
        )
        .groupBy(fill_unknown(col("category_code")).alias("category_code"))
        .agg(*[F.sum(name).alias(name) for name in ("viewed", "carted", "purchased")])
        .withColumn("conversion", col("purchased") / col("viewed"))
    )
