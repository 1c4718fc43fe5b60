"""Build the product table from events, update it incrementally and use it to enrich events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from clickmill.functions.aggregates import latest_non_null
from clickmill.functions.cells import finite_or_null
from clickmill.operators.cleaning import nan_to_null
from clickmill.operators.dedup import dedup_keep_last
from clickmill.operators.joins import Dimension, lookup_join
from clickmill.operators.parsing import conform_to_schema
from clickmill.schemas import PRODUCT_ATTRIBUTES, PRODUCT_SCHEMA, require_columns

REQUIRED_EVENT_COLUMNS = ("user_id", "product_id", "event_time", "event_type")


def build_products(events: DataFrame) -> DataFrame:
    """Return each product's latest non-null category, brand and price, chosen independently."""
    return build_product_state(events).select(*PRODUCT_SCHEMA.names)


def build_product_state(events: DataFrame) -> DataFrame:
    """Build the product table with ``last_event_time`` and a last-seen timestamp per attribute.

    The timestamps allow later loads to be merged incrementally without rereading old events.
    """
    return merge_states(_partial_product_states(events))


def merge_product_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into the product state. Late-arriving events never overwrite newer values."""
    return merge_states(state.unionByName(_partial_product_states(events)))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per product. Partial aggregation avoids skew from hot keys."""
    merged = states.groupBy("product_id").agg(
        F.max("last_event_time").alias("last_event_time"),
        *[
            latest_non_null(name, f"{name}_seen").alias(name)
            for name in PRODUCT_ATTRIBUTES
        ],
    )
    return merged.selectExpr(
        "product_id",
        *[f"{name}.value AS {name}" for name in PRODUCT_ATTRIBUTES],
        "last_event_time",
        *[f"{name}.seen AS {name}_seen" for name in PRODUCT_ATTRIBUTES],
    )


def product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each product in ``after`` with an ``action``: inserted, updated or unchanged."""
    attributes = struct(*PRODUCT_ATTRIBUTES)
    previous_attributes = col("earlier")
    action = (
        when(previous_attributes.isNull(), "inserted")
        .when(previous_attributes.eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    joined = lookup_join(
        after, before.select("product_id", attributes.alias("earlier")), "product_id"
    )
    return joined.select(*PRODUCT_SCHEMA.names, action.alias("action"))


def build_product_lookup(
    products: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Build a product lookup with numeric prices and one row per id to prevent join fan-out.

    Keeps the last row per id by ``order_by``. Without it, duplicate ids raise ``ValueError``.
    """
    require_columns(products, [*PRODUCT_SCHEMA.names, *(order_by or ())], "products")
    if order_by:
        products = dedup_keep_last(products, ["product_id"], order_by)
    elif (
        duplicate := products.groupBy("product_id").count().filter("count > 1").first()
    ):
        raise ValueError(
            f"Product id {duplicate.product_id!r} is repeated, and no order says which row counts"
        )
    return conform_to_schema(products, PRODUCT_SCHEMA).withColumn(
        "price", finite_or_null(col("price"))
    )


def enrich_events(
    events: DataFrame, products: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Replace each event's category, brand and price with those from the product master.

    Unmatched events get null for all three, with no fallback to their original values.
    """
    require_columns(events, REQUIRED_EVENT_COLUMNS, "events")
    product_dim = Dimension.of(build_product_lookup(products, order_by), "product_id")
    enriched = product_dim.add_to(events.drop(*PRODUCT_ATTRIBUTES))
    return enriched.select(*dict.fromkeys([*events.columns, *PRODUCT_ATTRIBUTES]))


def count_unmatched_products(enriched: DataFrame) -> DataFrame:
    """Return a single-row count of enriched events with a null price."""
    return enriched.agg(count_if(col("price").isNull()).alias("unmatched_rows"))


def find_unmatched_products(
    events: DataFrame, products: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return products in ``events`` with no price in the master, with a reason and event count."""
    lookup = build_product_lookup(products, order_by).withColumn(
        "reason", lit("no_price")
    )
    event_counts = events.groupBy("product_id").agg(count("*").alias("event_count"))
    reason = coalesce("reason", lit("not_in_master"))
    unmatched = lookup_join(event_counts, lookup, "product_id").filter(
        col("price").isNull()
    )
    return unmatched.select("product_id", reason.alias("reason"), "event_count")


def _partial_product_states(events: DataFrame) -> DataFrame:
    """Build a partial state for each distinct combination of product values in ``events``.

    Spark uses sort aggregation for a max over strings, but not over timestamps. Reducing the events
    with a hash aggregation first means only a few combinations per product need sorting.
    """
    last_seen = col("last_event_time")
    return (
        nan_to_null(events.filter(col("product_id").isNotNull()))
        .groupBy(*PRODUCT_SCHEMA.names, col("event_time").isNull().alias("undated"))
        .agg(F.max("event_time").alias("last_event_time"))
        .select(
            *PRODUCT_SCHEMA.names,
            last_seen,
            *[last_seen.alias(f"{name}_seen") for name in PRODUCT_ATTRIBUTES],
        )
    )
