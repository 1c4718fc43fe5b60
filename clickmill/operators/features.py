"""Feature engineering for the model-ready feature table.

Category, brand and price come from the product master, so every event-level statistic can be
derived from per-product event counts. Fitting and encoding therefore run on one row per product.
The events themselves are only deduplicated, before feature columns are added, and joined once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit

from clickmill.functions.aggregates import total
from clickmill.functions.labels import (
    EVENT_WEIGHTS,
    UNKNOWN,
    event_weight,
    normalize_event_type,
)
from clickmill.functions.times import WEEKDAYS, time_features
from clickmill.operators.cleaning import filter_valid_time
from clickmill.operators.dedup import dedup_rows
from clickmill.operators.encoding import (
    frequency_encode,
    impute_median,
    minmax_scale,
    one_hot,
    value_frequencies,
)
from clickmill.operators.frames import create_literal_df, union_batches
from clickmill.operators.joins import Dimension, lookup_join, estimate_hash_table_bytes
from clickmill.operators.products import REQUIRED_EVENT_COLUMNS, build_product_lookup
from clickmill.operators.statistics import (
    ColumnStats,
    compute_column_stats,
    require_stats,
)
from clickmill.schemas import FEATURE_COLUMNS, PRODUCT_SCHEMA, require_columns
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently

FREQUENCY_COLUMNS = ("category_code", "brand")


@dataclass(frozen=True)
class Encodings:
    """Statistics fitted on events: frequencies by ``column_name`` and ``value``, and price stats."""

    shares: DataFrame
    price: ColumnStats
    shares_size: int | None = None

    def encode(self, products: DataFrame) -> DataFrame:
        """Impute, encode and scale the category, brand and price of ``products``."""
        products = products.fillna(UNKNOWN, FREQUENCY_COLUMNS)
        for name in FREQUENCY_COLUMNS:
            frequencies = self.shares.filter(col("column_name") == name)
            products = frequency_encode(products, name, frequencies, self.shares_size)
        return minmax_scale(
            impute_median(products, "price", self.price), "price", self.price
        )


@dataclass(frozen=True)
class FeatureCounts:
    """Row counts and median price for a feature run."""

    rows_read: int
    unmatched_rows: int
    invalid_time_rows: int
    imputed_rows: int
    duplicate_rows: int
    rows_written: int
    median_price: float | None


def select_interactions(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp and select the columns that identify a feature row."""
    require_columns(events, REQUIRED_EVENT_COLUMNS, "events")
    interactions = filter_valid_time(events).select(
        *REQUIRED_EVENT_COLUMNS, *_optional_session_column(events)
    )
    return interactions.withColumn(
        "event_type", normalize_event_type(col("event_type"))
    )


def add_time_features(
    events: DataFrame, weekdays: Sequence[str] | None = WEEKDAYS
) -> DataFrame:
    """Add weekday, hour, scaled hour and a one-hot column for each of ``weekdays``.

    With ``weekdays=None``, only the weekdays present in the data get a column.
    """
    return one_hot(
        events.withColumns(time_features(col("event_time"))), "day_of_week", weekdays
    )


def select_features(df: DataFrame) -> DataFrame:
    """Select the feature table's columns in output order."""
    require_columns(df, FEATURE_COLUMNS, "prepared events")
    weekday_columns = sorted(
        name for name in df.columns if name.startswith("day_of_week_")
    )
    return df.select(*FEATURE_COLUMNS, *_optional_session_column(df), *weekday_columns)


def product_activity(events: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Count events per product and join ``product_lookup``, which must have one row per ID.

    ``row_count`` counts all events, and ``event_count`` only those with a timestamp.
    """
    counts = events.groupBy("product_id").agg(
        count("*").alias("row_count"), count("event_time").alias("event_count")
    )
    return lookup_join(counts, product_lookup, "product_id").fillna(
        UNKNOWN, FREQUENCY_COLUMNS
    )


class FeatureRun:
    """Fits encodings on ``events`` and builds their features. Results are computed on first use.

    If ``products`` has multiple rows for an ID, the last one by ``order_by`` is used.
    """

    def __init__(
        self,
        events: DataFrame,
        products: DataFrame,
        order_by: Sequence[str] | None = None,
        weights: Mapping[str, int] = EVENT_WEIGHTS,
    ):
        self.interactions = select_interactions(events)
        self._weights = weights
        product_lookup = build_product_lookup(products, order_by)
        self._all_products = checkpoint(product_activity(events, product_lookup))
        self.activity = self._all_products.filter("event_count > 0").drop("row_count")

    @cached_property
    def _totals(self) -> Row:
        row_count = col("row_count")
        event_count = col("event_count")
        is_price_null = col("price").isNull()
        return self._all_products.agg(
            total(row_count).alias("read"),
            total(event_count).alias("used"),
            total(row_count, is_price_null).alias("unmatched"),
            total(event_count, is_price_null).alias("imputed"),
            estimate_hash_table_bytes(self._all_products).alias("bytes"),
        ).first()

    @cached_property
    def shares(self) -> DataFrame:
        """The relative frequency of each category and brand across the events."""
        return union_batches(
            *[
                value_frequencies(
                    self.activity, name, "event_count", self._totals.used
                ).select(lit(name).alias("column_name"), "*")
                for name in FREQUENCY_COLUMNS
            ]
        )

    @cached_property
    def price(self) -> ColumnStats | None:
        """The median and range of the events' prices, or None if no event has a price."""
        return compute_column_stats(self.activity, "price", weight="event_count")

    @cached_property
    def encodings(self) -> Encodings:
        """All fitted statistics. Raises if no event has a price."""
        spark = self.activity.sparkSession
        frequencies, price_stats = run_concurrently(
            spark, lambda: self.shares, lambda: self.price
        )
        # The product table's size is an upper bound: categories and brands can't outnumber products.
        return Encodings(
            frequencies,
            require_stats(price_stats, "price"),
            shares_size=self._totals.bytes,
        )

    @cached_property
    def products(self) -> DataFrame:
        """The encoded features of each product that has events, with its ``event_count``."""
        return self.encodings.encode(self.activity)

    def features(
        self, distinct: bool = True, weekdays: Sequence[str] | None = WEEKDAYS
    ) -> DataFrame:
        """Build the feature table. ``distinct`` drops duplicates; statistics still include them."""
        df = dedup_rows(self.interactions) if distinct else self.interactions
        product_dim = Dimension(self.products, "product_id", self._totals.bytes)
        df = product_dim.add_to(df, self.activity, "event_count")
        return _finish_features(df, self._weights, weekdays)

    def counts(self, rows_written: int | None = None) -> FeatureCounts:
        """Return the run's row counts. Pass ``rows_written`` to skip counting the feature table."""
        if rows_written is None:
            rows_written = dedup_rows(self.interactions).count()
        return FeatureCounts(
            rows_read=self._totals.read,
            unmatched_rows=self._totals.unmatched,
            invalid_time_rows=self._totals.read - self._totals.used,
            imputed_rows=self._totals.imputed,
            duplicate_rows=self._totals.used - rows_written,
            rows_written=rows_written,
            median_price=self.price.median if self.price else None,
        )


class FeatureEncoder:
    """Builds features for new events from previously fitted statistics, without refitting."""

    def __init__(
        self,
        encodings: Encodings,
        products: DataFrame,
        order_by: Sequence[str] | None = None,
        weights: Mapping[str, int] = EVENT_WEIGHTS,
    ):
        encoded_products = encodings.encode(build_product_lookup(products, order_by))
        self._products = Dimension.measured(encoded_products, "product_id")
        self._weights = weights
        null_product = create_literal_df(
            products.sparkSession, [[None] * len(PRODUCT_SCHEMA)], PRODUCT_SCHEMA
        )
        self._no_match = (
            encodings.encode(null_product).drop("product_id").first().asDict()
        )

    def features(self, events: DataFrame, distinct: bool = True) -> DataFrame:
        """Build feature rows for ``events``. Each row is encoded independently."""
        df = (
            dedup_rows(select_interactions(events))
            if distinct
            else select_interactions(events)
        )
        df = self._products.add_to(df, events).fillna(self._no_match)
        return _finish_features(df, self._weights)


def prepare_features(
    events: DataFrame,
    products: DataFrame,
    order_by: Sequence[str] | None = None,
    distinct: bool = True,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Join ``events`` to the product master, then encode, impute and scale."""
    return FeatureRun(events, products, order_by, weights).features(distinct)


def _finish_features(
    df: DataFrame, weights: Mapping[str, int], weekdays: Sequence[str] | None = WEEKDAYS
) -> DataFrame:
    """Add event-level features to rows that already have their product features."""
    df = df.withColumn("event_weight", event_weight(col("event_type"), weights))
    return select_features(add_time_features(df, weekdays))


def _optional_session_column(df: DataFrame) -> list[str]:
    return ["user_session"] if "user_session" in df.columns else []
