"""Product version history, point-in-time joins and gap-based sessionization.

A best-seller or a crawler may account for a third of all events. To handle this skew, no window
spans a hot key: a product or user that would fill over half a partition. Hot keys are windowed
within each hour, and over their hourly aggregates. All other keys use a single window each, as they
have nearly as many hours as rows.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    greatest,
    least,
    lit,
    struct,
    to_date,
    when,
)

from clickmill.functions.labels import EVENT_WEIGHTS, event_weight
from clickmill.functions.times import hour_start
from clickmill.operators.cleaning import clean_users, nan_to_null
from clickmill.operators.dedup import dedup_rows
from clickmill.operators.features import select_interactions
from clickmill.operators.frames import estimate_num_tasks, union_batches
from clickmill.operators.joins import Dimension, mark_hot_keys
from clickmill.operators.ranking import get_top_k_per_group
from clickmill.schemas import PRODUCT_ATTRIBUTES
from clickmill.scratch import checkpoint

# A key's rows compress well in a shuffle, so tasks sized by bytes would have too many rows to sort.
_WINDOW_TASK_ROWS = 100_000


class RunningAggregate(NamedTuple):
    """A running sum, min or max of ``value`` over preceding rows, or following rows if ``later``."""

    aggregate: Callable[[Column], Column]
    value: Column
    later: bool = False

    def over(self, value: Column, partition_cols: list[str], time_col: str) -> Column:
        """Apply the aggregate to the given ``value`` over a window that excludes the current row."""
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(time_col) if self.later else time_col
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return coalesce(left, lit(0)) + coalesce(right, lit(0))
        return greatest(left, right) if self.aggregate is F.max else least(left, right)


def with_running_aggregates(
    rows: DataFrame, key: str, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregate ``columns``. (``key``, ``event_time``) must be unique and non-null."""
    rows = checkpoint(rows)
    partition_cols = [key, "hour"]
    event_time = col("event_time")
    num_tasks = estimate_num_tasks(rows, lit(1), _WINDOW_TASK_ROWS)
    rows = mark_hot_keys(rows, key, "_hot")
    rows = rows.withColumn("hour", when(col("_hot"), hour_start(event_time)))
    hourly_aggs = (
        rows.filter("_hot")
        .groupBy(*partition_cols)
        .agg(
            *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
        )
    )
    carryover = hourly_aggs.withColumns(
        {name: spec.over(col(name), [key], "hour") for name, spec in columns.items()}
    )
    # Each hour's carryover is added as an extra row with a null event_time, so it sorts first.
    window = Window.partitionBy(*partition_cols).orderBy(event_time)
    running_cols = {
        name: spec.combine(
            first(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            spec.over(
                when(event_time.isNotNull(), spec.value), partition_cols, "event_time"
            ),
        )
        for name, spec in columns.items()
    }
    rows = union_batches(rows, carryover).repartition(num_tasks, *partition_cols)
    return (
        rows.withColumns(running_cols)
        .filter(event_time.isNotNull())
        .drop("hour", "_hot")
    )


def build_product_timeline(events: DataFrame) -> DataFrame:
    """Forward-fill each product's attributes at each event time and flag rows that ``changed``."""
    event_time = col("event_time")
    observations = (
        nan_to_null(
            events.filter(col("product_id").isNotNull() & event_time.isNotNull())
        )
        .groupBy("product_id", "event_time")
        .agg(*[F.max(name).alias(name) for name in PRODUCT_ATTRIBUTES])
    )
    last_known = {
        f"earlier_{name}": RunningAggregate(
            F.max, when(col(name).isNotNull(), struct(event_time, name))
        )
        for name in PRODUCT_ATTRIBUTES
    }
    timeline = with_running_aggregates(
        observations,
        "product_id",
        previous=RunningAggregate(F.max, event_time),
        **last_known,
    )
    old_values = [col(f"earlier_{name}.{name}") for name in PRODUCT_ATTRIBUTES]
    new_values = [
        coalesce(name, old).alias(name)
        for name, old in zip(PRODUCT_ATTRIBUTES, old_values)
    ]
    changed = col("previous").isNull() | ~struct(*new_values).eqNullSafe(
        struct(*old_values)
    )
    return timeline.select(
        "product_id", "event_time", *new_values, changed.alias("changed")
    )


def product_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's known category, brand and price.

    ``valid_to`` is the start of the next ``version``, or null for the last one.
    """
    versions = with_running_aggregates(
        build_product_timeline(events).filter("changed"),
        "product_id",
        earlier=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, col("event_time"), later=True),
    )
    version_exprs = "earlier + 1 AS version", "event_time AS valid_from", "valid_to"
    return versions.selectExpr("product_id", *version_exprs, *PRODUCT_ATTRIBUTES)


def with_products_as_of(events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Join ``events`` to the product attributes known at each event's time.

    ``events`` must be a subset of ``stored_events``. Every event time is then on its product's
    timeline, so no range join is needed.
    """
    timeline = build_product_timeline(stored_events).drop("changed")
    return _join_on_composite_key(
        events.drop(*PRODUCT_ATTRIBUTES), timeline, ["product_id", "event_time"]
    )


def with_users_as_of(
    events: DataFrame, snapshots: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Add each event's effective ``snapshot_date`` and the user's age, gender and city as of it.

    There is no fallback to older snapshots. If an id has several valid profiles, the first in
    ascending order is used. ``keys``, with the same users and times as ``events``, can be passed
    to detect hot keys without scanning ``events``.
    """
    profile_cols = ("age", "gender", "city")
    snapshot_dates = sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )
    eligible_dates = F.filter(
        lit(snapshot_dates).cast("array<date>"),
        lambda day: day <= to_date("event_time"),
    )
    dated_events = events.withColumn("snapshot_date", array_max(eligible_dates))
    if keys is not None:
        keys = keys.withColumn("snapshot_date", array_max(eligible_dates))

    order_by = [asc_nulls_last(name) for name in profile_cols]
    profiles = get_top_k_per_group(
        clean_users(snapshots), ["snapshot_date", "id"], order_by, 1
    )
    join_keys = ["snapshot_date", "user_id"]
    profiles = profiles.withColumnRenamed("id", "user_id").select(
        *join_keys, *profile_cols
    )
    return _join_on_composite_key(dated_events, profiles, join_keys, keys)


def assign_session_numbers(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Deduplicate interactions that have a user and a time, and add a 1-based ``session_no``.

    A user's next session starts after more than ``max_gap`` of inactivity. Existing
    ``user_session`` values are ignored.
    """
    interactions = select_interactions(events.drop("user_session")).dropna(
        subset="user_id"
    )
    interactions = checkpoint(dedup_rows(interactions))
    event_time = col("event_time")
    user_times = interactions.select("user_id", event_time).distinct()
    user_times = with_running_aggregates(
        user_times, "user_id", previous=RunningAggregate(F.max, event_time)
    )
    is_new_session = coalesce(
        event_time - col("previous") > lit(max_gap), lit(True)
    ).cast("bigint")
    session_counts = with_running_aggregates(
        user_times, "user_id", earlier=RunningAggregate(F.sum, is_new_session)
    )

    join_key = struct("user_id", "event_time").alias("instant")
    session_numbers = session_counts.select(
        join_key, (col("earlier") + is_new_session).alias("session_no")
    )
    return (
        Dimension.measured(session_numbers, "instant")
        .add_to(interactions.select("*", join_key))
        .drop("instant")
    )


def summarize_sessions(
    session_events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Aggregate ``assign_session_numbers`` output to each session's time span, counts and weight."""
    return session_events.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum(event_weight(col("event_type"), weights)).alias("total_weight"),
    )


def _join_on_composite_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    columns: list[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``Dimension.add_to`` on a composite key, without duplicating its ``columns`` per row."""

    def pack_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*columns)).drop(*columns)

    dimension = Dimension.measured(pack_key(lookup_df), "_key")
    joined = dimension.add_to(pack_key(rows), None if keys is None else pack_key(keys))
    return joined.select("*", "_key.*").select(
        *rows.columns, *lookup_df.drop(*columns).columns
    )
