"""Operators for merging and comparing user snapshots and joining them to events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from clickmill.functions.aggregates import total
from clickmill.functions.labels import PURCHASE, fill_unknown
from clickmill.functions.nested import row_fingerprint
from clickmill.functions.rules import has_plausible_age
from clickmill.operators.cleaning import clean_users, filter_user_id_present
from clickmill.operators.dedup import count_copies, dedup_keep_last
from clickmill.operators.joins import anti_join, lookup_join
from clickmill.schemas import USER_COLUMNS, USER_SCHEMA


def get_latest_profiles(profiles: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest full profile for each id according to ``order_by``, dropping null ids."""
    return dedup_keep_last(filter_user_id_present(profiles), ["id"], order_by).select(
        *USER_COLUMNS
    )


def merge_profiles(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``snapshot``, setting ``action`` to kept, updated or inserted.

    ``updates`` must have one profile per id, which replaces all snapshot rows with that id.
    """
    unchanged = anti_join(snapshot, updates, "id").withColumn("action", lit("kept"))
    existing_ids = snapshot.select("id", lit("updated").alias("action")).distinct()
    return unchanged.unionByName(
        lookup_join(updates, existing_ids, "id").fillna({"action": "inserted"})
    )


def find_duplicate_user_ids(snapshots: DataFrame) -> DataFrame:
    """Find duplicate ids in each snapshot, with counts of surplus rows and distinct profiles."""
    fingerprints = snapshots.select(
        "snapshot_date", "id", row_fingerprint(USER_SCHEMA).alias("profile")
    )
    return (
        count_copies(fingerprints)
        .groupBy("snapshot_date", "id")
        .agg(
            (F.sum("copies") - 1).alias("surplus_rows"),
            count("*").alias("distinct_profiles"),
        )
        .filter(col("surplus_rows") > 0)
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return the users added, removed or changed in each snapshot since the previous one.

    Each row takes part in two comparisons: as the new side of its own date and the old side of
    the next. Grouping avoids a self-join, which would fan out on duplicate ids.
    """
    # One row per snapshot date, so both the unpartitioned window and the broadcast stay small.
    date_window = Window.orderBy("snapshot_date")
    new_side_date = when(
        lag("snapshot_date").over(date_window).isNotNull(), col("snapshot_date")
    )
    dates = snapshots.select("snapshot_date").distinct()
    comparisons = dates.withColumn(
        "dates", array(new_side_date, lead("snapshot_date").over(date_window))
    ).select("snapshot_date", explode(array_compact("dates")).alias("compared_on"))
    is_new = col("snapshot_date") == col("compared_on")
    profiles = (
        filter_user_id_present(snapshots)
        .select("snapshot_date", "id", row_fingerprint(USER_SCHEMA).alias("profile"))
        .join(broadcast(comparisons), "snapshot_date")
        .groupBy("compared_on", "id", "profile")
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
    )
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    users = profiles.groupBy(col("compared_on").alias("snapshot_date"), "id")
    return users.agg(change_type.alias("change_type")).dropna(subset="change_type")


def users_without_profile(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find users in ``events`` who are "absent" from the snapshot or have only an "invalid_age"."""
    active_users = (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    profile_counts = snapshot.groupBy(col("id").alias("user_id")).agg(
        count_if(has_plausible_age()).alias("good_rows")
    )
    valid_count = col("good_rows")
    reason = when(valid_count.isNull(), "absent").when(valid_count == 0, "invalid_age")
    return (
        lookup_join(active_users, profile_counts, "user_id")
        .select("user_id", reason.alias("reason"), "event_count", "last_event_time")
        .dropna(subset="reason")
    )


def activity_by_demographic(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Aggregate events, users, purchases and revenue by gender and city ("unknown" if missing).

    If an id has several profiles, the minimum (gender, city) is used to avoid double counting.
    Events are pre-aggregated per user, so the join has no hot keys.
    """
    is_purchase = col("event_type") == PURCHASE
    user_activity = events.groupBy("user_id").agg(
        count("*").alias("events"),
        count_if(is_purchase).alias("purchases"),
        total(col("price"), is_purchase).alias("spent"),
    )
    segment = F.min(struct("gender", fill_unknown(col("city")).alias("city")))
    user_segments = (
        clean_users(snapshot)
        .groupBy(col("id").alias("user_id"))
        .agg(segment.alias("group"))
    )
    return (
        lookup_join(user_activity, user_segments, "user_id")
        .groupBy(
            *[
                fill_unknown(col("group")[name]).alias(name)
                for name in ("gender", "city")
            ]
        )
        .agg(
            F.sum("events").alias("event_count"),
            count("user_id").alias("user_count"),
            F.sum("purchases").alias("purchase_count"),
            F.sum("spent").alias("revenue"),
        )
    )
