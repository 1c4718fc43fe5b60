"""Test analyses on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from clickmill.operators import accounting, behaviour, profiling, timelines
from clickmill.operators import users as people
from clickmill.operators.features import prepare_features
from clickmill.operators.frames import union_batches
from clickmill.schemas import PRODUCT_SCHEMA
from tests.builders import NOW, events, january, rows, table, users

FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 10)


def make_snapshots(spark, first_profiles: list[dict], second_profiles: list[dict]):
    return union_batches(
        *[
            users(spark, *profiles).withColumn("snapshot_date", lit(snapshot_date))
            for snapshot_date, profiles in (
                (FIRST, first_profiles),
                (SECOND, second_profiles),
            )
        ]
    )


@pytest.fixture
def feed(spark):
    """Return two loads in which a 6 January event arrives twice that day and again on 9 January."""
    loads = {
        6: [{}, {}, {"price": 0.0, "event_time": None}, {"event_time": january(7)}],
        9: [{}, {"user_id": 2}, {"user_id": 3}, {"event_time": datetime(2038, 1, 1)}],
    }
    return union_batches(
        *[
            events(spark, *overrides).withColumn("load_date", lit(date(2025, 1, day)))
            for day, overrides in loads.items()
        ]
    )


def test_drop_reasons_by_load(feed):
    assert rows(accounting.count_outcomes_by_load(feed, NOW)) == [
        (date(2025, 1, 6), 4, 1, 0, 1, 2),
        (date(2025, 1, 9), 4, 0, 1, 1, 2),
    ]


def test_event_lateness(feed):
    assert rows(accounting.event_lateness(feed, NOW)) == [
        (-1, 1, 0.25),
        (0, 1, 0.5),
        (3, 2, 1.0),
    ]


def test_snapshot_changes_and_duplicate_user_ids(spark):
    nan_user = {"id": 1, "height": math.nan}
    snapshots_df = make_snapshots(
        spark,
        [
            nan_user,
            {"id": 2},
            {"id": 3},
            {"id": 5},
            {"id": None},
            {"id": None, "age": 9},
        ],
        [
            nan_user,
            nan_user,
            {"id": 3, "hair": {}},
            {"id": 4},
            {"id": 5},
            {"id": 5, "age": 31},
            {"id": 5},
        ],
    )
    assert rows(people.snapshot_changes(snapshots_df)) == [
        (SECOND, 2, "removed"),
        (SECOND, 3, "changed"),
        (SECOND, 4, "added"),
        (SECOND, 5, "changed"),
    ]
    assert rows(people.find_duplicate_user_ids(snapshots_df)) == [
        (FIRST, None, 1, 2),
        (SECOND, 1, 1, 1),
        (SECOND, 5, 2, 2),
    ]


def test_users_without_profile_and_activity_by_demographic(spark):
    latest_users_df = users(
        spark,
        {"id": 1, "gender": "male", "address": {"city": "Ames"}},
        {"id": 1, "gender": "female", "address": {"city": "Reno"}},
        {"id": 1, "gender": "", "age": 101},
        {"id": 2, "age": None},
        {"id": 4, "gender": "male", "address": {}},
    )
    purchase = {"event_type": "purchase"}
    valid_events_df = events(
        spark,
        {},
        purchase,
        purchase | {"price": 2.5},
        {"user_id": 2},
        {"user_id": 3},
        {"user_id": 3, "event_time": january(8)},
        {"user_id": 4},
        purchase | {"user_id": None},
    )
    assert rows(people.users_without_profile(valid_events_df, latest_users_df)) == [
        (2, "invalid_age", 1, january(6)),
        (3, "absent", 2, january(8)),
    ]
    assert rows(people.activity_by_demographic(valid_events_df, latest_users_df)) == [
        ("female", "Reno", 3, 1, 2, 7.5),
        ("male", "unknown", 1, 1, 0, 0.0),
        ("unknown", "unknown", 4, 2, 1, 5.0),
    ]


def test_daily_quality_metrics(spark):
    events_df = events(
        spark,
        {"price": math.nan},
        {"price": None},
        {"event_type": "Click", "price": 0.0},
        {"event_time": datetime(2038, 1, 1), "user_session": ""},
        {"event_time": None, "event_type": None, "user_session": " "},
        {"event_time": NOW},
    )
    partition_df = events_df.selectExpr("*", "2025 AS year", "1 AS month", "6 AS day")
    assert rows(profiling.daily_quality_metrics(partition_df, NOW)) == [
        (2025, 1, 6, 6, 2, 1, 1, 1, 2, 1)
    ]


def test_intent_funnel(spark):
    steps_by_session = {
        "all at once": [("view", 1), (" Cart", 1), ("purchase", 1)],
        "bought before carting": [("page_view", 1), ("purchase", 2), ("cart", 3)],
        "carted before viewing": [("cart", 1), ("view", 2), ("purchase", 3)],
        "never viewed": [("cart", 1), ("purchase", 2)],
        "": [("view", 1)],
    }
    overrides = [
        {
            "user_session": session,
            "event_type": event_type,
            "event_time": january(6, hour),
        }
        for session, steps in steps_by_session.items()
        for event_type, hour in steps
    ]
    events_df = events(spark, *overrides, {"product_id": "p9", "event_type": "view"})
    funnel_df = behaviour.intent_funnel(
        events_df, table(spark, PRODUCT_SCHEMA, ("p1", "toys", "A", 1.0))
    )
    assert rows(funnel_df) == [("toys", 3, 2, 1, 1 / 3), ("unknown", 1, 0, 0, 0.0)]


def test_user_features(spark):
    products_df = table(
        spark, PRODUCT_SCHEMA, ("p1", "toys", "A", 10.0), ("p2", "books", "A", 30.0)
    )
    midnight = january(6, 0)
    purchase_time = january(6, 23)
    events_df = events(
        spark,
        *[
            {"event_time": midnight, "user_session": session}
            for session in ("a", "a", "b", "")
        ],
        {
            "event_time": purchase_time,
            "product_id": "p2",
            "event_type": "purchase",
            "user_session": "a",
        },
        {"user_id": None},
    )
    assert rows(behaviour.user_features(prepare_features(events_df, products_df))) == [
        (1, 4, 2, 2, 6, 0.25, 0.25, "books", purchase_time),
    ]


def test_product_history_and_as_of_joins(spark):
    prices = [(1, None), (2, 4.0), (2, 5.0), (3, math.nan), (4, 7.0), (12, 5.0)]
    events_df = events(
        spark, *[{"event_time": january(day), "price": price} for day, price in prices]
    )
    history_df = timelines.product_history(events_df)
    assert rows(history_df, "version", "valid_from", "valid_to", "price") == [
        (1, january(1), january(2), None),
        (2, january(2), january(4), 5.0),
        (3, january(4), january(12), 7.0),
        (4, january(12), None, 5.0),
    ]
    snapshots_df = make_snapshots(spark, [{"id": 1}, {"id": 1, "age": 20}], [{"id": 2}])
    joined_df = timelines.with_users_as_of(
        timelines.with_products_as_of(events_df, events_df), snapshots_df
    )
    assert rows(
        joined_df.selectExpr("day(event_time)", "price", "snapshot_date", "age")
    ) == [
        (1, None, FIRST, 20),
        (2, 5.0, FIRST, 20),
        (2, 5.0, FIRST, 20),
        (3, 5.0, FIRST, 20),
        (4, 7.0, FIRST, 20),
        (12, 5.0, SECOND, None),
    ]


def test_session_ends_only_when_inactivity_exceeds_thirty_minutes(spark):
    times = [
        january(6, 23, 45),
        january(7, 0, 15),
        january(7, 0, 45) + timedelta(microseconds=1),
    ]
    purchase = {"event_time": times[1], "product_id": "p2", "event_type": "PURCHASE"}
    events_df = events(spark, *[{"event_time": time} for time in times * 2], purchase)
    sessionized_df = timelines.assign_session_numbers(
        events_df.drop("user_session"), timedelta(minutes=30)
    )
    assert rows(timelines.summarize_sessions(sessionized_df)) == [
        (1, 1, times[0], times[1], 3, 2, 5),
        (1, 2, times[2], times[2], 1, 1, 1),
    ]
