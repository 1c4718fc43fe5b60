"""Test running aggregates and as-of joins for correctness under key skew and low shuffle volume."""

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickmill.operators.timelines import (
    RunningAggregate,
    with_products_as_of,
    with_running_aggregates,
    with_users_as_of,
)
from tests.builders import events, january, rows, users
from tests.compare import assert_same_table
from tests.work import measure


def running_aggregates() -> dict[str, RunningAggregate]:
    return {
        "previous": RunningAggregate(F.max, col("event_time")),
        "least_later": RunningAggregate(F.min, col("amount"), later=True),
        "spent": RunningAggregate(F.sum, col("amount")),
    }


def make_skewed_visits(spark, count: int):
    """Build visits where user 0 has 20% of rows (several per hour) and others at most one per hour."""
    return spark.range(count, numPartitions=2).selectExpr(
        "IF(id % 5 = 0, 0, id % 100) AS user_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS event_time",
        "IF(id % 7 = 0, NULL, id % 101) AS amount",
    )


def test_running_aggregates_match_single_window_per_key(spark):
    visits_df = make_skewed_visits(spark, 1000)
    aggregates = running_aggregates()
    window_columns = {
        name: agg.over(agg.value, ["user_id"], "event_time")
        for name, agg in aggregates.items()
    }
    expected = visits_df.withColumns(window_columns).fillna({"spent": 0})
    assert_same_table(
        with_running_aggregates(visits_df, "user_id", **aggregates), expected
    )
    assert with_running_aggregates(
        visits_df.limit(0), "user_id", **aggregates
    ).isEmpty()


def test_hourly_aggregates_are_shuffled_only_for_hot_keys(spark):
    visits_df = make_skewed_visits(spark, 6000)
    metrics = measure(
        spark,
        lambda: with_running_aggregates(
            visits_df, "user_id", **running_aggregates()
        ).toArrow(),
    )
    assert metrics.shuffled_rows < 1.2 * 6000


def test_as_of_shuffle_joins_preserve_null_keys_ties_and_duplicates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    incomplete_event = {"event_time": january(3), "brand": None, "price": math.nan}
    events_df = events(
        spark,
        {"event_time": None},
        {"event_time": january(1), "price": 4.0},
        {"event_time": january(1), "price": 6.0, "brand": ""},
        incomplete_event,
        incomplete_event,
        {"event_time": january(4), "product_id": None},
        {"event_time": january(5), "user_id": None},
    )
    profiles_df = users(spark, {"id": 1}, {"id": 1, "age": 20}, {"id": None})
    snapshots_df = profiles_df.withColumn("snapshot_date", lit(january(2).date()))
    joined_df = with_users_as_of(
        with_products_as_of(events_df, events_df), snapshots_df, keys=events_df
    )
    assert rows(
        joined_df.selectExpr("day(event_time)", "product_id", "brand", "price", "age")
    ) == [
        (None, "p1", None, None, None),
        *[(1, "p1", "Acme", 6.0, None)] * 2,
        *[(3, "p1", "Acme", 6.0, 20)] * 2,
        (4, None, None, None, 20),
        (5, "p1", "Acme", 5.0, None),
    ]
