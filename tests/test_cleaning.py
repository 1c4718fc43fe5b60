"""Tests for data cleaning, row count reconciliation and data quality checks."""

import math
from datetime import timedelta

import pytest

from clickmill.functions.rules import validation_rules
from clickmill.operators import cleaning, profiling
from clickmill.operators.accounting import drop_reasons, rejected_rows
from clickmill.operators.dedup import dedup_keep_first, dedup_keep_last
from clickmill.operators.products import (
    build_products,
    merge_product_state,
    build_product_state,
)
from clickmill.operators.quality import quality_results
from clickmill.operators.report import build_full_report, retention_summary
from clickmill.queries.tables import read_current_users, load
from clickmill.schemas import QUALITY_RESULT_SCHEMA
from tests.builders import NOW, events, january, rows, table, users, values
from tests.compare import assert_same_table


def test_cleaning_drops_missing_values_ignored_by_range_checks(spark):
    events_df = events(
        spark, *[{"price": price} for price in (None, math.nan, -1, 0, 0.01)]
    )
    users_df = users(spark, *[{"id": 1, "age": age} for age in (None, -1, 0, 100, 101)])
    assert values(cleaning.filter_positive_price(events_df), "price") == [0.01]
    assert values(cleaning.filter_age_range(users_df), "age") == [0, 100]
    counts = dict(rows(profiling.profile_ranges(events_df, users_df, NOW)))
    assert (counts["invalid_price_count"], counts["invalid_age_count"]) == (2, 2)


def test_cutoff_time_is_inclusive(spark):
    times = [NOW, NOW + timedelta(microseconds=1), None]
    valid_df = cleaning.filter_not_future(
        events(spark, *[{"event_time": t} for t in times]), NOW
    )
    assert values(valid_df, "event_time") == [NOW]


def test_cutoff_defaults_to_current_time(spark):
    events_df = events(
        spark, {"event_time": NOW}, {"event_time": NOW.replace(year=9000)}
    )
    assert values(cleaning.filter_not_future(events_df, None), "event_time") == [NOW]


def test_event_type_and_session_filters_use_exact_matching(spark):
    event_types_df = events(
        spark,
        *[{"event_type": event_type} for event_type in ("click", "Click", "view", None)]
    )
    sessions_df = events(
        spark, *[{"user_session": session} for session in (None, "", " ")]
    )
    assert values(cleaning.filter_event_types(event_types_df), "event_type") == [
        "click"
    ]
    assert values(
        cleaning.validate_events(event_types_df, NOW, allowed=["view"]), "event_type"
    ) == ["view"]
    assert values(cleaning.filter_nonempty_session(sessions_df), "user_session") == [
        " "
    ]


def test_city_defaults_to_unknown_only_when_address_is_missing(spark):
    addresses = [None, {"city": None}, {"city": ""}, {"city": "Reno"}]
    users_df = users(
        spark, *[{"id": n, "address": address} for n, address in enumerate(addresses)]
    )
    assert [city for _, city in rows(cleaning.clean_users(users_df), "id", "city")] == [
        "unknown",
        None,
        "",
        "Reno",
    ]
    assert rows(profiling.profile_missing_city(users_df)) == [(3,)]
    assert set(values(cleaning.clean_users(users_df.drop("address")), "city")) == {
        "unknown"
    }


def test_drop_reason_is_first_failed_rule(spark):
    invalid_event = {"event_type": "error", "price": -1}
    valid_event = {"brand": None}
    events_df = events(
        spark, invalid_event, invalid_event, valid_event, valid_event, valid_event
    )
    assert rows(drop_reasons(events_df, validation_rules(NOW))) == [
        (1, "event_type", 2),
        (2, "price", 0),
        (3, "event_time", 0),
        (4, "user_session", 0),
        (5, "duplicate", 2),
        (6, "kept", 1),
    ]


def test_union_of_rejected_and_validated_rows_equals_input(spark, awkward_tables):
    events_df = cleaning.drop_partition_columns(
        load(spark, awkward_tables, "stored_events")
    )
    rejected_df = rejected_rows(events_df, validation_rules(NOW)).drop("reason")
    assert_same_table(
        rejected_df.union(cleaning.validate_events(events_df, NOW)), events_df
    )


def test_cleaning_is_idempotent(spark, awkward_tables):
    ingested_df = cleaning.ingest_events(load(spark, awkward_tables, "raw_events"), NOW)
    validated_df = cleaning.validate_events(ingested_df, NOW)
    users_df = cleaning.clean_users(read_current_users(spark, awkward_tables))
    assert_same_table(cleaning.ingest_events(ingested_df, NOW), ingested_df)
    assert_same_table(cleaning.validate_events(validated_df, NOW), validated_df)
    assert_same_table(cleaning.clean_users(users_df), users_df)


def test_dedup_keeps_whole_rows_and_groups_null_keys(spark):
    input_df = table(
        spark,
        "n int, id string, v int",
        (1, "a", 1),
        (2, "a", None),
        (3, None, 3),
        (4, None, 4),
    )
    assert rows(dedup_keep_first(input_df, ["id"], ["n"])) == [
        (1, "a", 1),
        (3, None, 3),
    ]
    assert rows(dedup_keep_last(input_df, ["id"], ["n"])) == [
        (2, "a", None),
        (4, None, 4),
    ]


def test_product_attributes_use_latest_non_missing_value(spark):
    events_df = events(
        spark,
        {"event_time": None, "category_code": "a", "brand": None, "price": math.nan},
        {"event_time": january(1), "brand": "Early", "price": 50},
        {"event_time": january(2), "brand": None, "price": 7},
        {"event_time": january(2), "brand": None, "price": 9, "event_type": "error"},
        {"product_id": None},
    )
    assert rows(build_products(events_df)) == [("p1", "a", "Early", 9.0)]


def test_incremental_product_state_matches_full_rebuild(spark, awkward_tables):
    events_df = load(spark, awkward_tables, "stored_events")
    early_df = events_df.filter("day < 10")
    late_df = events_df.filter("day >= 10")
    merged_df = merge_product_state(
        merge_product_state(build_product_state(late_df), early_df), late_df
    )
    assert_same_table(merged_df, build_product_state(events_df))


def test_numeric_columns_stored_as_strings_are_flagged_and_validated(spark):
    events_df = events(spark, {"price": -2}, {}).selectExpr(
        "* EXCEPT (price)", "string(price) price"
    )
    users_df = users(spark, {"id": 1})
    metrics = dict(rows(quality_results(events_df, users_df, NOW), "metric", "value"))
    assert [metrics[name] for name in ("price_not_numeric", "age_not_numeric")] == [
        1,
        0,
    ]
    assert [metrics[name] for name in ("invalid_price_count", "events_cleaned")] == [
        1,
        1,
    ]
    assert rows(profiling.profile_numeric_types(events_df, ["price", "user_id"])) == [
        ("price", True),
        ("user_id", False),
    ]


def test_report_shows_no_issues_for_empty_tables(spark):
    lines = build_full_report(
        quality_results(events(spark), users(spark), NOW)
    ).collect()
    assert tuple(lines[0]) == ("events", "Row Counts", "Total rows read", "0")
    assert tuple(lines[-1]) == ("total", "Summary", "Drop percentage", "0.0")
    assert {line.value for line in lines} == {"0", "0.0", "No", "None found"}


@pytest.mark.parametrize(
    "dropped, percent", [(245, 12.2), (247, 12.4), (1, 0.0), (3, 0.2)]
)
def test_drop_percentage_rounds_half_to_even(spark, dropped, percent):
    results_df = table(
        spark,
        QUALITY_RESULT_SCHEMA,
        ("row_counts", "events", "events_original", 2000),
        ("row_counts", "events", "events_cleaned", 2000 - dropped),
    )
    assert values(retention_summary(results_df), "drop_percent") == [percent, percent]
