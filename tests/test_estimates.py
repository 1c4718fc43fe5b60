"""Tests that sketch estimates stay within their documented error bounds."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from clickmill.operators import sketches
from clickmill.queries import exploration
from clickmill.queries.tables import path
from clickmill.schemas import EVENT_COLUMNS
from tests.builders import NOW, events, rows


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory) -> str:
    """Write events with cardinality high enough to put every sketch in estimation mode."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(400_000, numPartitions=9).selectExpr(
        "timestampadd(DAY, 2 * pmod(hash(id, 1), 6), TIMESTAMP_NTZ '2025-01-01') AS event_time",
        "'' AS event_type",
        "string(floor(exp(rand(2) * 14))) AS product_id",
        "string(NULL) AS category_id",
        "IF(rand(3) < 0.7, 'toys', NULL) AS category_code",
        "string(IF(rand(4) < 0.5, -id, pmod(hash(id, 2), 100))) AS brand",
        "exp(randn(5)) AS price",
        "bigint(pmod(hash(id, 3), 150000)) AS user_id",
        "string(id) AS user_session",
    ).write.parquet(path(data_dir, "stored_events"))
    return data_dir


@pytest.fixture(params=["medium_tables", "awkward_tables", "crowded_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored(tables) -> pd.DataFrame:
    return pd.read_parquet(path(tables, "stored_events"))


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_active_users_within_error_bounds(spark, tables, stored):
    active_events = stored[stored.user_id.notna() & (stored.event_time <= NOW)]
    dates = active_events.event_time.dt.date
    estimates = rows(exploration.approx_active_users(spark, tables))
    assert [day for day, *_ in estimates] == sorted(set(dates))
    for day, daily_users, weekly_users in estimates:
        assert_close_count(daily_users, active_events.user_id[dates == day].nunique())
        assert_close_count(
            weekly_users,
            active_events.user_id[dates.between(day - timedelta(6), day)].nunique(),
        )


def test_column_cardinality_within_error_bounds(spark, tables, stored):
    estimates = rows(exploration.approx_column_cardinality(spark, tables))
    assert [name for name, *_ in estimates] == sorted(EVENT_COLUMNS)
    for name, non_null_count, distinct_count in estimates:
        assert non_null_count == stored[name].count()
        assert_close_count(distinct_count, stored[name].nunique())


def test_column_cardinality_reports_zero_counts_for_empty_input(spark):
    result_df = sketches.approx_column_cardinality(events(spark), ["brand", "price"])
    assert rows(result_df) == [("brand", 0, 0), ("price", 0, 0)]


def test_price_quantiles_within_error_bounds(spark, tables, stored):
    priced_events = stored[(stored.price > 0) & np.isfinite(stored.price)]
    prices_by_category = dict(
        list(priced_events.price.groupby(priced_events.category_code.fillna("unknown")))
    )
    estimates = rows(exploration.approx_price_quantiles(spark, tables))
    assert [row[:2] for row in estimates] == list(
        product(sorted(prices_by_category), (1, 25, 50, 75, 99))
    )
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for category, percentile, row_count, price in estimates:
        prices = prices_by_category[category]
        assert row_count == len(prices) and (prices == price).any()
        assert (prices < price).sum() <= (percentile / 100 + 0.001) * row_count + 1
        assert (prices <= price).sum() >= (percentile / 100 - 0.001) * row_count - 1


def test_frequent_values_within_error_bounds(spark, tables, stored):
    estimates = rows(exploration.approx_frequent_values(spark, tables))
    for column in ("product_id", "category_code", "brand"):
        shares = stored[column].value_counts(normalize=True)
        reported = {value: share for name, value, share in estimates if name == column}
        required, allowed = (
            set(shares.index[shares >= min_share]) for min_share in (0.005, 0.004)
        )
        assert required <= set(reported) <= allowed
        assert all(
            abs(share - shares[value]) <= 0.001 for value, share in reported.items()
        )
