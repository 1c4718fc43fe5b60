"""Edge-case tests for statistics, encodings, the feature table and its charts."""

import math
import statistics
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickmill.operators import charts, encoding, explore
from clickmill.operators.features import FeatureEncoder, FeatureRun, prepare_features
from clickmill.operators.products import enrich_events
from clickmill.operators.statistics import ColumnStats, compute_column_stats
from clickmill.queries.features import TIME_FEATURES_SQL, one_hot_observed_days
from clickmill.schemas import FEATURE_SCHEMA, PRODUCT_SCHEMA
from tests.builders import events, rows, table, values
from tests.compare import assert_same_table, run_sql


def make_numeric_df(spark, *xs):
    return table(spark, "x double", *[(x,) for x in xs])


def master(spark, *products):
    return table(spark, PRODUCT_SCHEMA, *products)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.floats(-1e300, 1e300) | st.floats(1, 1 + 1e-12), st.integers(1, 4)
        ),
        min_size=1,
    )
)
def test_weighted_median_is_exact(spark, weighted_values):
    expanded = [value for value, weight in weighted_values for _ in range(weight)]
    expected = ColumnStats(min(expanded), statistics.median(expanded), max(expanded))
    assert (
        compute_column_stats(
            table(spark, "x double, n bigint", *weighted_values), "x", "n"
        )
        == expected
    )


def test_median_of_closely_spaced_values_is_exact(spark):
    dense_df = spark.range(200_001).select(
        (1 + col("id") * sys.float_info.epsilon).alias("x")
    )
    stats = compute_column_stats(
        dense_df.union(make_numeric_df(spark, -1e300, 1.04, math.nan, math.inf, None)),
        "x",
    )
    assert stats == ColumnStats(-1e300, 1 + 100_000 * sys.float_info.epsilon, 1.04)


def test_imputes_median_and_raises_when_no_values_are_valid(spark):
    imputed_df = encoding.impute_median(
        make_numeric_df(spark, 1, 2, 3, 10, None, math.nan), "x"
    )
    assert values(imputed_df, "x") == [1, 2, 2.5, 2.5, 3, 10]
    with pytest.raises(ValueError, match="No row has a readable x"):
        encoding.impute_and_scale_text(
            table(spark, "x string", ("free",), (None,)), "x"
        )


@pytest.mark.parametrize(
    "xs, scaled",
    [((4, 4), [0, 0]), ((-1, 0, 3), [0, 0.25, 1]), ((-1e308, 0, 1e308), [0, 0.5, 1])],
)
def test_minmax_scaling(spark, xs, scaled):
    assert (
        values(encoding.minmax_scale(make_numeric_df(spark, *xs), "x"), "x_normalized")
        == scaled
    )


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="frequency encoding"):
        encoding.one_hot(spark.range(encoding.MAX_ONE_HOT_COLUMNS + 1), "id")


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_one_hot_encodes_only_observed_weekdays(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    all_features = run_sql(data_dir, TIME_FEATURES_SQL)
    unobserved_days = [
        name
        for name in all_features.column_names[-7:]
        if not any(all_features[name].to_pylist())
    ]
    assert bool(unobserved_days) == (tables == "awkward_tables")
    expected = all_features.drop_columns(
        ["hour_of_day", "hour_normalized", *unobserved_days]
    )
    assert_same_table(one_hot_observed_days(spark, data_dir), expected)


def test_statistics_include_duplicates_and_use_product_master_attributes(spark):
    events_df = events(
        spark, {}, {}, {"product_id": "p2"}, {"product_id": "p3"}, {"event_time": None}
    )
    features_df = prepare_features(
        events_df, master(spark, ("p1", "a", "A", 10.0), ("p2", "", None, 30.0))
    )
    assert features_df.schema.simpleString() == FEATURE_SCHEMA.simpleString()
    assert rows(features_df, "product_id", *FEATURE_SCHEMA.names[5:11]) == [
        ("p1", "a", 0.5, "A", 0.5, 10.0, 0.0),
        ("p2", "", 0.25, "unknown", 0.5, 30.0, 1.0),
        ("p3", "unknown", 0.25, "unknown", 0.5, 10.0, 0.0),
    ]


def test_fitted_encodings_map_unseen_categories_to_zero_and_do_not_clip(spark):
    products_df = master(
        spark, ("p1", "a", "A", 10.0), ("p2", "a", "B", 20.0), ("p3", "c", "A", 40.0)
    )
    fitted_encodings = FeatureRun(
        events(spark, {}, {"product_id": "p2"}), products_df
    ).encodings
    new_events_df = events(spark, {"product_id": "p3"}, {"product_id": "new"})
    encoded_df = FeatureEncoder(fitted_encodings, products_df).features(new_events_df)
    assert rows(encoded_df, *FEATURE_SCHEMA.names[5:11]) == [
        ("c", 0.0, "A", 0.5, 40.0, 3.0),
        ("unknown", 0.0, "unknown", 0.0, 15.0, 0.5),
    ]


def test_enrichment_rejects_duplicate_join_keys(spark):
    with pytest.raises(ValueError, match="Product id None is repeated"):
        enrich_events(events(spark, {}), master(spark, *[(None, "a", "A", 1.0)] * 2))


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="from the events: event_type, user_id"):
        enrich_events(events(spark).drop("user_id", "event_type"), master(spark))
    with pytest.raises(ValueError, match="from the products: brand"):
        prepare_features(events(spark), master(spark).drop("brand"))


def test_run_without_prices_reports_counts_but_fails_encoding(spark):
    run = FeatureRun(events(spark, {}), master(spark, ("p1", "a", "A", None)))
    assert (run.counts().imputed_rows, run.counts().median_price) == (1, None)
    assert charts.price_density(run).isEmpty()
    price_dependent_charts = (
        charts.feature_summary,
        charts.price_histogram,
        charts.feature_correlations,
    )
    for build_output in (FeatureRun.features, *price_dependent_charts):
        with pytest.raises(ValueError, match="No row has a readable price"):
            build_output(run)


def test_histogram_includes_max_value_in_last_bin(spark):
    bins = rows(
        explore.histogram(make_numeric_df(spark, 0, 50, None, math.nan, math.inf), "x")
    )
    assert [bins[0], bins[-1]] == [(0, 0, 1, 1), (49, 49, 50, 1)]
    assert [count for *_, count in bins[1:-1]] == [0] * 48


def test_constant_column_has_one_bin_and_no_density_or_correlation(spark):
    constant_df = spark.range(999, numPartitions=7).withColumn("x", lit(0.1))
    assert rows(
        explore.histogram(constant_df, "x").filter("event_count > 0"), "bin"
    ) == [(25,)]
    assert explore.density_curve(constant_df, "x").isEmpty()
    assert rows(explore.correlation_matrix(constant_df, ["id", "x"])) == [
        ("id", "id", 1.0),
        ("id", "x", None),
        ("x", "id", None),
        ("x", "x", None),
    ]


def test_density_curve_matches_direct_gaussian_kde(spark):
    xs = np.append(np.random.default_rng(0).lognormal(size=3000), 4000) + 1e6
    grid = np.linspace(xs.min(), xs.max(), 200)
    bandwidth = xs.std(ddof=1) * len(xs) ** -0.2
    kernel_sums = np.exp(-(((grid[:, None] - xs) / bandwidth) ** 2) / 2).sum(axis=1)
    heights = kernel_sums * np.ptp(xs) / (50 * bandwidth * math.sqrt(2 * math.pi))
    curve = np.array(
        rows(explore.density_curve(make_numeric_df(spark, *xs, math.inf), "x"))
    )
    np.testing.assert_allclose(
        curve, np.c_[range(200), grid, heights], rtol=1e-8, atol=1e-12
    )


def test_correlations_use_pairwise_complete_rows(spark):
    input_df = table(
        spark,
        "a int, b int, c int",
        (1, 2, None),
        (2, 1, 5),
        (4, 9, 3),
        (None, 4, 4),
        (9, 3, 1),
    )
    actual = [
        r for _, _, r in rows(explore.correlation_matrix(input_df, ["a", "b", "c"]))
    ]
    np.testing.assert_allclose(actual, input_df.toPandas().corr().to_numpy().ravel())


def test_all_hours_are_listed_and_category_ties_break_by_name(spark):
    events_df = events(
        spark, {"category_code": "b"}, {"category_code": "B"}, {"category_code": "a"}
    )
    assert rows(explore.hourly_activity(events_df)) == [
        (hour, 3 * (hour == 12)) for hour in range(24)
    ]
    assert rows(explore.top_categories(events_df, k=2)) == [(1, "B", 1), (2, "a", 1)]
