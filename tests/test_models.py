"""Test the models against brute-force reference results and held-out data."""

import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from clickmill.models import kd_tree, purchases
from clickmill.models.cells import SpatialPartitioner
from clickmill.models.embeddings import Training, train_embeddings
from clickmill.models.neighbors import nearest_products
from clickmill.models.points import AXES
from clickmill.models.recommend import Recommender
from clickmill.models.related import related_products
from clickmill.models.segments import cluster_products, refine_centers
from clickmill.plans import modelling
from clickmill.queries import behaviour
from clickmill.queries.features import PREPARE_FEATURES_SQL
from clickmill.queries.tables import LAST_WEEK_START, build_feature_run, load, path
from tests.builders import events, rows, table, values
from tests.compare import assert_same_table, run_sql

POINTS_SCHEMA = "product_id string, " + ", ".join(f"{axis} double" for axis in AXES)


@pytest.fixture(params=["small_tables", "medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def expected_points(tables_dir: str) -> pd.DataFrame:
    features = run_sql(tables_dir, PREPARE_FEATURES_SQL).to_pandas()
    return features.groupby("product_id")[list(AXES)].first()


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    num_pos = labels.sum()
    return (ranks[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * (~labels).sum()
    )


def sessions_as_events(spark, sessions):
    return events(
        spark,
        *[
            {"user_session": f"s{i}", "product_id": product}
            for i, products in enumerate(sessions)
            for product in products
        ],
    )


@pytest.mark.parametrize(
    "seed, short_session, k", [(1, 1, 3), (2, 4, 2), (3, 8, 3), (4, 30, 10)]
)
def test_related_products_are_exact_with_long_sessions(spark, seed, short_session, k):
    rng = random.Random(seed)
    catalogue = [f"p{i}" for i in range(150)]
    weights = [1 / (1 + rank) for rank in range(150)]
    sessions = [
        set(rng.choices(catalogue, weights, k=rng.randint(1, 6))) for _ in range(500)
    ]
    sessions += [set(rng.sample(catalogue, rng.randint(9, 20))) for _ in range(20)]
    sessions += [
        {*catalogue[: rng.randint(20, 150)], *map(str, range(200))} for _ in range(3)
    ]

    pair_counts = Counter(
        pair for session in sessions for pair in permutations(session, 2)
    )
    expected, ranks = [], Counter()
    for (product, related), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[product] += 1
        expected += [(product, ranks[product], related, count)] * (ranks[product] <= k)

    actual = related_products(
        sessions_as_events(spark, sessions), k, short_session, block=40
    )
    assert rows(actual.drop("similarity")) == sorted(expected)


def test_full_catalogue_sessions_avoid_pairwise_expansion(spark):
    # Generating all product pairs would produce 20 billion rows.
    crawler_df = spark.range(200_000).selectExpr(
        "1L AS user_id",
        "string(id DIV 100000) AS user_session",
        "format_string('p%06d', id % 100000) AS product_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_time",
    )
    actual = (
        related_products(crawler_df, k=2)
        .groupBy("related_id", "shared_sessions")
        .count()
    )
    assert rows(actual) == [
        ("p000000", 2, 99_999),
        ("p000001", 2, 99_999),
        ("p000002", 2, 2),
    ]


def assert_exact_neighbors(
    actual: pd.DataFrame, points: pd.DataFrame, k: int = 5
) -> None:
    coordinates = points.to_numpy()
    k = min(k, len(points) - 1)
    distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2)
    np.fill_diagonal(distances, np.inf)
    src, dst = (
        points.index.get_indexer(actual[name]) for name in ("product_id", "neighbor_id")
    )
    assert (
        len(set(zip(src, dst))) == len(set(zip(src, actual["rank"]))) == len(points) * k
    )
    np.testing.assert_allclose(actual.distance, distances[src, dst], atol=1e-12)
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[src, actual["rank"] - 1], atol=1e-12
    )


def test_nearest_products_match_brute_force(spark, tables):
    assert_exact_neighbors(
        behaviour.nearest_products(spark, tables).toPandas(), expected_points(tables)
    )


@pytest.mark.parametrize("size", [2, 6, 7, 2400])
def test_nearest_products_are_exact_across_cells_with_duplicate_points(spark, size):
    rng = np.random.default_rng(size)
    coordinates = np.c_[
        rng.lognormal(-6, 2, size),
        rng.choice([0.01, 0.0101, 0.3], size),
        rng.zipf(2, size) / 1e4,
    ]
    coordinates[: size // 3] = coordinates[0]
    points = pd.DataFrame(coordinates, [f"p{i}" for i in range(size)])
    actual = nearest_products(
        table(spark, POINTS_SCHEMA, *points.itertuples()), cell_size=60
    )
    assert_exact_neighbors(actual.toPandas(), points)


def test_cell_size_is_bounded_when_partitioning_needs_multiple_trees(spark):
    coordinates = np.random.default_rng(0).lognormal(0, 2, (1500, 3))
    points = pd.DataFrame(coordinates, map(str, range(1500)))
    df = table(spark, POINTS_SCHEMA, *points.itertuples())
    sizes = values(
        SpatialPartitioner(df, 6, size=50, per_tree=4).placed.groupBy("cell").count(),
        "count",
    )
    assert sum(sizes) == 1500 and 6 <= min(sizes) and max(sizes) <= 100
    actual = nearest_products(df, cell_size=50, cells_per_tree=4)
    assert_exact_neighbors(actual.toPandas(), points)


@pytest.mark.parametrize("products", [[], [("p1", 0.0, 1.0, 1.0)]])
def test_fewer_than_two_products_yield_no_neighbors(spark, products):
    assert nearest_products(table(spark, POINTS_SCHEMA, *products)).isEmpty()


def test_kd_tree_search_is_exact_with_tied_distances():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 12, (1500, 3)) / 10
    queries = rng.integers(-5, 30, (5000, 3)) / 20
    distance_matrix = np.linalg.norm(queries[:, None] - points, axis=2)
    indexes, distances = kd_tree.nearest(queries, points, 6)
    np.testing.assert_allclose(distances, np.sort(distance_matrix)[:, :6])
    np.testing.assert_allclose(
        distances, np.take_along_axis(distance_matrix, indexes, axis=1)
    )


def points_along_price_axis(size: int, brand: float) -> np.ndarray:
    return np.c_[np.linspace(0, 0.01, size), np.zeros(size), np.full(size, brand)]


def test_kd_tree_search_memory_is_bounded_for_distant_queries():
    points = points_along_price_axis(2000, brand=0.1)
    queries = points_along_price_axis(2000, brand=0.2)
    tracemalloc.start()
    try:
        indexes, distances = kd_tree.nearest(queries, points, 6)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    distance_matrix = np.linalg.norm(queries[:, None] - points, axis=2)
    np.testing.assert_array_equal(
        indexes, np.argsort(distance_matrix, kind="stable")[:, :6]
    )
    np.testing.assert_array_equal(distances, np.sort(distance_matrix)[:, :6])


@pytest.mark.parametrize(
    "other_brand, radius", [(0.75, 0.01), (np.nextafter(0.5, 1), 0.0)]
)
def test_radius_search_excludes_adjacent_brand_cell(other_brand, radius):
    points = np.repeat([[0.0, 0.0, 0.5], [0.0, 0.0, other_brand]], 100, axis=0)
    indexes, cell_ids = kd_tree.KdTree(points, 6, 100).cells_near(
        points, np.full(200, radius)
    )
    assert sorted(indexes) == list(range(200))
    assert sorted(Counter(cell_ids).values()) == [100, 100]


def test_hot_cell_queries_are_split_into_small_groups_with_all_candidates(spark):
    def make_points(coordinates):
        return table(
            spark,
            POINTS_SCHEMA,
            *[(str(n), *point) for n, point in enumerate(coordinates)],
        )

    def count_group_rows(queries, candidates):
        return pd.DataFrame({"guests": [len(queries)], "residents": [len(candidates)]})

    partitioner = SpatialPartitioner(
        make_points(points_along_price_axis(40, brand=0.1)), 6, size=50
    )
    queries_df = partitioner.near(
        make_points(points_along_price_axis(3000, brand=0.2)).withColumn(
            "distance", lit(1.0)
        )
    )
    groups = partitioner.with_residents(queries_df).applyInPandas(
        count_group_rows, "guests int, residents int"
    )
    groups = groups.toPandas()
    assert groups.guests.sum() == 3000 and groups.guests.max() <= 150
    assert set(groups.residents) == {40}


def test_clustering_converges(spark, tables):
    points = expected_points(tables)
    actual = behaviour.cluster_products(spark, tables).toPandas()
    actual = actual.set_index("product_id").sort_index()
    assert list(actual.index) == list(points.index) and set(actual.cluster) == set(
        range(8)
    )
    coordinates = points.to_numpy()
    centers = np.stack(actual.groupby("cluster").center.first())
    distance_to_center = np.linalg.norm(coordinates - np.stack(actual.center), axis=1)
    assert (
        distance_to_center
        <= np.linalg.norm(coordinates[:, None] - centers, axis=2).min(1) + 1e-9
    ).all()
    assert (
        np.linalg.norm(points.groupby(actual.cluster).mean() - centers, axis=1).max()
        <= 0.005
    )
    assert (distance_to_center**2).sum() <= (
        (coordinates - coordinates.mean(0)) ** 2
    ).sum() / 2


def test_clusters_do_not_depend_on_partitioning(spark):
    coordinates = np.random.default_rng(1).random((300, 3))
    points = table(
        spark, POINTS_SCHEMA, *[(str(n), *point) for n, point in enumerate(coordinates)]
    )
    first, second = (
        cluster_products(points.repartition(num_partitions), seed=3)
        for num_partitions in (1, 5)
    )
    assert rows(first, "product_id", "cluster") == rows(second, "product_id", "cluster")


def test_empty_cluster_centers_are_reinitialised(spark):
    points = table(
        spark, POINTS_SCHEMA, *[("", x, 0.0, 0.0) for x in (0.0, 0.1, 0.5, 0.9, 1.0)]
    )
    initial_centers = [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [9.0, 9.0, 9.0]]
    centers = refine_centers(points.withColumn("count", lit(1)), initial_centers)
    np.testing.assert_allclose(centers, [[0.05, 0, 0], [0.5, 0, 0], [0.95, 0, 0]])


def test_clustering_handles_fewer_points_than_clusters(spark):
    points = table(
        spark,
        POINTS_SCHEMA,
        ("a", 1.0, 0.0, 0.0),
        ("b", 0.0, 0.0, 0.0),
        ("c", 1.0, 0.0, 0.0),
    )
    actual = cluster_products(points, 0)
    assert rows(actual, "product_id", "cluster") == [("a", 1), ("b", 0), ("c", 1)]
    assert cluster_products(points.limit(0), 0).isEmpty()


def assert_embeddings_rank_interacted_products_first(
    embeddings, tables_dir: str
) -> None:
    pairs = run_sql(tables_dir, behaviour.USER_PRODUCT_INTERACTIONS_SQL).to_pandas()
    interacted = pd.crosstab(pairs.user_id.astype(str), pairs.product_id) > 0
    vectors = embeddings.toPandas().set_index(["kind", "entity_id"]).embedding
    assert vectors.index.is_unique
    user_vectors = np.stack(vectors["user"][interacted.index])
    product_vectors = np.stack(vectors["product"][interacted.columns])
    assert (
        len(vectors) == sum(interacted.shape)
        and user_vectors.shape[1] == product_vectors.shape[1] == 16
    )
    scores = user_vectors @ product_vectors.T
    popularity = interacted.sum().to_numpy()
    assert np.isfinite(scores).all()
    eval_users = [
        (score, labels)
        for score, labels in zip(scores, interacted.to_numpy())
        if not labels.all()
    ]
    model_auc = np.mean([area_under_roc(score, labels) for score, labels in eval_users])
    assert model_auc >= max(
        0.8, np.mean([area_under_roc(popularity, labels) for _, labels in eval_users])
    )


def test_embeddings_rank_interacted_products_first(spark, tables):
    assert_embeddings_rank_interacted_products_first(
        behaviour.train_embeddings(spark, tables), tables
    )


def test_embeddings_with_sharded_hot_users_and_products(spark, medium_tables):
    interactions = behaviour.user_product_interactions(spark, medium_tables)
    embeddings = train_embeddings(interactions, Training(seed=1, partners_per_shard=40))
    assert_embeddings_rank_interacted_products_first(embeddings, medium_tables)
    assert train_embeddings(interactions.limit(0), Training(seed=1)).isEmpty()


def products_by_user(tables_dir: str, comparison: str) -> dict[int, set]:
    result = run_sql(
        tables_dir,
        f"""
        SELECT user_id, list(product_id) AS products FROM event_extract
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL
            AND event_time {comparison} '{LAST_WEEK_START}' GROUP BY user_id""",
    )
    return {row["user_id"]: set(row["products"]) for row in result.to_pylist()}


def test_recommends_up_to_ten_unseen_products_per_user(spark, tables):
    history = products_by_user(tables, "<")
    catalogue = set().union(*history.values())
    actual = behaviour.recommend_products(spark, tables).toPandas().sort_values("rank")
    assert set(actual.user_id) <= set(history) and np.isfinite(actual.score).all()
    for user, seen in history.items():
        user_recs = actual[actual.user_id == user]
        assert list(user_recs["rank"]) == list(
            range(1, min(10, len(catalogue - seen)) + 1)
        )
        assert (
            user_recs.product_id.is_unique
            and set(user_recs.product_id) <= catalogue - seen
        )
        assert user_recs.score.is_monotonic_decreasing


def test_recommendations_beat_popularity_baseline_on_held_out_week(
    spark, large_tables, folder
):
    source = path(large_tables, "event_extract")
    metrics = modelling.run_recommendations(spark, source, folder, LAST_WEEK_START)
    recommendations = pd.read_parquet(folder).groupby("user_id").product_id.agg(set)
    history = products_by_user(large_tables, "<")
    holdout = products_by_user(large_tables, ">=")
    user_counts = Counter(product for seen in history.values() for product in seen)
    ranked_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    hits = []
    for user, seen in history.items():
        if relevant := (holdout.get(user, set()) - seen) & user_counts.keys():
            popular = [
                product
                for product in ranked_products[: len(seen) + 10]
                if product not in seen
            ][:10]
            hits.append(
                (bool(relevant & recommendations[user]), bool(relevant & set(popular)))
            )
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert (
        metrics.test_users == len(hits) >= 1000 and model_hit_rate > baseline_hit_rate
    )
    assert (metrics.recommended, metrics.most_popular) == pytest.approx(
        (model_hit_rate, baseline_hit_rate)
    )


def test_held_out_events_do_not_affect_recommendations(spark, small_tables):
    history = load(spark, small_tables, "event_extract").filter(
        f"event_time < '{LAST_WEEK_START}'"
    )
    expected = Recommender(history).recommend()
    assert_same_table(behaviour.recommend_products(spark, small_tables), expected)


def test_purchase_model_scores_exactly_the_last_week_sessions(spark, tables):
    expected = run_sql(
        tables,
        f"""
        SELECT user_id, user_session, count(*) FILTER (event_type = 'purchase') > 0 AS bought
        FROM ({PREPARE_FEATURES_SQL}) WHERE user_id IS NOT NULL AND user_session <> '' GROUP BY ALL
        HAVING min(event_time) FILTER (event_type IS DISTINCT FROM 'purchase') >= '{LAST_WEEK_START}'""",
    )
    scores = behaviour.session_purchase_model(spark, tables)
    assert_same_table(scores.drop("probability"), expected)
    assert all(0 <= probability <= 1 for probability in values(scores, "probability"))


def test_purchase_model_is_accurate_and_reproduces_scores_after_reload(
    spark, medium_tables, folder
):
    features_path = f"{folder}/features"
    model_path = f"{folder}/model"
    build_feature_run(spark, medium_tables).features().write.parquet(features_path)
    metrics = modelling.run_purchase_training(
        spark, features_path, model_path, f"{folder}/week", LAST_WEEK_START
    )
    holdout = pd.read_parquet(f"{folder}/week")
    auc = area_under_roc(holdout.probability, holdout.bought.to_numpy())
    assert auc >= 0.8 and abs(holdout.probability.mean() - holdout.bought.mean()) <= 0.1
    assert metrics.sessions == len(holdout) and metrics.area_under_roc == pytest.approx(
        auc, abs=1e-3
    )

    modelling.run_purchase_scoring(spark, features_path, model_path, f"{folder}/all")
    rescored = holdout.merge(
        pd.read_parquet(f"{folder}/all"), "left", ["user_id", "user_session"]
    )
    np.testing.assert_allclose(rescored.probability_x, rescored.probability_y)


def test_training_without_purchases_predicts_zero_probability(
    spark, small_tables, folder
):
    browsing_df = (
        build_feature_run(spark, small_tables)
        .features()
        .filter("event_type <> 'purchase'")
    )
    metrics = modelling.train_and_score(
        browsing_df, f"{folder}/model", f"{folder}/week", LAST_WEEK_START
    )
    assert metrics.area_under_roc is None
    assert set(pd.read_parquet(f"{folder}/week").probability) == {0}


def test_purchases_do_not_leak_into_session_features(spark, small_tables):
    features_df = build_feature_run(spark, small_tables).features()
    browsing_df = features_df.filter(~col("event_type").eqNullSafe("purchase"))
    with_purchases, without_purchases = (
        sorted(purchases.build_session_features(df).collect())
        for df in (features_df, browsing_df)
    )
    assert any(session.bought for session in with_purchases)
    for actual, expected in zip(with_purchases, without_purchases, strict=True):
        assert actual.start == expected.start and np.allclose(
            actual.features, expected.features
        )
