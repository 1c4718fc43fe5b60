"""Modelling jobs. Each reads the feature table or events and writes its results as Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.times import instant
from clickmill.models import purchases
from clickmill.models.embeddings import Training, train_embeddings
from clickmill.models.neighbors import nearest_products
from clickmill.models.points import product_points
from clickmill.models.recommend import HitRates, Recommender
from clickmill.models.related import related_products
from clickmill.models.segments import cluster_products
from clickmill.operators.behaviour import user_product_interactions
from clickmill.operators.parsing import conform_to_schema
from clickmill.schemas import EVENT_SCHEMA
from clickmill.scratch import checkpoint
from clickmill.sources import files
from clickmill.sources.inputs import read_events, read_features
from clickmill.sources.parquet_files import write_parquet
from clickmill.sources.versions import VersionStore


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics for the purchase model on the scored sessions."""

    sessions: int
    area_under_roc: float | None


def run_related_products(
    spark: SparkSession, events: str, output: str, k: int = 10
) -> DataFrame:
    """Write each product's top ``k`` related products by session co-occurrence."""
    files.require_no_overlap(spark, output, events)
    return write_parquet(
        related_products(
            conform_to_schema(read_events(spark, events), EVENT_SCHEMA), k
        ),
        output,
    )


def run_nearest_products(
    spark: SparkSession, features: str, output: str, k: int = 5
) -> DataFrame:
    """Write each product's ``k`` nearest neighbors in the scaled feature space."""
    files.require_no_overlap(spark, output, features)
    points = checkpoint(product_points(read_features(spark, features)))
    return write_parquet(nearest_products(points, k), output)


def run_product_segments(
    spark: SparkSession, features: str, output: str, seed: int, k: int = 8
) -> DataFrame:
    """Cluster products by price, category frequency and brand frequency, and write the segments."""
    files.require_no_overlap(spark, output, features)
    points = product_points(read_features(spark, features))
    return write_parquet(cluster_products(points, seed, k), output)


def run_embeddings(
    spark: SparkSession,
    events: str,
    output: str,
    seed: int,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Train embeddings on weighted interactions and write the "users" and "products" tables."""
    output_paths = {kind: f"{output}/{kind}s" for kind in ("user", "product")}
    for path in output_paths.values():
        files.require_no_overlap(spark, path, events)
    interactions = user_product_interactions(read_events(spark, events), weights)
    embeddings = train_embeddings(interactions, Training(seed))
    users, products = (
        write_parquet(embeddings.filter(col("kind") == kind), path)
        for kind, path in output_paths.items()
    )
    return users.union(products)


def run_recommendations(
    spark: SparkSession,
    events: str,
    output: str,
    until: datetime,
    k: int = 10,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> HitRates:
    """Train on events before ``until`` and write recommendations of unseen products per user.

    Returns the hit rate on the held-out later events, along with that of a popularity baseline.
    """
    files.require_no_overlap(spark, output, events)
    events_df = conform_to_schema(read_events(spark, events), EVENT_SCHEMA)
    is_train = col("event_time") < instant(until)
    recommender = Recommender(events_df.filter(is_train), k, weights)
    recommendations = write_parquet(recommender.recommend(), output)
    return recommender.hit_rates(recommendations, events_df.filter(~is_train))


def run_purchase_training(
    spark: SparkSession, features: str, model: str, output: str, until: datetime
) -> ModelMetrics:
    """Train on sessions starting before ``until``, save the model and score the holdout set."""
    files.require_no_overlap(spark, output, features)
    return train_and_score(read_features(spark, features), model, output, until)


def train_and_score(
    features: DataFrame, model: str, output: str, until: datetime
) -> ModelMetrics:
    """Train, save and score as in ``run_purchase_training``, using a feature DataFrame."""
    sessions = checkpoint(purchases.build_session_features(features))
    is_train = col("start") < instant(until)
    fitted_model = purchases.train_purchase_model(sessions.filter(is_train))
    with VersionStore(features.sparkSession, model).next() as version_path:
        fitted_model.save(f"{version_path}/model")
    return _write_scores(model, sessions.filter(~is_train), output)


def run_purchase_scoring(
    spark: SparkSession, features: str, model: str, output: str
) -> ModelMetrics:
    """Score every session in a feature table with the latest saved purchase model."""
    files.require_no_overlap(spark, output, features)
    return _write_scores(
        model, purchases.build_session_features(read_features(spark, features)), output
    )


def _write_scores(model: str, sessions: DataFrame, output: str) -> ModelMetrics:
    version_path = VersionStore(sessions.sparkSession, model).current()
    if version_path is None:
        raise FileNotFoundError(f"No purchase model found at {model}")
    saved_model = LogisticRegressionModel.load(f"{version_path}/model")
    scores = write_parquet(purchases.score_sessions(saved_model, sessions), output)
    return ModelMetrics(scores.count(), purchases.area_under_roc(scores))
