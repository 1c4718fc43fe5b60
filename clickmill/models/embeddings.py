"""User and product embeddings, trained with alternating least squares (ALS) on implicit feedback.

The method is that of Hu, Koren and Volinsky (2008), as implemented in MLlib. MLlib solves each
vector in one task that holds all its interactions, which a hot key such as a best-seller or a
crawler would overload. Such an entity is trained as several shards. Its vector is then refitted on
all its interactions, using sums that Spark aggregates across tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from clickmill.operators.frames import union_batches
from clickmill.operators.joins import Dimension
from clickmill.operators.ranking import add_row_index
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently

_OPPOSITE_KEY = {"user_id": "product_id", "product_id": "user_id"}
_PAIRS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Training:
    """ALS training settings. A user-product pair's confidence is 1 + alpha * ln(1 + weight)."""

    seed: int
    dimensions: int = 16
    iterations: int = 8
    alpha: float = 10.0
    regularization: float = 0.05
    partners_per_shard: int = 1_000_000


def train_embeddings(interactions: DataFrame, config: Training) -> DataFrame:
    """Train an ``embedding`` per user and product in ``interactions``, keyed by kind and entity_id.

    The dot product of a user's and a product's embedding increases with the user's interest.
    """
    strength = log1p("total_weight").alias("strength")
    pairs = checkpoint(interactions.select(*_OPPOSITE_KEY, strength))
    n_pairs = pairs.count()
    if n_pairs == 0:
        return pairs.selectExpr(
            "'' AS kind", "'' AS entity_id", "array(0F) AS embedding"
        )

    user_shards, product_shards = run_concurrently(
        pairs.sparkSession,
        lambda: _build_shard_index(pairs, "user_id", config),
        lambda: _build_shard_index(pairs, "product_id", config),
    )
    ratings = pairs
    for key, shards in (("user_id", user_shards), ("product_id", product_shards)):
        ratings = _with_shard_index(ratings, shards, key, pairs)
    n_blocks = max(math.ceil(n_pairs / _PAIRS_PER_BLOCK), 4)
    model = ALS(
        userCol="user_id_index",
        itemCol="product_id_index",
        ratingCol="strength",
        implicitPrefs=True,
        rank=config.dimensions,
        maxIter=config.iterations,
        alpha=config.alpha,
        regParam=config.regularization,
        seed=config.seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    ).fit(ratings)

    vectors = {
        "user_id": _merge_shards(user_shards, model.userFactors, "user_id", config),
        "product_id": _merge_shards(
            product_shards, model.itemFactors, "product_id", config
        ),
    }
    for key, opposite_key in _OPPOSITE_KEY.items():
        hot_keys = vectors[key].filter("shards > 1").select(key, "shards")
        if n_pairs > config.partners_per_shard and not hot_keys.isEmpty():
            hot_pairs = (
                Dimension.measured(hot_keys, key).add_to(pairs).dropna().drop("shards")
            )
            refitted = _solve_least_squares(
                checkpoint(hot_pairs), vectors[opposite_key], key, config
            )
            vectors[key] = checkpoint(
                union_batches(vectors[key].filter("shards = 1"), refitted)
            )
    return union_batches(*[_format_embeddings(df, key) for key, df in vectors.items()])


def _format_embeddings(vectors: DataFrame, key: str) -> DataFrame:
    kind = lit(key.removesuffix("_id")).alias("kind")
    return vectors.select(kind, col(key).cast("string").alias("entity_id"), "embedding")


def _build_shard_index(pairs: DataFrame, key: str, config: Training) -> DataFrame:
    """Return one row per entity shard, with the dense 32-bit index that MLlib requires."""
    n_shards = ceil(count("*") / config.partners_per_shard).alias("shards")
    entities = pairs.groupBy(key).agg(n_shards)
    shards = entities.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    indexed = add_row_index(shards, [key, "shard"], "id")
    return checkpoint(indexed.withColumn("id", col("id").cast("int")))


def _with_shard_index(
    ratings: DataFrame, shards: DataFrame, key: str, pairs: DataFrame
) -> DataFrame:
    """Add the shard index for ``key`` to ``ratings``, which is derived from ``pairs``."""
    first_shards = Dimension.measured(shards.filter("shard = 0").drop("shard"), key)
    index = col("id") + pmod(xxhash64(_OPPOSITE_KEY[key]), "shards").cast("int")
    joined = first_shards.add_to(ratings, pairs, spread_by=_OPPOSITE_KEY[key])
    return joined.withColumn(f"{key}_index", index).drop("id", "shards")


def _merge_shards(
    shards: DataFrame, factors: DataFrame, key: str, config: Training
) -> DataFrame:
    """Average each entity's shard vectors into one embedding."""
    mean_sql = ", ".join(f"float(avg(features[{i}]))" for i in range(config.dimensions))
    grouped = shards.join(factors, "id").groupBy(key, "shards")
    return checkpoint(grouped.agg(expr(f"array({mean_sql})").alias("embedding")))


def _solve_least_squares(
    pairs: DataFrame, fixed_factors: DataFrame, key: str, config: Training
) -> DataFrame:
    """Run one least-squares step for the entities in ``pairs``, holding the other side fixed."""
    dimensions = config.dimensions
    regularization = config.regularization

    def sum_gram_row(weight: Column) -> Column:
        terms = [
            F.sum(weight * col("x") * col("embedding")[j]) for j in range(dimensions)
        ]
        return array(*terms).alias("row")

    def explode_embedding(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode("embedding").alias("i", "x"))

    gram_rows = (
        explode_embedding(fixed_factors)
        .groupBy("i")
        .agg(sum_gram_row(lit(1.0)))
        .collect()
    )
    gram = np.array([row for _, row in sorted(gram_rows)])

    def solve(equations: pd.DataFrame) -> pd.DataFrame:
        equations = equations.sort_values("i")
        ridge = regularization * equations["partners"].iloc[0] * np.eye(dimensions)
        vector = np.linalg.solve(
            gram + np.stack(equations["row"]) + ridge, equations["target"]
        )
        return pd.DataFrame(
            {key: equations[key].iloc[:1], "embedding": [vector.astype("float32")]}
        )

    extra_confidence = config.alpha * col("strength")
    return (
        explode_embedding(
            Dimension.measured(fixed_factors, _OPPOSITE_KEY[key]).add_to(pairs)
        )
        .groupBy(key, "i")
        .agg(
            sum_gram_row(extra_confidence),
            F.sum((1 + extra_confidence) * col("x")).alias("target"),
            count("*").alias("partners"),
        )
        .groupBy(key)
        .applyInPandas(
            solve, f"{key} {dict(pairs.dtypes)[key]}, embedding array<float>"
        )
    )
