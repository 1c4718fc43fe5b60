"""Item-to-item recommendations, with popularity as a tie-breaker and fallback.

Two products are similar if users often interact with one shortly after the other. A product's score
for a user is the weighted sum of its similarities to the products the user has seen, plus a
popularity bonus. Only products similar to a seen product and the most popular unseen products can
score highest, so those are the only candidates and the cost scales linearly with the history.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
)

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.times import hour_start
from clickmill.operators.behaviour import (
    filter_attributed_events,
    user_product_interactions,
)
from clickmill.operators.frames import expand_rows, union_batches
from clickmill.operators.joins import Dimension, anti_join, lookup_join
from clickmill.operators.ranking import add_row_index, get_top_k_per_group
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently

# A product with 100% of the interactions would get a bonus worth this many perfect similarities.
POPULARITY_BONUS = 20.0

# Lookahead window size for co-occurring pairs, and number of similar products kept per product.
_STEPS_AHEAD, _SIMILAR = 4, 10

_PAIR_KEYS = ("user_id", "product_id")


@dataclass(frozen=True)
class HitRates:
    """Share of users with a hit, among those who later interacted with an unseen product."""

    test_users: int
    recommended: float | None
    most_popular: float | None


class Recommender:
    """Recommends the top ``k`` unseen products per user. Both are drawn from ``history``."""

    def __init__(
        self,
        history: DataFrame,
        k: int = 10,
        weights: Mapping[str, int] = EVENT_WEIGHTS,
    ):
        interactions = user_product_interactions(history, weights).select(
            *_PAIR_KEYS, "total_weight"
        )
        self._k = k
        self._neighbours, _ = run_concurrently(
            history.sparkSession,
            lambda: checkpoint(_neighbours(history)),
            lambda: self._rank_by_popularity(interactions),
        )

    def recommend(self) -> DataFrame:
        """Return each user's top k products by ``score``; fewer only if fewer are available."""
        enriched = self._similar().add_to(self._met, spread_by="user_id")
        similar = enriched.select("*", inline("similar"))
        weighted_similarity = "similarity * log1p(total_weight) AS vote"
        contributions = similar.selectExpr(
            "user_id", "related_id AS product_id", "share", weighted_similarity
        )
        # Aggregate seen products with the candidates to exclude them without another shuffle.
        seen = self._met.select(*_PAIR_KEYS, lit(True).alias("met"))
        candidates = (
            union_batches(contributions, self._popular, seen)
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("vote"), F.max("share"), F.max("met"))
            .toDF(*_PAIR_KEYS, "votes", "share", "met")
            .filter(col("met").isNull())
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        score = F.round(coalesce("votes", lit(0)) + POPULARITY_BONUS * col("share"), 12)
        return self._best(candidates.withColumn("score", score))

    def most_popular(self) -> DataFrame:
        """Return the popularity baseline: each user's top unseen products by user count."""
        unseen = anti_join(self._popular, self._met, *_PAIR_KEYS)
        return self._best(unseen.withColumnRenamed("share", "score"))

    def hit_rates(self, recommendations: DataFrame, holdout: DataFrame) -> HitRates:
        """Evaluate ``recommendations`` and the popularity baseline on later ``holdout`` events."""
        holdout = filter_attributed_events(holdout).select(*_PAIR_KEYS)
        unseen = anti_join(holdout.distinct(), self._met, *_PAIR_KEYS)
        unseen = (
            self._shelf.add_to(unseen, holdout)
            .dropna(subset="share")
            .select(*_PAIR_KEYS)
        )
        predictions = {
            "recommended": recommendations,
            "most_popular": self.most_popular(),
        }
        for name, products in predictions.items():
            unseen = lookup_join(
                unseen, products.select(*_PAIR_KEYS, lit(1).alias(name)), *_PAIR_KEYS
            )
        user_hits = (
            unseen.fillna(0)
            .groupBy("user_id")
            .agg(*[F.max(name).alias(name) for name in predictions])
        )
        user_hits = user_hits.join(
            self._met.select("user_id").distinct(), "user_id", "left_semi"
        )
        return HitRates(*user_hits.agg(count("*"), *map(avg, predictions)).first())

    def _rank_by_popularity(self, interactions: DataFrame) -> None:
        self._met = checkpoint(interactions)
        user_count = count("*").alias("users")
        share = (count("*") / max(self._met.count(), 1)).alias("share")
        popularity = self._met.groupBy("product_id").agg(user_count, share)
        self._shelf = Dimension.measured(popularity, "product_id")
        ranking = add_row_index(
            self._shelf.table, [desc("users"), "product_id"], "position"
        )
        # Take enough popular products per user to leave k after the seen ones are excluded.
        seen_counts = self._met.groupBy("user_id").count()
        positions = expand_rows(seen_counts, col("count") + self._k, "position")
        candidates = Dimension.measured(ranking, "position").add_to(
            positions, spread_by="user_id"
        )
        self._popular = candidates.select(*_PAIR_KEYS, "share").dropna()

    def _similar(self) -> Dimension:
        """Build a lookup of each product's ``similar`` products and their popularity ``share``."""
        related_dim = self._shelf.renamed(product_id="related_id", users="others")
        pairs = self._shelf.add_to(self._neighbours).drop("share")
        similarity = expr("shared / sqrt(double(users) * others) AS similarity")
        similar = collect_list(struct("related_id", similarity, "share")).alias(
            "similar"
        )
        lookup = (
            related_dim.add_to(pairs, self._neighbours)
            .groupBy("product_id")
            .agg(similar)
        )
        return Dimension.measured(lookup, "product_id")

    def _best(self, scores: DataFrame) -> DataFrame:
        ranked = get_top_k_per_group(
            scores, ["user_id"], [desc("score"), "product_id"], self._k
        )
        return ranked.select("user_id", "rank", "product_id", "score")


def _neighbours(history: DataFrame) -> DataFrame:
    """Return the products most often seen just before or after each product within a clock hour.

    Each interaction yields a bounded number of pairs, and each sort covers at most one user-hour.
    """
    hour = hour_start(col("event_time")).alias("hour")
    first_seen = (
        filter_attributed_events(history)
        .groupBy(*_PAIR_KEYS, hour)
        .agg(F.min("event_time").alias("at"))
    )
    window = Window.partitionBy("user_id", "hour").orderBy("at", "product_id")
    next_products = [
        lead("product_id", offset).over(window) for offset in range(1, _STEPS_AHEAD + 1)
    ]
    pairs = first_seen.select(
        "product_id", array_compact(array(*next_products)).alias("ahead")
    )
    pairs = pairs.select("product_id", explode("ahead").alias("next"))
    symmetric_pairs = pairs.selectExpr("stack(2, product_id, next, next, product_id)")
    counts = (
        symmetric_pairs.groupBy("col0", "col1")
        .count()
        .toDF("product_id", "related_id", "shared")
    )
    return get_top_k_per_group(
        counts, ["product_id"], [desc("shared"), "related_id"], _SIMILAR
    )
