"""Related products by session co-occurrence, counted exactly for sessions of any length.

A typical session has only a few products, so counting its pairs directly has a bounded cost per
row. A crawler session can contain the whole catalogue, so long sessions are never exploded into
pairs. Instead, each product stores its set of long sessions, and a pair can rank in two ways:

* It also co-occurs in short sessions. The intersection size of the two sets is added to that count.
* It ranks on long sessions alone. Products with identical sets form a *cohort*, of which only the
  first k + 1 can rank. These are compared block by block within tasks, which keep the top matches.

Comparisons are quadratic in the number of cohorts, but the rows shuffled or stored are not.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from clickmill.models import overlaps
from clickmill.operators.behaviour import filter_attributed_events
from clickmill.operators.cleaning import filter_nonempty_session
from clickmill.operators.frames import union_batches
from clickmill.operators.joins import Dimension, lookup_join
from clickmill.operators.ranking import add_row_index, get_top_k_per_group
from clickmill.scratch import checkpoint

# Pickle the overlaps module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(overlaps)

_PAIR_KEYS = ("product_id", "related_id")


def related_products(
    events: DataFrame, k: int = 10, short_session: int = 200, block: int = 2048
) -> DataFrame:
    """Return each product's top ``k`` co-occurring products, breaking ties by lowest ID.

    ``similarity`` is the cosine similarity of the two products' session sets. ``short_session`` is
    the maximum session size for direct pair counting, and ``block`` is the number of products a
    task compares at once. Both affect only performance, not the result.
    """
    valid_events = filter_nonempty_session(filter_attributed_events(events))
    session_key = struct("user_id", "user_session").alias("session")
    session_products = checkpoint(
        valid_events.select(session_key, "product_id").distinct()
    )
    long_sessions = (
        session_products.groupBy("session").count().filter(col("count") > short_session)
    )
    long_sessions = long_sessions.select(
        "session", monotonically_increasing_id().alias("long")
    )
    long_session_dim = Dimension.measured(long_sessions, "session")
    if long_session_dim.size:
        tagged = checkpoint(long_session_dim.add_to(session_products))
        pair_counts = checkpoint(
            _count_cooccurrences(tagged.filter(col("long").isNull()))
        )
        pair_counts = _add_long_sessions(
            pair_counts, tagged.dropna(subset="long"), k, block
        )
    else:
        pair_counts = _count_cooccurrences(session_products)

    session_counts = Dimension.measured(
        session_products.groupBy("product_id").count(), "product_id"
    )
    top_k = checkpoint(_best(pair_counts, k))
    enriched = session_counts.renamed(count="own").add_to(top_k)
    return (
        session_counts.renamed(product_id="related_id", count="other")
        .add_to(enriched, top_k)
        .selectExpr(
            "product_id",
            "rank",
            "related_id",
            "shared AS shared_sessions",
            "shared / sqrt(double(own) * other) AS similarity",
        )
    )


def _best(pair_counts: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_group(
        pair_counts, ["product_id"], [desc("shared"), "related_id"], k
    )


def _count_cooccurrences(session_products: DataFrame) -> DataFrame:
    """Count the sessions ``shared`` by each product pair. Sessions must be of bounded size."""
    return (
        session_products.groupBy("session")
        .agg(collect_list("product_id").alias("products"))
        .select(explode("products").alias("product_id"), "products")
        .select("product_id", explode("products").alias("related_id"))
        .filter("product_id <> related_id")
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("shared"))
    )


def _add_long_sessions(
    pair_counts: DataFrame, session_products: DataFrame, k: int, block: int
) -> DataFrame:
    """Add long sessions to the short-session ``pair_counts`` for pairs that can reach the top k."""
    short_top_k = checkpoint(_best(pair_counts, k))
    lower_bounds = short_top_k.filter(col("rank") == k).selectExpr(
        "product_id", "shared AS floor"
    )
    session_sets = session_products.groupBy("product_id").agg(
        sort_array(collect_list("long")).alias("members")
    )
    product_dim = Dimension.measured(
        lookup_join(session_sets, lower_bounds, "product_id").fillna({"floor": 0}),
        "product_id",
    )
    related_dim = product_dim.renamed(
        product_id="related_id", members="others", floor="other_floor"
    )

    # Prune pairs that cannot reach the product's k-th highest short-session count ("floor").
    candidates = product_dim.add_to(pair_counts).filter(
        "shared + array_size(members) >= floor"
    )
    combined_counts = (
        related_dim.add_to(candidates, pair_counts)
        .dropna(subset="others")
        .selectExpr(
            *_PAIR_KEYS, "shared + size(array_intersect(members, others)) AS shared"
        )
    )
    return (
        union_batches(
            short_top_k,
            combined_counts,
            _top_k_in_long_sessions(product_dim.table, k, block),
        )
        .filter("product_id <> related_id")
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("shared").alias("shared"))
    )


def _top_k_in_long_sessions(session_sets: DataFrame, k: int, block: int) -> DataFrame:
    """Return each product's top k + 1 matches by long sessions alone; one may be a self-match."""
    session_sets = session_sets.withColumn("cohort", md5(col("members").cast("string")))
    candidates = get_top_k_per_group(session_sets, ["cohort"], ["product_id"], k + 1)
    candidates = checkpoint(add_row_index(candidates, ["product_id"], "place"))
    num_blocks = math.ceil(candidates.count() / block)

    blocks = candidates.groupBy(expr(f"place DIV {block}").alias("origin")).agg(
        collect_list(struct("place", "members")).alias("sets")
    )
    matches = checkpoint(
        blocks.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .repartition(num_blocks, "block")
        .sortWithinPartitions("block", col("origin") != col("block"))
        .mapInArrow(
            partial(overlaps.best_overlaps, count=k + 1), overlaps.BEST_OVERLAPS
        )
    )
    related_ids = candidates.selectExpr("place AS other", "product_id AS related_id")
    related_dim = Dimension.measured(related_ids, "other")
    match_list = collect_list(struct("related_id", "shared")).alias("best")
    representatives = candidates.filter("rank = 1").select("place", "cohort")
    cohort_matches = (
        related_dim.add_to(matches)
        .join(representatives, "place")
        .groupBy("cohort")
        .agg(match_list)
    )
    product_matches = Dimension.measured(cohort_matches, "cohort").add_to(
        session_sets.select("product_id", "cohort")
    )
    return product_matches.select("product_id", inline("best"))
