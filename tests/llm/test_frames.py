"""Tests for the shared DataFrame helpers and connected components."""

import random

from pyspark.sql.functions import col

from clickmill.llm.components import connected_components
from clickmill.llm.frames import salted_lookup, with_prefix_sum
from tests.builders import rows, table
from tests.llm import brute_force
from tests.test_scale import NO_OPTIMIZATIONS_CONF, assert_balanced


def test_salted_lookup_distributes_skewed_key_across_tasks(spark, configure):
    configure(NO_OPTIMIZATIONS_CONF)
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS answer")
    result_df = salted_lookup(skewed_df, lookup_df, ["key"], "id", "left")
    assert_balanced(result_df)
    assert rows(result_df) == rows(skewed_df.join(lookup_df, "key", "left"))


def test_prefix_sum_accumulates_across_range_partitions(spark, many_tasks):
    result_df = with_prefix_sum(spark.range(1000), "before", col("id"), [col("id")])
    assert rows(result_df) == [(n, n * (n - 1) // 2) for n in range(1000)]


def test_connected_components_on_long_path_large_star_and_random_edges(
    spark, many_tasks
):
    rng = random.Random(0)
    path = rng.sample(range(-30, 30), 60)
    edges = [*zip(path, path[1:]), *[(500, leaf) for leaf in range(100, 400)], (7, 7)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        table(spark, "a bigint, b bigint", *edges).repartition(4)
    )
    assert rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
