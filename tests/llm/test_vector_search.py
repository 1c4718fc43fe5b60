"""Tests for top-k vector search, checked against brute-force pairwise inner products."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickmill.llm import queries, vector_search
from clickmill.llm.vector_search import quantize, top_inner_products
from tests.builders import rows, table
from tests.llm import brute_force
from tests.llm.corpus import stored, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def search(spark, query_vectors: dict, data: dict, k: int, **task_sizes) -> None:
    dfs = [
        table(spark, VECTORS_SCHEMA, *vectors.items()).repartition(3)
        for vectors in (query_vectors, data)
    ]
    result_df = top_inner_products(*dfs, k, **task_sizes)
    assert rows(result_df) == brute_force.top_inner_products(query_vectors, data, k)


@pytest.mark.parametrize("scale", [3, 2**27])
def test_handles_ties_duplicates_and_varying_norms_across_blocks(spark, scale):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-scale, scale, (600, 4)) * rng.integers(1, 6, (600, 1))
    vectors[:200], vectors[300] = vectors[0], 0
    data = dict(zip(rng.permutation(600).tolist(), vectors.tolist()))
    query_vectors = dict(list(data.items())[::10])
    search(spark, query_vectors, data, 5, queries_per_task=8, data_per_task=250)


def test_clustered_data_is_replicated_only_to_nearby_query_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = 1000 * np.eye(8, dtype=int)[np.arange(2000) % 8] + rng.integers(
        -3, 4, (2000, 8)
    )
    data = dict(enumerate(vectors.tolist()))
    counts = {}
    original_deal = vector_search._deal

    def record_counts(df, partition_column, replication_column):
        counts[partition_column] = df.count(), df.select("group").distinct().count()
        return original_deal(df, partition_column, replication_column)

    monkeypatch.setattr(vector_search, "_deal", record_counts)
    search(
        spark,
        {vec_id: data[vec_id] for vec_id in range(80)},
        data,
        3,
        queries_per_task=10,
    )
    row_count, group_count = counts["block"]
    assert group_count >= 8 and row_count < 2 * len(data)


def test_excludes_invalid_rows_and_zero_pads_short_vectors(spark):
    input_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (None, [9.0]),
        (4, None),
    ]
    input_rows += [
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [math.inf]),
        (8, [1e30]),
        (9, [1e8]),
    ]
    floats_df = table(spark, "vec_id bigint, vector array<float>", *input_rows)
    quantized_df = with_conflicting_columns(
        floats_df.withColumn("vector", quantize(col("vector"), 256)), "norm"
    )
    assert rows(top_inner_products(quantized_df, quantized_df, 5)) == [
        (1, 1, 2, 128 * 256),
        (1, 2, 3, 0),
        (2, 1, 1, 128 * 256),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_handles_empty_and_single_row_inputs(spark):
    for query_vectors, data in (({}, {1: [1]}), ({1: [1]}, {}), ({1: [1]}, {1: [1]})):
        search(spark, query_vectors, data, 2)


def test_query_matches_brute_force_on_stored_embeddings(spark, medium_tables):
    embeddings = stored(medium_tables, "embeddings", "vec_id", "embedding")
    data = {vec_id: brute_force.quantized(vector) for vec_id, vector in embeddings}
    query_vectors = {
        vec_id: vector for vec_id, vector in data.items() if vec_id % 50 == 0
    }
    expected = brute_force.top_inner_products(query_vectors, data, 5)
    assert rows(queries.exact_top_k(spark, medium_tables)) == expected
