"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import random

import pytest
from pyspark.sql.functions import col, expr

from clickmill.llm import queries
from clickmill.llm.mixing import (
    assign_cyclic_weights,
    plan_mixture,
    prose_quality,
    expand_mixture,
)
from tests.builders import rows, table, values
from tests.llm import brute_force
from tests.llm.corpus import stored, with_conflicting_columns

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"

pytestmark = pytest.mark.usefixtures("no_python")


def assert_matches_mixture_weights(plan_df, docs: list[tuple]) -> None:
    plan_rows = plan_df.collect()
    sizes = {doc_id: len(brute_force.split_words(text)) for doc_id, text, _ in docs}
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes.items())
    sources = sorted(
        {row.source for row in plan_rows}, key=lambda name: (name is None, name)
    )
    rows_by_source = {
        source: [row for row in plan_rows if row.source == source] for source in sources
    }
    totals = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    for source, target in brute_force.mixture_targets(totals, weights).items():
        epochs = target // max(totals[source], 1)
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                totals[source],
                pytest.approx(target),
            )
            assert (
                epochs <= row.copies <= min(epochs + 1, 3)
                and row.taken == row.copies * row.size
            )
        deviation = abs(sum(row.taken for row in rows_by_source[source]) - target)
        assert deviation <= max(row.size for row in rows_by_source[source]) / 2


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(0)
    doc_counts = {"Z": 5, "a": 900, "b": 200, "c": 130, "é": 400, None: 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (n, "w\xa0w\t" * rng.randrange(40), source) for n, source in enumerate(sources)
    ]
    docs += [(-1, None, "a"), (-2, "", "wordless"), (-3, "w " * 9000, "é")]
    input_df = table(spark, DOCS, *docs)
    plan_df = plan_mixture(input_df, assign_cyclic_weights(input_df, (5, 2, 1)))
    assert_matches_mixture_weights(plan_df, docs)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    repartitioned_plan_df = plan_mixture(
        input_df.repartition(5), assign_cyclic_weights(input_df, (5, 2, 1)), band_rows=3
    )
    assert rows(repartitioned_plan_df) == rows(plan_df)


def test_higher_quality_increases_sampling_probability(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'a' AS source"
    )
    quality = expr("array(1, 4, 0, NULL)[int(doc_id % 4)]")
    plan_df = plan_mixture(
        docs_df, table(spark, WEIGHTS, ("a", 1.0)), quality, total_share=0.05
    )
    sample_sizes = dict(plan_df.groupBy(col("doc_id") % 4).sum("taken").collect())
    assert sum(sample_sizes.values()) == 1000 and sample_sizes[2] == 0
    assert (
        3 < sample_sizes[1] / sample_sizes[0] < 5
        and 3 < sample_sizes[1] / sample_sizes[3] < 5
    )


def test_handles_edge_case_rows_unweighted_sources_and_conflicting_columns(spark):
    docs = [(1, "w", "a"), (1, "w", "a"), (None, "w", "a"), (2, "w w w", "unlisted")]
    input_df = with_conflicting_columns(
        table(spark, DOCS, *docs), "size", "key", "weight", "pos"
    )
    mixed_df = expand_mixture(
        plan_mixture(input_df, table(spark, WEIGHTS, ("a", 1.0), ("absent", 9.0)))
    )
    assert rows(mixed_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert set(rows(mixed_df, "key", "size")) == {("extra", 1)}


def test_handles_empty_input(spark):
    assert queries.plan_default_mixture(table(spark, DOCS)).isEmpty()


def test_prose_quality_penalizes_symbols(spark):
    texts_df = table(spark, "text string", ("plain words.",), ("a### b$$$",))
    assert values(texts_df.select(prose_quality(col("text")).alias("q")), "q") == [
        0.1,
        1.0,
    ]


def test_mix_sources_query_matches_reference(spark, medium_tables):
    docs = stored(medium_tables, "documents", "doc_id", "text", "source")
    assert_matches_mixture_weights(queries.mix_sources(spark, medium_tables), docs)
