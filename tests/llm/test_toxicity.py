"""Tests for the toxicity classifier on held-out texts. The "insults" are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from clickmill.llm import queries
from clickmill.llm.toxicity import Training, score_toxicity, train_toxicity
from tests.builders import rows, table, values
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)

INSULTS = ("grump", "snarfle", "blort", "yuckle")


def ids(spark, doc_ids):
    return table(spark, "doc_id bigint", *[(doc_id,) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, every fifth one toxic, and confirmed IDs for a quarter of the toxic ones."""
    rng = random.Random(0)
    docs = {
        doc_id: " ".join(
            [random_text(rng, rng.randint(5, 90)), *rng.sample(INSULTS, 2 * is_toxic)]
        )
        for doc_id, is_toxic in enumerate([True, False, False, False, False] * 400)
    }
    return documents(spark, docs), ids(spark, range(0, 2000, 20))


def test_detects_unlabelled_toxic_texts_without_negative_labels(spark, corpus):
    docs_df, positives_df = corpus
    model = train_toxicity(
        docs_df, positives_df, 0.2, Training(max_toxic=80, max_unlabelled=1500)
    )
    predictions = collect_by_id(score_toxicity(docs_df, model), "predicted")
    assert (
        np.mean(
            [
                predicted == (doc_id % 5 == 0)
                for doc_id, (predicted,) in predictions.items()
            ]
        )
        > 0.99
    )

    long_toxic_text = "filler " * 200_000 + "GRUMP, blort! Snarfle, yuckle."
    edge_cases = [(1, None), (1, ""), (None, long_toxic_text), (None, long_toxic_text)]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, edge_cases), "score"), model
    )
    assert rows(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (1, 0),
    ]
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))


def test_training_ignores_partitioning_duplicates_and_null_ids(spark, corpus):
    docs_df, positives_df = corpus
    dirty_df = (
        docs_df.union(docs_df)
        .union(documents(spark, [(None, "grump"), (3, None)]))
        .repartition(5)
    )
    baseline = train_toxicity(docs_df, positives_df, 0.2)
    model = train_toxicity(
        with_conflicting_columns(dirty_df, "toxic"),
        positives_df.union(ids(spark, [None, 0])),
        0.2,
    )
    assert (
        list(baseline.features) == list(model.features) and baseline.bias == model.bias
    )


def test_scores_equal_prior_without_positive_examples(spark, corpus):
    for docs_df in (documents(spark, {}), documents(spark, {7: "some text"})):
        scored_df = score_toxicity(docs_df, train_toxicity(docs_df, corpus[1], 0.1))
        assert values(scored_df, "score") == pytest.approx([0.1] * docs_df.count())


def test_held_out_f1_score_exceeds_threshold(spark, large_tables):
    results = collect_by_id(
        queries.toxicity(spark, large_tables), "held_out", "predicted"
    )
    labels = stored(large_tables, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [(label, results[doc_id][1]) for doc_id, label in labels if results[doc_id][0]]
    ).T
    assert (
        len(y_true) > 500
        and 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.93
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_tables):
    docs_df, labels_df = (
        queries.load(spark, medium_tables, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    baseline_scores, flipped_scores = (
        collect_by_id(
            queries.train_and_score_toxicity(docs_df, input_labels_df), "score"
        )
        for input_labels_df in (labels_df, labels_df.withColumn("toxic", flipped_label))
    )
    assert baseline_scores == flipped_scores
