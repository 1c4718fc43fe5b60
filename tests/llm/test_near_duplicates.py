"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction

import pytest

from clickmill.llm import queries
from clickmill.llm.crowded_sets import PrefixIndex
from clickmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from clickmill.llm.shingles import shingle_set
from tests.builders import rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    mutate_text,
    assign_random_ids,
    random_text,
    stored,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


@pytest.mark.parametrize("short_list", [1, 8, 1000])
def test_groups_match_brute_force_across_short_list_limits(spark, short_list):
    rng = random.Random(1)
    template = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    texts = [mutate_text(rng, template, rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(80)]
    texts += [
        long_text,
        mutate_text(rng, long_text, 100),
        None,
        "",
        " \t",
        "One two",
        "one\nTWO",
        "one two x",
    ]
    for _ in range(30):
        chain = [random_text(rng, rng.randint(30, 90))]
        chain += [mutate_text(rng, chain[-1], 1) for _ in range(rng.randrange(3))]
        texts += (
            chain
            + [mutate_text(rng, chain[-1], 2)]
            + [chain[0]] * rng.choice([0, 1, 20])
        )
    docs = assign_random_ids(rng, texts)
    result_df = group_near_duplicates(
        documents(spark, docs), SimilarityConfig(short_list=short_list)
    )
    assert collect_by_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.near_duplicate_groups(docs)


def test_dedup_uses_inclusive_threshold_and_handles_nulls_and_duplicate_ids(spark):
    docs = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    docs += [
        (2, "a b c d e f g"),
        (4, None),
        (None, "a b c d e f g h"),
        (5, None),
        (6, None),
    ]
    input_df = with_conflicting_columns(documents(spark, docs), "kept", "digest")
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        docs[6],
        docs[0],
        docs[2],
        docs[3],
        docs[7],
        docs[8],
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, {})).isEmpty()


def test_shared_template_and_passage_generate_about_one_pair_per_document(spark):
    rng = random.Random(2)
    template = random_text(rng, 200)
    passage = random_text(rng, 60)
    texts = [template, *[mutate_text(rng, template, 2) for _ in range(999)]]
    texts += [f"{passage} {random_text(rng, 30)}" for _ in range(1000)]
    docs_df = documents(spark, dict(enumerate(texts)))
    index = PrefixIndex(
        docs_df.withColumn("shingles", shingle_set("text", 5)), Fraction(3, 4)
    )
    assert 999 <= index.leader_pairs().count() < 3000
    components_df = table(
        spark, "node bigint, root bigint", *[(doc_id, 0) for doc_id in range(1, 1000)]
    )
    assert index.open_pairs(components_df).isEmpty()


def test_candidate_pruning_near_threshold_has_no_false_negatives(spark):
    rng = random.Random(3)
    template = random_text(rng, 200)
    texts = {
        doc_id: mutate_text(rng, template, rng.randint(3, 5)) for doc_id in range(400)
    }
    shingles_df = documents(spark, texts).withColumn("shingles", shingle_set("text", 5))
    empty_components_df = table(spark, "node bigint, root bigint")
    candidates = set(
        rows(PrefixIndex(shingles_df, Fraction(3, 4)).open_pairs(empty_components_df))
    )
    true_pairs = set(brute_force.near_duplicate_pairs(texts))
    assert (
        true_pairs and true_pairs <= candidates and len(candidates) < 400 * 399 / 2 / 5
    )


def test_rejects_sketch_size_too_small_for_target_recall():
    with pytest.raises(ValueError, match="miss more than"):
        SimilarityConfig(sketch_size=4).least_agreement()


def test_query_matches_brute_force_on_stored_documents(spark, small_tables):
    docs = dict(stored(small_tables, "documents", "doc_id", "text"))
    result_df = queries.minhash_near_dedup(spark, small_tables)
    assert collect_by_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.near_duplicate_groups(docs)
