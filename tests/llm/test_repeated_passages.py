"""Tests for exact substring deduplication, checked against a brute-force set of all windows."""

import hashlib
import random

import pytest

from clickmill.llm import queries
from clickmill.llm.repeated_passages import remove_repeated_passages
from tests.builders import rows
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


@pytest.mark.parametrize(
    "window, sizes",
    [
        (100, {}),
        (100, {"pack_bytes": 3000, "shard_passages": 24}),
        (9, {"pack_bytes": 20_000, "shard_passages": 400}),
    ],
)
def test_removes_only_later_occurrences_regardless_of_sharding(
    spark, many_tasks, window, sizes
):
    rng = random.Random(window)
    footer = random_text(rng, 16)
    story = random_text(rng, 200)
    texts = [
        f"{random_text(rng, rng.randrange(9))} {footer} {random_text(rng, 3)}"
        for _ in range(90)
    ]
    texts += [
        story,
        story,
        story * 2,
        mutate_text(rng, story, 4),
        story[:60],
        random_text(rng, 12_000),
    ]
    texts += [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "\0" * 400,
        "xyz" * 2000,
        "é" * 300,
    ]
    docs = assign_random_ids(rng, texts)
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, docs), window, **sizes),
        "spans",
        "kept",
    )
    assert actual == brute_force.remove_duplicate_spans(docs, window)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = {1: "abc", 2: "def", 3: "abcdef", 4: "-bcde-"}
    assert rows(
        remove_repeated_passages(documents(spark, docs), 4),
        "doc_id",
        "n_removed",
        "text",
    ) == [
        (1, 0, "abc"),
        (2, 0, "def"),
        (3, 0, "abcdef"),
        (4, 4, "--"),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    docs = [
        (1, "abcd"),
        (1, "abcd"),
        (1, None),
        (None, "abcd"),
        (2, "xabcd"),
        (3, "éé"),
        (4, "éè"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs), "pack", "kept"), 3
    )
    assert rows(result_df, "doc_id", "n_bytes", "text") == [
        (None, 4, "abcd"),
        (1, 4, "abcd"),
        (2, 5, "x"),
        (3, 4, "éé"),
        (4, 4, "�"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).isEmpty()


def test_query_matches_brute_force_on_stored_documents(spark, small_tables):
    docs = dict(stored(small_tables, "documents", "doc_id", "text"))
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_spans(
            docs, 100
        ).items()
    }
    result_df = queries.suffix_array_dedup(spark, small_tables)
    assert collect_by_id(result_df, "n_removed", "n_spans", "kept_sha256") == expected
