"""Tests for benchmark contamination detection, checked against a brute-force n-gram index."""

import hashlib
import random

import pytest

from clickmill.llm import queries
from clickmill.llm.decontamination import find_contamination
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

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block_bytes", [2**20, 900])
def test_matches_reference_regardless_of_benchmark_block_size(spark, block_bytes):
    rng = random.Random(0)
    items = [(item_id, random_text(rng, rng.randint(2, 40))) for item_id in range(12)]
    items += [
        (20, items[0][1]),
        (3, random_text(rng, 14)),
        (None, "no id"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "la " * 20), items[1]]
    texts = [
        None,
        "",
        "...",
        "la " * 3000,
        "no",
        "id no",
        random_text(rng, 150_000) + " no id",
    ]
    for _, item in items:
        reformatted = (
            (item or "").replace("b", "B").replace(" ", rng.choice([" ", ",\n", "_"]))
        )
        texts += [
            f"{random_text(rng, rng.randrange(500))} {reformatted} {items[2][1]}",
            reformatted[:70],
        ]
        texts.append(mutate_text(rng, item or "x", 1))
    docs = assign_random_ids(rng, texts)
    benchmark_df = table(spark, ITEMS_SCHEMA, *items)
    result_df = find_contamination(
        documents(spark, docs), benchmark_df, block_bytes=block_bytes
    )
    expected = brute_force.measure_contamination(docs, items, 13)
    assert (
        collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_removes_matched_spans_and_preserves_all_rows(spark):
    contaminated_text = "Été: Red, fox! red fox and a red  fox"
    docs = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, "red fox" + " x" * 38),
        (2, "red fox" + " x" * 39),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*docs, (3, None)]), "words", "hits", "N_HIT"
    )
    result_df = find_contamination(input_df, table(spark, ITEMS_SCHEMA, (1, "red fox")))
    assert rows(
        result_df, "doc_id", "n_hit", "contaminated", "clean_text", "words"
    ) == [
        (None, 2, True, " x" * 38, "extra"),
        (1, 6, True, "Été:  and a ", "extra"),
        (1, 6, True, "Été:  and a ", "extra"),
        (2, 2, False, " x" * 39, "extra"),
        (3, 0, False, None, "extra"),
    ]


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, {}), table(spark, ITEMS_SCHEMA, (1, "a"))
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, {1: "a b"}), table(spark, ITEMS_SCHEMA)
    )
    assert rows(result_df, "n_words", "item_ids", "contaminated") == [(2, [], False)]


def test_decontaminate_query_matches_reference_without_shuffle(spark, small_tables):
    docs = dict(stored(small_tables, "documents", "doc_id", "text"))
    items = stored(small_tables, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            ids,
            contaminated,
        ) in brute_force.measure_contamination(docs, items, 13).items()
    }
    result_df = queries.decontaminate(spark, small_tables)
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
