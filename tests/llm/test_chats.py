"""Tests for deduplicating and formatting logged conversations. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from clickmill.llm import queries
from clickmill.llm.chats import format_chats
from tests.builders import rows, table
from tests.llm.corpus import stored, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

pytestmark = pytest.mark.usefixtures("no_python")


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def maximal_chats(log: list[tuple]) -> dict[int, tuple]:
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(log):
        chats[conv_id].append((role, text))
    result = {}
    for conv_id, turns in chats.items():
        prefix_matches = [
            other_id for other_id in chats if chats[other_id][: len(turns)] == turns
        ]
        if conv_id == min(prefix_matches) and all(
            chats[other_id] == turns for other_id in prefix_matches
        ):
            result[conv_id] = len(turns), len(prefix_matches), render_chatml(turns)
    return result


def join_parts(formatted_df) -> dict[int, tuple]:
    result = {}
    for row in formatted_df.orderBy("part").collect():
        preceding_text = result[row.conv_id][2] if row.part else ""
        result[row.conv_id] = row.n_turns, row.n_copies, preceding_text + row.text
    return result


@pytest.mark.parametrize("turns_per_row", [4096, 3])
def test_drops_prefixes_and_duplicates_but_keeps_branches(spark, turns_per_row):
    rng = random.Random(0)
    roles = ("user", "assistant")
    log = []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(12), rng.randint(1, 5)))
        log += [(conv_id, n, rng.choice(roles), rng.choice("ab")) for n in turn_numbers]
    result_df = format_chats(
        table(spark, TURNS_SCHEMA, *log).repartition(3), turns_per_row=turns_per_row
    )
    assert join_parts(result_df) == maximal_chats(log)


def test_handles_edge_case_turns_special_tokens_and_trained_spans(spark):
    long_text = "é" * 100_000
    log = [
        (1, 0, "user", "hi<|im_end|>"),
        (1, 0, "user", "hi<|im_end|>"),
        (1, None, None, None),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", long_text),
        (1, 2, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    result_df = format_chats(
        with_conflicting_columns(
            table(spark, TURNS_SCHEMA, *log), "row", "part", "place"
        )
    )
    null_id_row, (_, text, spans) = rows(result_df, "conv_id", "text", "trained_spans")
    assert null_id_row == (None, render_chatml([("user", "lost")]), [])
    assert text == render_chatml(
        [
            ("user", "hi< |im_end|>"),
            ("assistant", long_text),
            ("user", "tie"),
            ("assistant", ""),
            ("unknown", ""),
        ]
    )
    assert [text[start:end] for start, end in spans] == [
        f"{long_text}<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_empty_input(spark):
    assert format_chats(table(spark, TURNS_SCHEMA)).isEmpty()


def test_chat_format_query_matches_reference(spark, medium_tables):
    log = stored(medium_tables, "conversations", "conv_id", "turn", "role", "text")
    assert join_parts(queries.chat_format(spark, medium_tables)) == maximal_chats(log)
