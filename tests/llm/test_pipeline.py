"""Tests for the corpus pipeline, end to end and per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from clickmill.llm import queries
from tests.builders import rows, table, values
from tests.llm import brute_force
from tests.llm.corpus import stored, with_conflicting_columns
from tests.llm.test_token_files import load_encoder

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_receives_previous_stage_output(spark, small_tables, monkeypatch):
    inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
            inputs[name] = rows(docs_df, "doc_id", "text")
            return stage(spark, docs_df, sf_dir)

        return name, run

    stages = [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(spark, small_tables)

    non_toxic_df = queries.toxicity(spark, small_tables).filter("predicted = 0")
    assert [doc_id for doc_id, _ in inputs["near_dedup"]] == values(
        non_toxic_df, "doc_id"
    )
    groups = brute_force.near_duplicate_groups(dict(inputs["near_dedup"]))
    assert inputs["decontamination"] == [
        row for row in inputs["near_dedup"] if groups[row[0]][2]
    ]
    benchmark_items = stored(small_tables, "benchmark", "item_id", "text")
    contamination = brute_force.measure_contamination(
        dict(inputs["decontamination"]), benchmark_items, 13
    )
    assert inputs["mixing"] == [
        row for row in inputs["decontamination"] if not contamination[row[0]][3]
    ]
    row_counts = [
        len(inputs[name])
        for name in ("toxicity", "near_dedup", "decontamination", "mixing")
    ]
    assert row_counts == sorted(set(row_counts), reverse=True)

    copy_counts = Counter(inputs["token_output"])
    encode = load_encoder()
    assert (
        copy_counts.keys() < set(inputs["mixing"])
        and 1 < max(copy_counts.values()) <= 3
    )
    expected = [(doc_id, encode(text)) for doc_id, text in inputs["token_output"]]
    assert rows(tokens_df, "doc_id", "token_ids") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_benign_edge_case_rows_and_accepts_empty_input(
    spark, small_tables, name, stage
):
    docs = [
        (-1, None),
        (-2, ""),
        (-3, "qq " * 50_000),
        (-4, "zz"),
        (-4, "zz"),
        (None, "yy"),
    ]
    input_df = table(spark, DOCS_SCHEMA, *[(*doc, None, None, None) for doc in docs])
    result_df = stage(
        spark,
        with_conflicting_columns(input_df, "score", "kept", "copies", "spans"),
        small_tables,
    )
    assert values(result_df, "doc_id") == [
        None,
        *[-4] * (1 + (name != "near_dedup")),
        -3,
        -2,
        -1,
    ]
    assert stage(spark, table(spark, DOCS_SCHEMA), small_tables).isEmpty()
