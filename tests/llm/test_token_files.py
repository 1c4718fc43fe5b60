"""Round-trip tests for token files, checked against tokenizing each full text directly."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from clickmill.llm import queries
from clickmill.llm.token_files import read_tokens, write_tokens
from tests.builders import rows, values
from tests.llm.corpus import (
    documents,
    assign_random_ids,
    random_text,
    stored,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = (
    "a",
    "It",
    "'s",
    "'",
    "ll",
    "7",
    ".",
    ",",
    "!",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\0",
    "é",
    "×",
    "\x85",
    "\xa0",
    " ",
    "　",
    "語",
    "\U0001f600",
    "<|endoftext|>",
)


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name: str = queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_output_is_sorted_and_matches_full_text_tokenization(
    spark, many_tasks, configure, folder, name
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    rng, encode = random.Random(0), load_encoder(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ]
    docs = [
        *assign_random_ids(rng, [*texts, None, random_text(rng, 30_000)]).items(),
        (None, "no id"),
    ]
    docs += [docs[0], (docs[0][0], "same id")]
    write_tokens(
        with_conflicting_columns(documents(spark, docs), "tie"),
        folder,
        tokenizer_file(name),
        2,
    )

    parts = [orc.read_table(path) for path in sorted(Path(folder).glob("part-*"))]
    written = [
        (row["doc_id"], row["token_ids"]) for part in parts for row in part.to_pylist()
    ]
    assert len(parts) > 1 and written.pop() == (None, encode("no id"))
    assert written == sorted(written, key=lambda row: row[0])
    assert sorted(written) == sorted(
        (doc_id, encode(text)) for doc_id, text in docs if doc_id is not None
    )


def test_lookup_by_doc_id_uses_predicate_pushdown(spark, folder):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    write_tokens(docs_df, folder, tokenizer_file(), 2, stripe_bytes=2**16)
    assert max(orc.ORCFile(path).nstripes for path in Path(folder).glob("part-*")) > 1

    def count_scanned_rows(doc_ids: list[int], expected_ids: list[int]) -> int:
        result_df = read_tokens(spark, folder, doc_ids)
        assert sorted(row.doc_id for row in result_df.collect()) == expected_ids
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows([500, 30_000], [500, 30_000]) <= 2000
    # This ID is within the min/max range, so only a Bloom filter can rule it out.
    assert count_scanned_rows([12_345], []) == 0


def test_empty_input_overwrites_existing_output(spark, folder):
    for docs, expected in (({1: None}, [1]), ({}, [])):
        write_tokens(documents(spark, docs), f"{folder}/tokens", tokenizer_file(), 2)
        assert values(read_tokens(spark, f"{folder}/tokens"), "n_tokens") == expected


def test_query_matches_tokenizer_on_stored_documents(spark, small_tables):
    encode, expected, offset = load_encoder(), [], 0
    for doc_id, text in sorted(stored(small_tables, "documents", "doc_id", "text")):
        token_ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert rows(queries.token_files(spark, small_tables)) == expected
