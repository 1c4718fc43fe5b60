"""Tests for boilerplate line removal, checked against exact distinct site counts."""

import random
from collections import Counter

import pytest

from clickmill.llm import queries
from clickmill.llm.boilerplate import remove_boilerplate, find_frequent_lines
from tests.builders import rows, table, values
from tests.llm import brute_force
from tests.llm.corpus import stored, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_removes_only_lines_shared_by_many_sites(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(0)
    lines = ["", " ", "\tline 0\r", *[f"line {i}" for i in range(150)]]
    sites = [None, "", *map(str, range(9))]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(6))), rng.choice(sites))
        for doc_id in range(300)
    ]
    docs += [(1000 + doc_id, "own footer\nline 0", "1") for doc_id in range(150)]
    docs += [
        docs[1],
        (1, "line 0\nline 1", "2"),
        (None, "line 0\nrest", None),
        (2000, None, "1"),
    ]
    docs.append((2001, "line 0\nown footer\n" * 20_000, "1"))
    input_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *docs).repartition(3), "site", "dropped", "n_removed"
    )
    result_df = remove_boilerplate(input_df, "source", min_sites=4)
    expected = brute_force.without_boilerplate(docs, 4)
    assert Counter(rows(result_df, "doc_id", "text", "n_removed")) == Counter(expected)
    assert set(values(result_df, "site")) == {"extra"}


def test_uses_exact_counts_for_estimates_near_threshold(spark):
    line_sites_df = spark.range(100, 1000, 5).selectExpr(
        "id", "explode(sequence(1, id)) AS site"
    )
    lines_df = line_sites_df.selectExpr(
        "binary(string(id)) AS digest", "concat(id, ':', site) AS site"
    )
    digests = values(
        find_frequent_lines(lines_df, min_sites=500, precision=7), "digest"
    )
    assert sorted(map(int, digests)) == list(range(500, 1000, 5))


def test_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, DOCS_SCHEMA), "source").isEmpty()


def test_line_dedup_query_matches_reference(spark, medium_tables):
    docs = stored(medium_tables, "documents", "doc_id", "text", "source")
    expected = sorted(brute_force.without_boilerplate(docs, 10))
    assert any(n_removed for *_, n_removed in expected)
    assert (
        rows(queries.line_dedup(spark, medium_tables), "doc_id", "text", "n_removed")
        == expected
    )
