"""Tests for URL rules and learned path templates. All hosts and pages are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm import queries
from clickmill.llm.url_filter import UrlRule, filter_urls
from tests.builders import rows, table
from tests.llm.corpus import stored, with_conflicting_columns
from tests.test_scale import NO_OPTIMIZATIONS_CONF, assert_balanced

PAGES_SCHEMA = "url string, bad boolean"

pytestmark = pytest.mark.usefixtures("no_python")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/en/12?q=/x",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/1#/de", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org?next=http://b.com/de/", "example.org", "", None, "allow"),
        (
            "http://com/de/" + "x/" * 5000,
            "com",
            "/de/" + "x/" * 5000,
            "com/de/",
            "block",
        ),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, *[(url, None) for url, *_ in cases]), "host", "shape"
    )
    result_df = filter_urls(pages_df, col("bad"), queries.URL_RULES)
    assert sorted(
        rows(result_df, "url", "host", "path", "rule", "verdict"), key=str
    ) == sorted(cases, key=str)


def test_labels_propagate_to_unlabelled_pages_with_same_template(spark):
    titles = ["".join(letters) for letters in product("ghijkl", repeat=2)]
    pages = [(f"/news/{n}", n % 10 == 0) for n in range(200)]
    pages += [(f"/blog/{n}", n % 9 == 0) for n in range(200)]
    pages += [
        (f"/{title}/deal-{n}", None if n else True)
        for title in titles
        for n in range(2)
    ]
    pages += [(f"/help/{n}", None) for n in range(30)]
    pages = [(f"http://a.test{path}", is_bad) for path, is_bad in pages]
    for language, n in product(("en", "fr", "it"), range(30)):
        pages.append((f"http://b.test/{language}/story/{n}", False))
        pages.append(
            (f"http://b.test/{language}/ads/{n:032x}", True if n < 8 else None)
        )
    pages += [("http://c.test/gg/deal-1", True), ("http://c.test/gg/deal-2", None)]

    result_df = filter_urls(
        table(spark, PAGES_SCHEMA, *pages),
        col("bad"),
        [UrlRule("allow", "test", "/it/")],
    )
    assert rows(result_df.groupBy("template", "verdict").count()) == [
        ("a.test/*/deal-{n}", "block", 72),
        ("a.test/blog/{n}", "allow", 200),
        ("a.test/help/{n}", "allow", 30),
        ("a.test/news/{n}", "allow", 200),
        ("b.test/*/ads/{id}", "allow", 30),
        ("b.test/*/ads/{id}", "block", 60),
        ("b.test/*/story/{n}", "allow", 90),
        ("c.test/gg/deal-{n}", "allow", 2),
    ]


def test_skewed_host_is_balanced_across_tasks(spark, configure):
    configure(NO_OPTIMIZATIONS_CONF)
    pages_df = spark.range(30_000, numPartitions=8).selectExpr(
        "concat('http://h', IF(id % 3 = 0, 0, id % 999), '.test/', id) AS url"
    )
    assert_balanced(filter_urls(pages_df, lit(None)))


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, PAGES_SCHEMA), col("bad")).isEmpty()


def test_query_classifies_every_stored_page(spark, medium_tables):
    rows_by_id = {
        row.page_id: row for row in queries.url_filter(spark, medium_tables).collect()
    }
    pages = stored(medium_tables, "pages", "page_id", "url")
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert len(rows_by_id) == len(pages) and {
        row.rule for row in rows_by_id.values()
    } == {None, *verdicts}
    for page_id, url in pages:
        row = rows_by_id[page_id]
        assert f"://{row.host}{row.path}" in url and row.verdict == verdicts.get(
            row.rule, "allow"
        )
