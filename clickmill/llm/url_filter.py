"""Classifies pages by URL, using hand-written rules first and then learned path templates.

Sites put similar pages under similar paths, so a few labelled pages can represent a whole section.
The paths of a host form a tree, which is generalised from the root down:

* numbers and long hexadecimal ids in a segment become ``{n}`` and ``{id}``;
* rare siblings, such as article titles, merge into ``*``;
* so do siblings whose bad-page rate doesn't differ significantly from the others'.

Merged branches pool their subtrees and their labels. A template is rejected when its smoothed
bad-page rate is high. Everything is plain Spark SQL, and no step needs a whole host in one task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from clickmill.llm.frames import salted_lookup, unwrap_rows, wrap_rows
from clickmill.scratch import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising paths and rejecting templates.

    A branch with fewer than ``min_pages`` pages is rare. Others merge if they and their siblings
    have ``min_labels`` labels each and differ by at most ``max_z`` standard errors. Segments beyond
    ``depth`` collapse into ``**``. A template's bad-page rate is smoothed with ``smoothing``
    pseudo-counts at the corpus-wide rate; the template is rejected at ``min_purity`` or above.
    """

    min_pages: int = 20
    min_labels: int = 5
    max_z: float = 3.0
    depth: int = 6
    smoothing: float = 4.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` by its ``url``. ``is_bad`` is null for unlabelled pages.

    Adds these columns, replacing any of the same names: ``host``, ``path``, the longest matching
    ``rule`` or null, the ``template``, its ``purity``, and the ``verdict``, "allow" or "block". A
    rule overrides the template. Ties in rule length go to the longer host, and then to "block".

    URLs that are null or have no ``://`` get an empty host and path, and all share one template.
    A template with no labelled pages is allowed. Every row is returned, and duplicate rows are
    counted separately.
    """
    url = col("url").cast("string")
    df = wrap_rows(
        pages, host=url_host(url), path=url_path(url), is_bad=is_bad.cast("boolean")
    )
    df = checkpoint(
        df.withColumn("shape", _normalize_path(col("path"), settings.depth))
    )
    templates = _build_path_templates(df, settings)
    salted = df.withColumn("task", spark_partition_id())
    joined = salted_lookup(salted, templates, ["host", "shape"], "task")
    rule = _best_matching_rule(rules)
    template_verdict = when(col("rejected"), "block").otherwise("allow")
    return unwrap_rows(
        joined,
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        template=concat("host", "template"),
        purity=col("purity"),
        verdict=coalesce(rule["verdict"], template_verdict),
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-precedence matching rule, or null."""

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    dotted_host = concat(lit("."), "host")
    cases = []
    for rule in sorted(rules, key=precedence, reverse=True):
        matches = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(matches, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path(path: Column, depth: int) -> Column:
    """Split ``path`` into segments, mask ids and numbers, and truncate after ``depth`` segments."""
    masked = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(masked, "/"), "")
    truncated = array_append(F.slice(segments, 1, depth), "**")
    return when(size(segments) > depth, truncated).otherwise(segments)


def _totals(df: DataFrame, *keys: str | Column, **extra_aggs: Column) -> DataFrame:
    aggs = {name: F.sum(name) for name in _COUNT_COLUMNS} | extra_aggs
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def _build_path_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the ``template``, ``purity`` and ``rejected`` flag per ``host`` and ``shape``."""
    counts = count("*"), count("is_bad"), count_if("is_bad")
    shapes = (
        pages.groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    shapes = checkpoint(shapes.withColumn("template", lit("")))
    global_bad_rate = try_divide(F.sum("bad"), F.sum("labelled"))
    n_levels, prior = shapes.agg(F.max(size("shape")), global_bad_rate).first()
    for level in range(n_levels or 0):
        shapes = checkpoint(_extend_templates(shapes, level, settings))

    smoothed_bad_count = col("bad") + settings.smoothing * (prior or 0.0)
    purity = try_divide(smoothed_bad_count, col("labelled") + settings.smoothing)
    rejected = (col("labelled") > 0) & (purity >= settings.min_purity)
    verdicts = _totals(shapes, "host", "template").select(
        "host", "template", purity.alias("purity"), rejected.alias("rejected")
    )
    return salted_lookup(
        shapes.drop(*_COUNT_COLUMNS), verdicts, ["host", "template"], "shape"
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the shape's segment at ``level``, or the wildcard ``*``, to each ``template``."""
    node_keys = ["host", "template"]
    has_segment = size("shape") > level
    active_shapes = shapes.filter(has_segment).withColumn(
        "segment", get("shape", level)
    )
    parent_totals = struct(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    branches = _totals(active_shapes, *node_keys, "segment")
    parents = branches.groupBy(*node_keys).agg(parent_totals.alias("family"))
    branches = salted_lookup(branches, parents, node_keys, "segment")

    is_only_child = col("pages") == col("family.pages")
    is_distinctive = (col("pages") >= settings.min_pages) & ~_is_similar_to_siblings(
        settings
    )
    next_segment = (
        when(is_only_child | is_distinctive, col("segment"))
        .otherwise("*")
        .alias("step")
    )
    extended = salted_lookup(
        active_shapes,
        branches.select(*node_keys, "segment", next_segment),
        [*node_keys, "segment"],
        "shape",
    )
    extended = extended.withColumn("template", concat("template", lit("/"), "step"))
    return shapes.filter(~has_segment).unionByName(extended.drop("segment", "step"))


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Check that a two-proportion z-test has enough labels and finds no significant difference."""
    labelled, bad = col("labelled"), col("bad")
    sibling_labelled = col("family.labelled") - labelled
    sibling_bad = col("family.bad") - bad
    pooled = try_divide("family.bad", "family.labelled")
    variance = (
        pooled
        * (1 - pooled)
        * try_divide(labelled + sibling_labelled, labelled * 1.0 * sibling_labelled)
    )
    difference = try_divide(bad, labelled) - try_divide(sibling_bad, sibling_labelled)
    has_enough_labels = least(labelled, sibling_labelled) >= max(settings.min_labels, 1)
    return has_enough_labels & (difference * difference <= settings.max_z**2 * variance)
