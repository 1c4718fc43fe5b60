"""Remove boilerplate lines shared by many sites, such as cookie notices, licences and share buttons.

Raw line frequency is a poor signal because a site may repeat its own content, so boilerplate is
identified by distinct site count. This is estimated with a HyperLogLog sketch per line, which stays
small even for the most frequent lines and can be merged across tasks and crawls. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from clickmill.llm.frames import let, unwrap_rows, wrap_rows
from clickmill.operators.frames import with_columns_once
from clickmill.operators.joins import Dimension, lookup_join
from clickmill.scratch import checkpoint

_LINE_WHITESPACE = " \t\r\v\f"

# Estimates more than this many standard errors from the threshold need no exact count.
_CONFIDENCE_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame, site: Column | str, min_sites: int = 10, precision: int = 10
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` distinct sites from ``docs`` (doc_id, text).

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. ``text`` is
    replaced with the cleaned text, and ``n_lines`` and ``n_removed`` are added, overwriting any
    existing columns with those names. Sketches have 2^``precision`` registers.

    All rows are returned, even if every line is removed. Blank lines are always kept. Null text
    stays null, and null or empty text has zero lines. Documents with a null ``site`` are cleaned
    but don't contribute to site counts. Duplicate rows don't inflate site counts, and IDs may be
    null or duplicated.
    """
    text = col("text").cast("string")
    site = col(site) if isinstance(site, str) else site
    wrapped_docs = wrap_rows(
        docs, doc_id=col("doc_id"), version=xxhash64(text), text=text, site=site
    )
    lines = checkpoint(_hash_lines(wrapped_docs))
    boilerplate = _filter_by_digest(
        lines, find_frequent_lines(lines, min_sites, precision)
    )
    lines_to_drop = boilerplate.groupBy("doc_id", "version").agg(
        collect_set("number").alias("dropped")
    )
    return unwrap_rows(
        lookup_join(
            wrapped_docs.drop("text", "site"), lines_to_drop, "doc_id", "version"
        ),
        text=_remove_lines(col("_row.text").cast("string"), col("dropped")),
        n_lines=_line_count(col("_row.text").cast("string")),
        n_removed=coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return the digests in ``lines`` (digest, site) that occur on at least ``min_sites`` sites."""
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", precision))
    margin = 1 + min_sites * _CONFIDENCE_SIGMAS * 1.04 / 2 ** (precision / 2)
    estimates = lines.groupBy("digest").agg(approx_site_count.alias("spread"))
    estimates = checkpoint(estimates.filter(col("spread") >= min_sites - margin))

    is_above_margin = col("spread") > min_sites + margin
    borderline = _filter_by_digest(
        lines.select("digest", "site"), estimates.filter(~is_above_margin)
    )
    exact_counts = borderline.groupBy("digest").agg(
        count_distinct("site").alias("spread")
    )
    confirmed = exact_counts.filter(col("spread") >= min_sites)
    return estimates.filter(is_above_margin).union(confirmed).select("digest")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into non-blank lines, each with its ``number`` and 128-bit ``digest``."""
    docs = with_columns_once(docs.drop("_row"), {"site": col("site").cast("string")})
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    lines = docs.select("doc_id", "version", "site", exploded)
    trimmed = btrim("line", lit(_LINE_WHITESPACE))
    return (
        lines.filter(trimmed != "")
        .withColumn("digest", unhex(md5(trimmed)))
        .drop("line")
    )


def _filter_by_digest(lines: DataFrame, digests: DataFrame) -> DataFrame:
    lookup = Dimension.measured(
        digests.select("digest", lit(True).alias("listed")), "digest"
    )
    return lookup.add_to(lines).filter("listed").drop("listed")


def _line_count(text: Column) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n"), lit("")))
    return when(text != "", n_newlines + 1).otherwise(0).cast("bigint")


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(
            transform(keep_indices, lambda index: get(lines, index)), "\n"
        )

    return when(drop_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )
