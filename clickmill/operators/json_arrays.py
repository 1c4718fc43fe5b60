"""Splitting of JSON arrays of any size or layout into objects, with no task loading a whole array.

A file is read as fragments delimited by closing braces. Whether a brace ends a top-level object
depends on the quotes and brackets before it. Those are counted with a prefix sum within each file
block, and only one total per block is carried forward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from clickmill.scratch import checkpoint

_BLOCK_KEYS = ["file_name", "block"]


def split_arrays(fragments: DataFrame) -> DataFrame:
    """Split each file's JSON array into small arrays, returned as ``file_name`` and ``body``.

    ``fragments`` holds the ``text`` between each file's closing braces, ordered by ``block`` and
    ``number``. Raises ``ValueError`` if a file's brackets are unbalanced, e.g. when truncated.
    Any other corruption yields a body that isn't a valid array. Bodies may gain null elements.
    """
    # The last fragment gets an extra closing brace, so a complete array ends at depth -1.
    text = concat("text", lit("}"))
    text_without_escapes = regexp_replace(text, r"\\.", "")
    fragments = checkpoint(
        fragments.select(
            *_BLOCK_KEYS,
            "number",
            text.alias("text"),
            regexp_count(text_without_escapes, lit('"')).alias("quotes"),
            _nesting_depth_delta(text_without_escapes).alias("from_outside"),
            _nesting_depth_delta(concat(lit('"'), text_without_escapes)).alias(
                "from_string"
            ),
        )
    )
    fragments = _with_prefix_sum(fragments, "quotes", _totals(fragments, "quotes"))

    starts_in_string = col("quotes_before") % 2 == 1
    depth_delta = when(starts_in_string, col("from_string")).otherwise(
        col("from_outside")
    )
    fragments = fragments.withColumn("depth", depth_delta)
    depth_totals = _totals(fragments, "depth")
    final_depths = depth_totals.groupBy("file_name").agg(F.sum("total").alias("depth"))
    if malformed_file := final_depths.filter(col("depth") != -1).first():
        raise ValueError(f"Not a JSON array: {malformed_file.file_name}")

    is_object_end = expr(
        "int(depth_before + depth = 1 AND (quotes_before + quotes) % 2 = 0)"
    )
    fragments = _with_prefix_sum(fragments, "depth", depth_totals).withColumn(
        "cuts", is_object_end
    )
    return _assemble_arrays(
        _with_prefix_sum(fragments, "cuts", _totals(fragments, "cuts"))
    )


def _nesting_depth_delta(text: Column) -> Column:
    """Count opening minus closing brackets outside strings. ``text`` must contain no escapes."""
    unquoted_text = regexp_replace(text, r'"[^"]*+"?', "")
    return regexp_count(unquoted_text, lit(r"[{\[]")) - regexp_count(
        unquoted_text, lit(r"[}\]]")
    )


def _totals(fragments: DataFrame, column: str) -> DataFrame:
    return checkpoint(fragments.groupBy(*_BLOCK_KEYS).agg(F.sum(column).alias("total")))


def _with_prefix_sum(
    fragments: DataFrame, column: str, block_totals: DataFrame
) -> DataFrame:
    """Add the exclusive prefix sum of ``column`` within each file, using ``block_totals``."""

    def sum_preceding(value_column: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        return F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_column)

    joined_df = fragments.join(
        block_totals.select(
            *_BLOCK_KEYS, sum_preceding("total", *_BLOCK_KEYS).alias("carry")
        ),
        _BLOCK_KEYS,
    )
    prefix_sum = col("carry") + sum_preceding(column, *_BLOCK_KEYS, "number")
    return joined_df.withColumn(f"{column}_before", prefix_sum).drop("carry")


def _assemble_arrays(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments up to each object boundary and add any missing array brackets."""
    sorted_fragments = sort_array(collect_list(struct("block", "number", "text")))
    objects = fragments.groupBy("file_name", "cuts_before").agg(
        array_join(sorted_fragments["text"], "").alias("text"),
        F.max("cuts").alias("cuts"),
    )
    prefix = when(col("cuts_before") == 0, "").otherwise("[null ")
    content = expr("IF(cuts = 1, text || ']', left(text, length(text) - 1))")
    return objects.select("file_name", concat(prefix, content).alias("body"))
