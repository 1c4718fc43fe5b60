"""Parse the lines of incoming CSV files into records.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting.
Input files have varying headers and malformed lines, so they are read as text and parsed here.
A lines DataFrame has the columns ``file_name``, ``line`` and ``line_no``, the sort key in a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    get,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from clickmill.functions.quoting import string_array_literal
from clickmill.operators.frames import with_columns_once
from clickmill.operators.joins import Dimension
from clickmill.schemas import EVENT_COLUMNS
from clickmill.scratch import checkpoint

# A cell is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_ENDS_IN_QUOTES_PATTERN = rf'^(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_STARTS_IN_QUOTES_PATTERN = rf'^{_QUOTED_TEXT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?\z'
_CELL_CONTENT_PATTERN = r',"?((?<=")(?:[^"]++|"")*+|[^",]*+)"?'


def split_cells(line: Column) -> Column:
    """Split a line into cells without enclosing quotes. Return null if its quoting is malformed."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_CONTENT_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), cells
    )


def join_quoted_lines(lines: DataFrame, *file_columns: str) -> DataFrame:
    """Merge each record with line breaks inside quoted cells into a single ``line``.

    A multiline record's first and last lines have an odd number of quotes, and the lines between
    them an even number. Lines are merged only if the result is well-formed, so an unclosed quote
    doesn't consume the rest of the file. ``file_columns`` are preserved and must be non-null.

    The ``block`` column numbers consecutive splits of a file, which may end after any line. No task
    sorts more than one block at a time, and the result is independent of the block boundaries.
    ``lines`` is read and sorted once, eagerly, however often the result is used.
    """

    def strip_trailing_cr(text: Column) -> Column:
        return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)

    file_keys = ["file_name", *file_columns]
    parts = col("parts")
    lines_with_ends = _with_record_ends(lines, file_keys)
    single_lines = lines_with_ends.filter(col("end").isNull()).select(
        *file_keys, "line_no", "line"
    )
    multiline_records = (
        lines_with_ends.filter(col("end").isNotNull())
        .groupBy(*file_keys, "end")
        .agg(sort_array(collect_list(struct("line_no", "line"))).alias("parts"))
    )
    record_text = array_join(parts["line"], "\n")
    merged = array(
        struct(parts[0]["line_no"].alias("line_no"), record_text.alias("line"))
    )
    output_lines = when(
        strip_trailing_cr(record_text).rlike(_RECORD_PATTERN), merged
    ).otherwise(parts)
    result = single_lines.union(
        checkpoint(multiline_records.select(*file_keys, inline(output_lines)))
    )
    return result.withColumn("line", strip_trailing_cr(col("line")))


def parse_file_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's line count (``lines``), ``header`` and header column count (``width``).

    ``places`` holds the index of each of ``columns`` in the header, or -1 if it is absent.
    """
    # A min over strings alone would sort all lines. Adding collect_set forces hash aggregation.
    first_line = when(
        size(collect_set("file_name")) <= 1, F.min(struct("line_no", "line"))
    )
    headers = lines.groupBy("file_name").agg(
        first_line["line"].alias("header"), count("*").alias("lines")
    )
    header_names = coalesce(split_cells(col("header")), split("header", ","))
    column_indices = transform(
        string_array_literal(columns),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return headers.withColumn("names", header_names).select(
        "file_name",
        "lines",
        "header",
        size("names").alias("width"),
        column_indices.alias("places"),
    )


def parse_records(
    lines: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, extra: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record: ``file_name``, ``line_no``, ``malformed`` and string ``columns``.

    Empty lines and repeated headers are skipped. Cells are matched by header name; those missing
    from a file or a short line are null. A record with invalid quoting or too many cells is
    malformed, and all its cells are null. The ``extra`` columns of ``lines`` are preserved.
    """
    line = col("line")
    headers = Dimension.of(parse_file_headers(lines, columns), "file_name")
    records = headers.add_to(lines, keys=headers.table, weight="lines")
    records = records.filter((line != "") & ~line.eqNullSafe(col("header")))
    records = with_columns_once(records, {"cells": split_cells(line)})
    is_malformed = col("cells").isNull() | (size("cells") > col("width"))

    def extract_cell(index: int) -> Column:
        content = when(~is_malformed, get("cells", col("places")[index]))
        return replace(content, lit('""'), lit('"'))

    cells = [extract_cell(index).alias(name) for index, name in enumerate(columns)]
    return records.select(
        "file_name", "line_no", is_malformed.alias("malformed"), *cells, *extra
    )


def _with_record_ends(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Tag each line of a multiline record with the record's last ``line_no`` as ``end``.

    A line with an odd number of quotes either sets the quote state (open or closed), or toggles it
    if the line could both close and open a quote. The same holds for a whole block, so blocks are
    scanned independently and one summary row per block propagates the state to the next.
    """
    line = col("line")
    quote = col("quote")
    block_keys = [*file_keys, "block"]
    closes = line.rlike(_STARTS_IN_QUOTES_PATTERN)
    opens = line.rlike(_ENDS_IN_QUOTES_PATTERN)
    quote_info = struct("line_no", closes.alias("closes"), opens.alias("opens"))
    lines = lines.withColumn(
        "quote", when(regexp_count(line, lit('"')) % 2 == 1, quote_info)
    )

    toggles = quote["closes"] & quote["opens"]
    known_state = when(~toggles, quote["opens"].cast("int"))
    lines = _track_quote_state(
        lines,
        Window.partitionBy(*block_keys),
        "line_no",
        known_state,
        toggles.cast("int"),
    )
    lines = checkpoint(lines.drop("flips"))

    # Only quotes change the state, so a block without any is represented by its first line.
    blocks = (
        lines.filter(quote.isNotNull() | col("before").isNull())
        .groupBy(*block_keys)
        .agg(max_by("after", "line_no").alias("last"), F.min("quote").alias("quote"))
    )
    toggles = col("last.flips")
    known_state = col("last.base") + toggles
    blocks = _track_quote_state(
        blocks, Window.partitionBy(*file_keys), "block", known_state, toggles
    )
    starts_open, ends_open = (
        _is_quote_open(col(name), lit(False)) for name in ("before", "after")
    )
    join_key = struct(*block_keys).alias("_block")
    open_blocks = blocks.filter(starts_open | ends_open)
    open_blocks = checkpoint(
        open_blocks.select(
            join_key, starts_open.alias("start"), col("next").alias("beyond")
        )
    )

    # Only blocks that start or end inside quotes need state from neighbouring blocks.
    if open_blocks.isEmpty():
        return lines.withColumn("end", _record_end(lit(False), col("next")))
    lines = Dimension.of(open_blocks, "_block").add_to(lines.select("*", join_key))
    end = _record_end(coalesce("start", lit(False)), coalesce("next", "beyond"))
    return checkpoint(lines.select(*file_keys, "line_no", "line", end.alias("end")))


def _record_end(starts_open: Column, next_quote: Column) -> Column:
    """Compute a line's ``end`` from its block's initial quote state and ``next_quote``."""
    ends_here = _is_quote_open(col("before"), starts_open) & col("quote.closes")
    ends_at_next_quote = (
        _is_quote_open(col("after"), starts_open) & next_quote["closes"]
    )
    return when(ends_here, col("line_no")).when(
        ends_at_next_quote, next_quote["line_no"]
    )


def _track_quote_state(
    df: DataFrame,
    window: WindowSpec,
    order_by: str,
    known_state: Column,
    toggles: Column,
) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row, and the ``next`` quote in ``window``."""
    ordered_window = window.orderBy(order_by)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    base = last(known_state - col("flips"), True).over(running_window).alias("base")
    return (
        df.withColumn("flips", F.sum(coalesce(toggles, lit(0))).over(running_window))
        .withColumn("after", struct(base, "flips"))
        .withColumns(
            {
                "before": lag("after").over(ordered_window),
                "next": expr("lead(quote) IGNORE NULLS").over(ordered_window),
            }
        )
    )


def _is_quote_open(state: Column, starts_open: Column) -> Column:
    """Return whether ``state`` has an open quote. ``starts_open`` is the base until a row sets one."""
    base = coalesce(state["base"], starts_open.cast("int"))
    return (base + coalesce(state["flips"], lit(0))) % 2 != 0
