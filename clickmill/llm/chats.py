"""Deduplicate logged conversations and render them as training text.

Chat services log the full history with every request, so a ten-turn conversation also produces
snapshots of two, four, six and eight turns. These are detected with a rolling hash: a snapshot's
full hash equals a prefix hash of another conversation. Everything uses built-in Spark SQL
functions. Only hashes are compared, and the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickmill.scratch import checkpoint

_HASH_HALVES = ("low", "high")
_TURN_ORDER = ("unnumbered", "turn", "role", *_HASH_HALVES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, role, line feed, text, ``end``, line feed.

    Defaults to ChatML. Turns from ``trained_role`` are the training targets.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so they can't act as turn delimiters."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 4096
) -> DataFrame:
    """Render conversations in ``turns`` (conv_id, turn, role, text), dropping prefixes of others.

    Conversations are compared by their ordered roles and texts. Among duplicates, the smallest
    ``conv_id`` is kept. Returns ``conv_id``, ``part``, the conversation's ``n_turns``, its
    ``n_copies`` in the log, ``text`` and ``trained_spans``: the half-open character ranges written
    by the trained role, including end markers.

    Each conversation produces one row with ``part`` 0, unless its turn numbers reach
    ``turns_per_row``. It is then split into one row per block of ``turns_per_row`` turn numbers,
    so that a very long conversation can't overload a task.

    Null roles become "unknown" and null text becomes empty. Duplicate rows count once. Turns with
    the same number are ordered by role, then by text hash. Unnumbered turns go at the end of the
    first part. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn_number = col("turn").cast("bigint")
    text = coalesce(col("text").cast("string"), lit(""))
    block = greatest(floor(turn_number / turns_per_row), lit(0)).alias("block")
    # Wrap IDs in a struct to make the join keys null-safe.
    turns = turns.select(
        struct("conv_id", block).alias("row"),
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        *[xxhash64(lit(half), text).alias(half) for half in _HASH_HALVES],
        text.alias("text"),
    )
    blocks = _positional_turn_hashes(turns)
    deduped_blocks = blocks.select("row", "chat", "part").join(
        _find_maximal_chats(blocks), "chat"
    )

    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns")
    chats = turns.groupBy("row").agg(sorted_turns).join(deduped_blocks, "row")
    chats = chats.withColumn(
        "turns", transform("turns", lambda turn: _render_turn(turn, template))
    )
    return chats.select(
        "row.conv_id",
        "part",
        "n_turns",
        "n_copies",
        array_join(col("turns.text"), "").alias("text"),
        _trained_spans(col("turns")).alias("trained_spans"),
    )


def _positional_turn_hashes(turns: DataFrame) -> DataFrame:
    """Compute each block's ``part`` index, first-turn offset (``place``) and turn hashes.

    Each turn's 128-bit hash covers its role, text and position in the conversation.
    """

    def hash_content(half: str) -> Column:
        return transform(
            "turns", lambda turn: xxhash64(turn["role"], turn[half])
        ).alias(half)

    def hash_with_position(half: str) -> Column:
        return transform(
            half, lambda value, index: xxhash64(col("place") + index, value)
        )

    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")
    blocks = checkpoint(
        turns.groupBy("row")
        .agg(sorted_turns)
        .select("row", *map(hash_content, _HASH_HALVES))
    )
    offsets = blocks.select(
        "row",
        _over_preceding_blocks(count("*")).cast("int").alias("part"),
        _over_preceding_blocks(F.sum(size("low"))).alias("place"),
    )
    hashes = blocks.join(offsets, "row").withColumns(
        {half: hash_with_position(half) for half in _HASH_HALVES}
    )
    return checkpoint(hashes).withColumn("chat", struct(col("row.conv_id")))


def _find_maximal_chats(blocks: DataFrame) -> DataFrame:
    """Return one ``chat`` per distinct conversation that is not a proper prefix of another.

    The hash of a turn sequence is the XOR of its turn hashes.
    """
    chat_hashes = blocks.groupBy("chat").agg(
        F.sum(size("low")).alias("n_turns"),
        *[bit_xor(_xor_hashes(half)).alias(half) for half in _HASH_HALVES],
    )
    deduped = chat_hashes.groupBy("n_turns", *_HASH_HALVES).agg(
        F.min("chat").alias("chat"), count("*").alias("n_copies")
    )
    maximal = deduped.join(
        _proper_prefixes(blocks), ["n_turns", *_HASH_HALVES], "left_anti"
    )
    return maximal.select("chat", "n_turns", "n_copies")


def _proper_prefixes(blocks: DataFrame) -> DataFrame:
    """Return the length and hash of each distinct proper prefix of the conversations."""

    def append_prefix_hash(acc: Column, turn_hash: Column) -> Column:
        return array_append(acc, element_at(acc, -1).bitwiseXOR(turn_hash))

    preceding_hashes = [
        _over_preceding_blocks(bit_xor(_xor_hashes(half))).alias(half)
        for half in _HASH_HALVES
    ]
    seeded_blocks = blocks.join(
        blocks.select("row", struct(*preceding_hashes).alias("carry")), "row"
    )
    rolling_hashes = {
        half: F.aggregate(half, array(col("carry")[half]), append_prefix_hash)
        for half in _HASH_HALVES
    }
    prefix_hashes = F.slice(arrays_zip(*_HASH_HALVES), 1, size("low") - 1)
    prefixes = seeded_blocks.withColumns(rolling_hashes).select(
        "place", posexplode(prefix_hashes)
    )
    return prefixes.select(
        (col("place") + col("pos")).alias("n_turns"), "col.*"
    ).distinct()


def _over_preceding_blocks(aggregate: Column) -> Column:
    """Aggregate a conversation's preceding blocks. The window holds one value per block, no turns."""
    window = Window.partitionBy("row.conv_id").orderBy("row.block")
    return coalesce(
        aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _xor_hashes(hashes_col: str) -> Column:
    return F.aggregate(
        hashes_col, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's rendered ``text`` and, for the trained role, its header length (``head``)."""
    header = concat(lit(template.start), template.defuse(turn["role"]), lit("\n"))
    text = concat(header, template.defuse(turn["text"]), lit(f"{template.end}\n"))
    header_length = when(turn["role"] == template.trained_role, length(header))
    return struct(text.alias("text"), header_length.alias("head"))


def _trained_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["at"] + length(turn["text"])
        span = struct((acc["at"] + turn["head"]).alias("start"), (end - 1).alias("end"))
        spans = when(turn["head"].isNull(), acc["spans"])
        spans = spans.otherwise(array_append(acc["spans"], span))
        return struct(end.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
