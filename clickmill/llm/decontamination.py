"""Detect benchmark passages in the training corpus to prevent test set leakage.

Each task builds an FM-index over one shard of documents at a time and searches it for all benchmark
windows (word n-grams). The corpus is read once and never shuffled.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from clickmill.llm import arrays
from clickmill.llm.arrays import SPANS_TYPE
from clickmill.llm.fm_index import FmIndex
from clickmill.llm.frames import let, unwrap_rows, wrap_rows
from clickmill.llm.suffixes import add_terminators
from clickmill.llm.texts import ALPHANUMERIC, TextBuffer, WordBuffer, iter_text_chunks
from clickmill.operators.frames import with_columns_once
from clickmill.scratch import checkpoint

_SHARD_BYTES = 2**20
_HITS_TYPE = f"""struct<n_words: bigint, n_hit: bigint, words: {SPANS_TYPE}, spans: {SPANS_TYPE},
                   item_ids: array<string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the words of ``docs.text`` covered by a window from ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or all words of a shorter one. These columns are added,
    replacing any with the same names:

    * ``n_words`` and ``n_hit``: the total word count and the number covered by a matching window;
    * ``item_ids``: the ids of the matching items, as sorted strings;
    * ``spans``: the merged runs of matched words, as UTF-8 byte ranges in the text;
    * ``contaminated``: true if any words match and they make up at least ``max_percent`` percent;
    * ``clean_text``: the text with the spans removed.

    Rows are processed independently, so duplicates and null ids need no special handling. A null or
    empty text has no words and is not contaminated; its ``clean_text`` is unchanged. Items without
    words never match, items that share an id count as one, and items with a null id can match but
    are omitted from ``item_ids``.

    The benchmark's size is computed, and it is broadcast in blocks of about ``block_bytes``. Each
    additional block costs another pass over the corpus.
    """
    sc = docs.sparkSession.sparkContext
    wrapped = wrap_rows(
        docs,
        text=col("text").cast("string"),
        words=array().cast(SPANS_TYPE),
        item_ids=array().cast("array<string>"),
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = _make_search_udf(sc.broadcast(items), window)
        wrapped = checkpoint(wrapped) if block_index else wrapped
        with_hits = with_columns_once(wrapped, {"hits": search_udf("text", "words")})
        item_ids = sort_array(array_union("item_ids", "hits.item_ids")).alias(
            "item_ids"
        )
        wrapped = with_hits.select(
            "_row",
            "text",
            "hits.n_words",
            "hits.n_hit",
            "hits.words",
            "hits.spans",
            item_ids,
        )
    n_words, n_hit = col("n_words"), col("n_hit")
    return unwrap_rows(
        wrapped,
        n_words=n_words,
        n_hit=n_hit,
        item_ids=col("item_ids"),
        spans=col("spans"),
        contaminated=(n_hit > 0) & (100 * n_hit >= max_percent * n_words),
        clean_text=_remove_spans(col("text"), col("spans")),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks of about ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()


class _WindowIndex:
    """Distinct benchmark windows, stored as ranges of ``words`` (indices into ``vocabulary``).

    Window ``i`` occurs in the items ``items[item_offsets[i]:item_offsets[i + 1]]``.
    """

    def __init__(self, items: pa.Table, window: int):
        empty = TextBuffer(b"", np.zeros(1, np.int64))
        words = WordBuffer(
            next(iter_text_chunks(items["text"].combine_chunks(), 2**62), empty),
            ALPHANUMERIC,
        )
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].combine_chunks()

        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
        lengths = np.repeat(np.minimum(word_counts, window), window_counts)
        word_ids = [
            self.words[starts + np.minimum(offset, lengths - 1)]
            for offset in range(window)
        ]
        order = np.lexsort([lengths, *word_ids])
        run_starts = np.flatnonzero(
            arrays.run_start_mask(*[key[order] for key in [lengths, *word_ids]])
        )
        self.starts = starts[order[run_starts]]
        self.lengths = lengths[order[run_starts]]
        self.items = np.repeat(np.arange(len(word_counts)), window_counts)[order]
        self.item_offsets = np.append(run_starts, len(order))

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode ``words`` as 1-based indices into ``vocabulary``, with 0 for unknown words."""
        indices = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()
        return indices[self.words] + 1

    def items_by_row(
        self, rows: np.ndarray, windows: np.ndarray, count: int
    ) -> pa.ListArray:
        """Return the matching item ids for each of ``count`` texts, given (row, window) hits."""
        rows, windows = np.divmod(arrays.distinct(rows << 32 | windows), 2**32)
        item_counts = np.diff(self.item_offsets)[windows]
        items = self.items[
            arrays.concat_ranges(self.item_offsets[windows], item_counts)
        ]
        rows, items = np.divmod(
            arrays.distinct(np.repeat(rows, item_counts) << 32 | items), 2**32
        )
        ids = self.item_ids.take(items)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        return arrays.build_list_array(rows[has_id], ids.drop_null(), count)


def _make_search_udf(items: Broadcast, window: int) -> Callable[..., Column]:
    """Build a UDF that maps a text and its previously matched word spans to ``_HITS_TYPE``."""

    @arrow_udf(_HITS_TYPE)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = _WindowIndex(items.value, window)
        for texts, prior_spans in batches:
            results = []
            for shard in iter_text_chunks(texts, _SHARD_BYTES):
                results.append(
                    _search_shard(shard, windows, prior_spans[: shard.count])
                )
                prior_spans = prior_spans[shard.count :]
            yield pa.concat_arrays(results)

    return search


def _search_shard(
    texts: TextBuffer, windows: _WindowIndex, prior_spans: pa.ListArray
) -> pa.StructArray:
    words = WordBuffer(texts, ALPHANUMERIC)
    encoded = words.to_arrow().dictionary_encode()
    shard, offsets = add_terminators(encoded.indices.to_numpy() + 1, words.offsets)
    phrases = windows.spelled_in(encoded.dictionary)
    hit_windows, positions = FmIndex(shard).find(
        phrases, windows.starts, windows.lengths
    )
    hit_rows = np.searchsorted(offsets, positions, "right") - 1
    positions -= offsets[hit_rows]

    flat_prior_spans = prior_spans.flatten()
    rows, starts, ends = arrays.merge_spans_by_row(
        np.append(
            hit_rows, np.repeat(np.arange(texts.count), prior_spans.value_lengths())
        ),
        np.append(positions, flat_prior_spans.field("start")),
        np.append(
            positions + windows.lengths[hit_windows], flat_prior_spans.field("end")
        ),
    )
    first_word = words.offsets[rows]
    first_byte = texts.offsets[rows]
    byte_starts = words.starts[first_word + starts] - first_byte
    byte_ends = words.ends[first_word + ends - 1] - first_byte
    columns = {
        "n_words": np.diff(words.offsets),
        "n_hit": np.bincount(rows, ends - starts, texts.count).astype(np.int64),
        "words": arrays.build_span_array(rows, starts, ends, texts.count),
        "spans": arrays.build_span_array(rows, byte_starts, byte_ends, texts.count),
        "item_ids": windows.items_by_row(hit_rows, hit_windows, texts.count),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte ``spans`` from ``text``. They must be ascending and not split a character."""

    def concat_gaps(data: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], octet_length(data))
            return substring(data, start + 1, end - start).cast("string")

        return array_join(transform(sequence(lit(0), size(spans)), get_gap_before), "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)
