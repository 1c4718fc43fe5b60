"""Word shingle sets and their bottom-k sketches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clickmill.llm import arrays
from clickmill.llm.texts import NON_SPACE, TextBuffer, WordBuffer, iter_text_chunks

# Odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles in ``text``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width`` words
    yields one shingle; null text or a text without words yields none.
    """
    return _map_shingle_sets(text, width, arrays.list_array, "array<bigint>")


def bottom_k_sketch(text: Column | str, width: int, size: int) -> Column:
    """Return the shingle set's ``n_shingles``, 128-bit ``digest`` and ``size`` smallest hashes."""

    def build_sketches(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        counts = np.diff(offsets)
        unsigned = values.view(np.uint64)
        sums = np.zeros((len(values) + 1, 2), np.uint64)
        sums[1:, 0], sums[1:, 1] = np.cumsum(unsigned), np.cumsum(
            arrays.mix64(unsigned)
        )
        digests = TextBuffer(
            np.diff(sums[offsets], axis=0).tobytes(), 16 * np.arange(len(offsets))
        )
        sketch_sizes = np.minimum(counts, size)
        bottom_k = values[arrays.concat_ranges(offsets[:-1], sketch_sizes)]
        sketches = arrays.list_array(arrays.counts_to_offsets(sketch_sizes), bottom_k)
        columns = {
            "n_shingles": counts,
            "digest": digests.to_arrow(),
            "sketch": sketches,
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>"
    return _map_shingle_sets(text, width, build_sketches, return_type)


def parity_bits(shingles: Column | str, num_words: int) -> Column:
    """Return a parity bitmap of ``shingles`` as ``num_words`` 64-bit words.

    A bit is set if an odd number of shingles hash to it. The Hamming distance between two bitmaps
    is a lower bound on the size of the sets' symmetric difference.
    """

    @arrow_udf("array<bigint>")
    def compute_parity(shingle_sets: pa.Array) -> pa.Array:
        offsets, values = arrays.unpack_lists(shingle_sets)
        bits = np.zeros(len(shingle_sets) * num_words, np.int64)
        word_indices = (
            arrays.parent_indices(offsets) * num_words + (values >> 6) % num_words
        )
        np.bitwise_xor.at(bits, word_indices, 1 << (values & 63))
        return arrays.list_array(num_words * np.arange(len(offsets)), bits)

    return compute_parity(shingles)


def _map_shingle_sets(
    text: Column | str,
    width: int,
    convert: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    @arrow_udf(return_type)
    def shingle(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                convert(*_build_shingle_sets(chunk, width))
                for chunk in iter_text_chunks(texts)
            ]
        )

    return shingle(text)


def _build_shingle_sets(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as list offsets and flattened values."""
    words = WordBuffer(texts, NON_SPACE)
    word_counts = np.diff(words.offsets)
    padded_offsets = arrays.counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += padded[i : i + padded_offsets[-1]]

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    values = arrays.mix64(
        hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    ).view(np.int64)
    offsets = arrays.counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    unique_indices = np.flatnonzero(
        arrays.run_start_mask(values, arrays.parent_indices(offsets))
    )
    return np.searchsorted(unique_indices, offsets), values[unique_indices]
