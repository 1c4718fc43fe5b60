"""Contiguous UTF-8 buffers for batches of texts, with word splitting and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.llm.arrays import chunk_by_size, mix64, counts_to_offsets, concat_ranges


def _build_word_byte_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that maps ``separators`` to 0 and all other bytes to 1."""
    separator_set = set(separators)
    return bytes(byte not in separator_set for byte in range(256))


# Two definitions of a word: a run of anything but ASCII whitespace, or a run of ASCII letters,
# digits and non-ASCII characters.
NON_SPACE = _build_word_byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_word_byte_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Bytes of text per kernel call, sized so that the kernel's arrays fit in the CPU cache.
CHUNK_BYTES = 2**20


class TextBuffer(NamedTuple):
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).cast(
            pa.binary()
        )


def iter_text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[TextBuffer]:
    """Yield a string or binary column in chunks of about ``size`` bytes.

    Texts are never split across chunks. Nulls are treated as empty.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    for first, end in chunk_by_size(offsets, size):
        start = offsets[first]
        yield TextBuffer(
            data[start : offsets[end]].to_pybytes(), offsets[first : end + 1] - start
        )
    # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def substrings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
    """Extract the given byte ranges of ``data`` as separate texts."""
    source = np.frombuffer(data, np.uint8)
    offsets = counts_to_offsets(lengths)
    chunks = [
        source[concat_ranges(starts[first:end], lengths[first:end])].tobytes()
        for first, end in chunk_by_size(offsets, CHUNK_BYTES)
    ]
    return TextBuffer(b"".join(chunks), offsets)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_substrings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each given byte range of ``data``. Ranges must be non-empty."""
    blocks = sliding_uint64(data)

    def load_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return blocks[positions] << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)

    hashes = mix64(load_blocks(starts, lengths)) + lengths.astype(np.uint64)
    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = load_blocks(starts[rows] + offsets, lengths[rows] - offsets) ^ mix64(
        offsets.astype(np.uint64)
    )
    hashes[long_rows] += np.add.reduceat(
        mix64(tail_blocks), counts_to_offsets(tail_counts)[:-1]
    )
    return hashes


class WordBuffer:
    """A batch of texts split into ASCII-lowercased words.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: TextBuffer, word_byte_table: bytes):
        self.data = texts.data.lower()
        self._inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._inside > continues_word[:-1])
        self.ends = np.flatnonzero(self._inside > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_substrings(self.data, self.starts, self.ends - self.starts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        return TextBuffer(
            word_bytes.tobytes(), counts_to_offsets(self.ends - self.starts)
        ).to_arrow()
