"""NumPy and Arrow helpers for ragged arrays, shared by executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Spark and Arrow schemas for half-open byte ranges within a text.
SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPAN_FIELDS = [pa.field("start", pa.int32()), pa.field("end", pa.int32())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, plus the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique ``values`` in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def chunk_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of lists totalling at most ``size`` elements, or of one oversized list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
        )
        yield start, int(end)
        start = int(end)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def merge_spans_by_row(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` per row and return the row indices, starts and ends, sorted by row."""
    row_offsets = row_ids.astype(np.int64) << 32
    starts, ends = merge_spans(row_offsets + starts, row_offsets + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by row index. ``row_ids`` must be sorted ascending."""
    return list_array(np.searchsorted(row_ids, np.arange(count + 1)), values)


def build_span_array(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int
) -> pa.ListArray:
    """Group spans into a ``SPANS_TYPE`` array by row. ``row_ids`` must be sorted ascending."""
    bounds = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return build_list_array(
        row_ids, pa.StructArray.from_arrays(bounds, fields=_SPAN_FIELDS), count
    )


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow list array that has no nulls."""
    return (
        counts_to_offsets(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
