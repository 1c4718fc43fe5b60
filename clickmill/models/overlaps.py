"""Top-k set overlap search (by intersection size) within a single task."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

BEST_OVERLAPS = "place bigint, other bigint, shared bigint"

_MEMBERS_AT_ONCE = 1024

# Each candidate is bit-packed: overlap in the high bits, inverted row index in these low bits.
_PLACE_BITS = 36
_PLACES = (1 << _PLACE_BITS) - 1


def best_overlaps(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` overlaps per set, breaking ties by lowest row index (``place``).

    Rows must be sorted by ``block``. Each holds one block of ``sets`` as a list of (place, members),
    and a block's own sets must come first. Only the running top candidates are kept between rows.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["sets"])
    )
    for _, blocks in groupby(rows, lambda row: row[0]):
        queries = next(blocks)[1].values
        top_k = _keep_top_k(_compute_block_overlaps(queries, queries), count)
        for _, other in blocks:
            top_k = _keep_top_k(
                np.hstack([top_k, _compute_block_overlaps(queries, other.values)]),
                count,
            )
        row, column = np.nonzero(top_k >> _PLACE_BITS)
        packed = top_k[row, column]
        yield pa.record_batch(
            {
                "place": queries.field("place").take(row),
                "other": _PLACES - (packed & _PLACES),
                "shared": packed >> _PLACE_BITS,
            }
        )


def _keep_top_k(candidates: np.ndarray, count: int) -> np.ndarray:
    k = min(count, candidates.shape[1])
    return np.partition(candidates, -k, axis=1)[:, -k:]


def _compute_block_overlaps(
    queries: pa.StructArray, other: pa.StructArray
) -> np.ndarray:
    """Compute bit-packed pairwise overlaps by multiplying incidence matrices of common members."""
    member_lists = queries.field("members"), other.field("members")
    common = np.intersect1d(*[members.flatten().to_numpy() for members in member_lists])
    overlaps = np.zeros((len(queries), len(other)), np.int64)
    for start in range(0, len(common), _MEMBERS_AT_ONCE):
        left, right = (
            _incidence_matrix(members, common[start : start + _MEMBERS_AT_ONCE])
            for members in member_lists
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps << _PLACE_BITS | _PLACES - other.field("place").to_numpy()


def _incidence_matrix(member_lists: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    members = member_lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(member_lists)), member_lists.value_lengths())
    mask = np.isin(members, columns)
    matrix = np.zeros((len(member_lists), len(columns)), np.float32)
    matrix[rows[mask], np.searchsorted(columns, members[mask])] = 1
    return matrix
