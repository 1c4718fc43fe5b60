"""Splits texts into passages so that identical windows fall in passages with the same anchor.

This is winnowing (Schleimer, Wilkerson and Aiken, 2003). A window's anchor, or fingerprint, is the
minimum hash of its n-grams, so it depends only on the window's own bytes. Adjacent windows usually
share an anchor, and together they form a passage.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clickmill.llm.arrays import mix64, concat_ranges, run_start_mask
from clickmill.llm.texts import TextBuffer, sliding_uint64

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_STEP = 2**15


class Passages(NamedTuple):
    """Passage ``i`` has ``counts[i]`` windows, the first at byte ``starts[i]`` of the buffer."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def extract_passages(texts: TextBuffer, window: int) -> Passages:
    """Return passages that cover each window of ``window`` bytes (at least 2) exactly once.

    If a window occurs twice, even within one passage, then at least two passages have its anchor.
    """
    is_valid_start = np.ones(len(texts.data), bool)
    tail_lengths = np.minimum(np.diff(texts.offsets), window - 1)
    is_valid_start[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )
    results = [
        Passages(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for offset in range(0, len(is_valid_start) - window + 1, _STEP):
        positions = np.flatnonzero(is_valid_start[offset : offset + _STEP])
        if len(positions):
            passages = _winnow(
                texts.data[offset : offset + _STEP + window - 1], positions, window
            )
            results.append(passages._replace(starts=passages.starts + offset))
    return Passages(*map(np.concatenate, zip(*results)))


def _winnow(data: bytes, positions: np.ndarray, window: int) -> Passages:
    """Group the windows that start at ``positions`` into passages."""
    ngram_size = 1 << max((window // 3).bit_length() - 1, 0)
    prefix_len = min(ngram_size, 8)
    hashes = sliding_uint64(data)[: len(data) - prefix_len + 1] << np.uint64(
        64 - 8 * prefix_len
    )
    hashes = mix64(
        _extend_by_doubling(
            hashes, prefix_len, ngram_size, lambda left, right: mix64(left) + right
        )
    )

    # Pack each hash's position into its low bits, so that the minimum also gives the argmin.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_hashes = _extend_by_doubling(packed, ngram_size, window, np.minimum, unit=1)[
        positions
    ]
    run_starts = np.flatnonzero(run_start_mask(min_hashes))
    anchors = mix64(hashes[min_hashes[run_starts] & position_mask])

    # Periodic text repeats an anchor at every period. Merge its passages, but keep the first two
    # separate so that the repeat can still be detected.
    is_boundary = run_start_mask(anchors, positions[run_starts] - run_starts)
    keep = (
        is_boundary
        | np.append(True, is_boundary[:-1])
        | run_start_mask(positions[run_starts] // window)
    )
    return Passages(
        anchors[keep],
        positions[run_starts[keep]],
        np.diff(run_starts[keep], append=len(positions)),
    )


def _extend_by_doubling(
    values: np.ndarray,
    span: int,
    target_span: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    unit: int | None = None,
) -> np.ndarray:
    """Combine values covering ``span`` bytes into values covering ``target_span``, by doubling.

    The first step combines values ``unit`` positions apart, which defaults to ``span``.
    """
    max_shift = unit or span
    while span < target_span:
        shift = min(max_shift, target_span - span)
        values = combine(values[:-shift], values[shift:])
        span, max_shift = span + shift, max_shift + shift
    return values
