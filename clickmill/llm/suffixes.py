"""NumPy suffix array and longest common prefix (LCP) construction for a single shard.

A shard is an array of symbols in which each text is terminated by 0. Terminators never compare
equal to each other, so matches can't cross text boundaries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickmill.llm.arrays import run_start_mask

# Number of symbols compared per step.
_STRIDE = 16


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append 0 to each text and return the shard and new offsets. ``symbols`` must be positive."""
    return np.insert(symbols, offsets[1:], 0), offsets + np.arange(len(offsets))


def suffix_array(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``shard`` and its inverse, the rank of each position.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes are first sorted by as many symbols
    as fit in one integer. Each later pass doubles the sorted prefix length by ordering each group
    of tied suffixes by the ranks of their remainders. Singleton groups are final and are skipped.
    """
    bits = len(shard).bit_length()
    keys, unterminated, depth = _pack_leading_symbols(shard, 63 - bits)
    ranks = np.empty(len(shard), np.int32)
    indices = np.arange(len(shard), dtype=np.int32)
    keys, suffixes = _sort_pairs(keys, indices, bits)
    is_group_start = run_start_mask(keys) | ~unterminated[suffixes]
    while len(suffixes):
        group_ranks = np.maximum.accumulate(indices * is_group_start)
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = group_ranks[tied].astype(np.int64) << bits | ranks[suffixes + depth]
        keys, suffixes = _sort_pairs(keys, suffixes, bits)
        is_group_start = run_start_mask(keys)
        depth = 2 * depth
    sorted_suffixes = np.empty(len(shard), np.int64)
    sorted_suffixes[ranks] = np.arange(len(shard))
    return sorted_suffixes, ranks


def _pack_leading_symbols(
    shard: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key of at most ``key_bits`` bits.

    Returns the keys, a mask of those that contain no terminator, and the number of symbols per key.
    """
    symbol_bits = max(int(shard.max(initial=0)).bit_length(), 1)
    depth = key_bits // symbol_bits
    padded = np.pad(shard, (0, depth))
    keys = np.zeros(len(shard), np.int64)
    unterminated = np.ones(len(shard), bool)
    for i in range(depth):
        symbols = padded[i : i + len(shard)] * unterminated
        keys <<= symbol_bits
        keys |= symbols
        unterminated = symbols > 0
    return keys, unterminated, depth


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort key-value pairs by key.

    Pairs are packed into one integer when they fit, since NumPy's vectorised sort is several times
    faster than argsort.
    """
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    pairs = keys << bits
    pairs |= values
    pairs.sort()
    return pairs >> bits, pairs & (1 << bits) - 1


def permuted_lcp_array(
    shard: np.ndarray,
    suffixes: np.ndarray,
    ranks: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by position.

    Only ``counts[i]`` positions from each ``starts[i]`` are computed. Uses the algorithm of Kasai
    et al. (2001): the LCP drops by at most one from one position to the next, so the comparison
    resumes from there. All ranges are processed in lockstep.
    """
    blocks = sliding_window_view(np.pad(shard, (0, _STRIDE)), _STRIDE)
    plcp = np.zeros(len(shard), np.int32)
    pos = starts[counts > 0]
    ends = (starts + counts)[counts > 0]
    lcp = np.zeros(len(pos), np.int64)
    while len(pos):
        predecessors = suffixes[ranks[pos] - 1]
        active = np.arange(len(pos))
        while len(active):
            current = blocks[pos[active] + lcp[active]]
            is_mismatch = (current != blocks[predecessors[active] + lcp[active]]) | (
                current == 0
            )
            first_mismatch = is_mismatch.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
            lcp[active] += first_mismatch + _STRIDE * is_full_match
            active = active[is_full_match]
        plcp[pos] = lcp
        has_next = pos + 1 < ends
        pos = pos[has_next] + 1
        ends = ends[has_next]
        lcp = np.maximum(lcp[has_next] - 1, 0)
    return plcp
