"""FM-index over a single shard (Ferragina and Manzini, 2000), with vectorized phrase search."""

import numpy as np

from clickmill.llm.arrays import counts_to_offsets, concat_ranges
from clickmill.llm.suffixes import suffix_array


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words).astype(np.int64))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, pos: np.ndarray) -> np.ndarray:
        return (
            self._words[pos >> 6] >> (pos & 63).astype(np.uint64) & np.uint64(1)
        ).astype(bool)

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (pos & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[pos >> 6] + np.bitwise_count(self._words[pos >> 6] & mask)

    def descend(self, pos: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next level by following ``bits``; zeros precede ones there."""
        ones = self.rank(pos)
        return np.where(bits, self.zeros + ones, pos - ones)


class WaveletTree:
    """Wavelet tree with one bit vector per level, a layout known as a wavelet matrix.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A rank
    therefore includes the count of all smaller symbols, as backward search requires.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before ``pos``, plus all smaller symbols."""
        for level, bits in enumerate(self._levels):
            pos = bits.descend(pos, symbols >> level & 1)
        return pos

    def own_rank(self, pos: np.ndarray) -> np.ndarray:
        """Return the ``rank`` of the symbol stored at each position (the LF mapping)."""
        for bits in self._levels:
            pos = bits.descend(pos, bits[pos])
        return pos


class FmIndex:
    """Phrase index that stores only a shard's Burrows-Wheeler transform and a sampled suffix array.

    Every ``sampling``-th position is sampled, as is the start of each text.
    """

    def __init__(self, shard: np.ndarray, sampling: int = 16):
        suffixes, _ = suffix_array(shard)
        bwt = shard[suffixes - 1]
        is_sampled = (suffixes % sampling == 0) | (bwt == 0)
        self._transform = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size = len(shard)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of each match of the given ranges of ``symbols``.

        In ``symbols``, 0 represents any symbol that does not occur in the shard.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        remaining = lengths.copy()
        active = np.flatnonzero(remaining)
        while len(active):
            remaining[active] -= 1
            next_symbols = symbols[starts[active] + remaining[active]]
            high[active[next_symbols == 0]] = 0
            active = active[next_symbols > 0]
            next_symbols = next_symbols[next_symbols > 0]
            low[active] = self._transform.rank(next_symbols, low[active])
            high[active] = self._transform.rank(next_symbols, high[active])
            active = active[(low[active] < high[active]) & (remaining[active] > 0)]
        counts = np.maximum(high - low, 0)
        return np.repeat(np.arange(len(starts)), counts), self._locate(
            concat_ranges(low, counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.own_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions
