"""An FM-index over one shard of word ids (Ferragina and Manzini, 2000).

Every step is vectorized across all phrases or all their occurrences.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.words import (
    differs_from_previous,
    offsets,
    run_indices,
    concat_ranges,
)

NO_SYMBOL = -1

# The suffix array is sampled at text positions that are multiples of this interval.
_SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).astype(np.uint64)) & 1 == 1

    def rank(self, places: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[places >> 6] + np.bitwise_count(
            self._words[places >> 6] & prefix_mask
        )


class WaveletTree:
    """Answers symbol rank queries using one bit vector per level (the wavelet matrix layout).

    Levels run from the least to the most significant bit, so the leaves are in symbol order.
    Descending from a position therefore yields the number of smaller symbols plus the symbol's
    rank at that position, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int) -> None:
        self._levels = []
        for level in range(max_symbol.bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols``, which default to those stored at ``places``."""
        for level, bits in enumerate(self._levels):
            go_right = bits[places] if symbols is None else symbols & (1 << level) != 0
            ones = bits.rank(places)
            places = np.where(go_right, bits.zeros + ones, places - ones)
        return places


class FMIndex:
    """Finds phrases in a text of symbols up to ``max_symbol``. The last symbol must be unique."""

    def __init__(self, text: np.ndarray, max_symbol: int) -> None:
        suffixes = build_suffix_array(text, max_symbol)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], max_symbol)
        is_sampled = suffixes % _SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every occurrence.

        ``phrases`` has one phrase per row, with shorter phrases padded with ``NO_SYMBOL``.
        """
        matched, low, high = self._search(phrases)
        return matched[run_indices(high - low)], self._locate(
            concat_ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active = np.arange(len(phrases))
        ranges = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            ranges = np.where(
                symbols == NO_SYMBOL, ranges, self._preceding.descend(ranges, symbols)
            )
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        return active, ranges[0], ranges[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray, max_symbol: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    size, bits = len(text), max_symbol.bit_length()
    prefix_length = 63 // bits
    padded = np.pad(text, (0, prefix_length)).astype(np.int64)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (keys << bits) | padded[offset : offset + size]

    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        is_group_start = differs_from_previous(keys[order])
        ranks[reordered] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
