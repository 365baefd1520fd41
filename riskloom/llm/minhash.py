"""Shingle sets and their MinHash signatures, for one batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskloom.llm.batches import Columns, to_list_array
from riskloom.llm.words import (
    combine,
    differs_from_previous,
    offsets,
    concat_ranges,
    run_sums,
    window_hashes,
)

SHINGLE_SET_SCHEMA = "node BIGINT, shingles ARRAY<BIGINT>"


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts whose word shingles reach a Jaccard similarity of ``percent``.

    The false negative rate is at most ``miss_rate`` for pairs exactly at the threshold, and far
    lower for more similar pairs. Every match is verified against the full shingle sets.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def tries(self, band_size: int) -> int:
        """Return the number of LSH bands of ``band_size`` min-hashes needed to meet ``miss_rate``."""
        collision_prob = (self.percent / 100) ** band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def longest_key(self, hash_budget: int) -> int:
        """Return the largest band size within ``hash_budget``, to minimize false positives."""
        feasible_sizes = (
            band_size
            for band_size in range(1, 17)
            if band_size * self.tries(band_size) <= hash_budget
        )
        return max(feasible_sizes, default=1)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into one array."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> ShingleSets:
        """Build one set per run of word hashes. A run shorter than ``width`` is one shingle."""
        padded_bounds = offsets(sizes + width - 1)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], sizes)] = word_hashes[
            concat_ranges(starts, sizes)
        ]
        window_counts = np.maximum(sizes - width + 1, sizes > 0)
        shingles = window_hashes(padded, width)[
            concat_ranges(padded_bounds[:-1], window_counts)
        ]
        bounds = offsets(window_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_distinct = differs_from_previous(shingles)
        is_distinct[bounds[:-1][window_counts > 0]] = True
        positions = np.flatnonzero(is_distinct)
        return cls(shingles[positions], np.searchsorted(positions, bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def nodes(self) -> np.ndarray:
        """Return each set's 64-bit fingerprint as its node id. Identical sets share a node."""
        return run_sums(self.shingles, self.bounds, np.uint64).view(np.int64)

    def columns(self) -> Columns:
        """Return the sets as columns matching ``SHINGLE_SET_SCHEMA``."""
        return {
            "node": self.nodes(),
            "shingles": to_list_array(self.shingles.view(np.int64), self.bounds),
        }

    def signatures(self, n_bands: int, band_size: int) -> np.ndarray:
        """Compute independent min-hashes, indexed by set, band and row. Empty sets get zeros."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        values = self.shingles.astype(np.uint32) | np.uint32(1)
        seeds = np.arange(1, n_bands * band_size + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = combine(combine(seeds, seeds), seeds).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.zeros((len(self.sizes), n_bands * band_size), np.uint32)
        min_hashes[non_empty] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return min_hashes.reshape(-1, n_bands, band_size)


def lsh_buckets(signatures: np.ndarray) -> np.ndarray:
    """Compute an LSH bucket per set and band by hashing the band's number and its min-hashes."""
    buckets = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    for min_hashes in signatures.transpose(2, 0, 1):
        buckets = combine(buckets, min_hashes)
    return buckets.view(np.int64)
