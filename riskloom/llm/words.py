"""Word splitting and sliding-window hashing for batches of UTF-8 texts, on flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Odd multipliers from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offsets into ``joined`` for each word's start and end, and each text's start.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    joined: bytes

    @classmethod
    def split(
        cls,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        fold_case: bool = True,
    ) -> Words:
        """Split the texts on the ASCII ``separators``. ``fold_case`` lowercases A-Z."""
        joined = b"\n".join([*texts, b""])
        if fold_case:
            joined = joined.lower()
        word_mask = joined.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        words = to_binary_array(
            joined.translate(None, separators), offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        text_starts = offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        codes = encoded.indices.to_numpy()
        return cls(encoded.dictionary, codes, bounds, starts, ends, text_starts, joined)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_values(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def byte_spans(
        self, text_index: int, spans: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert word ranges within one text to byte ranges."""
        word_offset = self.bounds[text_index]
        byte_offset = self.text_starts[text_index]
        return [
            (
                self.starts[word_offset + start] - byte_offset,
                self.ends[word_offset + end - 1] - byte_offset,
            )
            for start, end in spans
        ]


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run ``values[bounds[i]:bounds[i + 1]]``. Empty runs sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty_runs = np.flatnonzero(np.diff(bounds))
    sums[non_empty_runs] = np.add.reduceat(values, bounds[non_empty_runs], dtype=dtype)
    return sums


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_binary_array(data: bytes | np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, split at ``byte_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(
    hashes: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each window ``hashes[i:i + width]`` with ``merge``, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = merge(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
