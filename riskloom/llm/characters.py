"""Flat NumPy representation of the Unicode characters in a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from riskloom.llm.words import offsets


def map_characters(
    texts: Sequence[bytes], func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map every character through ``func`` and return the flattened values and text offsets.

    ``func`` is called once per distinct character. Invalid UTF-8 is decoded as U+FFFD.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points], offsets([len(text) for text in decoded])
