"""Deterministic pseudorandom expressions based on a seeded hash of a row's values.

Unlike ``rand``, they do not depend on partitioning or row order, so results are reproducible
across task retries and reordered input.
"""

from __future__ import annotations

from riskloom.functions.expressions import text

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: str) -> str:
    """Return a 64-bit hash of the keys. Different salts give unrelated hashes for the same seed."""
    return f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(keys)})"


def seeded_uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a double uniformly distributed over [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, salt, *keys)}, 11) / {2**53}D)"


def seeded_choice(num_options: int | str, seed: int, salt: str, *keys: str) -> str:
    """Return an integer uniformly distributed from 0 to ``num_options - 1``."""
    return f"pmod({seeded_hash(seed, salt, *keys)}, {num_options})"
