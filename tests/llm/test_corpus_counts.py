from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from riskloom.llm.corpus_counts import (
    RELAY_GROUP_SIZE,
    lookup_corpus_counts,
    decode_counts,
)
from tests.support import configured, table

NUM_BLOCKS = 60


@pytest.fixture(scope="module")
def counted_blocks():
    """Build blocks of random 64-bit keys with small and large counts, all sharing one hot key."""
    rng = np.random.default_rng(2)
    hot_key, *other_keys = rng.integers(2**64, size=300, dtype=np.uint64)
    keys_per_block = (
        np.unique([hot_key, *rng.choice(other_keys, 40)]) for _ in range(NUM_BLOCKS)
    )
    return [
        (
            index << 33,
            keys.view(np.int64).tolist(),
            rng.choice([0, 0, 1, 255], len(keys)).tolist(),
        )
        for index, keys in enumerate(keys_per_block)
    ]


def run_corpus_counts(spark, rows, team_size):
    def get_block_counts(block):
        keys, counts = (block[name][0].values.to_numpy() for name in ("keys", "counts"))
        return keys.view(np.uint64), counts

    blocks = table(
        spark, rows, "block BIGINT, keys ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    )
    with configured(spark, {RELAY_GROUP_SIZE.key: team_size}):
        return lookup_corpus_counts(blocks, len(rows), get_block_counts).toArrow()


@pytest.mark.parametrize("team_size", [NUM_BLOCKS, 8, 4])
def test_totals_are_exact_and_group_size_is_bounded(spark, counted_blocks, team_size):
    totals = Counter()
    for _, keys, counts in counted_blocks:
        totals.update(dict(zip(keys, counts)))
    results = run_corpus_counts(spark, counted_blocks, team_size).sort_by("shard")
    for block, keys, _ in counted_blocks:
        block_results = results.filter(pc.field("asker") == block)
        assert decode_counts(block_results).tolist() == [totals[key] for key in keys]
        assert len(block_results) <= team_size // 4 + 1
    assert pc.sum(results["occurrences"]).as_py() == totals.total()
    assert pc.sum(results["kinds"]).as_py() == len(+totals)


def test_hot_key_is_aggregated_per_relay_group(spark):
    results = run_corpus_counts(
        spark, [(block, [-1], [1]) for block in range(900)], team_size=30
    )
    assert decode_counts(results).tolist() == [900] * 900
    # Each group reports the sum of its counts, which here equals its row count.
    assert pc.max(results["occurrences"]).as_py() < 2 * 30


def test_rejects_relay_group_size_of_one(spark):
    with pytest.raises(ValueError):
        run_corpus_counts(spark, [], team_size=1)
