"""Distributed lookup of corpus-wide counts for the keys in each block.

The 64-bit key space is range-partitioned into equal shards. A block sends each shard one request
row with its distinct keys in that range and their counts. The shard sums the counts and responds
to every request with the totals.

Every block requests the most frequent keys, so blocks are hashed into relay groups of bounded
size. With multiple groups, one relay per group and shard pre-aggregates the group's requests,
forwards them to finer-grained shards in the same way, and returns the totals. This bounds fan-in
by the group size and keeps rows from becoming sparse as the corpus grows. The totals do not depend
on the number of relay layers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.llm.batches import (
    Columns,
    flatten_lists,
    to_list_array,
    make_table_builder,
)
from riskloom.llm.words import to_binary_array, differs_from_previous, offsets, run_sums
from riskloom.runtime import materialize_and_clean_up, materialize, get_parallelism
from riskloom.settings import ConfigLimit

# With 2 MiB blocks, one group covers 32 GiB of text and one relay layer covers 512 TiB.
RELAY_GROUP_SIZE = ConfigLimit("spark.riskloom.llm.modelTeamSize", 16_384)

# Each shard or relay receives roughly this many blocks' worth of keys.
_BLOCKS_PER_SHARD = 4

# Nearly all counts are small, so each is stored in one byte. The maximum byte value is a sentinel
# for the next entry in ``large_counts``.
_COUNTS_SCHEMA = "counts BINARY, large_counts ARRAY<BIGINT>"
_OVERFLOW_COUNT = 255

_REQUEST_SCHEMA = f"shard INT, asker BIGINT, keys ARRAY<BIGINT>, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = (
    f"shard INT, asker BIGINT, {_COUNTS_SCHEMA}, occurrences BIGINT, kinds BIGINT"
)

BlockCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def lookup_corpus_counts(
    blocks: DataFrame, n_blocks: int, count_keys: BlockCounter
) -> DataFrame:
    """Look up corpus-wide key counts for each materialized row of ``blocks``.

    Each row's unique ``block`` id is returned as ``asker``. ``count_keys`` must return a block's
    distinct unsigned keys in ascending order, and their counts. When sorted by ``shard``, the
    block's responses hold the totals in the same order and can be read with :func:`decode_counts`.
    Across all responses, ``occurrences`` sums to the total of all counts, and ``kinds`` sums to the
    number of distinct keys with a nonzero total.
    """
    group_size = RELAY_GROUP_SIZE.of(blocks.sparkSession)
    if group_size < 2:
        raise ValueError(f"{RELAY_GROUP_SIZE.key} must be at least 2")
    n_groups = max(math.ceil(n_blocks / group_size), 1)
    n_shards = n_blocks // n_groups // _BLOCKS_PER_SHARD + 1
    to_request_table = make_table_builder(_REQUEST_SCHEMA)

    def emit_requests(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            chunk.slice(row, 1) for chunk in chunks for row in range(len(chunk))
        ):
            requests = _requests(block["block"][0], *count_keys(block), n_shards)
            yield from to_request_table(requests).to_batches()

    return materialize_and_clean_up(
        lambda: _answer_requests(
            blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA),
            n_shards,
            n_groups,
            group_size,
        )
    )


def decode_counts(table: pa.Table) -> np.ndarray:
    """Decode the counts in a table of requests or responses into one flat array."""
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).astype(
        np.int64
    )
    counts[counts == _OVERFLOW_COUNT] = flatten_lists(table["large_counts"])[0]
    return counts


class _KeyCounts:
    """Request counts aggregated by key: distinct ``keys`` in ascending order and their ``sums``."""

    def __init__(self, requests: pa.Table) -> None:
        keys, sizes = flatten_lists(requests["keys"])
        self._requests = requests
        self._bounds = offsets(sizes)
        self._order = np.argsort(keys.view(np.uint64))
        keys = keys.view(np.uint64)[self._order]
        self._runs = np.append(np.flatnonzero(differs_from_previous(keys)), len(keys))
        self.keys = keys[self._runs[:-1]]
        self.sums = run_sums(decode_counts(requests)[self._order], self._runs)

    def answers(self, totals: np.ndarray, n_distinct: int) -> Columns:
        """Build one response row per request from the per-key ``totals``.

        ``occurrences`` and ``kinds`` are set on the first row and are zero on the others.
        """
        request_totals = np.empty(len(self._order), np.int64)
        request_totals[self._order] = np.repeat(totals, np.diff(self._runs))
        is_first = np.arange(len(self._requests)) == 0
        return {
            "shard": self._requests["shard"],
            "asker": self._requests["asker"],
            **_encode_counts(request_totals, self._bounds),
            "occurrences": is_first * self.sums.sum(),
            "kinds": is_first * n_distinct,
        }


def _answer_requests(
    requests: DataFrame, n_shards: int, n_groups: int, group_size: int
) -> DataFrame:
    to_response_table = make_table_builder(_RESPONSE_SCHEMA)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(shard_requests)
        return to_response_table(
            key_counts.answers(key_counts.sums, np.count_nonzero(key_counts.sums))
        )

    if n_groups > 1:
        return _answer_requests_via_relays(requests, n_shards, n_groups, group_size)
    n_partitions = min(n_shards, 4 * get_parallelism(requests.sparkSession))
    return (
        requests.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
    )


def _answer_requests_via_relays(
    requests: DataFrame, n_shards: int, n_groups: int, group_size: int
) -> DataFrame:
    to_request_table = make_table_builder(_REQUEST_SCHEMA)
    to_response_table = make_table_builder(_RESPONSE_SCHEMA)
    n_parent_groups = math.ceil(n_groups / group_size)
    n_parent_shards = n_shards * math.ceil(n_groups / n_parent_groups)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(relay_requests)
        return to_request_table(
            _requests(
                relay_requests["relay"][0],
                key_counts.keys,
                key_counts.sums,
                n_parent_shards,
            )
        )

    def fan_out_responses(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        totals = decode_counts(relay_responses.sort_by("shard"))
        n_distinct = relay_responses["kinds"].to_numpy().sum()
        return to_response_table(_KeyCounts(relay_requests).answers(totals, n_distinct))

    relay_id = expr(f"shard * {n_groups}L + pmod(xxhash64(asker), {n_groups})")
    by_relay = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")
    forwarded = by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA)
    responses = materialize_and_clean_up(
        lambda: _answer_requests(
            forwarded, n_parent_shards, n_parent_groups, group_size
        )
    )
    return by_relay.cogroup(responses.groupBy("asker")).applyInArrow(
        fan_out_responses, _RESPONSE_SCHEMA
    )


def _requests(
    requester_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> Columns:
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shard_starts = np.flatnonzero(differs_from_previous(shard_ids))
    bounds = np.append(shard_starts, len(keys))
    return {
        "shard": shard_ids[shard_starts],
        "asker": pa.repeat(requester_id, len(shard_starts)),
        "keys": to_list_array(keys.view(np.int64), bounds),
        **_encode_counts(counts, bounds),
    }


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> Columns:
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    return {
        "counts": to_binary_array(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), bounds
        ),
        "large_counts": to_list_array(
            counts[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }
