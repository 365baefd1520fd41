"""NumPy helpers that tasks use to build per-node histograms of binned rows and select splits.

Each row is encoded as one cell per feature (``2 * bin + label``) and a random 32-bit bootstrap key
(``lots``). The nodes of a level that can still be split are open. They are numbered from 1, and 0
represents all leaves. Counts are integers, so their sums are exact regardless of partitioning.

Most rows fall in a few dense (``crowded``) nodes, which keep histograms for every feature. When a
dense node is split, only the smaller child is counted, and its sibling is derived by histogram
subtraction. Features with few distinct bin combinations are bundled, and each row is counted once
per bundle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An open node's split: its feature (-1 if none), the last bin that goes left, which children are
# open, whether the node is dense, and which child has fewer bootstrap samples.
SPLIT = np.dtype(
    [
        ("feature", "i2"),
        ("last_bin", "i2"),
        ("opens", "?", 2),
        ("crowded", "?"),
        ("smaller", "i1"),
    ]
)

# A bitset stores its first row in the least significant bit of its first word.
_WORD = np.dtype("<u8")

# Per node: the split feature, the last cell that goes left, and the two child node IDs.
SplitRouting = tuple[np.ndarray, np.ndarray, np.ndarray]

# Row and node chunk sizes, chosen so that a chunk and its derived arrays fit in the CPU cache.
_PIECE_ROWS = 8_192
_PIECE_NODES = 64
# Minimum row count at which building one joint histogram per feature bundle is faster.
_JOINT_ROWS = 1_536
# Approximate number of combinations for which a joint histogram fits in the L1 cache.
_COMBINATIONS = 4_096
# Word stride for sampling a bitset's density, which determines the fastest way to decode it.
_PROBE_STEP = 61
# Number of trees whose bootstrap counts are packed into one word, 16 bits each.
_LANES = 4
# Maximum cached split bitsets per feature in a block. A full cache takes two bytes per cell.
_KEPT_SPLITS = 16
# One-byte tags that identify sparse nodes decoded together, those with the fewest set bits first.
_TAGS = sorted(range(1, 256), key=int.bit_count)

# Lookup table from a 16-bit value to a row's bootstrap count: Poisson with mean 1.
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_LEAST_DRAWN = int(np.flatnonzero(_DRAWS)[0]) << 16


class FeatureBundle:
    """Incrementally dictionary-encodes the cell combinations of a group of features."""

    def __init__(self, features: Sequence[int], bins: int) -> None:
        self.features, self._bins = features, bins
        # Each additional feature extends a combination, with the key prefix_code * bins + bin.
        self._keys = [
            np.arange(2 * bins),
            *(np.zeros(0, np.intp) for _ in features[1:]),
        ]
        self._numbers = [np.zeros(0, np.int32) for _ in features]
        # If the first two features have a small key space, use their keys directly as codes.
        self._paired = len(features) > 1 and 2 * bins**2 <= _COMBINATIONS
        if self._paired:
            self._keys[1] = np.arange(2 * bins**2)

    def __len__(self) -> int:
        return len(self._keys[-1])

    def numbers(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's combination code, given cells indexed by feature and row."""
        codes = columns[self.features[0]]
        if self._paired:
            codes = codes * np.uint16(self._bins) + columns[self.features[1]] // 2
        for step in range(1 + self._paired, len(self.features)):
            keys = codes * np.intp(self._bins)
            keys += columns[self.features[step]] // 2
            lookup = self._numbers[step]
            min_size = len(self._keys[step - 1]) * self._bins
            if len(lookup) < min_size:
                lookup = self._numbers[step] = np.append(
                    lookup, np.full(min_size, -1, np.int32)
                )
            codes = lookup.take(keys, mode="clip")
            if len(unseen := np.flatnonzero(codes < 0)):
                new_keys = np.unique(keys[unseen])
                lookup[new_keys] = len(self._keys[step]) + np.arange(len(new_keys))
                self._keys[step] = np.append(self._keys[step], new_keys)
                codes[unseen] = lookup[keys[unseen]]
        return codes

    def cells(self) -> np.ndarray:
        """Decode all known combinations into cells, indexed by feature and code."""
        prefixes, bins = np.arange(len(self)), []
        for keys in self._keys[:0:-1]:
            prefixes, feature_bins = np.divmod(keys[prefixes], self._bins)
            bins.insert(0, feature_bins)
        return 2 * np.array([prefixes >> 1, *bins]) + (prefixes & 1)


class BinnedBlock:
    """A task's binned rows, with a bit-sliced index of the bins to split 64 rows at a time.

    ``bundles`` must list every feature exactly once. If omitted, features are counted separately.
    """

    def __init__(
        self,
        cells: np.ndarray,
        lots: np.ndarray,
        bins: int,
        bundles: Sequence[Sequence[int]] = (),
    ) -> None:
        self.cells = cells.reshape(len(lots), -1)
        self.lots = lots
        self.bins = bins
        width = self.cells.shape[1]
        self._bits = np.zeros(
            ((bins - 1).bit_length(), width, math.ceil(len(lots) / 64)), _WORD
        )
        self._right_sides: dict[tuple[int, int], np.ndarray] = {}
        encoders = [
            FeatureBundle(group, bins) for group in bundles or np.arange(width)[:, None]
        ]
        self._numbers = np.empty((len(lots), len(encoders)), np.uint16)
        for chunk in _pieces(len(lots)):
            columns = self.cells[chunk].T.copy()
            for bit, plane in enumerate(self._bits):
                _set_bits(plane, chunk, columns & (2 << bit))
            for i, bundle in enumerate(encoders):
                codes = bundle.numbers(columns)
                if len(bundle) > 2**16:
                    self._numbers = self._numbers.astype(np.uint32, copy=False)
                self._numbers[chunk, i] = codes

        # Joint histograms are concatenated. Segment sums over these indices give per-cell counts.
        self._ends = np.cumsum([0, *map(len, encoders)])
        indices, targets = [], []
        for offset, bundle in zip(self._ends, encoders):
            indices.append(
                np.tile(offset + np.arange(len(bundle)), len(bundle.features))
            )
            targets.append(
                (2 * bins * np.array(bundle.features)[:, None] + bundle.cells()).ravel()
            )
        order = np.argsort(targets := np.concatenate(targets), kind="stable")
        self._places = np.concatenate(indices)[order]
        self._targets, self._runs = np.unique(targets[order], return_index=True)

    def drawn(self, multiplier: np.uint32) -> np.ndarray:
        """Return the bitset of a tree's in-bag rows (those sampled at least once)."""
        members = np.zeros(self._bits.shape[-1], _WORD)
        for chunk in _pieces(len(self.lots), 8 * _PIECE_ROWS):
            _set_bits(members, chunk, self.lots[chunk] * multiplier >= _LEAST_DRAWN)
        return members

    def parted(
        self, members: np.ndarray, feature: int, last_bin: int
    ) -> list[np.ndarray]:
        """Split ``members`` into left and right bitsets, comparing bins from the lowest bit up."""
        start_bit = (last_bin ^ (last_bin + 1)).bit_length() - 1
        left = np.empty_like(members)
        right = np.empty_like(members)
        for chunk in _pieces(len(members), 2 * _PIECE_ROWS):
            greater = self._bits[start_bit, feature, chunk]
            for bit in range(start_bit + 1, len(self._bits)):
                combine = np.bitwise_and if (last_bin >> bit) & 1 else np.bitwise_or
                greater = combine(
                    greater, self._bits[bit, feature, chunk], out=right[chunk]
                )
            np.bitwise_and(greater, members[chunk], out=right[chunk])
            np.bitwise_xor(members[chunk], right[chunk], out=left[chunk])
        return [left, right]

    def parted_again(
        self, members: np.ndarray, feature: int, last_bin: int
    ) -> list[np.ndarray]:
        """Like :meth:`parted`, but cache splits for reuse across trees. May mutate ``members``."""
        if (feature, last_bin) not in self._right_sides:
            if len(self._right_sides) == _KEPT_SPLITS * self.cells.shape[1]:
                return self.parted(members, feature, last_bin)
            all_rows = np.full_like(members, 2**64 - 1)
            self._right_sides[feature, last_bin] = self.parted(
                all_rows, feature, last_bin
            )[1]
        right = members & self._right_sides[feature, last_bin]
        members ^= right
        return [members, right]

    def full_counts(self, members: np.ndarray, multiplier: np.uint32) -> np.ndarray:
        """Return the bootstrap-weighted histogram of a bitset's rows by feature, bin and label."""
        rows = _rows_in(members)
        width = self.cells.shape[1]
        size = 2 * self.bins
        if len(rows) >= _JOINT_ROWS:
            return self._by_feature(self._joint_counts(rows, multiplier))
        counts = np.zeros(width * size, np.int64)
        indices = self.cells.take(rows, axis=0, mode="clip") + np.arange(width) * size
        weights = _bootstrap_counts(
            self.lots.take(rows, mode="clip"), multiplier
        ).astype(np.int64)
        np.add.at(counts, indices.ravel(), weights.repeat(width))
        return counts.reshape(width, self.bins, 2)

    def root_counts(self, multipliers: Sequence[np.uint32]) -> Iterator[np.ndarray]:
        """Yield each tree's full root histogram. One packed addition updates several trees."""
        for batch in batched(multipliers, _LANES):
            joint = np.zeros((self._ends[-1], _LANES), np.int64)
            # No lane overflows, even if a chunk's rows are identical and all have maximum weight.
            for chunk in _pieces(len(self.lots), (2**16 - 1) // int(_DRAWS[-1])):
                lots = self.lots[chunk]
                sums = np.zeros(len(joint), np.uint64)
                weights = np.zeros((len(lots), _LANES), np.uint16)
                for lane, multiplier in enumerate(batch):
                    weights[:, lane] = _bootstrap_counts(lots, multiplier)
                for offset, codes in zip(self._ends, self._numbers[chunk].T):
                    np.add.at(
                        sums[offset:],
                        codes.astype(np.intp),
                        weights.view(np.uint64).ravel(),
                    )
                joint += sums.view(np.uint16).reshape(joint.shape)
            yield from map(self._by_feature, joint.T[: len(batch)])

    def _by_feature(self, joint: np.ndarray) -> np.ndarray:
        counts = np.zeros(self.cells.shape[1] * 2 * self.bins, np.int64)
        counts[self._targets] = np.add.reduceat(
            joint.take(self._places, mode="clip"), self._runs
        )
        return counts.reshape(-1, self.bins, 2)

    def _joint_counts(self, rows: np.ndarray, multiplier: np.uint32) -> np.ndarray:
        joint = np.zeros(self._ends[-1])
        for chunk in _pieces(len(rows), 2 * _PIECE_ROWS):
            codes = self._numbers.take(rows[chunk], axis=0, mode="clip")
            weights = _bootstrap_counts(
                self.lots.take(rows[chunk], mode="clip"), multiplier
            ).astype(float)
            for start, end, bundle_codes in zip(self._ends, self._ends[1:], codes.T):
                joint[start:end] += np.bincount(bundle_codes, weights, end - start)
        return joint


class BootstrapSample:
    """A tree's in-bag rows, stored as indices, and the open node that each has reached.

    Unless in-bag ``rows`` and their ``nodes`` are given, all in-bag rows start at the root.
    Their cells are copied to a contiguous array on first use to avoid later random memory access.
    """

    def __init__(
        self,
        cells: np.ndarray,
        lots: np.ndarray,
        multiplier: np.uint32,
        rows: np.ndarray | None = None,
        nodes: np.ndarray | None = None,
    ) -> None:
        rows = (
            np.flatnonzero(_bootstrap_counts(lots, multiplier))
            if rows is None
            else rows
        )
        self.cells = cells.reshape(len(lots), -1)
        self.starts = rows
        self._gathered = False
        self.draws = _bootstrap_counts(lots.take(rows, mode="clip"), multiplier)
        self.nodes = np.ones(len(rows), np.intp) if nodes is None else nodes

    def descend(self, routes: Sequence[SplitRouting]) -> None:
        """Advance one level per route. Drop rows in leaves once they exceed 15% of the rows."""
        for route in routes:
            self._follow(route)
            if np.count_nonzero(self.nodes) < 0.85 * len(self.nodes):
                self._keep(np.flatnonzero(self.nodes > 0))

    def catch_up(self, routes: Sequence[SplitRouting], depths: np.ndarray) -> None:
        """Advance each row from its current depth through ``routes``, which start at the root."""
        self._gather()
        self._keep(order := depths.argsort(kind="stable"))
        levels = np.arange(len(routes), dtype=depths.dtype)
        for route, end in zip(routes, depths.searchsorted(levels, "right", order)):
            if end:
                self._follow(route, end)
        self._keep(np.flatnonzero(self.nodes > 0))

    def count_into(self, counts: np.ndarray, candidates: np.ndarray) -> None:
        """Add bootstrap counts to ``counts``, indexed by candidate feature, node, bin and label."""
        offsets = self.nodes * counts[0, 0].size
        weights = self.draws.astype(counts.dtype)
        for feature_counts, features in zip(counts, candidates):
            np.add.at(
                feature_counts.ravel(), offsets + self._cells_of(features), weights
            )

    def _follow(self, route: SplitRouting, end: int | None = None) -> None:
        (features, last_cells, children), nodes = route, self.nodes[:end]
        child_indices = nodes + nodes
        child_indices += self._cells_of(features, end) > last_cells.take(
            nodes, mode="clip"
        )
        children.take(child_indices, mode="clip", out=nodes)

    def _keep(self, rows: np.ndarray) -> None:
        self.starts, self.draws, self.nodes = (
            array.take(rows, mode="clip")
            for array in (self.starts, self.draws, self.nodes)
        )

    def _gather(self) -> None:
        if not self._gathered:
            self.cells = self.cells.take(self.starts, axis=0, mode="clip")
            self.starts, self._gathered = (
                np.arange(0, self.cells.size, self.cells.shape[1]),
                True,
            )

    def _cells_of(self, features: np.ndarray, end: int | None = None) -> np.ndarray:
        self._gather()
        indices = features.take(self.nodes[:end], mode="clip")
        indices += self.starts[:end]
        return self.cells.take(indices, mode="clip")


class SparseNodeIndex:
    """Decodes the rows of many nodes in one pass. Eight bit planes encode each row's node tag."""

    def __init__(self, block: BinnedBlock) -> None:
        self._block = block
        self._count = 0
        self._planes = []
        self._depths = np.zeros(256, np.uint16)
        self._nodes = np.zeros(256, np.intp)

    @property
    def full(self) -> bool:
        return self._count == len(_TAGS)

    def add(self, depth: int, node: int, members: np.ndarray) -> None:
        """Add a node and take ownership of its bitset, which may later be mutated."""
        tag, self._count = _TAGS[self._count], self._count + 1
        self._depths[tag], self._nodes[tag] = depth, node
        for bit, plane in enumerate(self._planes):
            if (tag >> bit) & 1:
                plane |= members
        if tag.bit_count() == 1:
            self._planes.append(members)

    def listed(
        self, multiplier: np.uint32, routes: Sequence[SplitRouting]
    ) -> Iterator[BootstrapSample]:
        """Yield chunks of the rows that are still in open nodes after applying ``routes``."""
        if not self._planes:
            return
        members = reduce(np.bitwise_or, self._planes)
        row_count = int(np.bitwise_count(members).sum())
        for words in _pieces(
            len(members), len(members) * 3 * _PIECE_ROWS // (row_count + 1) + 1
        ):
            chunk = slice(64 * words.start, 64 * words.stop)
            rows = _rows_in(members[words])
            tags = _unpack_bitset(self._planes[-1][words])
            for plane in self._planes[-2::-1]:
                tags += tags
                tags += _unpack_bitset(plane[words])
            tags = tags.take(rows, mode="clip").astype(np.intp)
            source = self._block.cells[chunk], self._block.lots[chunk], multiplier
            sample = BootstrapSample(*source, rows, self._nodes.take(tags, mode="clip"))
            sample.catch_up(routes, self._depths.take(tags, mode="clip"))
            yield sample


class TreeTraversal:
    """Routes a block's rows down one tree, as bitsets in dense nodes and indices in sparse ones."""

    def __init__(self, block: BinnedBlock, multiplier: np.uint32) -> None:
        self._block, self._multiplier = block, multiplier
        self._members = {1: block.drawn(multiplier)}
        self._smaller_sides = [self._members[1]]
        self._routes: list[SplitRouting] = []
        self._listed: list[tuple[int, BootstrapSample]] = []

    def descend(self, splits: np.ndarray) -> None:
        """Apply one level's splits. Rows in sparse nodes are routed lazily, when next counted."""
        route, members, sparse_rows, self._smaller_sides = (
            _build_routing(splits),
            {},
            {},
            [],
        )
        for node, bitset in self._members.items():
            feature, last_bin, open_children, is_dense, smaller = splits[
                node - 1
            ].item()
            if is_dense:
                sides = self._block.parted(bitset, feature, last_bin)
                members |= {
                    child: side for child, side in zip(route[2][node], sides) if child
                }
                self._smaller_sides.append(sides[smaller])
            elif open_children.any():
                sparse_rows[node] = _rows_in(bitset)
        if sparse_rows:
            rows = np.concatenate(list(sparse_rows.values()))
            nodes = np.repeat(
                list(sparse_rows), [len(indices) for indices in sparse_rows.values()]
            )
            source = self._block.cells, self._block.lots, self._multiplier
            self._listed += [
                (len(self._routes), BootstrapSample(*source, rows[chunk], nodes[chunk]))
                for chunk in _pieces(len(rows))
            ]
        self._members = members
        self._routes.append(route)

    def count_into(self, counts: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Add the rows in sparse nodes to ``counts``.

        Return the full histogram of the root, or of the smaller child of each dense split.
        """
        for depth, sample in self._listed:
            sample.descend(self._routes[depth:])
            sample.count_into(counts, candidates)
        self._listed = [
            (len(self._routes), sample)
            for _, sample in self._listed
            if len(sample.nodes)
        ]
        histograms = [
            self._block.full_counts(side, self._multiplier)
            for side in self._smaller_sides
        ]
        return np.array(histograms, np.int64)


@dataclass(frozen=True)
class ForestParams:
    """Parameters shared by all trees in a forest. ``edges`` holds each feature's bin edges.

    A node is dense if it has at least ``crowd`` bootstrap samples. That threshold and the feature
    ``bundles`` affect performance only, not the resulting trees.
    """

    edges: Sequence[np.ndarray]
    class_weights: np.ndarray
    bins: int
    max_depth: int
    min_leaf_rows: int
    seed: int
    crowd: int = 1
    bundles: Sequence[Sequence[int]] = ()

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(2 * self.bins - 1)

    @property
    def tries(self) -> int:
        return math.ceil(math.sqrt(len(self.edges)))

    def cells(self, matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        bins = np.empty(matrix.shape[::-1], self.cell_type)
        for out, edges, values in zip(bins, self.edges, matrix.T):
            out[:] = len(edges) - (values.copy() <= edges[:, None]).sum(
                axis=0, dtype=out.dtype
            )
        return (2 * bins + labels.astype(self.cell_type)).T.ravel()

    def block(self, batches: Iterable[pa.RecordBatch]) -> BinnedBlock:
        """Concatenate serialized row chunks into a single block."""
        cells, lots = [], []
        for batch in batches:
            cells += [
                np.frombuffer(chunk.as_buffer(), self.cell_type)
                for chunk in batch["cells"]
            ]
            lots += [
                np.frombuffer(chunk.as_buffer(), np.uint32) for chunk in batch["lots"]
            ]
        cells = np.concatenate(cells)
        lots = np.concatenate(lots)
        return BinnedBlock(cells, lots, self.bins, self.bundles)

    def multiplier(self, tree_id: int) -> np.uint32:
        """Return the odd multiplier that rehashes the rows' bootstrap keys for this tree."""
        return np.random.SeedSequence([self.seed, tree_id]).generate_state(1)[
            0
        ] | np.uint32(1)

    def level(
        self, tree_id: int, depth: int, open_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return zeroed histograms for a level and the candidate features for each node."""
        rng = np.random.default_rng([self.seed, tree_id, depth + 1])
        shuffled = rng.random((open_nodes + 1, len(self.edges))).argsort(axis=1)
        candidates = shuffled[:, : self.tries].T.copy()
        return np.zeros((*candidates.shape, self.bins, 2), np.int64), candidates

    def split_level(
        self,
        counts: np.ndarray,
        candidates: np.ndarray,
        histograms: np.ndarray,
        parent_level: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a level's splits, their counts by side and label, and its dense node histograms.

        ``counts`` and the full ``histograms`` come from :class:`TreeTraversal`, summed over all
        blocks. Below the root, ``parent_level`` holds the splits and full histograms that this
        method returned for the previous level.
        """
        nodes = np.array([1])
        histograms = histograms.reshape(-1, len(self.edges), self.bins, 2)
        if parent_level is not None:
            splits, parents = parent_level
            dense = np.flatnonzero(splits["crowded"])
            children = _build_routing(splits)[2][1:]
            smaller = splits["smaller"][dense]
            nodes = np.append(children[dense, smaller], children[dense, 1 - smaller])
            histograms = np.concatenate(
                [histograms, parents.reshape(histograms.shape) - histograms]
            )
            open_indices = np.argsort(nodes)[np.count_nonzero(nodes == 0) :]
            nodes = nodes[open_indices]
            histograms = histograms[open_indices]
        counts[:, nodes] = histograms[np.arange(len(nodes)), candidates[:, nodes]]
        counts, candidates = counts[:, 1:], candidates[:, 1:]
        chunks = _pieces(candidates.shape[1], _PIECE_NODES)
        results = [
            self.best_splits(counts[:, chunk], candidates[:, chunk]) for chunk in chunks
        ]
        splits, sides = map(np.concatenate, zip(*results))
        return splits, sides, histograms[splits["crowded"][nodes - 1]]

    def best_splits(
        self, counts: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split with the highest Gini gain, and its counts by side and label."""
        left = counts.transpose(3, 1, 0, 2).astype(np.int64, order="C").cumsum(axis=3)
        sides = np.stack([left, left[..., -1:] - left]).reshape(
            2, 2, candidates.shape[1], -1
        )
        is_valid = sides.sum(axis=1).min(axis=0) >= self.min_leaf_rows
        gains = self._gains(sides) * is_valid
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        selected = sides[:, :, nodes, best].transpose(2, 0, 1)
        has_gain = gains[nodes, best] > 0
        splittable = selected.all(axis=2) & (
            selected.sum(axis=2) >= 2 * self.min_leaf_rows
        )
        splits = np.zeros(len(nodes), SPLIT)
        splits["feature"] = np.where(has_gain, candidates[best // self.bins, nodes], -1)
        splits["last_bin"], splits["opens"] = (
            best % self.bins,
            splittable & has_gain[:, None],
        )
        splits["crowded"] = (selected.sum(axis=(1, 2)) >= self.crowd) & splits[
            "opens"
        ].any(axis=1)
        splits["smaller"] = selected.sum(axis=2).argmin(axis=1)
        return splits, selected

    def nodes(self, splits: np.ndarray, sides: np.ndarray) -> dict[str, pa.Array]:
        """Build a tree from all levels' splits, pruning subtrees that predict a single class."""
        parent, side = np.nonzero(splits["opens"])
        fraud_probs = self._fraud_share(sides)
        retained = (splits["feature"] >= 0) & (
            (fraud_probs[:, 0] > 0.5) != (fraud_probs[:, 1] > 0.5)
        )
        # Children that were still open at the maximum depth have no splits of their own.
        parent = parent[: len(splits) - 1]
        side = side[: len(splits) - 1]
        retained &= self.max_depth > 0
        for _ in range(self.max_depth):
            retained[parent[retained[1:]]] = True
        left_id = 2 * retained.cumsum() - 1
        node_id = np.append(0, left_id[parent] + side)
        values = np.append(
            self._fraud_share(sides[0].sum(axis=0)), fraud_probs[retained]
        )
        split_index = np.full(len(values), -1)
        split_index[node_id[retained]] = np.arange(retained.sum())
        edge_offsets = np.cumsum([0, *map(len, self.edges)])[
            splits["feature"][retained]
        ]
        split_columns = {
            "feature_no": splits["feature"][retained].astype(np.int32),
            "threshold": np.concatenate(self.edges)[
                edge_offsets + splits["last_bin"][retained]
            ],
            "left_id": left_id[retained].astype(np.int32),
            "right_id": left_id[retained].astype(np.int32) + 1,
            "gain": self._gains(sides[retained].transpose(1, 2, 0)),
        }
        indices = pa.array(split_index, mask=split_index < 0)
        return {
            "node_id": pa.array(np.arange(len(values), dtype=np.int32)),
            **{
                name: pa.array(column).take(indices)
                for name, column in split_columns.items()
            },
            "value": pa.array(values),
        }

    def _fraud_share(self, class_counts: np.ndarray) -> np.ndarray:
        weights = class_counts * self.class_weights
        return weights[..., 1] / np.maximum(weights.sum(axis=-1), sys.float_info.min)

    def _gains(self, sides: np.ndarray) -> np.ndarray:
        """Return the Gini impurity decrease times node weight; exactly 0 for equal class ratios."""
        (left, right), (legitimate, fraud) = sides.astype(float), self.class_weights
        left_weight, right_weight = (
            side[0] * legitimate + side[1] * fraud for side in (left, right)
        )
        cross_diff = (left[0] * right[1] - left[1] * right[0]) * (legitimate * fraud)
        scale = left_weight * right_weight * (left_weight + right_weight)
        return 2 * cross_diff**2 / np.maximum(scale, sys.float_info.min)


def compute_level_histograms(
    block: BinnedBlock,
    multiplier: np.uint32,
    levels: Sequence[np.ndarray],
    counts: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Compute, in one pass, the histograms that :class:`TreeTraversal` gives after ``levels``.

    Traversal is depth-first, so the current branch's bitset stays in the CPU cache. Branches that
    contain no open nodes are skipped.
    """
    if not levels:
        return TreeTraversal(block, multiplier).count_into(counts, candidates)
    routes = list(map(_build_routing, levels))
    active = [np.arange(counts.shape[1]) > 0]
    for _, _, children in reversed(routes):
        active.insert(0, active[0][children].any(axis=1))
    stack = [(0, 1, block.drawn(multiplier))]
    sparse_index = SparseNodeIndex(block)
    histograms = {}
    while stack:
        depth, node, members = stack.pop()
        feature, last_bin, _, is_dense, smaller = levels[depth][node - 1].item()
        if not is_dense:
            sparse_index.add(depth, node, members)
        else:
            sides = block.parted_again(members, feature, last_bin)
            if depth + 1 == len(levels):
                histograms[node] = block.full_counts(sides[smaller], multiplier)
            else:
                for child, side in zip(routes[depth][2][node].tolist(), sides):
                    if active[depth + 1][child]:
                        stack.append((depth + 1, child, side))
        if sparse_index.full or not stack:
            for sample in sparse_index.listed(multiplier, routes):
                sample.count_into(counts, candidates)
            sparse_index = SparseNodeIndex(block)
    return np.array([histograms[node] for node in sorted(histograms)], np.int64)


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """Encode counts as a nonzero bitmap followed by the nonzero values in the smallest dtype."""
    nonzero = (counts := counts.ravel()) != 0
    values = counts.take(np.flatnonzero(nonzero), mode="clip")
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return np.append(np.packbits(nonzero, bitorder="little"), downcast.view(np.uint8))


def unpack_counts(data: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Decode counts encoded by :func:`pack_counts`."""
    counts = np.zeros(math.prod(shape), np.int64)
    bitmap, values = np.split(data, [math.ceil(len(counts) / 8)])
    if len(nonzero := _set_bit_indices(bitmap)):
        counts[nonzero] = values.view(f"u{len(values) // len(nonzero)}")
    return counts.reshape(shape)


def to_record_batch(**fields: int | np.ndarray) -> pa.RecordBatch:
    """Build a single-row record batch from integers and arrays, serializing arrays as bytes."""
    values = (
        value.tobytes() if isinstance(value, np.ndarray) else value
        for value in fields.values()
    )
    return pa.record_batch([[value] for value in values], names=list(fields))


def compute_bin_edges(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints that divide the values into up to ``bins`` bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    totals = np.bincount(inverse, weights)
    steps = np.arange(1, bins)
    nearest = np.searchsorted(
        totals.cumsum()[:-1] + totals[1:] / 2, steps * totals.sum() / bins
    )
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def bundle_features(cells: np.ndarray) -> list[tuple[int, ...]]:
    """Greedily bundle the features of sampled rows, merging by lowest growth in cardinality."""
    codes = {
        (i,): np.unique(column, return_inverse=True)[1]
        for i, column in enumerate(cells.T)
    }

    def combine_keys(left: tuple[int, ...], right: tuple[int, ...]) -> np.ndarray:
        return codes[left] * (codes[right].max() + 1) + codes[right]

    @cache
    def merge_cost(pair: tuple[tuple[int, ...], tuple[int, ...]]) -> float:
        _, frequencies = np.unique(combine_keys(*pair), return_counts=True)
        # Combinations seen only once indicate others that are missing from the sample.
        estimated_size = len(frequencies) + 3 * np.count_nonzero(frequencies == 1)
        current_size = max(codes[bundle].max() + 1 for bundle in pair)
        return (
            estimated_size / current_size
            if estimated_size <= _COMBINATIONS
            else math.inf
        )

    while (
        len(codes) > 1
        and merge_cost(best := min(combinations(codes, 2), key=merge_cost)) < math.inf
    ):
        codes[best[0] + best[1]] = np.unique(combine_keys(*best), return_inverse=True)[
            1
        ]
        del codes[best[0]], codes[best[1]]
    return list(codes)


def _build_routing(splits: np.ndarray) -> SplitRouting:
    splits = np.concatenate([np.zeros(1, SPLIT), splits])
    children = splits["opens"].cumsum().reshape(-1, 2) * splits["opens"]
    last_cells = 2 * splits["last_bin"].astype(np.uint16) + 1
    return splits["feature"].clip(0).astype(np.intp), last_cells, children


def _bootstrap_counts(lots: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    return _DRAWS.take((lots * multiplier) >> 16, mode="clip")


def _set_bits(bitsets: np.ndarray, rows: slice, flags: np.ndarray) -> None:
    packed = np.packbits(flags, axis=-1, bitorder="little")
    bitsets.view(np.uint8)[..., rows.start // 8 :][..., : packed.shape[-1]] = packed


def _rows_in(members: np.ndarray) -> np.ndarray:
    """Return a bitset's row indices. Sparse bitsets are decoded one bit per word at a time.

    Denser bitsets give ascending indices, because sequential memory access is much faster.
    """
    bits_per_word = np.bitwise_count(members[::_PROBE_STEP]).mean()
    if bits_per_word > 7:
        return _set_bit_indices(members)
    if bits_per_word > 1:
        nonzero = np.flatnonzero(members.view(np.uint8) != 0)
        rows = _set_bit_indices(members.view(np.uint8).take(nonzero, mode="clip"))
        return (8 * nonzero).take(rows >> 3, mode="clip") + (rows & 7)
    nonzero = np.flatnonzero(members != 0)
    words = members.take(nonzero, mode="clip")
    offsets = 64 * nonzero - 1
    rows = [nonzero[:0]]
    while len(words):
        decremented = words - 1
        rows.append(offsets + np.bitwise_count(words ^ decremented))
        words &= decremented
        nonzero = (words != 0).nonzero()[0]
        words = words.take(nonzero, mode="clip")
        offsets = offsets.take(nonzero, mode="clip")
    return np.concatenate(rows)


def _set_bit_indices(bitset: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_unpack_bitset(bitset).view(bool))


def _unpack_bitset(bitset: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitset.view(np.uint8), bitorder="little")


def _pieces(count: int, size: int = _PIECE_ROWS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
