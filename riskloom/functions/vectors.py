"""The NumPy helpers that run inside tasks, each on one Arrow batch or one bounded group."""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These helpers travel with the task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Intermediate arrays are kept to about this many cells, which fits a processor cache.
_TRAVERSAL_BATCH_CELLS = 32_768
_DISTANCE_BATCH_CELLS = 262_144

# So many rows meet the thresholds at once. NumPy compares shorter runs of rows far more slowly.
_TRAVERSAL_BATCH_ROWS = 5_000
# Among more thresholds than this, it is faster to search for a value than to compare it with each.
_THRESHOLDS = 128

# The first levels of a tree are its crown. A row's path through them fits one byte.
_TOP_LEVELS = 8

# Generous bound on the relative error of a squared distance computed by matrix product.
_DOT_PRODUCT_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compile_trees(trees: dict) -> dict:
    """Lay trees out for walking, with their first levels as complete binary trees.

    In ``trees`` a leaf is its own child, and holds its value where a split holds its threshold.
    ``tests`` are the crowns' distinct thresholds by feature, ``crown`` numbers the test of each
    place level by level, and ``exits`` is the node to which each path leads.
    """
    exits = trees["roots"][None]
    children = trees["children"].reshape(-1, 2)
    levels = [exits[:0]]
    for _ in range(min(trees["depth"], _TOP_LEVELS)):
        levels.append(exits)
        exits = np.concatenate([children[exits, 0], children[exits, 1]])
    nodes, places = np.unique(np.concatenate(levels), return_inverse=True)
    thresholds = np.where(children[nodes, 0] == nodes, np.inf, trees["number"][nodes])
    features = trees["feature"][nodes]
    tests = []
    test_no = np.zeros(len(nodes), np.int32)
    for feature in np.unique(features):
        own = features == feature
        distinct, numbers = np.unique(thresholds[own], return_inverse=True)
        test_no[own] = sum(len(run) for _, run in tests) + numbers
        tests.append((feature, distinct))
    crown = np.split(test_no[places], np.cumsum(list(map(len, levels))))[1:-1]
    return _pack_nodes(trees, exits.T) | {"tests": tests, "crown": crown}


def _pack_nodes(trees: dict, exits: np.ndarray) -> dict:
    """Number the nodes so that a right child follows the left one, and pack each into a word.

    From the lowest bit up a word holds the feature, the complement of the threshold's rank among
    the feature's ``cuts``, and the left child. Adding the rank of a row's value then carries over
    into the child just if the row goes right. A leaf leads to itself and never carries.
    """
    children = trees["children"].reshape(-1, 2)
    splits = np.flatnonzero(children[:, 0] != np.arange(len(children)))
    order = np.append(trees["roots"], children[splits])
    new_id = np.zeros(len(children), np.intp)
    new_id[order] = np.arange(len(order))
    features = trees["feature"][splits]
    cuts = {}
    ranks = np.zeros(len(splits), np.int64)
    for feature in np.unique(features).tolist():
        own = features == feature
        cuts[feature], ranks[own] = np.unique(
            trees["number"][splits[own]], return_inverse=True
        )
    feature_bits = max(cuts, default=0).bit_length()
    rank_bits = max(map(len, cuts.values()), default=0).bit_length()
    words = new_id[children[:, 0]] << (feature_bits + rank_bits)
    words[splits] |= ((2**rank_bits - 1 - ranks) << feature_bits) | features
    return {
        "depth": trees["depth"],
        "cuts": cuts,
        "bits": (feature_bits, feature_bits + rank_bits),
        "words": words[order],
        "values": trees["number"][order],
        "exits": np.ascontiguousarray(new_id[exits]),
    }


def add_leaf_values(total: np.ndarray, matrix: np.ndarray, trees: dict) -> np.ndarray:
    """Walk every row down every tree, a level at a time, and add up the leaves it reaches.

    The trees come from :func:`with_crowns`. Each test of their crowns is made once for all of
    them, and a level below takes one look at the node and one at the row.
    """
    total, (feature_bits, test_bits) = total.copy(), trees["bits"]
    lower_levels = trees["depth"] - len(trees["crown"])
    for start in range(0, len(matrix), _TRAVERSAL_BATCH_ROWS):
        sums, columns = (
            total[start:][:_TRAVERSAL_BATCH_ROWS],
            matrix[start:][:_TRAVERSAL_BATCH_ROWS].T.copy(),
        )
        above = [threshold_bitsets(columns[no], run) for no, run in trees["tests"]]
        above = np.concatenate(above) if above else None
        ranks = _threshold_ranks(columns, trees) if lower_levels else None
        firsts = np.arange(len(sums)) * len(columns)
        step = _TRAVERSAL_BATCH_CELLS // len(sums)
        for first in range(0, len(trees["exits"]), step):
            node = _traverse_top_levels(
                trees, slice(first, first + step), above, len(sums)
            )
            word = np.empty_like(node)
            for _ in range(lower_levels):
                trees["words"].take(node, mode="clip", out=word)
                places = np.bitwise_and(word, 2**feature_bits - 1, out=node)
                places += firsts
                word += ranks.take(places, mode="clip")
                np.right_shift(word, test_bits, out=node)
            for leaves in trees["values"].take(node, mode="clip"):
                sums += leaves
    return total


def threshold_bitsets(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each of the rising thresholds, the bitset of the values that exceed it.

    Among many, a value is marked at the highest that it exceeds, and the marks are handed down.
    """
    if len(thresholds) <= _THRESHOLDS:
        return np.packbits(values > thresholds[:, None], axis=1)
    rows = np.arange(len(values))
    marks = np.zeros((len(thresholds) + 1, (len(values) + 63) // 64), np.uint64)
    places = thresholds.searchsorted(np.fmax(values, -np.inf)) * marks[0].nbytes + (
        rows >> 3
    )
    np.add.at(
        marks.view(np.uint8).ravel(), places, (128 >> (rows & 7)).astype(np.uint8)
    )
    handed_down = np.bitwise_or.accumulate(marks[:0:-1])
    return handed_down.view(np.uint8)[::-1, : (len(values) + 7) // 8]


def _threshold_ranks(columns: np.ndarray, trees: dict) -> np.ndarray:
    """Row by row, how many of a feature's cuts lie below its value, at their place in a word."""
    feature_bits, test_bits = trees["bits"]
    ranks = np.zeros(columns.shape[::-1], np.min_scalar_type(-(2**test_bits)))
    for no, cuts in trees["cuts"].items():
        ranks[:, no] = cuts.searchsorted(np.fmax(columns[no], -np.inf)) << feature_bits
    return ranks


def _traverse_top_levels(
    trees: dict, some: slice, above: np.ndarray | None, rows: int
) -> np.ndarray:
    """Each row's node below the crowns of some trees. Rows pass through a crown as bitsets."""
    exits = trees["exits"][some]
    paths = np.zeros((len(exits), rows), np.uint8)
    members = np.empty((exits.shape[1], len(exits), (rows + 7) // 8), np.uint8)
    members[0] = 255
    for tests in trees["crown"]:
        left = members[: len(tests)]
        right = members[len(tests) : 2 * len(tests)]
        above.take(tests[:, some], axis=0, mode="clip", out=right)
        right &= left
        left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=rows) * len(
            tests
        )
    firsts = np.arange(0, exits.size, exits.shape[1])[:, None]
    return exits.take(firsts + paths, mode="clip")


def grow_isolation_tree(
    matrix: np.ndarray, max_depth: int, seed: list[int]
) -> list[dict]:
    """Split a sample at random until its rows are alone or alike (Liu, Ting and Zhou, 2008)."""
    random = np.random.default_rng(seed)
    pending = [(matrix, 0)]
    nodes = []
    for node_id, (rows, depth) in enumerate(pending):
        node = {"node_id": node_id, "depth": depth, "row_count": len(rows)}
        nodes.append(node)
        if depth == max_depth or len(rows) == 1:
            continue
        lowest = rows.min(axis=0)
        highest = rows.max(axis=0)
        varying = np.flatnonzero(lowest < highest)
        if len(varying):
            feature = int(varying[random.integers(len(varying))])
            low = lowest[feature]
            high = highest[feature]
            weight = random.random()
            threshold = min(
                max((1 - weight) * low + weight * high, low), np.nextafter(high, low)
            )
            goes_left = rows[:, feature] <= threshold
            node.update(feature_no=feature, threshold=threshold)
            node.update(left_id=len(pending), right_id=len(pending) + 1)
            pending += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    return nodes


def nearest_in_block(seekers: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """For each seeker, its ``count`` nearest members other than itself; lower ids win ties.

    A matrix product shortlists the candidates, whose distances are then computed exactly.
    """
    ours = to_matrix(seekers["seeker_features"])
    theirs = to_matrix(members["member_features"])
    our_ids = seekers["seeker_row_id"].to_numpy()
    their_ids = members["member_row_id"].to_numpy()
    last = min(count, len(theirs) - 1)
    found = []
    for first, squared, error in _squared_distances(ours, theirs):
        reach = np.partition(squared + error, last, axis=1)[:, last, None]
        seeker, member = np.nonzero(~(squared - error > reach))
        seeker += first
        others = our_ids[seeker] != their_ids[member]
        seeker, member = seeker[others], member[others]
        distance = np.sqrt(np.square(ours[seeker] - theirs[member]).sum(axis=1))
        order = np.lexsort((their_ids[member], distance, seeker))
        best = order[np.arange(len(seeker)) - np.searchsorted(seeker, seeker) < count]
        pairs = {
            "row_id": our_ids[seeker[best]],
            "neighbour_id": their_ids[member[best]],
            "distance": distance[best],
        }
        found.append(pa.table(pairs))
    return pa.concat_tables(found)


def nearest_cells(
    matrix: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, members: int
) -> list[np.ndarray]:
    """As many of each row's nearest cells as it takes to hold ``members``."""
    cells = []
    for _, squared, _ in _squared_distances(matrix, pivots):
        order = np.argsort(squared, axis=1)
        needed = (sizes[order].cumsum(axis=1) < members).sum(axis=1) + 1
        cells += [row[:length].copy() for row, length in zip(order, needed)]
    return cells


def reachable_cells(
    matrix: np.ndarray, pivots: np.ndarray, radius: np.ndarray
) -> list[np.ndarray]:
    """The cells that can hold a point within ``radius`` of each row.

    All members of a cell lie beyond the plane halfway between its pivot and the row's own.
    """
    cells = []
    for first, squared, error in _squared_distances(matrix, pivots):
        own = squared.argmin(axis=1)
        between_pivots = _squared_distances(pivots[own], pivots)
        apart = np.vstack([near + slack for _, near, slack in between_pivots])
        reach = radius[first : first + len(own), None]
        margin = 4 * (error + np.take_along_axis(error, own[:, None], axis=1))
        lead = squared - squared.min(axis=1, keepdims=True) - margin
        cells += [np.flatnonzero(~row) for row in lead > 2 * np.sqrt(apart) * reach]
    return cells


def tree_paths(matrix: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Array:
    """Each row's path in each tree: a bit per level, set if it is nearer the ``right`` point."""
    paths = np.zeros((len(matrix), len(left)), np.int64)
    for level in range(left.shape[1]):
        across = right[:, level] - left[:, level]
        middle = (right[:, level] + left[:, level]) / 2
        paths = 2 * paths + (
            np.einsum("rtf,tf->rt", matrix[:, None] - middle, across) > 0
        )
    return pa.FixedSizeListArray.from_arrays(paths.ravel(), len(left)).cast(
        pa.list_(pa.int64())
    )


def find_neighbour_candidates(
    groups: pa.Array, count: int
) -> tuple[pa.RecordBatch, int]:
    """For each member of each small group, up to ``count`` fellows that would be new neighbours.

    Those are the ones within its ``radius`` that are not ``known`` to it. Also gives the number
    of distances that were computed.
    """
    members = groups.flatten()
    ids, radius = (members.field(name).to_numpy() for name in ("row_id", "radius"))
    matrix, known = (to_matrix(members.field(name)) for name in ("features", "known"))
    bounds = groups.offsets.to_numpy() - groups.offsets[0].as_py()
    found = []
    for start, end in pairwise(bounds):
        group = start + np.argsort(ids[start:end])
        gaps = matrix[group, None] - matrix[group]
        distances = np.sqrt(np.einsum("abf,abf->ab", gaps, gaps))
        np.fill_diagonal(distances, np.nan)
        nearest = np.argsort(distances, axis=1, kind="stable")[
            :, : min(count, len(group) - 1)
        ]
        distances = np.take_along_axis(distances, nearest, axis=1)
        own, place = np.nonzero(
            (distances < radius[group, None]) | np.isinf(radius[group, None])
        )
        ours = group[own]
        theirs = ids[group[nearest[own, place]]]
        new = (known[ours] != theirs[:, None]).all(axis=1)
        found.append((ids[ours[new]], theirs[new], distances[own, place][new]))
    columns = [np.concatenate(column) for column in zip(*found)]
    compared = int(np.square(np.diff(bounds), dtype=np.int64).sum())
    return pa.record_batch(columns, ["row_id", "neighbour_id", "distance"]), compared


def _squared_distances(ours: np.ndarray, theirs: np.ndarray):
    """Yield, for runs of our rows: the first row, squared distances to theirs, and their error."""
    their_norms = np.square(theirs).sum(axis=1)
    step = max(1, _DISTANCE_BATCH_CELLS // len(theirs))
    for first in range(0, len(ours), step):
        run = ours[first : first + step]
        norms = np.square(run).sum(axis=1, keepdims=True) + their_norms
        yield first, norms - 2 * run @ theirs.T, norms * _DOT_PRODUCT_TOLERANCE
