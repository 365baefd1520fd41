"""Tests for tree node histograms. All data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from riskloom.functions import histograms
from riskloom.functions.histograms import (
    BinnedBlock,
    BootstrapSample,
    TreeTraversal,
    ForestParams,
    compute_bin_edges,
)

ROWS = 20_003


def make_binned_block(num_features, bins, crowd):
    rng = np.random.default_rng(31)
    matrix = rng.normal(size=(ROWS, num_features))
    labels = ((matrix.max(axis=1) > 2.2) | (rng.random(ROWS) < 0.01)).astype(int)
    edges = [compute_bin_edges(values, np.ones(ROWS), bins) for values in matrix.T]
    params = ForestParams(edges, np.array([0.5, 5.0]), bins, 10, 2, 42, crowd)
    row_hashes = rng.integers(2**32, size=ROWS, dtype=np.uint32)
    return params, BinnedBlock(params.cells(matrix, labels), row_hashes, bins)


def levels(params, block):
    traversal = TreeTraversal(block, params.multiplier(0))
    num_open_nodes = 1
    parent_level = None
    for depth in range(params.max_depth):
        counts, features = params.level(0, depth, num_open_nodes)
        splits, _, full_counts = params.split_level(
            counts, features, traversal.count_into(counts, features), parent_level
        )
        yield counts, features, splits
        traversal.descend(splits)
        num_open_nodes = splits["opens"].sum()
        parent_level = (splits, full_counts)


@pytest.mark.parametrize("crowd", [1, 500, 2 * ROWS])
@pytest.mark.parametrize(("width", "bins"), [(6, 32), (5, 13), (3, 100), (3, 200)])
def test_node_histograms_match_rows_assigned_to_each_node(width, bins, crowd):
    params, block = make_binned_block(width, bins, crowd)
    bootstrap = BootstrapSample(np.zeros(ROWS), block.lots, params.multiplier(0))
    cells_by_node = [block.cells[bootstrap.starts.repeat(bootstrap.draws)]]
    for counts, features, splits in levels(params, block):
        children = []
        for node, (cells, split) in enumerate(
            zip(cells_by_node, splits, strict=True), start=1
        ):
            expected = [
                np.bincount(column, minlength=2 * bins)
                for column in cells.T[features[:, node]]
            ]
            assert np.array_equal(counts[:, node].reshape(params.tries, -1), expected)
            left_mask = cells[:, split["feature"]] // 2 <= split["last_bin"]
            children += [
                cells[mask]
                for mask, is_open in zip((left_mask, ~left_mask), split["opens"])
                if is_open
            ]
        cells_by_node = children


def test_histogram_subtraction_avoids_scanning_larger_child_of_dense_node(monkeypatch):
    params, block = make_binned_block(6, 32, crowd=1)
    full_counts = block.full_counts
    recorded_counts = []

    def record_full_counts(*args):
        recorded_counts.append(full_counts(*args))
        return recorded_counts[-1]

    monkeypatch.setattr(block, "full_counts", record_full_counts)
    monkeypatch.delattr(BootstrapSample, "count_into")
    root_total, *lower_level_totals = (
        counts[0].sum() for counts, _, _ in levels(params, block)
    )
    assert recorded_counts[0][0].sum() == root_total
    assert (
        sum(node_counts[0].sum() for node_counts in recorded_counts[1:])
        < sum(lower_level_totals) / 3
    )


def test_value_on_bin_edge_falls_into_lower_bin():
    params = ForestParams([np.array([1.0, 2.0]), np.array([])], np.ones(2), 4, 3, 1, 42)
    matrix = np.array([[-np.inf, 7], [1, 7], [1.5, 7], [2, 7], [3, 7], [np.nan, 7]])
    cells = params.cells(matrix, np.array([0, 1, 0, 1, 0, 1])).reshape(matrix.shape)
    assert cells.tolist() == [[0, 0], [1, 1], [2, 0], [3, 1], [4, 0], [5, 1]]


def assert_exact_full_counts(block, row_mask):
    multiplier = np.uint32(2_654_435_761)
    row_bitset = np.packbits(
        np.pad(row_mask, (0, -len(row_mask) % 64)), bitorder="little"
    ).view("<u8")
    bootstrap = BootstrapSample(
        block.cells, block.lots, multiplier, np.flatnonzero(row_mask)
    )
    columns = block.cells[bootstrap.starts.repeat(bootstrap.draws)].T
    expected = [
        np.bincount(column, minlength=2 * block.bins).reshape(-1, 2)
        for column in columns
    ]
    assert np.array_equal(block.full_counts(row_bitset, multiplier), expected)


@pytest.mark.parametrize("share", [0, 0.002, 0.012, 0.05, 1])
def test_correlated_features_are_bundled_with_exact_counts(share):
    rng = np.random.default_rng(34)
    hour, amount, label = (
        rng.integers(upper_bound, size=200_003) for upper_bound in (24, 32, 2)
    )
    bins = np.column_stack(
        [hour, amount, hour < 6, amount // 4, hour * 7 % 24, 31 - amount]
    )
    bins[-500:] = rng.integers(32, size=(500, 6))
    cells = (2 * bins + label[:, None]).astype(np.uint8)
    bundles = histograms.bundle_features(cells[:20_000])
    assert list(map(sorted, bundles)) == [[0, 1, 2, 3, 4, 5]]
    block = BinnedBlock(
        cells, rng.integers(2**32, size=len(cells), dtype=np.uint32), 32, bundles
    )
    assert_exact_full_counts(block, rng.random(len(cells)) < share)


@pytest.mark.parametrize("bins", [32, 200])
def test_high_cardinality_bundle_has_exact_counts(bins):
    rng = np.random.default_rng(35)
    cells = 2 * rng.integers(bins, size=(90_000, 5)) + rng.integers(2, size=(90_000, 1))
    row_hashes = rng.integers(2**32, size=len(cells), dtype=np.uint32)
    block = BinnedBlock(
        cells.astype(np.min_scalar_type(2 * bins)),
        row_hashes,
        bins,
        [(4, 0, 2, 1), (3,)],
    )
    assert_exact_full_counts(block, np.ones(len(cells), bool))


def assert_level_counts_match(params, block, tree_id=0):
    multiplier = params.multiplier(tree_id)
    traversal = TreeTraversal(block, multiplier)
    num_open_nodes = 1
    parent_level = None
    prior_splits = []
    while num_open_nodes and len(prior_splits) < params.max_depth:
        expected, features = params.level(tree_id, len(prior_splits), num_open_nodes)
        counts = np.zeros_like(expected)
        smaller_child_counts = traversal.count_into(expected, features)
        actual_child_counts = histograms.compute_level_histograms(
            block, multiplier, prior_splits, counts, features
        )
        assert np.array_equal(actual_child_counts, smaller_child_counts)
        assert np.array_equal(counts[:, 1:], expected[:, 1:])
        splits, _, full_counts = params.split_level(
            expected, features, smaller_child_counts, parent_level
        )
        traversal.descend(splits)
        num_open_nodes = splits["opens"].sum()
        parent_level = (splits, full_counts)
        prior_splits = [*prior_splits, splits]
    return prior_splits


def count_next_level(params, block, prior_splits):
    level = params.level(0, len(prior_splits), prior_splits[-1]["opens"].sum())
    histograms.compute_level_histograms(
        block, params.multiplier(0), prior_splits, *level
    )


@pytest.mark.parametrize("tags", [3, 255])
@pytest.mark.parametrize("crowd", [1, 60, 500, 2 * ROWS])
@pytest.mark.parametrize(("width", "bins"), [(6, 32), (5, 13), (3, 200)])
def test_recomputed_level_histograms_match_incremental_traversal(
    monkeypatch, width, bins, crowd, tags
):
    monkeypatch.setattr(histograms, "_TAGS", histograms._TAGS[:tags])
    params, block = make_binned_block(width, bins, crowd)
    for tree_id in range(3):
        assert_level_counts_match(params, block, tree_id)


def test_rows_of_all_sparse_nodes_are_listed_in_one_pass(monkeypatch):
    params, block = make_binned_block(6, 32, crowd=500)
    prior_splits = assert_level_counts_match(params, block)
    monkeypatch.setattr(
        histograms, "_rows_in", rows_in_spy := Mock(wraps=histograms._rows_in)
    )
    count_next_level(params, block, prior_splits)
    assert rows_in_spy.call_count == prior_splits[-1]["crowded"].sum() + 1


def test_repeated_splits_use_a_bounded_cache(monkeypatch):
    _, block = make_binned_block(3, 200, crowd=1)
    row_bitset = block.drawn(np.uint32(2_654_435_761))
    split_uncached = block.parted
    monkeypatch.setattr(block, "parted", split_spy := Mock(wraps=split_uncached))
    for last_bin in 2 * [*range(60)]:
        children = block.parted_again(row_bitset.copy(), 1, last_bin)
        assert np.array_equal(children, split_uncached(row_bitset, 1, last_bin))
    assert split_spy.call_count == 48 + 2 * 12


@pytest.mark.parametrize(
    ("highest", "size"), [(0, 0), (255, 1), (256, 2), (2**16, 4), (2**40, 8)]
)
def test_packed_counts_omit_zeros_and_round_trip(highest, size):
    counts = np.zeros((3, 9, 13, 2), np.int64)
    counts[:, :, 4, 1], counts[0, 2, 0, 0] = highest // 2, highest
    counts_slice = counts[:, 1:6]
    packed = histograms.pack_counts(counts_slice)
    assert packed.nbytes == 49 + 16 * size
    assert np.array_equal(
        histograms.unpack_counts(packed, counts_slice.shape), counts_slice
    )


@pytest.mark.parametrize("bins", [32, 200])
def test_batched_root_counts_match_per_tree_counts(bins):
    params, unbundled = make_binned_block(5, bins, crowd=1)
    block = BinnedBlock(unbundled.cells, unbundled.lots, bins, [(4, 0, 2), (1,), (3,)])
    multipliers = [params.multiplier(tree_id) for tree_id in range(7)]
    expected = [
        unbundled.full_counts(unbundled.drawn(multiplier), multiplier)
        for multiplier in multipliers
    ]
    assert np.array_equal(list(block.root_counts(multipliers)), expected)


def test_root_counts_of_many_identical_rows_do_not_overflow_into_other_trees():
    block = BinnedBlock(
        np.ones(70_000, np.uint8), np.full(70_000, 2**32 - 1, np.uint32), 2
    )
    sample_all = np.uint32(1)
    sample_none = np.uint32(2**32 - 1)
    root_counts = block.root_counts([sample_all, sample_none, sample_all, sample_none])
    assert [counts.sum() for counts in root_counts] == [560_000, 0, 560_000, 0]
