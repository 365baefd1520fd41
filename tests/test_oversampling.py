from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from riskloom import settings
from riskloom.operators.neighbour_graph import approximate_neighbours
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.oversampling import generate_synthetic_frauds
from riskloom.queries import cards, cards_sql
from riskloom.sources.folders import read_published
from tests.support import (
    assert_same_rows,
    configured,
    physical_plan,
    run_sql,
    table,
    tuples,
)


def points(spark, matrix):
    return table(
        spark, enumerate(matrix.tolist()), "row_id BIGINT, features ARRAY<DOUBLE>"
    )


def brute_force_neighbours(matrix, k=5):
    pairs = []
    for row_id, point in enumerate(matrix):
        distances = np.sqrt(((matrix - point) ** 2).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[: k + 1]
        neighbours = nearest[nearest != row_id]
        pairs += [
            (row_id, n + 1, int(i), float(distances[i]))
            for n, i in enumerate(neighbours[:k])
        ]
    return pairs


def make_edge_case_points():
    rng = np.random.default_rng(8)
    clusters = rng.normal(size=(300, 6)) + 20 * rng.integers(3, size=(300, 1))
    tied_grid = rng.integers(3, size=(100, 6)).astype(float)
    outliers = rng.normal(size=(8, 6)) + 1e9
    return rng.permutation(
        np.vstack([clusters, tied_grid, outliers, np.ones((200, 6))])
    )


def test_exact_neighbours_across_cells_with_duplicates_ties_and_outliers(spark):
    matrix = make_edge_case_points()
    with configured(spark, {settings.NEIGHBOUR_BLOCK_ROWS.key: 20}):
        result = nearest_neighbours(points(spark, matrix))
        assert_same_rows(tuples(result), brute_force_neighbours(matrix))
    assert "Cartesian" not in physical_plan(
        result
    ) and "NestedLoop" not in physical_plan(result)


@pytest.mark.parametrize("rows", [1, 4])
@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
def test_returns_all_other_rows_when_fewer_than_k(spark, search, rows):
    matrix = np.arange(2.0 * rows).reshape(rows, 2) ** 2
    assert_same_rows(
        tuples(search(points(spark, matrix))), brute_force_neighbours(matrix)
    )


def check_neighbours_and_count_comparisons(spark, matrix):
    comparisons = spark.sparkContext.accumulator(0)
    edges = tuples(
        approximate_neighbours(points(spark, matrix), comparisons=comparisons)
    )
    kth_distance = {
        src: dist for src, rank, _, dist in brute_force_neighbours(matrix) if rank == 5
    }
    pairs = {(src, dst) for src, _, dst, _ in edges if src != dst}
    assert len(pairs) == len(edges) == 5 * len(matrix)
    assert (
        np.mean([dist <= kth_distance[src] * (1 + 1e-12) for src, _, _, dist in edges])
        >= 0.9
    )
    true_distances = [
        np.linalg.norm(matrix[src] - matrix[dst]) for src, _, dst, _ in edges
    ]
    assert [dist for *_, dist in edges] == pytest.approx(true_distances)
    return comparisons.value


def test_approximate_neighbours_are_accurate_and_subquadratic_on_unclustered_data(
    spark,
):
    matrix = np.random.default_rng(9).standard_t(4, size=(6000, 32))
    small_cost, large_cost = (
        check_neighbours_and_count_comparisons(spark, matrix[:n]) for n in (1500, 6000)
    )
    assert large_cost < 7 * small_cost


def test_approximate_neighbours_with_duplicates_ties_and_outliers(spark):
    check_neighbours_and_count_comparisons(spark, make_edge_case_points())


@pytest.mark.usefixtures("as_if_huge")
def test_synthetic_frauds_interpolate_between_training_neighbours(
    spark, odd_data, tmp_path
):
    synthetic = tuples(cards.oversample_minority(spark, odd_data, output=str(tmp_path)))
    vectors = {
        row[0]: np.array(row[1:-1])
        for row in run_sql(cards_sql.CARD_FEATURES, odd_data)[1]
    }
    edges = {
        (row[0], row[2]) for row in run_sql(cards_sql.MINORITY_NEIGHBOURS, odd_data)[1]
    }
    split_rows = run_sql(cards_sql.TEMPORAL_SPLIT, odd_data)[1]
    class_counts = Counter(row[2] for row in split_rows if row[-1] == "train")

    assert sorted(row[0] for row in synthetic) == list(
        range(1, class_counts[0] - class_counts[1] + 1)
    )
    for _, src, dst, gap, features, label in synthetic:
        assert (src, dst) in edges and 0 <= gap < 1 and label == 1
        assert features == pytest.approx(
            vectors[src] + gap * (vectors[dst] - vectors[src])
        )

    balanced = (
        read_published(spark, str(tmp_path), "balanced_training_set")
        .toArrow()
        .to_pylist()
    )
    assert Counter(row["is_fraud"] for row in balanced) == {
        0: class_counts[0],
        1: class_counts[0],
    }
    assert len({row["row_id"] for row in balanced}) == len(balanced)
    original_ids = {row["row_id"] for row in balanced if not row["is_synthetic"]}
    assert original_ids == {row[0] for row in split_rows if row[-1] == "train"}


def make_training_df(spark, legitimate_count, fraud_count):
    return spark.range(legitimate_count + fraud_count).selectExpr(
        "id AS row_id",
        "array(sqrt(id), 1D) AS features",
        f"int(id < {fraud_count}) AS is_fraud",
    )


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = make_training_df(spark, 6006, 6)
    synthetic = tuples(generate_synthetic_frauds(df))
    counts = Counter((src, dst) for _, src, dst, *_ in synthetic)
    assert (
        len(counts) == 30 and 140 < min(counts.values()) <= max(counts.values()) < 260
    )
    assert (
        np.histogram([row[3] for row in synthetic], bins=4, range=(0, 1))[0].min()
        > 1380
    )
    assert sorted(tuples(generate_synthetic_frauds(df.repartition(3)))) == sorted(
        synthetic
    )


def test_oversampling_rejects_too_few_frauds_and_skips_fraud_majority(spark):
    with pytest.raises(ValueError, match="6 frauds"):
        generate_synthetic_frauds(make_training_df(spark, 50, 5))
    assert generate_synthetic_frauds(make_training_df(spark, 3, 8)).isEmpty()


def test_synthetic_features_are_exact_and_avoid_interpreted_lambdas(spark):
    synthetic = generate_synthetic_frauds(make_training_df(spark, 60, 6))
    assert "lambda" not in physical_plan(synthetic)
    rows = tuples(synthetic)
    assert len(rows) == 54
    for _, src, dst, gap, features, _ in rows:
        assert features == [np.sqrt(src) + gap * (np.sqrt(dst) - np.sqrt(src)), 1]
