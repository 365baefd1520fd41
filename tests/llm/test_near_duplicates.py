from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from riskloom.llm import linking, queries, queries_sql
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.minhash import ShingleSets, Similarity, lsh_buckets
from riskloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    shingles,
    cluster_by_similarity,
    find_connected_components,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, table, tuples


def make_near_duplicate_rows():
    """Build exact duplicates, star and chain clusters, near misses and a pair at the threshold."""
    original = random_text("original", 150)
    passage = random_text("passage", 100)
    chain = [random_text("chain", 120)]
    for step in range(10):
        chain.append(replace_random_words(chain[-1], step, 2))
    unique_words = [f"w{i}" for i in range(104)]
    return [
        *[random_text("copied", 40)] * 20,
        random_text("copied", 40).upper(),
        *(replace_random_words(original, seed, 3) for seed in range(25)),
        original,
        *chain,
        *(f"{passage} {random_text(i, 8 + 2 * i)}" for i in range(20)),
        " ".join(unique_words[:103]),
        " ".join(unique_words[:83]),
        " ".join(unique_words[21:103]),
    ]


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [shingles(words_of(text), shingle_size) for _, text in rows]
    clusters = cluster_by_similarity(shingle_sets)
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [rows[j][0] for j in clusters if clusters[j] == clusters[i]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_id, min_id == doc_id, len(member_ids)


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_groups_match_all_pairs_comparison(spark):
    texts = make_near_duplicate_rows()
    rows = [
        *zip(random.Random(1).sample(range(500), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    rows += [(None, texts[0]), (2000, None), (2001, "")]
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(shingle_words=4)
    )
    assert_same_rows(tuples(result_df), brute_force_near_duplicates(rows, 4))


def test_sample_corpus_groups_match_reference_sql(spark, small_data):
    result_df = queries.near_duplicate_groups(spark, small_data)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_GROUPS, small_data)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (7, replace_random_words(text, 0, 1)),
        (3, text),
        (3, text),
        (None, text),
        (4, other_text),
    ]
    rows += [
        (4, other_text + " more"),
        (None, random_text(3, 9)),
        (8, None),
        (9, None),
        (9, None),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        [row[:1] for row in tuples(deduped_df)], [(3,), (4,), (None,), (8,), (9,)]
    )
    assert (3, text, *CLASHING_COLUMNS) in tuples(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert tuples(find_near_duplicates(documents(spark, []))) == []


def test_lsh_collision_rate_at_threshold_matches_theory():
    word_hashes = np.random.default_rng(0).integers(
        2**63, size=100 * 2000, dtype=np.uint64
    )
    starts = np.arange(2000) * 100
    sizes = np.full(2000, 90)
    left_buckets, right_buckets = (
        lsh_buckets(
            ShingleSets.of(word_hashes, starts + shift, sizes, 1).signatures(35, 5)
        )
        for shift in (0, 10)
    )
    collisions = (left_buckets == right_buckets).sum(axis=1)
    assert Similarity().tries(5) == 35 and collisions.min() > 0
    assert collisions.mean() == pytest.approx(35 * 0.8**5, rel=0.02)
    assert collisions.var() == pytest.approx(35 * 0.8**5 * (1 - 0.8**5), rel=0.15)


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_bucket_is_clustered_exactly_without_candidate_edges(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(60), rng.randint(44, 52))) for _ in range(60)]
    sets += [
        set(range(100, 160)) | set(range(1000 * n, 1000 * n + n)) for n in range(1, 25)
    ]
    members_df = spark.range(len(sets)).selectExpr(
        "0L bucket", "id node", f"{len(sets)}L count"
    )
    shingles_df = table(
        spark, enumerate(map(list, sets)), "node LONG, shingles ARRAY<LONG>"
    )
    result_df = linking.link_similar(
        members_df, table(spark, [], EDGE_SCHEMA), shingles_df, 80
    )
    expected = [
        (node, root)
        for node, root in cluster_by_similarity(sets).items()
        if node != root
    ]
    assert 20 < len(expected) < 70
    assert_same_rows(tuples(result_df), expected)


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_path_and_star_components_merge_across_partitions(spark):
    path = random.Random(5).sample(range(-100, 100), 120)
    edges = [
        *pairwise(path),
        *((900, leaf) for leaf in range(500, 560)),
        (700, 701),
        (701, 700),
    ]
    edges_df = table(spark, [*edges, (800, 800), (None, 5)], EDGE_SCHEMA).repartition(4)
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(tuples(connected_components(edges_df)), expected)
