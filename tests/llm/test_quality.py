from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import quality_classifier, queries
from riskloom.llm.quality_classifier import (
    ClassifierSettings,
    QualityClassifier,
    fit_hinge,
    extract_features,
    log_count_ratios,
)
from riskloom.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
    learn_profiles,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_text,
    records,
    word_ngrams,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, tuples

OTHER_SYLLABLES = ("él", "ba", "du", "ço", "vi", "ge")


def base_counts(text):
    words = words_of(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        position
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for position in range(start, start + 5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(n, random_text(n, 200), "aa") for n in range(20)]
    rows += [(n, random_text(n, 200, OTHER_SYLLABLES), "bb") for n in range(20, 40)]
    rows += [(40, "### " * 99, "aa"), (41, None, "aa")]
    rows += [(42, "rare", "cc"), (43, random_text(0, 2000), None)]
    return learn_profiles(documents(spark, rows, "lang STRING"))


def test_quality_counts_match_reference(spark, profiles):
    threshold_text = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    rows = [
        *make_edge_case_rows(),
        (1, threshold_text),
        (2, threshold_text.replace(" 7", "")),
    ]
    results = tuples(evaluate_quality(documents(spark, rows), profiles))
    assert_same_rows(
        [row[:7] for row in results], [(n, *base_counts(text)) for n, text in rows]
    )
    assert not any(row[6] and row[7] for row in results)


def test_rejects_texts_matching_no_language_profile(spark, profiles):
    # The corrupted texts are synthetic.
    rows = [
        (0, random_text("a", 300)),
        (1, random_text("b", 300, OTHER_SYLLABLES)),
        (2, random_text("c", 300).upper()),
        (3, random_text("d", 300).replace(" ", "$$ ")),
        (4, " ".join(word for word in random_text("e", 600).split() if len(word) > 2)),
        (5, "A B C D E F G H I J"),
    ]
    results = records(
        evaluate_quality(documents(spark, rows), profiles).orderBy("doc_id")
    )
    assert [profile.language for profile in profiles] == ["aa", "bb"]
    assert [row["kept"] for row in results] == [True, True, False, False, False, True]
    assert [row["nearest_lang"] for row in results[:2]] == ["aa", "bb"]
    assert results[5]["character_distance"] is results[5]["word_distance"] is None

    filtered_df = filter_by_quality(documents(spark, rows), profiles)
    assert_same_rows(
        tuples(filtered_df), [(*rows[n], *CLASHING_COLUMNS) for n in (0, 1, 5)]
    )


def test_only_count_rules_apply_without_profiles(spark):
    empty_df = documents(spark, [], "lang STRING")
    assert (
        learn_profiles(empty_df) == [] and tuples(evaluate_quality(empty_df, [])) == []
    )
    rows = [(0, random_text(0, 50).upper()), (1, "too short")]
    assert [
        row[0] for row in tuples(filter_by_quality(documents(spark, rows), []))
    ] == [0]


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1, 0], [0, 1], [0.5, 0.5]])
    uniform_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert jensen_shannon_distance(distributions, np.array([1, 0])) == pytest.approx(
        [0, 1, uniform_distance]
    )


def test_quality_rules_agree_with_labels(
    spark, small_data, sample_documents, sample_quality
):
    result_df = queries.quality_verdicts(spark, small_data)
    expected = [(n, *base_counts(row["text"])) for n, row in sample_documents.items()]
    assert_same_rows([row[:7] for row in tuples(result_df)], expected)
    kept_by_id = dict(tuples(result_df.select("doc_id", "kept")))
    assert (
        np.mean([kept_by_id[n] for n, is_good in sample_quality.items() if is_good])
        > 0.95
    )
    assert (
        np.mean([kept_by_id[n] for n, is_good in sample_quality.items() if not is_good])
        < 0.1
    )
    assert "Exchange" not in physical_plan(result_df)


def test_classifier_is_accurate_on_held_out_documents(
    spark, small_data, sample_quality
):
    scores = records(queries.quality_scores(spark, small_data))
    assert len(scores) == 1000
    for row in scores:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in scores if row["held_out"] and row["doc_id"] in sample_quality
    ]
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in held_out
            if sample_quality[row["doc_id"]] == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_classifier_respects_sample_limit_and_scores_edge_cases(spark, monkeypatch):
    rows = [
        (n, random_text(n, 40).upper() if n % 2 else random_text(n, 40), 1 - n % 2)
        for n in range(90)
    ]
    rows += [
        (90, None, 0),
        (91, "unlabelled", None),
        (92, "mislabelled", 7),
        *[rows[0]] * 50,
    ]
    training_sizes = []

    def fit_hinge_spy(examples, *args):
        training_sizes.append(len(examples))
        return fit_hinge(examples, *args)

    monkeypatch.setattr(quality_classifier, "fit_hinge", fit_hinge_spy)
    settings = ClassifierSettings(most_rows=45)
    model = QualityClassifier.fit(documents(spark, rows, "good INT"), "good", settings)
    assert sum(training_sizes) == 2 * 45
    refit_model = QualityClassifier.fit(
        documents(spark, rows[::-1], "good INT"), "good", settings
    )
    assert np.array_equal(refit_model.weights, model.weights)

    test_rows = [
        (0, random_text("new", 40)),
        (1, random_text("new", 40).upper()),
        *make_edge_case_rows(),
    ]
    scores = tuples(model.score(documents(spark, test_rows)))
    assert len(scores) == len(test_rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] > 0.8 > 0.2 > dict(scores)[1]


def test_oversized_texts_do_not_exhaust_sample_byte_limit(spark):
    rows = [
        (n, random_text(n, 20).upper() if n % 2 else random_text(n, 20), 1 - n % 2)
        for n in range(30)
    ]
    rows += [(n, random_text(n, 2000), 1) for n in range(30, 90)]
    settings = ClassifierSettings(most_bytes=10_000)
    model = QualityClassifier.fit(documents(spark, rows, "good INT"), "good", settings)
    assert (
        tuples(model.score(documents(spark, [(0, random_text("new", 20).upper())])))[0][
            1
        ]
        < 0.3
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(0, "a", 1), (1, "b", 1)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, expected
):
    model = QualityClassifier.fit(documents(spark, rows, "good INT"), "good")
    assert tuples(model.score(documents(spark, [(0, None)]))) == [
        (0, pytest.approx(expected))
    ]
    assert tuples(model.score(documents(spark, []))) == []


def test_coordinate_descent_finds_maximum_margin():
    rows = [np.array([0]), np.array([1])]
    labels = np.array([1, -1])
    settings = ClassifierSettings(tolerance=1e-12, most_epochs=200)
    weights, bias = fit_hinge(rows, np.array([2.0, 2.0]), labels, settings)
    assert [*weights, bias] == pytest.approx([0.5, -0.5, 0], abs=1e-9)


def test_log_count_ratios_and_binary_features_match_definitions():
    ratios = log_count_ratios(np.array([[0, 2], [5, 1]]), smoothing=1)
    assert ratios == pytest.approx([math.log(3), -math.log(3)])
    texts = [b"to be or not to be", b"", b"be be be!"]
    features, offsets = extract_features(texts)
    for text, doc_features in zip(texts, np.split(features, offsets[1:-1])):
        assert doc_features.tolist() == sorted(set(extract_features([text])[0]))
