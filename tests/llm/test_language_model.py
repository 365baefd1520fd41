from __future__ import annotations

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import queries
from riskloom.llm.automaton import BackoffAutomaton, Ngrams, Smoothing
from riskloom.llm.corpus_counts import RELAY_GROUP_SIZE
from riskloom.llm.language_model import score_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, configured, tuples

START, END = ("start",), ("end",)


def reference_scores(rows, is_training, order):
    def ngrams(text):
        tokens = [START, *words_of(text), END]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        ngram for doc_id, text in rows if is_training(doc_id) for ngram in ngrams(text)
    ):
        for start in range(len(ngram)):
            counts[ngram[start:]] += 1
            context_counts[ngram[start:-1]] += 1
    total = context_counts[()] + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        prior = 8 * max(context_counts[ngram[:-1]], 1) ** 0.75
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, text in rows:
        doc_ngrams = ngrams(text)
        yield (
            doc_id,
            not is_training(doc_id),
            len(doc_ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            context_counts[()],
            sum(log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(log10(probability(ngram)) for ngram in doc_ngrams),
        )


@pytest.mark.usefixtures("as_if_huge_corpus")
@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_scores_match_reference_model(spark, order):
    rows = [
        (n, replace_random_words(random_text(n % 5, 140), n, 30)) for n in range(30)
    ] + make_edge_case_rows()
    scores = score_texts(documents(spark, rows), col("doc_id") % 3 != 0, order)
    expected = reference_scores(rows, lambda n: n is not None and n % 3 != 0, order)
    assert_same_rows(tuples(scores), expected)


@pytest.mark.usefixtures("as_if_huge_corpus")
def test_scores_with_relayed_counts_match_reference_model(spark):
    rows = list(
        enumerate(
            [
                *(
                    replace_random_words(random_text(n % 5, 140), n, 30)
                    for n in range(30)
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    with configured(spark, {RELAY_GROUP_SIZE.key: 8}):
        scores = score_texts(documents(spark, rows), col("doc_id") % 3 != 0)
    assert_same_rows(tuples(scores), reference_scores(rows, lambda n: n % 3 != 0, 3))


def test_sample_corpus_scores_match_trigram_reference(
    spark, small_data, sample_documents
):
    rows = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    scores = tuples(queries.language_model_scores(spark, small_data))
    expected = reference_scores(rows, lambda n: zlib.crc32(str(n).encode()) % 7 != 2, 3)
    assert_same_rows(scores, expected)
    unigram_log_prob, trigram_log_prob = np.sum(
        [row[-2:] for row in scores if row[1]], axis=0
    )
    assert trigram_log_prob > unigram_log_prob


def test_transition_probabilities_sum_to_one_for_every_state():
    ngrams = Ngrams.of([b"a b a b c", b"", b"b a b", b"c"], 3)
    counts = np.bincount(np.concatenate([level.ending_at for level in ngrams.levels]))
    tokens = np.arange(ngrams.end + 1)
    automaton = BackoffAutomaton(
        ngrams, counts, len(ngrams.stream) + len(tokens), Smoothing()
    )
    state = np.zeros(1, int)
    for token in ngrams.stream:
        automaton.step(state, np.array([token]))
        assert (
            10 ** automaton.step(state.repeat(len(tokens)), tokens)
        ).sum() == pytest.approx(1)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    untrained = score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert sorted(tuples(untrained)) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert tuples(score_texts(documents(spark, []), lit(True))) == []
