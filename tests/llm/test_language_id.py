from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import language_id, queries
from riskloom.llm.language_id import CharacterNgrams, LanguageIdentifier
from tests.llm.texts import documents, make_edge_case_rows, records
from tests.support import assert_same_rows, tuples

EXAMPLES = [
    (0, "aab ab", "x"),
    (1, "Ba, AA!", "x"),
    (2, "bbc é", "y"),
    (3, None, "y"),
    (4, "zz", None),
]


def buckets(text):
    return [
        bucket
        for part in CharacterNgrams().of([(text or "").encode()])[0]
        for bucket in part
    ]


def test_posteriors_follow_bayes_rule(spark):
    examples = [*EXAMPLES, EXAMPLES[0]]

    def compute_joint_score(text, language):
        language_texts = [example for _, example, lang in examples if lang == language]
        counts = Counter(
            bucket for example in language_texts for bucket in buckets(example)
        )
        total = counts.total() + 0.1 * 2**16
        return len(language_texts) * math.prod(
            (counts[bucket] + 0.1) / total for bucket in buckets(text)
        )

    texts = ["b", "É", "ab c", "q"]
    model = LanguageIdentifier.fit(documents(spark, examples, "lang STRING"))
    for doc_id, language, score in tuples(
        model.predict(documents(spark, enumerate(texts)))
    ):
        joint_scores = {lang: compute_joint_score(texts[doc_id], lang) for lang in "xy"}
        assert language == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[language] / sum(joint_scores.values()), rel=1e-4
        )


def test_only_texts_without_letters_are_undetermined(spark):
    model = LanguageIdentifier.fit(documents(spark, EXAMPLES, "lang STRING"))
    rows = [*make_edge_case_rows(), (1, "12 ... ́ \U0001f600")]
    predictions = tuples(model.predict(documents(spark, rows)))
    assert_same_rows(
        [
            (doc_id, language == "und", score == 0)
            for doc_id, language, score in predictions
        ],
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text in rows
        ],
    )
    assert tuples(model.predict(documents(spark, []))) == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    input_df = documents(spark, [(0, "word")])
    tied_model = LanguageIdentifier.fit(
        documents(spark, [(0, "a", "y"), (1, "a", "x")], "lang STRING")
    )
    assert tuples(tied_model.predict(input_df)) == [(0, "x", 0.5)]
    empty_model = LanguageIdentifier.fit(documents(spark, [], "lang STRING"))
    assert tuples(empty_model.predict(input_df)) == [(0, "und", 0)]


def test_rejects_matrix_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_CELLS", 2**16)
    with pytest.raises(ValueError, match="At most 1 languages"):
        LanguageIdentifier.fit(documents(spark, EXAMPLES, "lang STRING"))


def test_predicts_language_of_held_out_documents(spark, small_data, sample_documents):
    rows = records(queries.predicted_languages(spark, small_data))
    held_out_rows = [row for row in rows if row["held_out"]]
    assert len(rows) == len(sample_documents)
    assert {row["doc_id"] for row in held_out_rows} == {
        doc_id
        for doc_id in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"]
        for row in held_out_rows
    ]
    assert np.mean(is_correct) > 0.98
