"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from riskloom.errors import require_columns
from riskloom.llm.batches import TextBatch, Columns, map_texts, apply_text_udf
from riskloom.llm.characters import map_characters
from riskloom.llm.words import run_sums

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix, at four bytes each.
MOST_CELLS = 1 << 24

# Fibonacci hashing multiplier: an odd number near 2**32 divided by the golden ratio.
_SPREAD = np.uint32(0x9E3779B1)
_LETTER = 1 << 21


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Letters are lower-cased, and the characters between words collapse into a single separator.
    """

    longest: int = 3
    bits: int = 16

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError("longest must be positive, and bits between 1 and 24")

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(
        self, texts: Sequence[bytes]
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return a sparse count matrix per n-gram length, and whether each text has a letter.

        The matrices are returned in CSR form, as column indices and shared row offsets.
        """
        symbols, bounds = map_characters(
            [b" " + text + b" " for text in texts], _character_code
        )
        keep_mask = symbols != 0
        keep_mask[1:] |= symbols[:-1] != 0
        keep_mask[bounds[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        symbols = symbols[positions]
        bounds = np.searchsorted(positions, bounds)

        columns = []
        hashes = np.zeros_like(symbols)
        for length in range(1, self.longest + 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[bounds[:-1]] = 0
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> np.uint32(15)))
                + symbols
                + np.uint32(length)
            ) * _SPREAD
            columns.append((hashes >> np.uint32(32 - self.bits)).astype(np.intp))
        return columns, bounds, np.maximum.reduceat(symbols, bounds[:-1]) >= _LETTER


def _character_code(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return _LETTER | ord(character.lower()[0])
    return ord(character) if category == "M" else 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A naive Bayes model with a log prior and n-gram bucket log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: CharacterNgrams

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        ngrams: CharacterNgrams = CharacterNgrams(),
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Fit the model on the n-gram counts of ``text`` per ``lang``, ignoring unlabelled rows.

        Each task pre-aggregates its counts, so a dominant language does not cause skew. Duplicate
        rows are counted each time.
        """
        require_columns(examples.columns, ["text", "lang"], "The table of examples")
        labelled = examples.where("lang IS NOT NULL").selectExpr(
            "text", "string(lang) AS lang"
        )
        max_languages = MOST_CELLS // ngrams.buckets
        language_counts = sorted(
            labelled.groupBy("lang").count().take(max_languages + 1)
        )
        if len(language_counts) > max_languages:
            raise ValueError(
                f"At most {max_languages} languages fit with {ngrams.bits} bits of hash"
            )
        languages = tuple(language for language, _ in language_counts)
        language_ids = {
            language: language_id for language_id, language in enumerate(languages)
        }

        def count_ngrams(batches: Iterator[TextBatch]) -> Iterator[Columns]:
            totals = defaultdict(lambda: np.zeros(ngrams.buckets, np.int64))
            for batch in batches:
                for language, texts in batch.texts_by("lang").items():
                    for columns in ngrams.of(texts)[0]:
                        totals[language_ids[language]] += np.bincount(
                            columns, minlength=ngrams.buckets
                        )
            for language_id, counts in totals.items():
                nonzero = np.flatnonzero(counts)
                yield {
                    "cell": language_id * ngrams.buckets + nonzero,
                    "n": counts[nonzero],
                }

        partial_counts = map_texts(labelled, count_ngrams, "cell INT, n BIGINT", "lang")
        cell_totals = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.full((len(languages), ngrams.buckets), float(smoothing))
        counts.ravel()[cell_totals["cell"].to_numpy()] += cell_totals["n"].to_numpy()
        doc_counts = np.array([count for _, count in language_counts], float)
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        return cls(
            languages,
            np.log(doc_counts / doc_counts.sum()),
            np.log(probabilities, dtype=np.float32),
            ngrams,
        )

    def predict(self, documents: DataFrame, *keep: Column | str) -> DataFrame:
        """Return ``doc_id``, the ``keep`` columns, ``lang_pred`` and its posterior ``score``.

        Texts without letters get ``und`` and a score of 0, as do all texts if the model has no
        languages. Ties are broken alphabetically.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        log_priors, ngrams = self.log_priors, self.ngrams

        def classify(batch: TextBatch) -> Columns:
            label_idx = np.full(len(batch.texts), -1)
            score = np.zeros(len(batch.texts))
            if len(log_priors):
                matrices, bounds, has_letter = ngrams.of(batch.texts)
                log_likelihoods = [
                    sum(
                        run_sums(weights[columns], bounds, np.float64)
                        for columns in matrices
                    )
                    for weights in broadcast_weights.value
                ]
                log_joint = (np.transpose(log_likelihoods) + log_priors)[has_letter]
                label_idx[has_letter] = log_joint.argmax(axis=1)
                score[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return {"lang_pred": labels[label_idx], "score": score}

        prediction = apply_text_udf(classify, "lang_pred STRING, score DOUBLE")
        passthrough = struct("doc_id", *keep)
        classified = documents.select(
            passthrough.alias("given"), prediction.alias("verdict")
        )
        return classified.select("given.*", "verdict.*")
