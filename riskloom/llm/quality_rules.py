"""Rule-based quality filtering that compares documents with reference language profiles.

A document's character-class and common-word distributions are compared with those of every
reference language using Jensen-Shannon distance. All-caps text, symbol noise, keyword lists and
repetitive generated text are all far from every profile.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from riskloom.errors import require_columns
from riskloom.functions.expressions import array
from riskloom.llm.batches import TextBatch, Columns, map_texts, apply_text_udf
from riskloom.llm.characters import map_characters
from riskloom.llm.documents import unwrap_documents, wrap_documents
from riskloom.llm.words import (
    WHITESPACE,
    Words,
    combine,
    differs_from_previous,
    run_indices,
    run_sums,
    window_hashes,
)
from riskloom.runtime import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

# Limits the number of profiles sent to each task. Exceeding it raises an error.
MAX_LANGUAGES = 1000

_REPEAT_WINDOW = 5

# Each row counts either a word's occurrences or the texts with a given character-class share,
# quantized to _SHARE_STEPS steps.
_COUNTS_SCHEMA = "lang STRING, class INT, share INT, word BINARY, n BIGINT"
_SHARE_STEPS = 10_000

_QUALITY_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN,
    nearest_lang STRING, character_distance DOUBLE, word_distance DOUBLE
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Distances range from 0 to 1 and apply only to texts of a minimum length. Short texts deviate
    from a profile through sampling noise, so each threshold is relaxed by ``chance_allowance``
    times the expected divergence of a reference sample with the same word count.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    most_character_distance: float = 0.15
    characters_to_measure: int = 50
    most_word_distance: float = 0.25
    words_to_measure: int = 30
    chance_allowance: float = 1.5

    def widened(
        self, threshold: float, n_bins: int, word_counts: np.ndarray
    ) -> np.ndarray:
        """Adjust ``threshold`` for the sampling noise of ``n_bins`` bins at each word count."""
        expected_divergence = (n_bins - 1) / (
            8 * np.log(2) * np.maximum(word_counts, 1)
        )
        return np.sqrt(threshold**2 + self.chance_allowance * expected_divergence)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over ``CHARACTER_CLASSES`` and its most common words.

    The last bin of ``word_shares`` covers all other words.
    """

    language: str
    character_shares: np.ndarray
    common_words: pa.Array
    word_shares: np.ndarray


def learn_profiles(
    reference: DataFrame, vocab_size: int = 20, min_words: int = 1000
) -> list[LanguageProfile]:
    """Build language profiles from all characters and words in ``reference`` (``text``, ``lang``).

    The reference can be trusted text, or the corpus itself if it is mostly clean: each character
    class uses its median share across texts, which is robust to a minority of low-quality texts.
    Rows with a null language and languages with fewer than ``min_words`` words are excluded. Ties
    in word frequency are broken alphabetically.
    """
    require_columns(reference.columns, ["text", "lang"], "The reference")
    labelled = reference.where("lang IS NOT NULL").selectExpr(
        "text", "string(lang) AS lang"
    )
    grouped = map_texts(labelled, _count, _COUNTS_SCHEMA, "lang").groupBy(
        "lang", "class", "share", "word"
    )
    counts = materialize(grouped.agg(F.sum("n").alias("n")))

    median_exprs = (
        f"percentile(IF(class = {i}, share, NULL), 0.5, n)"
        for i in range(len(CHARACTER_CLASSES))
    )
    language_stats = counts.groupBy("lang").agg(
        expr("sum(IF(word IS NULL, 0, n)) AS words"), expr(array(median_exprs))
    )
    languages = language_stats.where(col("words") >= max(min_words, 1)).take(
        MAX_LANGUAGES + 1
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The reference has more than {MAX_LANGUAGES} languages")

    top_words_by_lang = {row.lang: {} for row in languages}
    rank = expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)")
    candidates = counts.where(
        col("lang").isin(*top_words_by_lang) & (length("word") > 0)
    )
    ranked = candidates.withColumn("place", rank)
    for row in sorted(ranked.where(f"place <= {vocab_size}").collect()):
        top_words_by_lang[row.lang][bytes(row.word)] = row.n

    def build_profile(
        language: str, n_words: int, class_medians: list[float]
    ) -> LanguageProfile:
        top_words = top_words_by_lang[language]
        word_counts = np.array([*top_words.values(), n_words - sum(top_words.values())])
        vocabulary = pa.array(top_words, pa.large_binary())
        return LanguageProfile(
            language,
            _normalize_counts(np.array(class_medians)),
            vocabulary,
            _normalize_counts(word_counts),
        )

    return [build_profile(*row) for row in sorted(languages)]


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag per document, splitting words on whitespace.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (of ``SYMBOLS``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that
    occur more than once). A document is ``base_failed`` if it is too short (including empty) or
    too repetitive. Otherwise it is ``kept`` if both distances are within the thresholds for at
    least one language. The document's own ``lang`` is ignored.

    ``nearest_lang`` is the best-matching language, with ties going to the first. A distance is
    null, and passes its check, if the text is too short to measure or there are no profiles.
    """
    metrics_df = wrap_documents(documents).select(
        "doc_id", _quality_column(profiles, rules).alias("verdict")
    )
    return metrics_df.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, unchanged and without a shuffle."""
    return unwrap_documents(
        wrap_documents(documents).where(_quality_column(profiles, rules)["kept"]),
        documents,
    )


def jensen_shannon_distance(observed: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance along the last axis: 0 if identical, 1 if disjoint."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _count(batches: Iterator[TextBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language, texts in batch.texts_by("lang").items():
            words = Words.split(texts)
            shares = np.rint(
                _normalize_counts(_class_counts(texts)[words.counts > 0]) * _SHARE_STEPS
            )
            yield {
                "lang": pa.repeat(language, shares.size),
                "class": np.tile(np.arange(len(CHARACTER_CLASSES)), len(shares)),
                "share": shares.ravel(),
                "word": pa.nulls(shares.size),
                "n": pa.repeat(1, shares.size),
            }
            vocab_size = len(words.vocabulary)
            yield {
                "lang": pa.repeat(language, vocab_size),
                "class": pa.nulls(vocab_size),
                "share": pa.nulls(vocab_size),
                "word": _normalize_words(words.vocabulary),
                "n": np.bincount(words.codes),
            }


def _quality_column(profiles: Sequence[LanguageProfile], rules: QualityRules) -> Column:
    def evaluate_batch(batch: TextBatch) -> Columns:
        words = Words.split(batch.texts, fold_case=False)
        class_counts = _class_counts(batch.texts)
        repeat_counts = _count_repeated_words(words)
        too_repetitive = (
            100 * repeat_counts > rules.most_repeated_percent * words.counts
        )
        base_failed = (words.counts < rules.least_words) | too_repetitive
        matches_profile, language_columns = _nearest_language(
            words, class_counts, profiles, rules
        )
        return {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1)
            - class_counts[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": [_count_duplicate_lines(text) for text in batch.texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & matches_profile,
            **language_columns,
        }

    return apply_text_udf(evaluate_batch, _QUALITY_SCHEMA)


def _nearest_language(
    words: Words,
    class_counts: np.ndarray,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> tuple[np.ndarray, Columns]:
    """Return whether each text matches any profile, plus its nearest language and distances."""
    nearest_langs = np.full(len(class_counts), None)
    best_distances = np.full((2, len(class_counts)), np.nan)
    min_cost = np.full(len(class_counts), np.inf if profiles else 0.0)
    is_measurable = np.stack(
        [
            class_counts.sum(axis=1) >= rules.characters_to_measure,
            words.counts >= rules.words_to_measure,
        ]
    )
    normalized_vocab = _normalize_words(words.vocabulary)
    text_idx = run_indices(words.counts)
    for profile in profiles:
        n_bins = len(profile.word_shares)
        word_bins = (
            pc.index_in(normalized_vocab, value_set=profile.common_words)
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        bin_counts = np.bincount(
            text_idx * n_bins + word_bins[words.codes],
            minlength=len(class_counts) * n_bins,
        )
        distances = [
            jensen_shannon_distance(
                _normalize_counts(class_counts), profile.character_shares
            ),
            jensen_shannon_distance(
                _normalize_counts(bin_counts.reshape(-1, n_bins)), profile.word_shares
            ),
        ]
        thresholds = [
            rules.widened(
                rules.most_character_distance, len(CHARACTER_CLASSES), words.counts
            ),
            rules.widened(rules.most_word_distance, n_bins, words.counts),
        ]
        distance_ratios = np.where(is_measurable, np.divide(distances, thresholds), 0)
        # Penalize languages that exceed a threshold so they rank below all languages that pass.
        cost = distance_ratios.mean(axis=0) + (distance_ratios.max(axis=0) > 1)
        is_better = cost < min_cost
        min_cost[is_better] = cost[is_better]
        nearest_langs[is_better & is_measurable.any(axis=0)] = profile.language
        best_distances[:, is_better] = np.where(is_measurable, distances, np.nan)[
            :, is_better
        ]
    return min_cost <= 1, {
        "nearest_lang": nearest_langs,
        "character_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
    }


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and strip leading and trailing ASCII punctuation."""
    lowered = pc.ascii_lower(vocabulary.view(pa.large_string()))
    return pc.ascii_trim(lowered, string.punctuation).view(pa.large_binary())


def _classify_character(character: str) -> int:
    for chars, name in (
        (WHITESPACE.decode(), "space"),
        (SYMBOLS, "symbol"),
        (".,", "stop"),
    ):
        if character in chars:
            return CHARACTER_CLASSES.index(name)
    category = unicodedata.category(character)
    major_classes = {"L": "uncased", "M": "uncased", "N": "digit", "P": "punctuation"}
    name = {"Ll": "lower", "Lu": "upper"}.get(category) or major_classes.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(name)


def _class_counts(texts: Sequence[bytes]) -> np.ndarray:
    class_ids, bounds = map_characters(texts, _classify_character)
    flat_indices = run_indices(np.diff(bounds)) * len(CHARACTER_CLASSES) + class_ids
    return np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(-1, len(CHARACTER_CLASSES))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    text_idx = run_indices(words.counts).astype(np.uint64)
    ngram_hashes = combine(
        window_hashes(words.hashes(), _REPEAT_WINDOW)[starts], text_idx[starts]
    )
    sort_order = np.argsort(ngram_hashes)
    is_run_start = differs_from_previous(ngram_hashes[sort_order])
    repeated_starts = starts[sort_order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return run_sums(is_repeated, words.bounds)
