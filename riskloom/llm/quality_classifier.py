"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. These binary features are
scaled by their log-count ratio between the two classes, and a linear model with hinge loss is
fitted using dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.errors import require_columns
from riskloom.llm.batches import (
    TextBatch,
    Columns,
    map_texts,
    apply_text_udf,
    text_bytes,
)
from riskloom.llm.words import (
    Words,
    combine,
    differs_from_previous,
    run_indices,
    run_sums,
)
from riskloom.runtime import materialize

# Words and shapes each get 2**_BITS hash buckets, so a long text's words cannot collide with shapes.
_BITS = 17
FEATURES = 2 << _BITS
_LONGEST_WORD_NGRAM = 2
_LONGEST_SHAPE_NGRAM = 4

# A word's shape encodes which of these character classes it has and if it repeats the previous word.
_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "\"'()-:;",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_BITS = bytes(
    sum(1 << bit for bit, chars in enumerate(_KINDS) if chr(byte) in chars)
    for byte in range(256)
)

_FOLDS = 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings for the classifier.

    Log-count ratios use all examples. The linear model is fitted on a sample of at most
    ``most_rows`` distinct texts and ``most_bytes`` bytes, selected by text hash.
    """

    most_rows: int = 10_000
    most_bytes: int = 32 << 20
    smoothing: float = 1.0
    cost: float = 1.0
    most_epochs: int = 30
    tolerance: float = 0.1
    seed: int = 42


def extract_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices in CSR layout: a flat array and row offsets."""
    words = Words.split(texts, fold_case=False)
    hashes = words.hashes()
    text_idx = run_indices(words.counts)
    char_masks = np.frombuffer(words.joined.translate(_KIND_BITS), np.uint8)
    is_repeat = ~(differs_from_previous(hashes) | differs_from_previous(text_idx))
    shapes = (
        np.bitwise_or.reduceat(char_masks, words.starts).astype(np.uint64) * 2
        + is_repeat
        + 1
    )

    flat_indices = []
    feature_groups = ((hashes, _LONGEST_WORD_NGRAM), (shapes, _LONGEST_SHAPE_NGRAM))
    for group_idx, (tokens, max_order) in enumerate(feature_groups):
        ngrams = np.zeros_like(tokens)
        base_offsets = text_idx * FEATURES + (group_idx << _BITS)
        for _ in range(max_order):
            ngrams = combine(
                np.where(differs_from_previous(text_idx), 0, np.roll(ngrams, 1)), tokens
            )
            flat_indices.append(
                base_offsets + (ngrams >> np.uint64(64 - _BITS)).astype(np.int64)
            )
    active_indices = np.sort(np.concatenate(flat_indices))
    active_indices = active_indices[differs_from_previous(active_indices)]
    bounds = np.searchsorted(active_indices, np.arange(len(texts) + 1) * FEATURES)
    return (active_indices & (FEATURES - 1)).astype(np.int32), bounds


@dataclass(frozen=True)
class QualityClassifier:
    """Linear classifier in which a text's feature weights and bias sum to the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> QualityClassifier:
        """Train on ``text`` and a ``label`` of 0 or 1, ignoring rows with any other label.

        One model is fitted per fold on the other folds, with duplicate texts kept in the same fold.
        The models are averaged and the scores are calibrated on out-of-fold margins. With no
        examples every score is 0.5, and with a single class it is the smoothed class prior.
        """
        require_columns(examples.columns, ["text", label], "The table of examples")
        typed_df = examples.select(
            text_bytes(), col(label).try_cast("double").alias("label")
        )
        labelled = materialize(
            typed_df.where("label IN (0, 1)").selectExpr(
                "text",
                "int(label) AS label",
                f"xxhash64(text, {settings.seed}) AS lot",
                f"pmod(hash(text, {settings.seed}), {_FOLDS}) AS fold",
            )
        )
        counts = _feature_counts(labelled)
        sample = _sample_examples(labelled, settings)
        targets = sample["label"].to_numpy() * 2 - 1
        folds = sample["fold"].to_numpy()
        rows: list[np.ndarray] = []
        for texts in batched(sample["text"].to_pylist(), 100):
            features, bounds = extract_features(texts)
            rows += np.split(features, bounds[1:-1])

        weights = np.zeros(FEATURES)
        bias = 0.0
        margins = np.zeros(len(rows))
        for fold in range(_FOLDS):
            ratios = log_count_ratios(
                counts.sum(axis=0) - counts[fold], settings.smoothing
            )
            train_rows = [rows[i] for i in np.flatnonzero(folds != fold)]
            svm_weights, fold_bias = fit_hinge(
                train_rows, ratios, targets[folds != fold], settings
            )
            fold_weights = svm_weights * ratios
            for i in np.flatnonzero(folds == fold):
                margins[i] = fold_weights[rows[i]].sum() + fold_bias
            weights = weights + fold_weights / _FOLDS
            bias = bias + fold_bias / _FOLDS
        slope, intercept = _fit_platt_scaling(margins, targets > 0)
        return cls(slope * weights, slope * bias + intercept)

    def score(self, documents: DataFrame, *keep: Column | str) -> DataFrame:
        """Return ``doc_id``, the ``keep`` columns and ``score``, the probability of label 1.

        A text without words has no features, and is scored by the bias alone.
        """
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def predict(batch: TextBatch) -> Columns:
            features, bounds = extract_features(batch.texts)
            return {
                "score": _sigmoid(
                    run_sums(weights.value[features], bounds, np.float64) + bias
                )
            }

        return documents.select(
            "doc_id",
            *keep,
            apply_text_udf(predict, "score DOUBLE")["score"].alias("score"),
        )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 (row 1) to class 0."""
    smoothed = counts + smoothing
    log_prob_neg, log_prob_pos = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_prob_pos - log_prob_neg


def fit_hinge(
    rows: Sequence[np.ndarray],
    scale: np.ndarray,
    targets: np.ndarray,
    settings: ClassifierSettings,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM using dual coordinate descent and return its weights and bias.

    Each row lists its active feature indices, and ``scale`` gives their values.
    """
    weights = np.zeros(len(scale))
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [1 + np.square(scale[features]).sum() for features in rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.most_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            features = rows[i]
            values = scale.take(features)
            gradient = targets[i] * (weights.take(features) @ values + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0), settings.cost)
            if step := (dual - duals[i]) * targets[i]:
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < settings.tolerance:
            break
    return weights, float(bias)


def _feature_counts(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency by fold and class."""
    shape = (_FOLDS, 2, FEATURES)

    def count_features(batches: Iterator[TextBatch]) -> Iterator[Columns]:
        counts = np.zeros(np.prod(shape), np.int64)
        for batch in batches:
            features, bounds = extract_features(batch.texts)
            fold_class_idx = (
                batch.rows["fold"].to_numpy() * 2 + batch.rows["label"].to_numpy()
            )
            np.add.at(
                counts,
                np.repeat(fold_class_idx, np.diff(bounds)) * FEATURES + features,
                1,
            )
        nonzero_indices = np.flatnonzero(counts)
        yield {"cell": nonzero_indices, "n": counts[nonzero_indices]}

    partial_counts = map_texts(
        labelled, count_features, "cell INT, n BIGINT", "fold", "label"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.int64)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _sample_examples(labelled: DataFrame, settings: ClassifierSettings) -> pa.Table:
    """Sample distinct examples in hash order, applying size limits before collecting any text."""
    candidates = labelled.selectExpr("lot", "label", "length(text) AS size").distinct()
    selected_keys = []
    remaining_bytes = settings.most_bytes
    for text_hash, label, size in candidates.orderBy("lot", "label").take(
        settings.most_rows
    ):
        if size <= remaining_bytes:
            selected_keys.append({"lot": text_hash, "label": label})
            remaining_bytes -= size
    key_schema = pa.schema({"lot": pa.int64(), "label": pa.int32()})
    keys_df = broadcast(
        labelled.sparkSession.createDataFrame(
            pa.Table.from_pylist(selected_keys, key_schema)
        )
    )
    sample = (
        labelled.join(keys_df, key_schema.names, "semi")
        .dropDuplicates(key_schema.names)
        .toArrow()
    )
    return sample.sort_by([("lot", "ascending"), ("label", "ascending")])


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling from margins to log-odds, using a step size that cannot overshoot."""
    n_pos = np.count_nonzero(is_positive)
    n_neg = np.count_nonzero(~is_positive)
    if not n_pos or not n_neg:
        return 0.0, float(np.log((n_pos + 1) / (n_neg + 1)))
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
