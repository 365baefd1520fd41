"""N-gram extraction for a block of texts, and the weighted backoff automaton built from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskloom.llm.words import Words, combine, hash_values, offsets, concat_ranges

ROOT = 0

# Key of the end-of-text token, used in place of a word hash.
_END_TOKEN_KEY = np.uint64(0x2545F4914F6CDD1D)

_LANE_TOKENS = 128


class NgramLevel(NamedTuple):
    """Distinct n-grams of one order, with consecutive ids starting at ``first``.

    ``contexts`` and ``suffixes`` hold the id of each n-gram without its last and first token,
    respectively. ``keys`` are 64-bit hashes that are stable across blocks. ``ending_at`` holds the
    id of the n-gram ending at each token, or the root if too few tokens precede it in its text.
    """

    first: int
    contexts: np.ndarray
    tokens: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray
    ending_at: np.ndarray

    @property
    def numbers(self) -> np.ndarray:
        return self.first + np.arange(len(self.keys))


@dataclass(frozen=True)
class Ngrams:
    """Texts as a single token stream. Each end-of-text token also starts the next text."""

    stream: np.ndarray
    bounds: np.ndarray
    end: int
    levels: Sequence[NgramLevel]

    @classmethod
    def of(cls, texts: Sequence[bytes], max_order: int) -> Ngrams:
        words = Words.split(texts)
        end_token = len(words.vocabulary)
        bounds = offsets(words.counts + 1)
        stream = np.full(bounds[-1], end_token)
        stream[concat_ranges(bounds[:-1], words.counts)] = words.codes

        keys = np.append(hash_values(words.vocabulary), _END_TOKEN_KEY)
        roots = np.full(end_token + 1, ROOT)
        levels = [
            NgramLevel(1, roots, np.arange(end_token + 1), roots, keys, stream + 1)
        ]
        is_text_start = np.roll(stream, 1) == end_token
        for order in range(2, max_order + 1):
            prev_level = levels[-1]
            context_ids = np.roll(prev_level.ending_at, 1)
            positions = np.flatnonzero(
                (context_ids != ROOT) & ~(is_text_start & (order > 2))
            )
            labels = context_ids[positions] * (end_token + 1) + stream[positions]
            unique_labels, inverse = np.unique(labels, return_inverse=True)
            contexts, tokens = np.divmod(unique_labels, end_token + 1)
            first_id = prev_level.first + len(prev_level.keys)
            suffixes = np.empty_like(unique_labels)
            ending_at = np.full_like(stream, ROOT)
            suffixes[inverse], ending_at[positions] = (
                prev_level.ending_at[positions],
                first_id + inverse,
            )
            hashes = combine(prev_level.keys[contexts - prev_level.first], keys[tokens])
            levels.append(
                NgramLevel(first_id, contexts, tokens, suffixes, hashes, ending_at)
            )
        return cls(stream, bounds, end_token, levels)


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell-style interpolation, with add-one unigram probabilities as the base case.

    For a context seen ``c`` times, the next shorter context gets a pseudocount of
    ``weight * c ** exponent``. By Heaps' law this approximates the number of distinct
    continuations, which avoids collecting a context's continuations in a single task.
    """

    weight: float = 8.0
    exponent: float = 0.75

    def prior(self, counts: np.ndarray) -> np.ndarray:
        return self.weight * np.maximum(counts, 1) ** self.exponent


class BackoffAutomaton:
    """The subset of the corpus-wide backoff automaton reachable from one block's texts.

    Each context is a state. Each observed n-gram is an arc from its context, weighted by its
    smoothed log10 probability. Any other token follows the state's failure arc to the next shorter
    context and adds its backoff weight. The root has an arc for every token.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        unigram_total: int,
        smoothing: Smoothing,
    ) -> None:
        """Build from corpus-wide n-gram ``counts``, normalising unigrams by ``unigram_total``."""
        unigrams, *higher_orders = levels = ngrams.levels
        priors = smoothing.prior(counts[: levels[-1].first])
        totals = counts[: levels[-1].first] + priors
        probabilities = (counts + 1) / unigram_total
        for level in higher_orders:
            ids = level.numbers
            pseudocounts = priors[level.contexts] * probabilities[level.suffixes]
            probabilities[ids] = (counts[ids] + pseudocounts) / totals[level.contexts]

        contexts, tokens, suffixes = (
            np.concatenate([[ROOT], *(getattr(level, field) for level in levels)])
            for field in ("contexts", "tokens", "suffixes")
        )
        has_arc = counts > 0
        has_arc[ROOT], has_arc[unigrams.numbers] = False, True
        arcs = np.flatnonzero(has_arc)
        self._symbols = ngrams.end + 1
        self._memory = len(higher_orders)
        self._labels = contexts[arcs] * self._symbols + tokens[arcs]
        self._weights = np.log10(probabilities[arcs])
        self._targets = np.where(arcs < levels[-1].first, arcs, suffixes[arcs])
        self._targets[tokens[arcs] == ngrams.end] = (
            unigrams.first + ngrams.end if higher_orders else ROOT
        )
        self._failures = suffixes[: len(priors)]
        self._backoffs = np.log10(priors / totals)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token in place and return the log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            labels = current * self._symbols + tokens[pending]
            arcs = np.searchsorted(self._labels, labels, side="right") - 1
            matched = self._labels[arcs] == labels
            log_probs[pending] += np.where(
                matched, self._weights[arcs], self._backoffs[current]
            )
            states[pending] = np.where(
                matched, self._targets[arcs], self._failures[current]
            )
            pending = pending[~matched]
        return log_probs

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of every token in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        few tokens, so starting each lane that many tokens early recovers its exact initial state.
        """
        lane_starts = np.arange(0, len(stream), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        log_probs = [
            self.step(states, stream.take(lane_starts + offset, mode="wrap"))
            for offset in range(-self._memory, _LANE_TOKENS)
        ]
        return np.transpose(log_probs[self._memory :]).ravel()[: len(stream)]
