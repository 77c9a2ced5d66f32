"""An n-gram model represented as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

Each state is a word history, and each arc is a word observed after that history. If a state has no arc for the next
word, its failure arc backs off to the history without its first word, weighted by the mass reserved by smoothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

# Word ids that mark the start and end of each text, and the state for the empty history.
BEGIN, END = 0, 1
ROOT_STATE = 0

_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty 2002), which requires only n-gram counts.

    A word seen ``c`` times after a history seen ``n`` times has discounted probability ``trust * c / (n + prior)``.
    The remaining mass follows the lower-order distribution. Unigrams use additive smoothing with pseudocount
    ``added``, and all out-of-vocabulary words are treated as a single word.
    """

    trust: float = 0.3
    prior: float = 1.0
    added: float = 0.1

    def unigram(self, counts: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
        return (counts + self.added) / (tokens + self.added * (distinct + 1))

    def own_share(self, counts: np.ndarray, history_counts: np.ndarray) -> np.ndarray:
        return self.trust * counts / (history_counts + self.prior)

    def left_over(self, history_counts: np.ndarray) -> np.ndarray:
        return 1 - self.own_share(history_counts, history_counts)


class Ngrams(NamedTuple):
    """Observed n-grams of one order above 1: counts, last words, and prefix and suffix indices into the (n-1)-grams."""

    counts: np.ndarray
    words: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """An automaton with arcs hash-indexed by ``labels`` (state * ``alphabet`` + word) and log10 probability weights."""

    order: int
    alphabet: int
    labels: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        higher_orders: Iterable[Ngrams],
        smoothing: Smoothing,
    ) -> Self:
        """Build the automaton from unigram counts and probabilities, and the n-grams of order 2 and above.

        The root has an arc for every word. Its ``BEGIN`` arc has zero weight, and all ``END`` arcs return to the root.
        """
        vocab_size = len(counts)
        words = np.arange(vocab_size)
        probs = np.where(words == BEGIN, 1, unigram_probs)
        source_states = suffix_states = np.full(vocab_size, ROOT_STATE, np.int32)

        def build_arcs(states: np.ndarray) -> tuple[np.ndarray, ...]:
            return (
                source_states * np.int64(vocab_size) + words,
                np.where(words == END, ROOT_STATE, states),
                np.log10(probs),
            )

        arcs = []
        failure_arcs = [(suffix_states[:1], np.zeros(1))]
        for ngrams in higher_orders:
            history_states = sum(
                len(targets) for targets, _ in failure_arcs
            ) + np.arange(len(words), dtype=np.int32)
            arcs.append(build_arcs(history_states))
            failure_arcs.append((suffix_states, np.log10(smoothing.left_over(counts))))
            history_counts, counts, words = (
                counts[ngrams.prefixes],
                ngrams.counts,
                ngrams.words,
            )
            backoff_probs = smoothing.left_over(history_counts) * probs[ngrams.suffixes]
            probs = smoothing.own_share(counts, history_counts) + backoff_probs
            source_states, suffix_states = (
                history_states[ngrams.prefixes],
                history_states[ngrams.suffixes],
            )
        # Highest-order n-grams are never histories, so their arcs point to their suffix states.
        arcs.append(build_arcs(suffix_states))
        labels, targets, weights = map(np.concatenate, zip(*arcs))
        failure_arrays = map(np.concatenate, zip(*failure_arcs))
        return cls(
            len(arcs), vocab_size, pd.Index(labels), targets, weights, *failure_arrays
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off until an arc matches. Return new states and log10 probabilities."""
        states, log_probs, pending = (
            states.astype(np.int64),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.labels.get_indexer(
                states[pending] * self.alphabet + words[pending]
            )
            has_arc = arcs >= 0
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            log_probs[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in ``BEGIN``/``END``-delimited texts, in one left-to-right pass.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
        words, so overlapping lanes by that many tokens gives the same states as a sequential scan.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT_STATE)
        log_probs = np.empty(lanes.shape)
        for position, words in enumerate(lanes.T):
            states, log_probs[:, position] = self.step(states, words)
        return log_probs[:, overlap:].ravel()[: len(tokens)]
