"""A weighted backoff automaton over the n-grams of one block of documents.

The construction follows Allauzen, Mohri and Roark (2003): one state per history seen in training,
one arc per n-gram, and a failure arc from each state to the history without its oldest word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tallygrid.llm.arrays import chain_hashes

# Ids of the start- and end-of-document tokens, also used as their hashes.
START, END = 0, 1

_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one length in a block, sorted by hash."""

    hashes: np.ndarray
    # For each token position, the index of the n-gram that ends there.
    at: np.ndarray

    def places(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        end_positions = np.zeros(len(self.hashes), np.int32)
        end_positions[self.at] = np.arange(len(self.at), dtype=np.int32)
        return end_positions


def iter_ngrams(
    word_hashes: np.ndarray, tokens: np.ndarray, order: int
) -> Iterator[NGrams]:
    """Yield the n-grams of lengths 1 to ``order``, padding histories with start tokens."""
    ngrams = NGrams(word_hashes, tokens)
    yield ngrams
    for _ in range(1, order):
        hashes = chain_hashes(np.roll(ngrams.hashes[ngrams.at], 1), word_hashes[tokens])
        hashes[tokens == START] = START
        hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        ngrams = NGrams(hashes, ngram_ids.astype(np.int32))
        yield ngrams


@dataclass(frozen=True)
class BackoffAutomaton:
    """An n-gram model with arcs keyed by ``state * n_words + word`` and log10 weights."""

    order: int
    n_words: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and weight for each word, backing off until an arc matches."""
        states = states.astype(np.int64)
        weights = np.zeros(len(words))
        arc_ids = self.arcs.get_indexer(states * self.n_words + words)
        while len(unmatched := np.flatnonzero(arc_ids < 0)):
            weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failure_targets[states[unmatched]]
            arc_ids[unmatched] = self.arcs.get_indexer(
                states[unmatched] * self.n_words + words[unmatched]
            )
        return self.arc_targets[arc_ids], weights + self.arc_weights[arc_ids]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        Tokens are split into lanes for vectorized processing. A state depends on at most the last
        ``order - 1`` tokens, so overlapping lanes by that much gives each its correct initial state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=START
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT_STATE)
        weights = np.empty(lanes.T.shape)
        for position, words in enumerate(lanes.T):
            states, weights[position] = self.step(states, words)
        return weights[overlap:].T.ravel()[: len(tokens)]


def build_smoothed_automaton(
    ngram_levels: Iterable[NGrams],
    counts: Sequence[np.ndarray],
    successor_counts: Sequence[np.ndarray],
    unigram_probs: np.ndarray,
    discount: float,
) -> BackoffAutomaton:
    """Build an automaton using interpolated absolute discounting (Ney, Essen and Kneser, 1994).

    For each n-gram length, ``counts`` holds the training frequency of each n-gram, and
    ``successor_counts`` the number of distinct tokens that follow it in training. The root state
    has an arc for every word, including out-of-vocabulary words.
    """
    order, n_words = len(counts), len(unigram_probs)
    arcs = []
    failure_arcs = [(np.zeros(1), np.array([_ROOT_STATE], np.int32))]
    n_states = 1
    lower_order = None
    for level, ngrams in enumerate(ngram_levels):
        seen_ids = np.flatnonzero(counts[level])
        if lower_order is None:
            tokens = ngrams.at
            ngram_ids = np.arange(n_words)
            sources = _ROOT_STATE
            probs = unigram_probs
            words = ngram_ids
            backoff_states = np.full(len(seen_ids), _ROOT_STATE, np.int32)
        else:
            ngram_ids = seen_ids
            positions = ngrams.places()[seen_ids]
            histories = lower_order.at[positions - 1]
            suffixes = lower_order.at[positions]
            words = tokens[positions]
            histories[words == START] = suffixes[words == START]
            backoff_mass = (
                discount
                * successor_counts[level - 1][histories]
                * probs_by_ngram[suffixes]
            )
            probs = (counts[level][seen_ids] - discount + backoff_mass) / counts[
                level - 1
            ][histories]
            sources = states[histories].astype(np.int64)
            backoff_states = states[suffixes]

        states = np.full(len(ngrams.hashes), _ROOT_STATE, np.int32)
        if level < order - 1:
            states[seen_ids] = n_states + np.arange(len(seen_ids))
            n_states += len(seen_ids)
            # Nothing follows an end token, so the backoff weights of its states are never used.
            backoff_weights = (
                discount
                * np.maximum(successor_counts[level][seen_ids], 1)
                / counts[level][seen_ids]
            )
            failure_arcs.append((np.log10(backoff_weights), backoff_states))
        else:
            states[seen_ids] = backoff_states
        arcs.append((sources * n_words + words, np.log10(probs), states[ngram_ids]))
        probs_by_ngram = np.zeros(len(ngrams.hashes))
        probs_by_ngram[ngram_ids] = probs
        lower_order = ngrams

    keys, weights, targets = map(np.concatenate, zip(*arcs))
    targets[keys % n_words == START] = states[START]
    return BackoffAutomaton(
        order,
        n_words,
        pd.Index(keys),
        weights,
        targets,
        *map(np.concatenate, zip(*failure_arcs)),
    )
