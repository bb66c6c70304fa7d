"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
)

HASH_BITS = 17
GRAM_BYTES = 4


class Posterior(NamedTuple):
    """Per-position label marginals, expected transition counts and the summed log partition."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the posterior for a batch of sequences from their concatenated emission ``scores``.

    The computation is vectorized across sequences. They are packed in time-major order, longest
    first, so the sequences active at each time step form a contiguous slice.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    time_step = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = lengths_to_offsets(np.bincount(time_step))
    packed_idx = offsets[time_step] + np.repeat(rank, lengths)
    starts = offsets[:-1].tolist()
    ends = offsets[1:].tolist()
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(starts, starts[1:], ends[1:])
    ]

    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - max_scores)
    ones = np.ones((scores.shape[1], 1))
    scale = emissions @ ones
    forward = emissions / scale
    for prev, curr in step_slices:
        unnormalized = forward[prev].dot(exp_transitions) * emissions[curr]
        scale[curr] = total = unnormalized.dot(ones)
        forward[curr] = unnormalized / total

    emissions /= scale
    backward = np.ones(scores.shape)
    pair_sums = np.zeros(exp_transitions.shape)
    for prev, curr in reversed(step_slices):
        message = emissions[curr] * backward[curr]
        backward[prev] = message.dot(exp_transitions.T)
        pair_sums += forward[prev].T.dot(message)
    forward *= backward
    return Posterior(
        forward[packed_idx],
        pair_sums * exp_transitions,
        float(np.log(scale).sum() + max_scores.sum()),
    )


@dataclass
class WordCrf:
    """A word-level CRF with feature and transition weights for the given ``labels``.

    A word's features are its hashed prefixes, suffixes and n-grams of 1 to 4 bytes, plus its
    ``lexicon`` entry if it has one.
    """

    labels: list[str]
    lexicon: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, labels: list[str], lexicon: list[str]) -> "WordCrf":
        """Create a model with all weights initialized to zero."""
        weights = np.zeros((len(labels), 2**HASH_BITS + len(lexicon)), np.float32)
        return cls(labels, lexicon, weights, np.zeros((len(labels), len(labels))))

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and feature indices for each feature family."""
        data, offsets = to_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        word_idx = np.repeat(np.arange(len(words)), lengths)

        def hash_ngrams(ngrams: np.ndarray, family: int) -> np.ndarray:
            mixed = (ngrams + np.uint64(family << 32)) * np.uint64(0x9E3779B97F4A7C15)
            return (mixed >> np.uint64(64 - HASH_BITS)).view(np.int64)

        ngrams = np.zeros(len(data) + 1, np.uint64)
        for size in range(1, GRAM_BYTES + 1):
            ngrams = ngrams[:-1] << np.uint64(8) | data[size - 1 :]
            within_word = np.flatnonzero(
                word_idx[: len(ngrams)] == word_idx[size - 1 :]
            )
            yield word_idx[within_word], hash_ngrams(ngrams[within_word], 0)
            long_enough = np.flatnonzero(lengths >= size)
            yield long_enough, hash_ngrams(ngrams[offsets[long_enough]], 1)
            yield long_enough, hash_ngrams(ngrams[offsets[long_enough + 1] - size], 2)

        lexicon_idx = (
            pc.index_in(words, pa.array(self.lexicon, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        yield np.flatnonzero(lexicon_idx >= 0), 2**HASH_BITS + lexicon_idx[
            lexicon_idx >= 0
        ]

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return emission scores: the summed feature weights for each word and label."""
        scores = np.zeros((len(self.labels), len(words)))
        for word_idx, feature_idx in self.features(words):
            for label_scores, weights in zip(scores, self.weights):
                label_scores += np.bincount(word_idx, weights[feature_idx], len(words))
        return np.ascontiguousarray(scores.T)

    def gradients(
        self, words: pa.Array, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to weights and transitions."""
        score_grad, transition_grad, _ = forward_backward(
            self.scores(words), self.transitions, lengths
        )
        score_grad[np.arange(len(labels)), labels] -= 1
        successor_idx = np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))
        np.subtract.at(
            transition_grad, (labels[successor_idx - 1], labels[successor_idx]), 1
        )
        word_idx, feature_idx = map(np.concatenate, zip(*self.features(words)))
        n_features = self.weights.shape[1]
        return (
            np.stack(
                [
                    np.bincount(feature_idx, grad[word_idx], n_features)
                    for grad in score_grad.T
                ]
            ),
            transition_grad,
        )
