"""Linear-chain conditional random field (CRF) with batched forward-backward inference and AdaGrad training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cartilha.llm.batches import lengths_to_offsets, concat_ranges


class SparseFeatures(NamedTuple):
    """Binary features of ``size`` distinct words in COO format: word ``owners[i]`` has feature ``indices[i]``."""

    size: int
    owners: np.ndarray
    indices: np.ndarray


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``scores`` has one row per position, with sequences concatenated. Sequences are packed in time-major order,
    longest first, so that a single matrix product advances all active sequences by one step.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_ranks, lengths)
    potentials = np.empty(scores.shape)
    exp_transitions = np.exp(transitions - transitions.max())
    potentials[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))

    def get_step_slices(step: int) -> tuple[slice, slice]:
        previous_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(previous_start, previous_start + end - start), slice(start, end)

    steps = range(1, len(batch_sizes))
    forward = potentials.copy()
    ones = np.ones((len(exp_transitions), 1))
    for previous, current in map(get_step_slices, steps):
        unnormalised = (forward[previous] @ exp_transitions) * potentials[current]
        scale = unnormalised @ ones
        forward[current] = unnormalised / scale
        potentials[current] /= scale
    pairwise_sums = np.zeros(exp_transitions.shape)
    backward = np.ones((len(lengths), len(exp_transitions)))
    for previous, current in map(get_step_slices, reversed(steps)):
        active_backward = backward[: current.stop - current.start]
        weighted_backward = active_backward * potentials[current]
        pairwise_sums += forward[previous].T @ weighted_backward
        forward[previous] *= np.matmul(
            weighted_backward, exp_transitions.T, out=active_backward
        )
    forward /= forward @ ones
    return forward[packed_indices], pairwise_sums * exp_transitions


@dataclass
class Crf:
    """CRF parameters, indexed as ``weights[label, feature]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_labels: int, n_features: int) -> Crf:
        return cls(
            np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
        )

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Return emission scores: one row per distinct word, with its feature weights summed for each label."""
        label_scores = [
            np.bincount(features.owners, row[features.indices], features.size)
            for row in self.weights
        ]
        return np.stack(label_scores, axis=1, dtype=np.float32)


class CrfTrainer:
    """Maximises the conditional log-likelihood of labelled sequences with mini-batch AdaGrad."""

    def __init__(
        self, model: Crf, weight_rate: float = 0.1, transition_rate: float = 0.5
    ) -> None:
        self._model = model
        self._rates = (weight_rate, transition_rate)
        self._squares = np.ones_like(model.weights), np.ones_like(model.transitions)

    def step(
        self,
        features: SparseFeatures,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update. The gradient is the observed counts minus the model's expected counts."""
        scores = self._model.scores(features)[word_ids]
        probabilities, expected = forward_backward(
            scores, lengths, self._model.transitions
        )
        residuals = np.eye(len(expected))[labels] - probabilities
        word_gradients = (
            np.bincount(word_ids, column, features.size) for column in residuals.T
        )
        n_features = self._model.weights.shape[1]
        weight_gradient = np.stack(
            [
                np.bincount(features.indices, sums[features.owners], n_features)
                for sums in word_gradients
            ]
        )
        next_positions = np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[next_positions - 1], labels[next_positions]), 1)
        parameters = (self._model.weights, self._model.transitions)
        gradients = (weight_gradient, observed - expected)
        for parameter, gradient, sum_squares, rate in zip(
            parameters, gradients, self._squares, self._rates, strict=True
        ):
            sum_squares += gradient**2
            parameter += rate * gradient / np.sqrt(sum_squares)
