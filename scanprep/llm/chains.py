"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-item label marginals, expected transition counts, and the log partition function summed over sequences."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run exact inference on sequences of the given lengths, with their per-item label ``scores`` concatenated.

    Items are packed in time-major order, longest sequence first, so each step is vectorized across sequences.
    """
    positions = np.arange(len(scores)) - np.repeat(lengths.cumsum() - lengths, lengths)
    batch_sizes = np.bincount(positions)
    starts = batch_sizes.cumsum() - batch_sizes
    packed_indices = starts[positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    steps = list(zip(starts.tolist(), starts[1:].tolist(), batch_sizes[1:].tolist()))

    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    ones = np.ones((scores.shape[1], 1))
    potentials = np.empty(scores.shape)
    potentials[packed_indices] = np.exp(scores - max_scores)
    norms = potentials @ ones
    forward = potentials / norms
    for prev_start, start, batch_size in steps:
        current = slice(start, start + batch_size)
        unnormalized = (
            forward[prev_start : prev_start + batch_size]
            @ exp_transitions
            * potentials[current]
        )
        norms[current] = unnormalized @ ones
        forward[current] = unnormalized / norms[current]

    weighted_backward = potentials / norms
    backward = np.ones(scores.shape)
    for prev_start, start, batch_size in reversed(steps):
        current = slice(start, start + batch_size)
        weighted_backward[current] *= backward[current]
        backward[prev_start : prev_start + batch_size] = (
            weighted_backward[current] @ exp_transitions.T
        )

    non_initial = np.flatnonzero(positions)
    expected_counts = exp_transitions * (
        forward[packed_indices[non_initial - 1]].T
        @ weighted_backward[packed_indices[non_initial]]
    )
    return Posterior(
        (forward * backward)[packed_indices],
        expected_counts,
        float(np.log(norms).sum() + max_scores.sum()),
    )
