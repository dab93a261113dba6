"""A linear-chain conditional random field (CRF) with binary labels, vectorised over many sequences.

Sequences are concatenated along the rows of a feature matrix, and ``lengths`` holds the row count of each one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission score ``features @ weights`` for label 1, and score ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given the full sequence."""
        _, forward, backward = self._forward_backward(features, lengths)
        return _softmax(forward + backward)[:, 1]

    def loss_and_gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._forward_backward(features, lengths)
        ends = np.cumsum(lengths)
        next_idx = np.setdiff1d(np.arange(len(labels)), ends - lengths)
        observed_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        pair_scores = (
            forward[next_idx - 1, :, None]
            + self.transitions
            + (emissions + backward)[next_idx, None, :]
        )
        expected_counts = _softmax(pair_scores.reshape(-1, 4)).sum(axis=0)
        log_partition = np.logaddexp(*forward[ends - 1].T).sum()
        loss = (
            log_partition
            - emissions[:, 1] @ labels
            - observed_counts @ self.transitions.ravel()
        )
        residuals = _softmax(forward + backward)[:, 1] - labels
        return loss, np.concatenate(
            [residuals @ features, expected_counts - observed_counts]
        )

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        ends = np.cumsum(lengths)
        for step, active_seqs in _iter_positions(lengths):
            idx = ends[active_seqs] - lengths[active_seqs] + step
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + self.transitions, axis=1
            )
            idx = ends[active_seqs] - step
            next_scores = emissions[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp.reduce(
                self.transitions + next_scores[:, None, :], axis=2
            )
        return emissions, forward, backward


def _iter_positions(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each position, starting at 1, with the indices of the sequences long enough to contain it."""
    active_seqs = np.arange(len(lengths))
    for step in range(1, lengths.max(initial=0)):
        active_seqs = active_seqs[lengths[active_seqs] > step]
        yield step, active_seqs


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    return np.exp(log_scores - np.logaddexp.reduce(log_scores, axis=1, keepdims=True))


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> ChainCrf:
    """Fit a CRF by maximum likelihood, regularised by ``l2_penalty / 2`` times the squared parameter norm."""

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss_and_gradient(
            features, lengths, labels
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return build_model(_minimize(objective, np.zeros(features.shape[1] + 4)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimise a strictly convex objective using BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity / max(1.0, np.linalg.norm(gradient)) ** 0.5
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= 1e-6 * max(1.0, loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
