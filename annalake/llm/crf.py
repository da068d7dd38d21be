"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the ``emissions`` of the items labelled 1, plus ``coupling`` for each
adjacent pair with the same label. Sequences are processed in batches, as flat arrays with offsets.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 120
LBFGS_HISTORY_SIZE = 12


def marginals(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's marginal probability of label 1, given its whole sequence."""
    forward, backward = _forward_backward(emissions, coupling, offsets)
    return _sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximum likelihood, with L2 regularization strength ``penalty``."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(parameters, features, labels, offsets)
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    solution = _minimize_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def log_loss(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its gradient. The last parameter is the coupling."""
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, coupling, offsets)
    is_last = np.isin(np.arange(len(labels)), offsets - 1)
    left = np.flatnonzero(~is_last)
    observed_agreements = np.count_nonzero(labels[left] == labels[left + 1])
    log_partition = np.logaddexp(np.where(is_last, 0, coupling), forward).sum()
    left_log_odds = forward[left]
    right_log_odds = backward[left + 1]
    expected_agreements = _sigmoid(
        coupling
        + np.logaddexp(0, left_log_odds + right_log_odds)
        - np.logaddexp(left_log_odds, right_log_odds)
    ).sum()
    residuals = _sigmoid(forward + backward - emissions) - labels
    return (
        log_partition - emissions @ labels - coupling * observed_agreements,
        np.append(residuals @ features, expected_agreements - observed_agreements),
    )


def _forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        _forward(emissions, coupling, offsets),
        _forward(emissions[::-1], coupling, offsets[-1] - offsets[::-1])[::-1],
    )


def _forward(emissions: np.ndarray, coupling: float, offsets: np.ndarray) -> np.ndarray:
    """Compute the log-odds of label 1 given each item and its predecessors, vectorized across sequences."""
    log_odds = emissions.astype(np.float64)
    positions = offsets[:-1] + 1
    ends = offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        log_odds[positions] += np.logaddexp(
            log_odds[positions - 1] + coupling, 0
        ) - np.logaddexp(log_odds[positions - 1], coupling)
        positions += 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search (Nocedal, 1980)."""
    loss, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        if -(gradient @ step) <= 1e-6 * max(loss, 1):
            break
        while (trial := objective(parameters + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        grad_delta = trial[1] - gradient
        history.append((step, grad_delta))
        parameters, (loss, gradient), scale = (
            parameters + step,
            trial,
            step @ grad_delta / (grad_delta @ grad_delta),
        )
    return parameters
