"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

With two labels, each message is a single log-odds value. ``emissions`` holds each position's
log-odds for label 1, and ``coupling`` is the transition score for adjacent labels that match.
"""

from collections.abc import Callable

import numpy as np

from rookery.llm.arrays import Ragged


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def marginals(emissions: Ragged, coupling: float) -> np.ndarray:
    """Return the marginal probability of label 1 at each position, given the full sequence."""
    forward, backward = _forward_backward(emissions, coupling)
    return sigmoid(forward + backward - emissions.values)


def fit(
    features: Ragged, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximising L2-regularised conditional likelihood."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(features, labels, parameters[:-1], parameters[-1])
        return (
            loss + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    solution = minimise(objective, np.zeros(features.values.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def log_loss(
    features: Ragged, labels: np.ndarray, weights: np.ndarray, coupling: float
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient with respect to weights and coupling."""
    emissions = features.values @ weights
    forward, backward = _forward_backward(Ragged(emissions, features.offsets), coupling)
    successors = np.flatnonzero(features.places > 0)
    alpha = forward[successors - 1]
    beta = backward[successors]
    match_probs = sigmoid(
        coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
    )
    num_matches = np.count_nonzero(labels[successors] == labels[successors - 1])

    last_idx = features.offsets[1:][features.lengths > 0] - 1
    log_partition = (
        np.logaddexp(coupling, alpha).sum() + np.logaddexp(0, forward[last_idx]).sum()
    )
    errors = sigmoid(forward + backward - emissions) - labels
    gradient = np.append(errors @ features.values, match_probs.sum() - num_matches)
    return log_partition - emissions @ labels - coupling * num_matches, gradient


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a convex objective returning (loss, gradient) using BFGS with backtracking."""
    x, (loss, gradient) = x0, objective(x0)
    identity = np.eye(len(x0))
    inv_hessian = identity / max(1.0, np.linalg.norm(gradient))
    for iteration in range(max_iter):
        step = -inv_hessian @ gradient
        if -step @ gradient < 1e-7 * max(1.0, abs(loss)):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if (curvature := step @ grad_diff) > 0:
            # Rescale before the update so the step size can grow quickly where the loss is flat.
            inv_hessian *= max(
                curvature / (grad_diff @ inv_hessian @ grad_diff), float(iteration > 0)
            )
            projection = identity - np.outer(step, grad_diff) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return x


def _forward_backward(
    emissions: Ragged, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's forward and backward log-odds. Both include its own emission."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, log_odds + coupling) - np.logaddexp(coupling, log_odds)

    longest_first = np.argsort(-emissions.lengths)
    lengths = emissions.lengths[longest_first]
    first_idx = emissions.offsets[longest_first]
    last_idx = emissions.offsets[longest_first + 1] - 1
    forward = emissions.values.copy()
    backward = emissions.values.copy()
    steps = np.arange(1, lengths.max(initial=0))
    for step, num_active in zip(steps, np.searchsorted(-lengths, -steps)):
        forward_idx = first_idx[:num_active] + step
        backward_idx = last_idx[:num_active] - step
        forward[forward_idx] += compute_message(forward[forward_idx - 1])
        backward[backward_idx] += compute_message(backward[backward_idx + 1])
    return forward, backward
