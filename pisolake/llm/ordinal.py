"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

P(grade <= k) = sigmoid(threshold[k] - score), where the score is the sum of an example's feature
weights. Weights are shared across grades, and the thresholds are strictly increasing.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps weights to per-example scores and a backward function (score gradients to weight gradients).
ScoreFunction = Callable[
    [np.ndarray], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
]
LossFunction = Callable[[np.ndarray], tuple[float, Callable[[], np.ndarray]]]

# Pseudo-counts of featureless examples for grade 0 and for each other grade. They keep the
# thresholds finite even when a grade has no examples.
_ASSUMED_LOWEST, _ASSUMED_OTHER = 2.0, 0.1
_LBFGS_HISTORY_SIZE = 6
_STEP_SIZES = 0.3 ** np.arange(8)


def fit_cumulative_link(
    score_fn: ScoreFunction,
    grades: np.ndarray,
    n_grades: int,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    max_iter: int = 40,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L1-penalised log-likelihood.

    Optimisation starts from `initial_weights`, with one penalty per weight. Each gap between
    thresholds is the softplus of an unconstrained parameter, which keeps them ordered.
    """
    pseudo_counts = [_ASSUMED_LOWEST, *[_ASSUMED_OTHER] * (n_grades - 1)]
    counts = np.append(np.ones(len(grades)), pseudo_counts)
    n_features = len(penalties)
    grades = np.append(grades, np.arange(n_grades)).astype(np.int64)

    def compute_loss(params: np.ndarray) -> tuple[float, Callable[[], np.ndarray]]:
        (scores, backward), raw_gaps = (
            score_fn(params[:n_features]),
            params[n_features:],
        )
        scores = np.append(scores, np.zeros(n_grades))
        bounds = np.concatenate([[-np.inf], _compute_thresholds(raw_gaps), [np.inf]])
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        gap_factor = -np.expm1(lower - upper)

        def compute_gradient() -> np.ndarray:
            grad_lower = counts * (sigmoid(lower) + 1 / gap_factor - 1)
            grad_upper = counts * (sigmoid(upper) - 1 / gap_factor)
            grad_thresholds = (
                np.bincount(grades, grad_upper)[:-1]
                + np.bincount(grades, grad_lower)[1:]
            )
            grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
                1, sigmoid(raw_gaps[1:])
            )
            return np.append(
                backward(-(grad_lower + grad_upper)[:-n_grades]), grad_gaps
            )

        neg_log_likelihood = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )
        return np.sum(counts * neg_log_likelihood), compute_gradient

    cumulative_probs = np.cumsum(np.bincount(grades, counts))[:-1] / counts.sum()
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [initial_weights, log_odds[:1], np.log(np.expm1(np.diff(log_odds)))]
    )
    fitted = _minimize_owlqn(
        compute_loss,
        initial_params,
        np.append(penalties, np.zeros(n_grades - 1)),
        max_iter,
    )
    return fitted[:n_features], _compute_thresholds(fitted[n_features:])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _compute_thresholds(raw_gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(raw_gaps[0], np.logaddexp(0, raw_gaps[1:]) + 1e-9))


def _minimize_owlqn(
    loss_fn: LossFunction, params: np.ndarray, penalties: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise with orthant-wise limited-memory quasi-Newton (OWL-QN; Andrew and Gao, 2007)."""
    (objective, gradient_fn), history = loss_fn(params), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    gradient = gradient_fn()
    scales = 1 / np.maximum(penalties, 1) ** 2
    objective += np.sum(penalties * abs(params))
    for _ in range(max_iter):
        active = np.flatnonzero((params != 0) | (abs(gradient) > penalties))
        signs = np.where(
            params[active] == 0, -np.sign(gradient[active]), np.sign(params[active])
        )
        pseudo_gradient = gradient[active] + signs * penalties[active]
        direction = -_apply_inverse_hessian(
            pseudo_gradient,
            scales[active],
            [(s[active], y[active]) for s, y in history],
        )
        for step_size in _STEP_SIZES:
            trial = params.copy()
            trial[active] = signs * np.maximum(
                signs * (params[active] + step_size * direction), 0
            )
            trial_loss, gradient_fn = loss_fn(trial)
            if (
                trial_objective := trial_loss
                + np.sum(penalties[active] * abs(trial[active]))
            ) < objective:
                break
        else:
            if not history:
                break
            history.clear()
            continue
        prev_gradient, gradient = gradient, gradient_fn()
        history.append((trial - params, gradient - prev_gradient))
        params, objective = trial, trial_objective
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, scales: np.ndarray, history: list[tuple]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    corrections = [
        (*pair, curvature)
        for pair in history
        if (curvature := np.sum(np.multiply(*pair))) > 0
    ]
    if not corrections:
        return gradient * scales / max(abs(gradient * scales).max(initial=0), 1)
    alphas = []
    for step, grad_diff, curvature in reversed(corrections):
        alphas.append(np.sum(step * gradient) / curvature)
        gradient = gradient - alphas[-1] * grad_diff
    _, grad_diff, curvature = corrections[-1]
    result = gradient * scales * curvature / np.sum(grad_diff * scales * grad_diff)
    for step, grad_diff, curvature in corrections:
        result += step * (alphas.pop() - np.sum(grad_diff * result) / curvature)
    return result
