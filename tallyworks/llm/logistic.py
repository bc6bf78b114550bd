"""Ridge logistic regression using Newton's method, based on partial sums that tasks can compute independently.

A model is a weight vector whose last element is the intercept.
"""

import numpy as np

_ROWS_PER_BATCH = 8192
_STEP_SIZES = np.append(0.5 ** np.arange(12), 0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def predict_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the model's logit for each row."""
    return features @ weights[:-1] + weights[-1]


def losses(features: np.ndarray, labels: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return the total negative log-likelihood for each column of ``models``."""
    total = np.zeros(models.shape[1])
    for start in range(0, len(features), _ROWS_PER_BATCH):
        logits = predict_logits(features[start : start + _ROWS_PER_BATCH], models)
        total += (
            np.logaddexp(0, logits).sum(axis=0)
            - labels[start : start + _ROWS_PER_BATCH] @ logits
        )
    return total


def derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Hessian of the loss over the given rows, with the gradient appended as the last row."""
    sums = np.zeros((len(weights) + 1, len(weights)))
    for start in range(0, len(features), _ROWS_PER_BATCH):
        batch = np.pad(
            features[start : start + _ROWS_PER_BATCH].astype(float),
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        probs = sigmoid(batch @ weights)
        scaled = batch * np.sqrt(probs * (1 - probs))[:, None]
        sums += np.vstack(
            [
                scaled.T @ scaled,
                (probs - labels[start : start + _ROWS_PER_BATCH]) @ batch,
            ]
        )
    return sums


def line_search_candidates(
    weights: np.ndarray, sums: np.ndarray, prior: np.ndarray | float, ridge: float
) -> np.ndarray:
    """Return candidate models along the Newton direction, one per column.

    ``sums`` is the output of :func:`derivatives`, and ``ridge`` is the strength of the L2 penalty toward ``prior``.
    The full step overshoots badly when a model is confidently wrong, so the step sizes decrease down to zero.
    """
    step = np.linalg.solve(
        sums[:-1] + ridge * np.eye(len(weights)), sums[-1] + ridge * (weights - prior)
    )
    return weights[:, None] - np.outer(step, _STEP_SIZES)


def select_best_candidate(
    candidates: np.ndarray,
    candidate_losses: np.ndarray,
    prior: np.ndarray | float,
    ridge: float,
) -> np.ndarray:
    """Return the candidate with the lowest regularized loss."""
    return candidates[
        :,
        np.argmin(
            candidate_losses + ridge / 2 * ((candidates.T - prior) ** 2).sum(axis=1)
        ),
    ]


def fit(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the weights on in-memory data. Return ``prior`` if there are no rows."""
    weights, max_delta = prior, np.inf
    while max_delta > 1e-3:
        candidates = line_search_candidates(
            weights, derivatives(features, labels, weights), prior, ridge
        )
        new_weights = select_best_candidate(
            candidates, losses(features, labels, candidates), prior, ridge
        )
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return weights
