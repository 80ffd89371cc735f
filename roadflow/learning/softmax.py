"""Vectorised fitting of a batch of small multinomial logistic regressions within one task."""

import numpy as np

from roadflow.functions.speed import N_LEVELS
from roadflow.learning.lbfgs import MAX_ITERATIONS, Searches

_VARIANCE_FLOOR = 1e-2

# Minimum feature scale. Without it, a feature that is always missing in training gets huge weights.
_TYPICAL_SPEED = 100.0

# Levels that the training data cannot distinguish get weights that differ only by floating-point
# noise. Shrinking each level slightly more than the previous one always breaks such ties in favour
# of the lowest level.
TIE_BREAKER = 1 - 1e-7 * np.arange(N_LEVELS)[:, None]


def cross_entropy(
    logits: np.ndarray, label_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its gradient with respect to the logits.

    Both inputs have shape (..., levels, examples). ``label_weights`` holds the one-hot labels
    scaled by each example's weight.
    """
    logits = logits - logits.max(axis=-2, keepdims=True)
    exp_logits = np.exp(logits)
    sum_exp = exp_logits.sum(axis=-2, keepdims=True)
    sample_weight = label_weights.sum(axis=-2, keepdims=True)
    loss = _dot(sample_weight, np.log(sum_exp)) - _dot(label_weights, logits)
    return loss[..., 0, 0], exp_logits * (sample_weight / sum_exp) - label_weights


def fit_batch(
    features: np.ndarray, labels: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a batch of models and return their weights (fits, levels, features) and mean log losses.

    The models have no intercept or regularisation. ``features`` has shape (fits, examples,
    features). Fits with fewer examples are padded with zero features and the label -1.
    """
    one_hot = labels[:, None, :] == np.arange(N_LEVELS)[:, None]
    n_examples = one_hot.sum(axis=(1, 2), keepdims=True)
    label_weights = one_hot / n_examples
    scales = compute_feature_scales(features)
    _, singular_values, axes = np.linalg.svd(features / scales, full_matrices=False)
    basis = compute_whitening_basis(
        axes, singular_values[:, :, None] ** 2 / n_examples, scales
    )
    weights = (
        _minimise(basis @ features.mT, label_weights, max_iterations)
        @ basis
        * TIE_BREAKER
    )
    return weights, cross_entropy(weights @ features.mT, label_weights)[0]


def compute_feature_scales(features: np.ndarray) -> np.ndarray:
    """Return a divisor for each feature, so that extreme speeds do not overflow when squared."""
    return np.maximum(np.abs(features).max(axis=-2, keepdims=True), _TYPICAL_SPEED)


def compute_whitening_basis(
    axes: np.ndarray, moments: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return a basis that decorrelates the features.

    Speeds along a road are highly correlated, which slows convergence. ``axes`` are the principal
    axes of the scaled features, and ``moments`` the second moments along them. Axes outside the
    span of the examples can be omitted, since the optimiser never moves along them.
    """
    return axes / np.sqrt(moments + _VARIANCE_FLOOR) / scales


def _minimise(
    inputs: np.ndarray, label_weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise the cross-entropy with L-BFGS, dropping each fit from the batch once it finishes."""
    n_fits, n_features = inputs.shape[:2]
    result = np.zeros((n_fits, N_LEVELS * n_features))
    active_fits = np.arange(n_fits)
    searches = Searches.from_zero(*result.shape)
    while len(active_fits):
        trial = searches.trial
        loss, grad = cross_entropy(
            trial.reshape(len(active_fits), N_LEVELS, n_features) @ inputs,
            label_weights,
        )
        searches = searches.advance(
            loss, (grad @ inputs.mT).reshape(trial.shape), max_iterations
        )
        if searches.settled.any():
            result[active_fits], is_active = searches.point, ~searches.settled
            active_fits = active_fits[is_active]
            inputs = inputs[is_active]
            label_weights = label_weights[is_active]
            searches = searches.take(is_active)
    return result.reshape(n_fits, N_LEVELS, n_features)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...ij,...ij->...", left, right)[..., None, None]
