"""Fit a small number of multinomial logistic regressions on distributed examples.

All models share each pass over the examples: tasks sum each model's loss, gradient and Hessian,
and only those sums are collected to the driver. Newton's method needs about ten passes, compared
with a hundred for a first-order method.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.functions.speed import N_LEVELS
from roadflow.learning.lbfgs import MAX_ITERATIONS, TOLERANCE
from roadflow.learning.softmax import cross_entropy
from roadflow.tasks import to_matrix, group_indices_by_value

# Softmax is invariant to adding a constant to all margins, so the undamped Hessian is singular.
_DAMPING = 1e-8

_EXAMPLES_PER_CHUNK = 1_024


@dataclass
class FitState:
    """Optimiser state for one model, trained on the examples in ``parts`` with an L2 ``penalty``."""

    parts: frozenset[int]
    n_features: int
    penalty: float = 0.0

    def __post_init__(self):
        self.weights = np.zeros((N_LEVELS, self.n_features))
        self.trial = self.weights
        self.loss = np.inf
        self.settled = False

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Evaluate the ``trial`` weights from one pass's sums, then take a Newton step or backtrack."""
        n_params = self.trial.size
        trial = self.trial.ravel()
        loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + n_params])
        loss = loss[0] + self.penalty / 2 * trial @ trial
        if not loss <= self.loss:
            self.trial = self.weights + (self.trial - self.weights) / 4
            self.settled = np.allclose(self.trial, self.weights, rtol=tolerance, atol=0)
            return
        gradient = gradient + self.penalty * trial
        hessian = _unpack_hessian(hessian, self.n_features)
        ridge = self.penalty + _DAMPING * (np.diag(hessian) + _DAMPING)
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        self.weights, self.loss = self.trial, loss
        self.trial = self.weights - step.reshape(self.weights.shape)
        self.settled = not gradient @ step / 2 > tolerance


def fit_models(
    examples: DataFrame,
    states: list[FitState],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> None:
    """Optimise ``states`` in place on materialized (``part``, ``features``, ``label``) rows."""
    for _ in range(max_iterations):
        trials = {
            idx: (state.parts, state.trial)
            for idx, state in enumerate(states)
            if not state.settled
        }
        if not trials:
            return
        sums = _aggregate_derivatives(examples, trials)
        for idx in trials:
            if idx in sums:
                states[idx].advance(sums[idx], tolerance)
            else:
                states[idx].settled = True


def compute_total_losses(
    examples: DataFrame, evaluations: list[tuple[frozenset[int], np.ndarray]]
) -> list[tuple[int, float]]:
    """Return the example count and total loss for each (parts, weights) pair."""
    trials = dict(enumerate(evaluations))
    sums = _aggregate_derivatives(examples, trials)
    # Spark derives vector sums from the mean, so a count can fall just short of an integer.
    return [
        (round(sums[idx][0]), float(sums[idx][1])) if idx in sums else (0, 0.0)
        for idx in trials
    ]


def _aggregate_derivatives(examples: DataFrame, trials: dict) -> dict[int, np.ndarray]:
    """Aggregate each trial's example count, loss, gradient and packed Hessian in a single pass."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for indices in group_indices_by_value(
                batch["part"].to_numpy(), _EXAMPLES_PER_CHUNK
            ):
                rows = batch.take(indices)
                part = rows["part"][0].as_py()
                labels = rows["label"].to_numpy()
                features = np.ascontiguousarray(to_matrix(rows["features"]).T)
                feature_products = _pair_products(features)
                for idx, (parts, weights) in trials.items():
                    if part in parts:
                        chunk_sums = _compute_derivatives(
                            weights, features, feature_products, labels
                        )
                        sums[idx] = sums.get(idx, 0.0) + chunk_sums
        for idx, values in sums.items():
            yield pa.record_batch({"fit": [idx], "sums": [values]})

    partial_sums = examples.mapInArrow(
        aggregate_partition, "fit bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("fit").agg(
        Summarizer.sum(array_to_vector(col("sums")))
    )
    return {idx: total.toArray() for idx, total in totals.collect()}


def _compute_derivatives(
    weights: np.ndarray,
    features: np.ndarray,
    feature_products: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    one_hot_labels = (labels == np.arange(N_LEVELS)[:, None]).astype(float)
    loss, margin_gradient = cross_entropy(weights @ features, one_hot_labels)
    probabilities = margin_gradient + one_hot_labels
    curvature = -_pair_products(probabilities)
    curvature[np.diag(_pair_indices(N_LEVELS))] += probabilities
    gradient = margin_gradient @ features.T
    hessian = curvature @ feature_products.T
    return np.concatenate([[len(labels), loss], gradient.ravel(), hessian.ravel()])


def _pair_products(rows: np.ndarray) -> np.ndarray:
    """Multiply each pair of rows only once, since the Hessian is symmetric in levels and features."""
    i, j = np.triu_indices(len(rows))
    return rows[i] * rows[j]


def _pair_indices(n_rows: int) -> np.ndarray:
    """Return a matrix mapping each pair of rows to its index in the :func:`_pair_products` output."""
    i, j = np.triu_indices(n_rows)
    indices = np.empty((n_rows, n_rows), int)
    indices[i, j] = indices[j, i] = np.arange(len(i))
    return indices


def _unpack_hessian(packed: np.ndarray, n_features: int) -> np.ndarray:
    pair_matrix = packed.reshape(
        N_LEVELS * (N_LEVELS + 1) // 2, n_features * (n_features + 1) // 2
    )
    hessian = pair_matrix[
        _pair_indices(N_LEVELS)[:, None, :, None], _pair_indices(n_features)[:, None, :]
    ]
    return hessian.reshape(N_LEVELS * n_features, N_LEVELS * n_features)
