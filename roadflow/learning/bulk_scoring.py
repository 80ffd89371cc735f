"""Score Arrow batches with NumPy where Spark's interpreted array lambdas would dominate runtime."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadflow.functions.speed import N_LEVELS
from roadflow.tasks import to_matrix, group_indices_by_value

_MODELS_PER_BATCH = 64


def compute_level_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute margins from weights (models, levels, features) and inputs (models, vectors, features).

    Products are summed in feature order so that near ties resolve deterministically.
    """
    margins = np.zeros((len(weights), N_LEVELS, features.shape[1]))
    for feature_idx in range(features.shape[2]):
        margins += weights[:, :, None, feature_idx] * features[:, None, :, feature_idx]
    return margins


def predict_levels(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the argmax of :func:`compute_level_margins`, choosing the lowest level on ties."""
    return compute_level_margins(weights, features).argmax(axis=1)


def compute_row_margins() -> Column:
    """Compute per-level margins from ``features`` and matching ``weights``; null if either is null."""

    @arrow_udf("array<double>")
    def margins_udf(features: pa.Array, model_weights: pa.Array) -> pa.Array:
        widths = features.value_lengths().fill_null(-1).to_numpy()
        widths = np.where(
            model_weights.is_valid().to_numpy(zero_copy_only=False), widths, -1
        )
        margins = np.zeros((len(features), N_LEVELS))
        for indices in group_indices_by_value(widths):
            if widths[indices[0]] > 0:
                weights = to_matrix(model_weights.take(indices).flatten()).reshape(
                    len(indices), N_LEVELS, -1
                )
                margins[indices] = compute_level_margins(
                    weights, to_matrix(features.take(indices))[:, None]
                )[..., 0]
        offsets = np.arange(len(features) + 1) * N_LEVELS
        return pa.ListArray.from_arrays(
            offsets, margins.ravel(), mask=pa.array(widths < 0)
        )

    return margins_udf("features", "weights")


def predict_panel_levels(n_buckets: int) -> Column:
    """Predict each bucket's level for rows with ``panel``, ``width`` and matching ``weights``."""

    @arrow_udf("array<int>")
    def predict_udf(
        panels: pa.Array, widths: pa.Array, model_weights: pa.Array
    ) -> pa.Array:
        predictions = np.zeros((len(panels), n_buckets), np.int32)
        for indices in group_indices_by_value(
            widths.to_numpy(), at_most=_MODELS_PER_BATCH
        ):
            if width := widths[indices[0]].as_py():
                weights = to_matrix(model_weights.take(indices).flatten()).reshape(
                    len(indices), N_LEVELS, -1
                )
                windows = sliding_window_view(
                    to_matrix(panels.take(indices)), weights.shape[2], axis=1
                )
                predictions[indices] = predict_levels(
                    weights, windows[:, : n_buckets * width : width]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(panels) + 1) * n_buckets, predictions.ravel()
        )

    return predict_udf("panel", "width", "weights")
