"""Distributed version of :mod:`roadflow.learning.softmax` for groups sharded across tasks.

It uses the same whitening basis, optimiser and stopping rule, but computes each group's sums as
Spark aggregations over its shards. All groups share each pass, and each group's optimiser state is
stored as a table row.
"""

import io
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
)

from roadflow.functions.speed import N_LEVELS
from roadflow.learning.lbfgs import Searches
from roadflow.learning.softmax import (
    TIE_BREAKER,
    cross_entropy,
    compute_whitening_basis,
    compute_feature_scales,
)
from roadflow.session import materialize_and_count, new_workspace_path

_STATE_TYPE = pa.struct(
    {"search": pa.binary(), "weights": pa.list_(pa.float64()), "settled": pa.bool_()}
)


def fit_distributed(
    examples: DataFrame, groups: DataFrame, max_iterations: int
) -> DataFrame:
    """Fit each group in the materialized ``groups`` table, adding ``weights`` and ``log_loss``.

    Each group must have ``n_features``, ``n_train``, ``n_pieces`` and a unique ``fit`` ID, which is
    the join key to its examples.
    """
    shard_id = pmod(monotonically_increasing_id(), "n_pieces").alias("piece")
    sharded_examples, _ = materialize_and_count(
        examples.select("fit", shard_id, "features", "label")
    )
    shards, _ = materialize_and_count(
        sharded_examples.groupBy("fit", "piece").agg(
            expr(
                "flatten(collect_list(array_prepend(features, double(label)))) AS examples"
            )
        )
    )

    def aggregate_shards(
        fits: DataFrame, map_fn: Callable, agg_fn=Summarizer.sum
    ) -> DataFrame:
        """Aggregate ``map_fn(features, is_label, weights)`` over each fit's shards as ``total``."""

        @arrow_udf("array<double>")
        def map_shards_udf(
            rows: pa.Array, feature_counts: pa.Array, weights: pa.Array
        ) -> pa.Array:
            return pa.array(
                [
                    map_fn(*_unpack_examples(*shard))
                    for shard in zip(rows, feature_counts, weights)
                ]
            )

        replicated_fits = fits.selectExpr(
            "*", "explode(sequence(0L, n_pieces - 1)) AS piece"
        )
        partial_result = array_to_vector(
            map_shards_udf("examples", "n_features", "weights")
        ).alias("value")
        shard_results = shards.join(replicated_fits, ["fit", "piece"]).select(
            "fit", partial_result
        )
        totals = shard_results.groupBy("fit").agg(
            vector_to_array(agg_fn(col("value"))).alias("total")
        )
        return fits.join(totals, "fit")

    initial_fits = groups.withColumn("weights", expr("cast(array() AS array<double>)"))
    feature_scales = aggregate_shards(
        initial_fits, _compute_feature_maxima, Summarizer.max
    ).withColumn("weights", col("total"))
    feature_scales, _ = materialize_and_count(feature_scales.drop("total"))
    fits = _update_state(
        aggregate_shards(feature_scales, _compute_second_moments),
        _init_optimiser,
        "weights",
    )

    checkpoint_dir = new_workspace_path(groups.sparkSession, "searches")
    for iteration in count():
        fits, n_running = materialize_and_count(
            fits, f"{checkpoint_dir}/pass={iteration}", ~col("settled")
        )
        if not n_running:
            break
        evaluated = aggregate_shards(
            fits.filter("NOT settled"), _compute_loss_and_gradient
        )
        fits = _update_state(
            evaluated, lambda *args: _step_optimiser(*args, max_iterations), "search"
        )

    finished_fits = (
        groups.sparkSession.read.schema(fits.schema)
        .parquet(checkpoint_dir)
        .filter("settled")
    )
    weight_exprs = [
        f"slice(weights, {level} * n_features + 1, n_features)"
        for level in range(N_LEVELS)
    ]
    return aggregate_shards(finished_fits, _compute_loss_and_gradient).selectExpr(
        *groups.columns,
        f"array({', '.join(weight_exprs)}) AS weights",
        "total[0] / n_train AS log_loss",
    )


def _update_state(fits: DataFrame, update_fn: Callable, state_col: str) -> DataFrame:
    """Replace the ``_STATE_TYPE`` columns with the result of ``update_fn(total / n_train, state)``."""

    @arrow_udf("search binary, weights array<double>, settled boolean")
    def update_udf(totals: pa.Array, sizes: pa.Array, states: pa.Array) -> pa.Array:
        means = [
            total.values.to_numpy() / size.as_py() for total, size in zip(totals, sizes)
        ]
        return pa.array(list(map(update_fn, means, states.to_pylist())), _STATE_TYPE)

    updated = fits.withColumn("progress", update_udf("total", "n_train", state_col))
    return (
        updated.drop("total", *_STATE_TYPE.names)
        .select("*", "progress.*")
        .drop("progress")
    )


def _unpack_examples(
    rows: pa.Scalar, n_features: pa.Scalar, weights: pa.Scalar
) -> tuple[np.ndarray, ...]:
    matrix = rows.values.to_numpy().reshape(-1, n_features.as_py() + 1)
    is_label = (matrix[:, 0] == np.arange(N_LEVELS)[:, None]).astype(float)
    return matrix[:, 1:], is_label, weights.values.to_numpy()


def _compute_feature_maxima(features: np.ndarray, *_) -> np.ndarray:
    """Return the feature scales, prefixed with a placeholder.

    Spark cannot aggregate empty vectors; :func:`_compute_second_moments` uses the same workaround.
    """
    return np.append(0.0, compute_feature_scales(features))


def _compute_second_moments(features: np.ndarray, _, largest: np.ndarray) -> np.ndarray:
    scaled = features / largest[1:]
    return np.append(0.0, scaled.T @ scaled)


def _compute_loss_and_gradient(
    features: np.ndarray, is_label: np.ndarray, weights: np.ndarray
):
    margins = weights.reshape(N_LEVELS, features.shape[1]) @ features.T
    loss, margin_gradient = cross_entropy(margins, is_label)
    return np.append(loss, margin_gradient @ features)


def _init_optimiser(means: np.ndarray, largest: list[float]) -> tuple:
    n_features = len(largest) - 1
    eigenvalues, eigenvectors = np.linalg.eigh(
        means[1:].reshape(n_features, n_features)
    )
    basis = compute_whitening_basis(
        eigenvectors.T, eigenvalues[:, None], np.array(largest[1:])
    )
    return _serialise_state(Searches.from_zero(1, N_LEVELS * n_features), basis)


def _step_optimiser(
    means: np.ndarray, serialised_state: bytes, max_iterations: int
) -> tuple:
    basis, *fields = np.load(io.BytesIO(serialised_state)).values()
    gradient = means[1:].reshape(N_LEVELS, len(basis)) @ basis.T
    state = Searches(*fields).advance(means[:1], gradient.ravel()[None], max_iterations)
    return _serialise_state(state, basis)


def _serialise_state(state: Searches, basis: np.ndarray) -> tuple:
    """Return the serialised state, the trial or final weights, and whether the fit has finished."""
    is_finished = bool(state.settled[0])
    buffer = io.BytesIO()
    np.savez(buffer, basis, *state)
    weights = (state.point if is_finished else state.trial).reshape(
        N_LEVELS, len(basis)
    ) @ basis
    return (
        buffer.getvalue(),
        (weights * TIE_BREAKER if is_finished else weights).ravel(),
        is_finished,
    )
