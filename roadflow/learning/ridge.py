"""Per-target ridge regression of next-minute speed.

A least-squares problem is fully described by the triangular R factor of its examples, whose size is
at most the feature count squared, and R factors can be merged (tall-and-skinny QR, Demmel et al.,
2012). Examples are therefore reduced map-side, and no task needs a target's full history.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
)

from roadflow.functions.clock import utc
from roadflow.tasks import rechunk_batches, to_matrix, group_indices_by_value

_FACTOR_SCHEMA = "target_id string, trains boolean, width bigint, n_examples bigint, factor array<double>"
_RESULT_SCHEMA = "n_train bigint, n_test bigint, rmse double, baseline_rmse double"


def evaluate_speed_regression(
    examples: DataFrame, train_until: str | datetime, penalty: float = 100.0
) -> DataFrame:
    """Return each target's test RMSE from ``train_until`` on, with a training-mean baseline RMSE."""
    rows = examples.select(
        "target_id",
        (col("bucket_ts") < lit(utc(train_until))).alias("trains"),
        concat(array(lit(1.0)), "features", array("avg_speed")).alias("values"),
    )

    @arrow_udf(_RESULT_SCHEMA)
    def evaluate_udf(factors_by_target: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_errors(factors.values, penalty) for factors in factors_by_target]
        )

    factor = struct("trains", "width", "n_examples", "factor")
    return (
        rows.mapInArrow(_factorise, _FACTOR_SCHEMA)
        .groupBy("target_id")
        .agg(
            collect_list(factor).alias("factors"),
            expr("min(trains) < max(trains) AS mixed"),
        )
        .filter("mixed")
        .select("target_id", evaluate_udf("factors").alias("result"))
        .select("target_id", "result.*")
    )


def _factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce the (1, features, label) rows of each target and train/test split to an R factor.

    A factor is updated incrementally while its key appears in consecutive chunks, then emitted.
    """
    pending_factors = {}
    for chunk in rechunk_batches(batches):
        current_factors = {}
        target_codes = chunk["target_id"].dictionary_encode().indices.to_numpy()
        for indices in group_indices_by_value(
            target_codes * 2 + chunk["trains"].to_numpy(False)
        ):
            key = (
                chunk["target_id"][indices[0]].as_py(),
                chunk["trains"][indices[0]].as_py(),
            )
            values = to_matrix(chunk["values"].take(indices))
            prev_count, prev_factor = pending_factors.pop(key, (0, values[:0]))
            current_factors[key] = prev_count + len(indices), np.linalg.qr(
                np.vstack([prev_factor, values]), "r"
            )
        yield from _to_record_batches(pending_factors)
        pending_factors = current_factors
    yield from _to_record_batches(pending_factors)


def _to_record_batches(factors: dict) -> Iterator[pa.RecordBatch]:
    rows = [
        (*key, factor.shape[1], n, factor.ravel())
        for key, (n, factor) in factors.items()
    ]
    if rows:
        names = ["target_id", "trains", "width", "n_examples", "factor"]
        yield pa.record_batch([pa.array(column) for column in zip(*rows)], names)


def _compute_errors(factors: pa.StructArray, penalty: float) -> dict:
    is_train = factors.field("trains").to_numpy(False)
    width = factors.field("width")[0].as_py()
    splits = [factors.filter(is_train), factors.filter(~is_train)]
    train, test = (
        split.field("factor").flatten().to_numpy().reshape(-1, width)
        for split in splits
    )
    n_train, n_test = (
        int(split.field("n_examples").to_numpy().sum()) for split in splits
    )

    def compute_test_rmse(n_inputs: int) -> float:
        """Return the test RMSE of a model using the intercept and first ``n_inputs - 1`` features."""
        augmented = np.vstack([train, np.sqrt(penalty) * np.eye(width)[1:n_inputs]])
        scale = np.linalg.norm(augmented[:, :n_inputs], axis=0).clip(min=1.0)
        coefficients = (
            np.linalg.lstsq(augmented[:, :n_inputs] / scale, augmented[:, -1])[0]
            / scale
        )
        return np.linalg.norm(
            test[:, :n_inputs] @ coefficients - test[:, -1]
        ) / np.sqrt(n_test)

    metrics = {
        "rmse": compute_test_rmse(width - 1),
        "baseline_rmse": compute_test_rmse(1),
    }
    return {"n_train": n_train, "n_test": n_test, **metrics}
