"""A network-wide speed-level model, used as a fallback for targets with little history."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_size, col, expr, lit, transform

from roadflow.functions.clock import hour_of_day
from roadflow.functions.columns import sql_let
from roadflow.functions.speed import MISSING, N_LEVELS, MAX_LEVEL
from roadflow.learning.newton import FitState, fit_models, compute_total_losses
from roadflow.session import materialize, repartition_small_scan

# Standard feature vector length: five neighbours over three minutes.
N_SHARED_FEATURES = 15

# Speeds above this come from faulty monitors and are clipped so they don't skew feature scaling.
MAX_PLAUSIBLE_SPEED = 160.0

_SPEED_SCALE = 100.0
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": N_LEVELS}}


def filter_eligible_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the number of features the shared model expects."""
    return examples.filter(array_size("features") == N_SHARED_FEATURES)


def train_shared_model(
    examples: DataFrame, penalty: float = 0.001
) -> LogisticRegressionModel:
    """Fit the shared model on :func:`filter_eligible_examples` output, which must not be empty."""
    estimator = LogisticRegression(
        family="multinomial",
        featuresCol="inputs",
        regParam=penalty,
        maxIter=50,
        tol=1e-4,
    )
    label = col("label").alias("label", metadata=_LABEL_METADATA)
    return estimator.fit(examples.select(_impute_features(), label))


def predict_shared(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``prediction``, the median of the predicted distribution over speed levels.

    Levels are ordinal, so the median has a lower expected absolute error than the mode.
    """
    scored = model.transform(examples.select("*", _impute_features()))
    scored = scored.withColumn("chances", vector_to_array("probability"))
    cumulative_prob, median = lit(0.0), lit(0)
    for level in range(MAX_LEVEL):
        cumulative_prob = cumulative_prob + col("chances")[level]
        median = median + (cumulative_prob < 0.5).cast("int")
    return scored.select(*examples.columns, median.alias("prediction"))


def cross_validate_penalties(
    examples: DataFrame,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    n_folds: int = 3,
) -> DataFrame:
    """Return each penalty's held-out log loss for a softmax model on speeds in units of 100 km/h.

    Folds are assigned by hour, because examples a minute apart share most of their features and
    would leak across a random split. All penalties and folds are fitted in the same passes over the
    data. Unlike Spark ML's intercept, the bias term is regularised like any other weight.
    """
    inputs = array_append(
        transform("features", lambda speed: speed / _SPEED_SCALE), 1.0
    )
    fold = (hour_of_day("anchor_ts") % n_folds).alias("part")
    cv_df = materialize(
        repartition_small_scan(examples).select(fold, inputs.alias("features"), "label")
    )

    folds = frozenset(range(n_folds))
    fits = [
        FitState(folds - {held_out}, N_SHARED_FEATURES + 1, penalty)
        for penalty in penalties
        for held_out in folds
    ]
    fit_models(cv_df, fits, tolerance=1e-15)
    eval_specs = [(folds - fit.parts, fit.weights) for fit in fits]
    totals = np.reshape(
        compute_total_losses(cv_df, eval_specs), (len(penalties), n_folds, 2)
    ).sum(axis=1)

    n_scored = int(totals[0, 0])
    losses = [total / n_scored if n_scored else None for total in totals[:, 1]]
    indices = range(len(penalties))
    best_index = (
        min(indices, key=lambda i: (losses[i], -penalties[i])) if n_scored else None
    )
    summary = {
        "candidate": pa.array([i + 1 for i in indices], pa.int32()),
        "penalty": pa.array(penalties, pa.float64()),
        "n_scored": [n_scored] * len(penalties),
        "log_loss": pa.array(losses, pa.float64()),
        "is_best": [i == best_index for i in indices],
    }
    return examples.sparkSession.createDataFrame(pa.table(summary))


def _impute_features() -> Column:
    """Build the input vector: clipped speeds, the fraction missing and an all-missing flag.

    Missing speeds are imputed with the example's mean. A linear model would treat the sentinel
    value as stopped traffic, although it usually means an empty road.
    """
    speeds = f"transform(features, speed -> least(speed, {MAX_PLAUSIBLE_SPEED}D))"
    n_present = f"array_size(array_remove(features, {MISSING}D))"
    total = f"aggregate(array_remove({speeds}, {MISSING}D), 0D, (sum, speed) -> sum + speed)"
    imputed = f"transform({speeds}, speed -> if(speed = {MISSING}, mean, speed))"
    missing_indicators = (
        f"array(1 - {n_present} / {N_SHARED_FEATURES}, double({n_present} = 0))"
    )
    inputs = f"concat({sql_let('mean', f'{total} / greatest({n_present}, 1)', imputed)}, {missing_indicators})"
    return array_to_vector(expr(inputs)).alias("inputs")
