"""Predict the probability that a target will be congested a given number of minutes ahead."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from roadflow.functions.clock import utc
from roadflow.functions.speed import CLEAR_LEVEL, LEVEL_WIDTH, MISSING, is_congested
from roadflow.operators.features import POINT_KEY, Lags, build_history_examples
from roadflow.session import materialize

# Levels are capped here because higher speeds add no information about upcoming congestion.
_FREE_FLOW_LEVEL = 2 * CLEAR_LEVEL


def predict_congestion_risk(
    cells: DataFrame,
    neighbours: DataFrame,
    train_until: str | datetime,
    minutes_ahead: int = 5,
) -> DataFrame:
    """Train on the minutes before ``train_until`` and predict ``risk`` for each minute from then on.

    Congestion is too rare to train a model per target, so one logistic regression covers the whole
    network. Its features are the speed levels of the target and its slowest neighbour at each lag.
    These have a fixed number of combinations, so examples are aggregated to counts in one pass and
    the solver iterates over the counts.
    """
    lags = Lags(horizon=minutes_ahead)
    cutoff = utc(train_until)
    level_exprs = _build_level_exprs(lags)
    feature_exprs = [
        expr for name in level_exprs for expr in _build_feature_exprs(name)
    ]

    def build_examples(input_cells: DataFrame) -> DataFrame:
        congested = is_congested("avg_speed").alias("congested")
        level_cols = [F.expr(f"{expr} AS {name}") for name, expr in level_exprs.items()]
        return build_history_examples(input_cells, neighbours, lags).select(
            *POINT_KEY, congested, *level_cols
        )

    bucket_ts = col("bucket_ts")
    counts = (
        build_examples(cells.filter(bucket_ts < lit(cutoff)))
        .groupBy("congested", *level_exprs)
        .count()
    )
    risk = 1 / (1 + exp(-_fit_log_odds(materialize(counts), feature_exprs)))
    scoring_examples = build_examples(
        cells.filter(bucket_ts >= lit(cutoff - timedelta(seconds=lags.reach_seconds)))
    )
    return scoring_examples.filter(bucket_ts >= lit(cutoff)).select(
        *POINT_KEY, "congested", risk.alias("risk")
    )


def _fit_log_odds(counts: DataFrame, feature_exprs: list[str]) -> Column:
    """Return the fitted log-odds expression, or the smoothed prior log-odds if a class is missing."""
    class_counts = dict(counts.groupBy("congested").sum("count").collect())
    if len(class_counts) < 2:
        return lit(
            math.log((class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1))
        )
    features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
    weighted_examples = counts.select(
        features, F.expr("double(congested) AS label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        weighted_examples
    )
    terms = [
        f"{weight}D * {expr}" for weight, expr in zip(model.coefficients, feature_exprs)
    ]
    return F.expr(" + ".join([f"{model.intercept}D", *terms]))


def _build_level_exprs(lags: Lags) -> dict[str, str]:
    """Build SQL for the model's input levels, keyed by column name. Missing cells have level -1."""
    speeds = {}
    for lag in range(lags.count):
        neighbour_speeds = (
            f"array_remove(slice(features, width * {lag} + 1, width), {MISSING}D)"
        )
        speeds[f"own_{lag}"] = f"own_features[{lag}]"
        speeds[f"slowest_{lag}"] = (
            f"coalesce(array_min({neighbour_speeds}), {MISSING}D)"
        )
    return {
        name: f"least(floor({speed} / {LEVEL_WIDTH}), {_FREE_FLOW_LEVEL})"
        for name, speed in speeds.items()
    }


def _build_feature_exprs(level_col: str) -> list[str]:
    """Build SQL for a missing-cell flag, a congestion flag and the relative drop from free flow."""
    return [
        f"double({level_col} < 0)",
        f"double({level_col} >= 0 AND {level_col} < {CLEAR_LEVEL})",
        f"if({level_col} < 0, 0D, 1 - {level_col} / {_FREE_FLOW_LEVEL})",
    ]
