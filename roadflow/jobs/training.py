"""Training job: train, evaluate, report on and publish one model per target."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from roadflow.functions.clock import resolve_run_time, utc
from roadflow.learning.per_target import fit_and_score, train_models
from roadflow.operators.anchors import Spacing, build_anchored_examples
from roadflow.operators.features import (
    Lags,
    build_history_examples,
    training_examples,
    get_training_period,
)
from roadflow.operators.models import (
    VERSION_FORMAT,
    evaluate_models,
    gate_models,
    filter_by_lag_config,
    split_examples,
    with_current_version,
)
from roadflow.session import materialize, run_concurrently, get_partition_count_for_rows
from roadflow.sources import layouts
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store
from roadflow.sources.tables import read_stats

# Approximate row limit per write task, since each task sorts the examples it writes.
EXAMPLES_PER_WRITE_TASK = 400_000


def run_training(
    cells_path: str,
    neighbours: DataFrame,
    as_of: str | datetime | None,
    models_path: str,
    report_path: str,
    lookback: int = 60,
    lags: Lags = Lags(),
    min_accuracy: float = 0.0,
    spacing: Spacing = "fixed",
) -> DataFrame:
    """Train on the ``lookback`` steps before ``as_of`` (now if None) and publish accepted models.

    The report includes rejected models, whose targets keep their existing model. Returns the output
    of :func:`train_and_evaluate` with each target's ``current_version`` after publishing.
    """
    spark = neighbours.sparkSession
    as_of = resolve_run_time(as_of)
    cells = read_stats(spark, cells_path, *get_training_period(as_of, lookback, lags))
    results = train_and_evaluate(
        cells, neighbours, as_of, lookback, lags, min_accuracy, spacing
    )
    store = ModelStore(spark, models_path)
    accepted = results.filter("accepted")
    run_concurrently(
        spark,
        lambda: write_metrics(results, report_path),
        lambda: store.publish(accepted),
    )
    return with_current_version(results, store.entries(lags))


def train_and_evaluate(
    cells: DataFrame,
    neighbours: DataFrame,
    as_of: str | datetime,
    lookback: int = 60,
    lags: Lags = Lags(),
    min_accuracy: float | Column = 0.0,
    spacing: Spacing = "fixed",
) -> DataFrame:
    """Return the new model, metrics and ``accepted`` flag for each target that has examples.

    The model version is ``as_of``. ``weights`` is null if there are no training examples, and
    ``accuracy`` is null if either split is empty. ``min_accuracy`` may reference a column of
    ``neighbours``. A target has at most ``lookback`` examples, so they always fit in one task.
    ``scaled`` spacing reproduces the single-precision examples used by older models.
    """
    if spacing == "fixed":
        examples = training_examples(cells, neighbours, as_of, lookback, lags)
    else:
        float32_examples = build_anchored_examples(
            cells, neighbours, as_of, lookback, lags, spacing, float32=True
        )
        examples = float32_examples.withColumn(
            "features", col("features").cast("array<double>")
        )
    examples = split_examples(examples).withColumn(
        "trains", expr("split_name = 'train'")
    )
    evaluated = (
        fit_and_score(examples, ["target_id"])
        .withColumn("accuracy", try_divide("n_correct", "n_test"))
        .join(neighbours, "target_id")
    )
    return materialize(
        gate_models(with_model_version(evaluated, as_of, lags), min_accuracy)
    )


def with_model_version(
    models: DataFrame, as_of: str | datetime, lags: Lags
) -> DataFrame:
    """Add the run timestamp as ``model_version``, along with the lag config columns."""
    metadata = {"model_version": utc(as_of).strftime(VERSION_FORMAT), **lags.columns}
    return models.withColumns({name: lit(value) for name, value in metadata.items()})


def write_metrics(metrics: DataFrame, report_path: str) -> DataFrame:
    """Overwrite the accuracy report (one JSON line per target) and read it back."""
    report = Store(metrics.sparkSession, report_path, layouts.ACCURACY_REPORT)
    report.replace(metrics)
    return report.read()


def run_promotion(
    examples: DataFrame, models_path: str, min_accuracy: float = 0.0
) -> DataFrame:
    """Evaluate saved but unpublished models on ``examples`` and register those that pass.

    Collected examples use the default lag config, so models with any other config are skipped.
    """
    store = ModelStore(examples.sparkSession, models_path)
    saved_models = filter_by_lag_config(store.saved.read(), Lags())
    candidates = saved_models.join(store.registry.read(), "model_path", "left_anti")
    metrics = evaluate_models(candidates, examples)
    evaluated = candidates.drop("weights").join(
        metrics, ["target_id", "model_version"], "left"
    )
    results = materialize(gate_models(evaluated.fillna(0, ["n_test"]), min_accuracy))
    store.register_models(results.filter("accepted"))
    return with_current_version(results, store.entries())


def run_example_backfill(
    cells: DataFrame, neighbours: DataFrame, examples_path: str, lags: Lags = Lags()
) -> DataFrame:
    """Overwrite the example table with examples built from the full history and read it back."""
    store = Store(cells.sparkSession, examples_path, layouts.EXAMPLES)
    # Each example maps to a distinct cell, so the cell count is an upper bound on the row count.
    n_partitions = get_partition_count_for_rows(
        cells.sparkSession, cells.count(), EXAMPLES_PER_WRITE_TASK
    )
    store.replace(build_history_examples(cells, neighbours, lags, n_partitions))
    return store.read()


def run_bulk_fit(
    examples: DataFrame, as_of: str | datetime, fitted_path: str
) -> DataFrame:
    """Fit each target on all its collected examples and upsert the models as version ``as_of``.

    Collected examples do not record their neighbour list, so these models are stored by feature
    count, separately from the published models. Returns this version as read back from the store.
    """
    version = utc(as_of).strftime(VERSION_FORMAT)
    store = Store(examples.sparkSession, fitted_path, layouts.FITTED_MODELS)
    return store.upsert(
        train_models(examples).withColumn("model_version", lit(version))
    )
