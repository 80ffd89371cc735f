"""Queries that load, apply, compare and promote saved models."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.training import run_promotion, write_metrics
from roadflow.operators import models
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.session import repartition_small_scan
from roadflow.sources.tables import read_table, read_tables

_MODELS = ("model_registry", "saved_models")

_METRICS_OF_SAVED = f"""
scored AS (
    SELECT model_path, label, {sql.PREDICTION_EXPR} AS prediction, {sql.MARGINS_EXPR} AS margins
    FROM whole_models m JOIN labelled_examples e
        ON e.target_id = m.target_id AND len(features) = n_features
),
metrics AS (
    SELECT model_path, count(*) AS n_test,
        count(*) FILTER (prediction = label) / count(*) AS accuracy,
        avg(
            top - margins[label + 1] + ln(list_sum(list_transform(margins, lambda m: exp(m - top))))
        ) AS log_loss
    FROM (SELECT *, list_max(margins) AS top FROM scored) GROUP BY ALL
)"""

_SCORED_BY_CURRENT = f"""
scored AS (
    SELECT e.*, model_version, {sql.PREDICTION_EXPR} AS prediction
    FROM labelled_examples e LEFT JOIN current_models m
        ON e.target_id = m.target_id AND len(features) = n_features
)"""


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each target's current model through the registry and report whether it is usable."""
    return models.get_model_states(
        *read_tables(spark, data_dir, *_MODELS, "target_neighbours")
    )


CURRENT_MODELS_SQL = f"""
WITH {sql.MODELS_CTE}
SELECT t.target_id, coalesce(n_versions, 0) AS n_versions, e.model_version, e.model_path, weights,
    CASE
        WHEN e.model_version IS NULL THEN 'unregistered'
        WHEN s.model_path IS NULL THEN 'missing'
        WHEN s.neighbours IS DISTINCT FROM t.neighbours THEN 'stale'
        WHEN t.target_id IN (SELECT target_id FROM fitting_models) THEN 'ok'
        ELSE 'broken'
    END AS model_state
FROM target_neighbours t
LEFT JOIN current_entries e ON e.target_id = t.target_id
LEFT JOIN saved_models s ON s.model_path = e.model_path
"""


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's speed level with its target's current model."""
    latest_models = models.current_models(*read_tables(spark, data_dir, *_MODELS))
    predictions = models.predict_levels(_read_examples(spark, data_dir), latest_models)
    return predictions.select(
        "example_id", "target_id", "label", "prediction", "status"
    )


SCORE_EXAMPLES_SQL = f"""
WITH {sql.MODELS_CTE}, {_SCORED_BY_CURRENT}
SELECT example_id, target_id, label, prediction, {sql.status_expr("prediction")} AS status FROM scored
"""


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each current model on its target's examples, write the report and read it back."""
    latest_models = models.current_models(*read_tables(spark, data_dir, *_MODELS))
    metrics = models.evaluate_models(latest_models, _read_examples(spark, data_dir))
    return write_metrics(metrics, Workspace(spark, data_dir, "accuracy").path("report"))


ACCURACY_REPORT_SQL = f"""
WITH {sql.MODELS_CTE}, {_SCORED_BY_CURRENT}
SELECT target_id, model_version, count(*) AS n_test,
    count(*) FILTER (prediction = label) AS n_correct, n_correct / n_test AS accuracy
FROM scored WHERE prediction IS NOT NULL GROUP BY target_id, model_version
"""


def gate_and_register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate saved but unregistered models and register those that pass the accuracy check."""
    models_path = Workspace(spark, data_dir, "promotion").copy_model_store()
    return run_promotion(_read_examples(spark, data_dir), models_path).select(
        "model_path", "target_id", "n_test", "accuracy", "accepted", "current_version"
    )


GATE_AND_REGISTER_MODELS_SQL = f"""
WITH {sql.MODELS_CTE}, {_METRICS_OF_SAVED},
candidates AS (
    SELECT model_path, target_id, model_version, coalesce(n_test, 0) AS n_test, accuracy,
        coalesce(accuracy > 0, false) AS accepted
    FROM saved_models
    ANTI JOIN model_registry USING (model_path)
    LEFT JOIN metrics USING (model_path)
),
afterwards AS (
    SELECT target_id, max(model_version) AS current_version
    FROM (FROM model_registry UNION ALL BY NAME FROM candidates WHERE accepted) GROUP BY ALL
)
SELECT model_path, target_id, n_test, accuracy, accepted, current_version
FROM candidates LEFT JOIN afterwards USING (target_id)
"""


def rank_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's saved model versions by accuracy, for promotion or rollback."""
    saved_models = read_table(spark, data_dir, "saved_models")
    return models.rank_versions(saved_models, _read_examples(spark, data_dir))


RANK_MODEL_VERSIONS_SQL = f"""
WITH {sql.MODELS_CTE}, {_METRICS_OF_SAVED}
SELECT target_id, model_version, n_test, accuracy, log_loss,
    row_number() OVER (PARTITION BY target_id ORDER BY accuracy DESC, model_version DESC)::INTEGER
        AS place
FROM saved_models JOIN metrics USING (model_path)
"""


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "labelled_examples"))
