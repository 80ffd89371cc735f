"""Queries that generate forecasts and evaluate them against observed speed levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
    zeroifnull,
)

from roadflow.jobs.forecasting import run_forecast, run_requests, with_forecast_status
from roadflow.jobs.outlook import run_horizon_training, run_outlook
from roadflow.jobs.training import run_training
from roadflow.operators import forecasts
from roadflow.operators.anchors import attach_labels, build_training_anchors
from roadflow.operators.features import (
    build_features_for_all_targets,
    get_training_period,
    filter_valid_requests,
)
from roadflow.operators.models import current_models, filter_compatible_models
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.session import materialize, run_concurrently
from roadflow.sources import layouts
from roadflow.sources.model_store import ModelStore
from roadflow.sources.tables import (
    read_stats,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from roadflow.streaming.ingest import run_ingest, run_sliding_ingest
from roadflow.streaming.runner import Runner, await_queries

_NETWORK = ("minute_cells", "target_neighbours")
_MODELS = ("model_registry", "saved_models")

_ANSWERS = f"""
{sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.MODELS_CTE}, {sql.features_cte("vectors", "requests")},
answers AS (
    SELECT DISTINCT target_id, as_of, model_version, {sql.PREDICTION_EXPR} AS prediction
    FROM requests
    LEFT JOIN vectors USING (target_id, bucket_ts)
    LEFT JOIN fitting_models USING (target_id)
)"""

_CHECKED = f"""
{sql.CELLS_CTE},
checked AS (
    SELECT f.*, level FROM stored_forecasts f
    LEFT JOIN cells ON monitor_id = target_id AND bucket_ts = date_trunc('minute', as_of)
)"""


def forecast_all_targets(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:01:20"
) -> DataFrame:
    """Run the forecast job for every target at ``as_of`` and return the stored forecasts."""
    workspace = Workspace(spark, data_dir, "forecast")
    stored_forecasts = run_forecast(
        table_path(data_dir, "minute_cells"),
        workspace.table("target_neighbours"),
        workspace.copy_model_store(),
        as_of,
        workspace.path("forecasts"),
    )
    return stored_forecasts.select(
        "target_id", "as_of", "model_version", "prediction", "status"
    )


FORECAST_ALL_TARGETS_SQL = f"""
WITH requests AS (
    SELECT target_id, TIMESTAMPTZ '2025-03-12 00:01:20' AS as_of,
        TIMESTAMPTZ '2025-03-12 00:01:00' AS bucket_ts
    FROM target_neighbours
),
{_ANSWERS}
SELECT *, {sql.status_expr("prediction")} AS status FROM answers
"""


def forecast_and_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts for all valid requests and return the full forecast store."""
    workspace = Workspace(spark, data_dir, "requests")
    models_path, forecasts_path = run_concurrently(
        spark, workspace.copy_model_store, workspace.copy_forecast_store
    )
    run_requests(
        table_path(data_dir, "minute_cells"),
        workspace.table("target_neighbours"),
        models_path,
        workspace.table("forecast_requests"),
        forecasts_path,
        workspace.path("rejected"),
    )
    stored_forecasts = workspace.store("forecasts", layouts.FORECASTS).read()
    return with_forecast_status(stored_forecasts.drop("model_version"))


FORECAST_AND_STORE_REQUESTS_SQL = f"""
WITH {sql.REQUESTS_CTE}, {_ANSWERS}
SELECT *, {sql.status_expr("prediction")} AS status FROM (
    FROM stored_forecasts ANTI JOIN answers USING (target_id, as_of)
    UNION ALL SELECT target_id, as_of, prediction FROM answers
)
"""


def messages_to_forecasts(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:50:00"
) -> DataFrame:
    """Run ingest, training and forecasting in sequence, sharing data only through their stores."""
    workspace = Workspace(spark, data_dir, "end-to-end")
    cells_path = workspace.path("cells")
    models_path = workspace.path("models")
    neighbours = workspace.table("target_neighbours")

    messages = stream_table(spark, data_dir, "monitor_messages")
    runner = Runner(workspace.path("checkpoint"), interval=None)
    await_queries(
        run_ingest(messages, cells_path, workspace.path("quarantine"), runner)
    )
    training_results = run_training(
        cells_path, neighbours, as_of, models_path, workspace.path("report")
    )
    predictions = run_forecast(
        cells_path, neighbours, models_path, as_of, workspace.path("forecasts")
    )

    return predictions.join(training_results, "target_id", "left").select(
        "target_id",
        zeroifnull(col("n_train") + col("n_test")).alias("n_examples"),
        isnotnull("current_version").alias("published"),
        "prediction",
        "status",
    )


def sliding_store_to_forecasts(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:50:20"
) -> DataFrame:
    """Run sliding-window ingest, age-scaled training and forecasting on one key-value store.

    Ingest uses arrival time. Returns one row per target with its training and test labels (oldest
    first), its features at ``as_of``, and its model's weights and forecast if it was published.
    """
    workspace = Workspace(spark, data_dir, "sliding-end-to-end")
    cells_path = workspace.path("hashes")
    models_path = workspace.path("models")
    neighbours = workspace.table("target_neighbours")

    messages = stream_table(spark, data_dir, "monitor_messages")
    runner = Runner(workspace.path("checkpoint"), interval=None)
    quarantine_path = workspace.path("quarantine")
    await_queries(
        run_sliding_ingest(
            messages, cells_path, quarantine_path, runner, clock="arrival"
        )
    )
    run_training(
        cells_path,
        neighbours,
        as_of,
        models_path,
        workspace.path("report"),
        spacing="scaled",
    )
    predictions = run_forecast(
        cells_path, neighbours, models_path, as_of, workspace.path("forecasts")
    )

    cells = read_stats(spark, cells_path, *get_training_period(as_of))
    labelled_anchors = attach_labels(
        build_training_anchors(neighbours, as_of, spacing="scaled"), cells
    )
    ordered_labels = sort_array(collect_list(struct("anchor_ts", "label")))["label"]
    weights = (
        ModelStore(spark, models_path).load_models().select("target_id", "weights")
    )
    return (
        build_features_for_all_targets(cells, neighbours, as_of)
        .join(
            labelled_anchors.groupBy("target_id").agg(ordered_labels.alias("labels")),
            "target_id",
            "left",
        )
        .join(weights, "target_id", "left")
        .join(predictions, "target_id")
        .selectExpr(
            "target_id",
            "coalesce(labels, array()) AS labels",
            "CAST(features AS array<float>)",
            "weights",
            "prediction",
        )
    )


def train_and_serve_horizons(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:30:00"
) -> DataFrame:
    """Train models for three step sizes and forecast each target up to 30 minutes ahead.

    All of the models share one registry.
    """
    workspace = Workspace(spark, data_dir, "horizons")
    cells_path = table_path(data_dir, "minute_cells")
    neighbours = workspace.table("target_neighbours")
    inputs = cells_path, neighbours, workspace.path("models")
    models = run_horizon_training(*inputs, as_of)
    join_keys = ["target_id", "step_seconds", "horizon"]
    return models.join(
        run_outlook(*inputs, workspace.path("outlooks"), as_of), join_keys
    ).select(*join_keys, "n_train", "weights", "bucket_ts", "features", "prediction")


def replay_requests_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past requests with the model current at request time, without leaking future data."""
    requests = filter_valid_requests(read_table(spark, data_dir, "forecast_requests"))
    return forecasts.replay_requests(
        *read_tables(spark, data_dir, *_NETWORK, *_MODELS), requests
    )


REPLAY_REQUESTS_POINT_IN_TIME_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.MODELS_CTE}, {sql.REQUESTS_CTE}, {sql.features_cte("vectors", "requests")},
in_force AS (
    SELECT request_id, q.target_id, bucket_ts, max(model_version) AS model_version,
        arg_max(model_path, model_version) AS model_path
    FROM requests q LEFT JOIN model_registry r
        ON r.target_id = q.target_id AND model_version <= strftime(as_of, '%Y%m%d%H%M%S')
    GROUP BY ALL
)
SELECT request_id, f.target_id, f.model_version, {sql.PREDICTION_EXPR} AS prediction
FROM in_force f
JOIN vectors USING (target_id, bucket_ts)
JOIN target_neighbours t USING (target_id)
LEFT JOIN whole_models m ON m.model_path = f.model_path
    AND m.neighbours IS NOT DISTINCT FROM t.neighbours AND n_features = len(features)
"""


def backtest_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the current models on every stored minute against a persistence baseline."""
    cells, neighbours = read_tables(spark, data_dir, *_NETWORK)
    latest_models = current_models(*read_tables(spark, data_dir, *_MODELS))
    return forecasts.backtest(
        cells, materialize(filter_compatible_models(latest_models, neighbours))
    )


BACKTEST_CURRENT_MODELS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.MODELS_CTE}, {sql.examples_cte()},
scored AS (
    SELECT e.*, {sql.PREDICTION_EXPR} AS prediction, level AS last_level
    FROM examples e JOIN fitting_models USING (target_id)
    LEFT JOIN cells c ON monitor_id = target_id AND c.bucket_ts = e.bucket_ts - INTERVAL 1 MINUTE
)
SELECT target_id, bucket_ts::DATE AS cell_day, count(*) AS n_minutes,
    count(*) FILTER (prediction = label) AS n_correct,
    count(*) FILTER ((prediction < 4) = (label < 4)) AS n_status_correct,
    count(*) FILTER (last_level = label) AS n_repeat_correct
FROM scored GROUP BY ALL
"""


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy of stored forecasts, including missed congestion and false alarms."""
    stored_forecasts, cells = read_tables(
        spark, data_dir, "stored_forecasts", "minute_cells"
    )
    return forecasts.compute_daily_accuracy(stored_forecasts, cells)


STORED_FORECAST_ACCURACY_SQL = f"""
WITH {_CHECKED}
SELECT target_id, as_of::DATE AS forecast_day, count(*) AS n_forecasts,
    count(prediction + level) AS n_checked, count(*) FILTER (prediction = level) AS n_correct,
    count(*) FILTER (prediction >= 4 AND level < 4) AS n_missed_jams,
    count(*) FILTER (prediction < 4 AND level >= 4) AS n_false_alarms,
    avg(abs(prediction - level)) AS mean_level_error
FROM checked GROUP BY ALL
"""


def level_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the stored forecasts, with precision and recall per level."""
    stored_forecasts, cells = read_tables(
        spark, data_dir, "stored_forecasts", "minute_cells"
    )
    return forecasts.compute_confusion_matrix(stored_forecasts, cells)


LEVEL_CONFUSION_MATRIX_SQL = f"""
WITH {_CHECKED},
matrix AS (
    SELECT (square // 11)::INTEGER AS observed_level, (square % 11)::INTEGER AS predicted_level,
        count(level) AS n_forecasts
    FROM range(121) squares(square) LEFT JOIN checked ON square = level * 11 + prediction
    GROUP BY ALL
)
SELECT *,
    n_forecasts / nullif(sum(n_forecasts) OVER (PARTITION BY observed_level), 0)
        AS share_of_observed,
    n_forecasts / nullif(sum(n_forecasts) OVER (PARTITION BY predicted_level), 0)
        AS share_of_predicted
FROM matrix
"""


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each target's speed level distribution from its training labels."""
    return forecasts.compute_label_drift(
        *read_tables(spark, data_dir, "labelled_examples", "minute_cells")
    )


LEVEL_DRIFT_SQL = f"""
WITH {sql.CELLS_CTE},
past AS (
    SELECT target_id, label AS level, count(*) AS n,
        n / sum(n) OVER (PARTITION BY target_id) AS share
    FROM labelled_examples GROUP BY 1, 2
),
present AS (
    SELECT monitor_id AS target_id, level, count(*) AS n,
        n / sum(n) OVER (PARTITION BY monitor_id) AS share
    FROM cells GROUP BY 1, 2
)
SELECT target_id, sum(past.n)::BIGINT AS n_examples, sum(present.n)::BIGINT AS n_cells,
    sum(abs(coalesce(past.share, 0) - coalesce(present.share, 0))) / 2 AS drift,
    coalesce(sum(present.share) FILTER (past.n IS NULL), 0) AS unseen_share
FROM past FULL JOIN present USING (target_id, level)
GROUP BY ALL HAVING n_examples > 0 AND n_cells > 0
"""
