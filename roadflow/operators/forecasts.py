"""Generate forecasts from cells and models, and evaluate them against observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

from roadflow.functions.clock import utc_day
from roadflow.functions.speed import (
    CLEAR_LEVEL,
    MISSING,
    N_LEVELS,
    congestion_status,
    is_same_status,
    speed_level,
)
from roadflow.learning.bulk_scoring import predict_panel_levels
from roadflow.operators.cells import sum_columns, with_speed_level
from roadflow.operators.features import (
    POINT_KEY,
    Lags,
    points_to_blocks,
    build_features_for_points,
    build_history_panels,
    explode_examples,
    explode_requested_features,
    build_requested_panels,
    with_bucket,
)
from roadflow.operators.models import (
    filter_compatible_models,
    get_registered_models,
    get_versions_as_of,
    with_prediction,
)
from roadflow.operators.series import BLOCK_STEPS
from roadflow.operators.skew import count_rows_by_key, hint_sort_merge, salted_join
from roadflow.session import materialize

FORECAST_KEY = ["target_id", "as_of"]
PREDICTION_COLUMNS = ["model_version", "prediction", "status"]


def forecast_blocks(
    cells: DataFrame, models: DataFrame, blocks: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Forecast each point in the masks of ``blocks`` whose target has a compatible model.

    Models are joined per block to avoid shuffling their weights for every point.
    """
    panels = build_requested_panels(cells, models, blocks, lags)
    return (
        explode_requested_features(
            panels.withColumn("levels", predict_panel_levels(BLOCK_STEPS)), lags
        )
        .withColumn("prediction", expr("levels[offset]"))
        .withColumn("status", congestion_status("prediction"))
        .select(*POINT_KEY, *PREDICTION_COLUMNS)
    )


def forecast_times(
    cells: DataFrame, models: DataFrame, times: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Forecast each distinct (``target_id``, ``as_of``); the prediction is null without a model."""
    requests = with_bucket(times.select(FORECAST_KEY).distinct(), lags)
    forecasts = forecast_blocks(cells, models, points_to_blocks(requests, lags), lags)
    return requests.join(forecasts, POINT_KEY, "left").select(
        *FORECAST_KEY, *PREDICTION_COLUMNS
    )


def forecast_point_in_time(
    cells: DataFrame,
    neighbours: DataFrame,
    registry: DataFrame,
    saved_models: DataFrame,
    times: DataFrame,
    lags: Lags = Lags(),
) -> DataFrame:
    """Forecast like :func:`forecast_times`, using the model that was current at each ``as_of``.

    ``model_version`` is set even if that model is incompatible. Unknown targets are dropped.
    """
    requests = materialize(with_bucket(get_versions_as_of(times, registry), lags))
    vectors = requests.join(
        build_features_for_points(cells, neighbours, requests, lags), POINT_KEY
    )
    models = filter_compatible_models(
        get_registered_models(registry, saved_models), neighbours, lags
    ).drop("neighbours")
    join_keys = ["target_id", "model_version"]
    joined = salted_join(
        vectors,
        models,
        join_keys,
        ["as_of"],
        "left",
        loads=count_rows_by_key(requests, join_keys),
    )
    return with_prediction(joined).select(*FORECAST_KEY, *PREDICTION_COLUMNS)


def replay_requests(
    cells: DataFrame,
    neighbours: DataFrame,
    registry: DataFrame,
    saved_models: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Replay valid historical requests with point-in-time models. Duplicates are scored once."""
    requests = materialize(requests)
    forecasts = forecast_point_in_time(
        cells, neighbours, registry, saved_models, requests
    )
    scored_requests = salted_join(requests, forecasts, FORECAST_KEY, ["request_id"])
    return scored_requests.select(
        "request_id", "target_id", "model_version", "prediction"
    )


def backtest(cells: DataFrame, models: DataFrame) -> DataFrame:
    """Compare per-minute predictions with a persistence (last level) baseline, by target and day."""
    panels = build_history_panels(cells, models).join(
        models.select("target_id", "weights"), "target_id"
    )
    last_speed = nullif(element_at("own_features", -1), lit(MISSING))
    label = col("label")
    return (
        explode_examples(panels.withColumn("levels", predict_panel_levels(BLOCK_STEPS)))
        .withColumn("prediction", expr("levels[offset]"))
        .groupBy("target_id", utc_day("bucket_ts").alias("cell_day"))
        .agg(
            count("*").alias("n_minutes"),
            count_if(col("prediction") == label).alias("n_correct"),
            count_if(is_same_status("prediction", label)).alias("n_status_correct"),
            count_if(speed_level(last_speed) == label).alias("n_repeat_correct"),
        )
    )


def with_observed_level(
    forecasts: DataFrame, cells: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``observed_level``, the level of the target's own cell at ``bucket_ts``."""
    observations = with_speed_level(cells).select(
        col("monitor_id").alias("target_id"),
        "bucket_ts",
        col("speed_level").alias("observed_level"),
    )
    matched_observations = observations.join(forecasts, POINT_KEY, "left_semi")
    return forecasts.join(hint_sort_merge(matched_observations), POINT_KEY, how)


def compute_daily_accuracy(forecasts: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute hits, missed jams, false alarms and mean absolute level error per target and day."""
    predicted = col("prediction")
    observed = col("observed_level")
    status_mismatch = ~is_same_status(predicted, observed)
    return (
        with_observed_level(with_bucket(forecasts), cells)
        .groupBy("target_id", utc_day("as_of").alias("forecast_day"))
        .agg(
            count("*").alias("n_forecasts"),
            count(predicted - observed).alias("n_checked"),
            count_if(predicted == observed).alias("n_correct"),
            count_if(status_mismatch & (observed < CLEAR_LEVEL)).alias("n_missed_jams"),
            count_if(status_mismatch & (predicted < CLEAR_LEVEL)).alias(
                "n_false_alarms"
            ),
            avg(F.abs(predicted - observed)).alias("mean_level_error"),
        )
    )


def compute_confusion_matrix(forecasts: DataFrame, cells: DataFrame) -> DataFrame:
    """Count forecasts per observed and predicted level. Diagonal shares are recall and precision."""
    level_cols = ["observed_level", "predicted_level"]
    pairs = with_observed_level(
        with_bucket(forecasts.dropna(subset="prediction")), cells, "inner"
    )
    unit_counts = pairs.select("observed_level", "prediction", lit(1))
    matrix_index = col("id").cast("int")
    zero_counts = forecasts.sparkSession.range(0, N_LEVELS**2, numPartitions=1).select(
        floor(matrix_index / N_LEVELS).cast("int"), matrix_index % N_LEVELS, lit(0)
    )
    matrix = unit_counts.union(zero_counts).toDF(*level_cols, "n_forecasts")
    totals = {
        name: F.sum("n_forecasts").over(Window.partitionBy(name)) for name in level_cols
    }
    return (
        matrix.groupBy(level_cols)
        .agg(*sum_columns("n_forecasts"))
        .withColumn(
            "share_of_observed", try_divide("n_forecasts", totals["observed_level"])
        )
        .withColumn(
            "share_of_predicted", try_divide("n_forecasts", totals["predicted_level"])
        )
    )


def compute_label_drift(examples: DataFrame, cells: DataFrame) -> DataFrame:
    """Measure the drift between each target's observed levels and its training labels.

    ``drift`` is the total variation distance between the two distributions, and ``unseen_share``
    is the fraction of cells whose level does not appear in the training labels.
    """
    labels = examples.select(
        "target_id", col("label").alias("level"), lit(True).alias("old")
    )
    levels = with_speed_level(cells).select("monitor_id", "speed_level", lit(False))
    target_window = Window.partitionBy("target_id")
    counts = (
        labels.union(levels)
        .groupBy("target_id", "level")
        .agg(count_if("old").alias("labels"), count_if(~col("old")).alias("cells"))
        .withColumn("n_examples", F.sum("labels").over(target_window))
        .withColumn("n_cells", F.sum("cells").over(target_window))
        .filter("n_examples > 0 AND n_cells > 0")
    )
    share_diff = F.abs(
        col("labels") / col("n_examples") - col("cells") / col("n_cells")
    )
    n_unseen = when(col("labels") == 0, col("cells")).otherwise(0)
    return counts.groupBy("target_id", "n_examples", "n_cells").agg(
        least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"),
        (F.sum(n_unseen) / col("n_cells")).alias("unseen_share"),
    )
