"""The forecast job: predict speed levels with the current models and store them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadflow.functions.clock import MINUTE, resolve_run_time
from roadflow.functions.speed import congestion_status
from roadflow.operators.features import (
    Lags,
    get_feature_period,
    build_features_for_all_targets,
    parse_requests,
    with_bucket,
)
from roadflow.operators.forecasts import PREDICTION_COLUMNS, forecast_times
from roadflow.operators.models import with_prediction
from roadflow.operators.spans import compute_covering_spans
from roadflow.session import materialize, run_concurrently
from roadflow.sources import layouts
from roadflow.sources.model_store import ServingModels
from roadflow.sources.store import Store
from roadflow.sources.tables import read_cells, read_stats


def run_forecast(
    cells_path: str,
    neighbours: DataFrame,
    models_path: str,
    as_of: str | datetime | None,
    forecasts_path: str,
    lags: Lags = Lags(),
) -> DataFrame:
    """Forecast every target at ``as_of`` (now if None) and return the upserted forecasts.

    A target without a usable model gets a null forecast instead of failing the job.
    """
    as_of = resolve_run_time(as_of)
    predictions = forecast_compatible_targets(
        cells_path, neighbours, models_path, as_of, lags
    )
    targets = neighbours.select("target_id", lit(as_of).alias("as_of"))
    forecasts = targets.join(
        predictions.select("target_id", *PREDICTION_COLUMNS), "target_id", "left"
    )
    return upsert_forecasts(forecasts, forecasts_path)


def forecast_compatible_targets(
    cells_path: str,
    neighbours: DataFrame,
    models_path: str,
    as_of: datetime,
    lags: Lags,
) -> DataFrame:
    """Return the ``as_of`` bucket's features and forecast per target with a compatible model."""
    cells = read_stats(
        neighbours.sparkSession, cells_path, *get_feature_period(as_of, lags)
    )
    models = ServingModels(models_path, neighbours, lags).current()
    return with_prediction(build_features_for_all_targets(cells, models, as_of, lags))


def run_requests(
    cells_path: str,
    neighbours: DataFrame,
    models_path: str,
    requests: DataFrame,
    forecasts_path: str,
    rejected_path: str,
    lags: Lags = Lags(),
) -> DataFrame:
    """Forecast each distinct valid request, quarantine invalid ones and return the forecasts."""
    spark = requests.sparkSession
    parsed_df, models = run_concurrently(
        spark,
        lambda: materialize(with_bucket(parse_requests(requests), lags)),
        ServingModels(models_path, neighbours, lags).current,
    )
    valid_df = parsed_df.filter("is_valid")
    invalid_df = parsed_df.filter("NOT is_valid")
    required_spans, _ = run_concurrently(
        spark,
        lambda: compute_covering_spans(
            valid_df, "bucket_ts", before=lags.reach_seconds // MINUTE, after=-1
        ),
        lambda: Store(spark, rejected_path, layouts.REJECTED_REQUESTS).upsert(
            invalid_df
        ),
    )
    cells = read_cells(spark, cells_path, required_spans)
    return upsert_forecasts(
        forecast_times(cells, models, valid_df, lags), forecasts_path
    )


def upsert_forecasts(forecasts: DataFrame, forecasts_path: str) -> DataFrame:
    """Upsert forecasts by target and time, and return the upserted rows with their status."""
    store = Store(forecasts.sparkSession, forecasts_path, layouts.FORECASTS)
    return with_forecast_status(store.upsert(forecasts))


def with_forecast_status(forecasts: DataFrame) -> DataFrame:
    """Add ``status`` to stored forecasts."""
    return forecasts.withColumn("status", congestion_status("prediction"))
