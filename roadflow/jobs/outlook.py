"""Multi-horizon model training and forecasting for every target."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadflow.functions.clock import get_bucket_start, resolve_run_time
from roadflow.jobs.forecasting import forecast_compatible_targets
from roadflow.jobs.training import with_model_version
from roadflow.learning.per_target import train_on_panels
from roadflow.operators.features import Lags, build_history_panels
from roadflow.session import materialize, run_concurrently
from roadflow.sources import layouts
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store
from roadflow.sources.tables import read_stats

# Forecast horizons: the next minute, 5-10 minutes ahead and 15-30 minutes ahead.
OUTLOOK_SPACINGS = (
    Lags(),
    Lags(horizon=2, step_seconds=300),
    Lags(horizon=2, step_seconds=900),
)


def run_horizon_training(
    cells_path: str,
    neighbours: DataFrame,
    models_path: str,
    as_of: str | datetime | None = None,
    lag_configs: Sequence[Lags] = OUTLOOK_SPACINGS,
    since: str | datetime | None = None,
) -> DataFrame:
    """Fit and publish a model per target and lag config, and return them with their ``n_train``.

    Each is fitted on all buckets that are complete at ``as_of``, starting from ``since`` if given.
    """
    spark, as_of = neighbours.sparkSession, resolve_run_time(as_of)

    def fit(lags: Lags) -> DataFrame:
        period = since or datetime.min, get_bucket_start(as_of, lags.step_seconds)
        panels = build_history_panels(
            read_stats(spark, cells_path, *period), neighbours, lags
        )
        models = train_on_panels(materialize(panels), lags)
        return materialize(
            with_model_version(models.join(neighbours, "target_id"), as_of, lags)
        )

    models = _run_per_spacing(neighbours, lag_configs, fit)
    ModelStore(spark, models_path).publish(models)
    return models


def run_outlook(
    cells_path: str,
    neighbours: DataFrame,
    models_path: str,
    outlooks_path: str,
    as_of: str | datetime | None = None,
    lag_configs: Sequence[Lags] = OUTLOOK_SPACINGS,
) -> DataFrame:
    """Forecast at each lag config's horizon from ``as_of`` and return the upserted forecasts.

    A target gets one row per lag config for which it has a compatible model.
    """
    as_of = resolve_run_time(as_of)
    store = Store(neighbours.sparkSession, outlooks_path, layouts.OUTLOOKS)

    def forecast(lags: Lags) -> DataFrame:
        horizon_offset = timedelta(seconds=(lags.horizon - 1) * lags.step_seconds)
        metadata = {
            "bucket_ts": get_bucket_start(as_of, lags.step_seconds) + horizon_offset,
            **lags.columns,
        }
        inputs = cells_path, neighbours, models_path, metadata["bucket_ts"], lags
        predictions = forecast_compatible_targets(*inputs)
        return predictions.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )

    return store.upsert(_run_per_spacing(neighbours, lag_configs, forecast))


def _run_per_spacing(
    neighbours: DataFrame, lag_configs: Sequence[Lags], fn
) -> DataFrame:
    actions = [partial(fn, lags) for lags in dict.fromkeys(lag_configs)]
    return reduce(
        DataFrame.unionByName, run_concurrently(neighbours.sparkSession, *actions)
    )
