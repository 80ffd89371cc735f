"""Forecasting on the stream, watching its errors, and refitting the models that fall behind."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import MINUTE, get_bucket_start, from_epoch
from roadflow.jobs.training import train_and_evaluate
from roadflow.operators.cells import bucket_speed_stats, with_speed_level
from roadflow.operators.features import (
    POINT_KEY,
    Lags,
    get_affected_blocks,
    blocks_to_points,
    get_training_period,
    with_bucket,
)
from roadflow.operators.forecasts import (
    FORECAST_KEY,
    forecast_blocks,
    forecast_point_in_time,
    with_observed_level,
)
from roadflow.operators.models import (
    VERSION_FORMAT,
    current_models,
    filter_compatible_models,
)
from roadflow.operators.readings import filter_valid_readings
from roadflow.operators.spans import Span, compute_covering_spans
from roadflow.session import cached, materialize
from roadflow.sources import layouts
from roadflow.sources.model_store import ModelStore, ServingModels
from roadflow.sources.store import IdempotencyKey, Store
from roadflow.streaming.runner import Runner, accumulate

# A changed cell feeds the next three minutes, whose features lie within two minutes of it.
_FEATURE_LOOKBACK = Lags().count - 1


@dataclass(frozen=True)
class RefitPolicy:
    """When a running stream refits a target.

    Every ``review_minutes`` it checks each current model's forecasts of the last ``lookback``
    minutes. A model with ``min_checked`` or more of them and an accuracy below ``min_accuracy`` is
    refitted on those minutes, as is a target without a usable model. The new model is published
    only if it does better on held-out examples than the old one did live.
    """

    min_accuracy: float = 0.4
    min_checked: int = 10
    lookback: int = 60
    review_minutes: int = 15


def run_live_forecasts(
    readings: DataFrame,
    neighbours: DataFrame,
    models_path: str,
    forecasts_path: str,
    runner: Runner,
) -> list[StreamingQuery]:
    """Forecast, or forecast again, exactly the minutes that each batch's cells feed.

    Every batch checks the registry, so published models take effect without a restart.
    """
    cells = runner.table(readings.sparkSession, "totals", layouts.CELLS)
    forecasts = Store(readings.sparkSession, forecasts_path, layouts.LIVE_FORECASTS)
    models = ServingModels(models_path, neighbours)

    def forecast(batch: DataFrame, receipt: IdempotencyKey) -> None:
        changed = accumulate(cells, bucket_speed_stats(batch), receipt)
        current = models.current()
        nearby = cells.read_near(
            changed, "bucket_ts", _FEATURE_LOOKBACK, _FEATURE_LOOKBACK
        )
        forecasts.upsert(
            forecast_blocks(nearby, current, get_affected_blocks(changed, current))
        )

    return [
        runner.for_each_batch(
            "live_forecasts", filter_valid_readings(readings), forecast
        )
    ]


def run_forecast_outcomes(
    forecasts: DataFrame, readings: DataFrame, outcomes_path: str, runner: Runner
) -> list[StreamingQuery]:
    """Keep the error of every forecast in a stream current, whichever stream runs ahead.

    A forecast replaces an earlier one for its target and time. Within a batch the highest wins.
    """

    def distinct(arrived: DataFrame) -> DataFrame:
        keyed = arrived.dropna(subset=FORECAST_KEY).groupBy(FORECAST_KEY)
        return keyed.agg(F.max("prediction").alias("prediction"))

    news = forecasts.select(*FORECAST_KEY, "prediction")
    return _start_outcome_queries(news, distinct, readings, outcomes_path, runner)


def run_stored_forecast_outcomes(
    forecasts_path: str, readings: DataFrame, outcomes_path: str, runner: Runner
) -> list[StreamingQuery]:
    """Like :func:`run_forecast_outcomes`, following the commits of a batch or live forecast job."""
    spark = readings.sparkSession

    def committed(commits: DataFrame) -> DataFrame:
        store = Store(spark, forecasts_path, layouts.LIVE_FORECASTS)
        if not store.holds(layouts.LIVE_FORECASTS):
            store = Store(spark, forecasts_path, layouts.FORECASTS)
        first = commits.agg(F.min("version")).first()[0]
        changed = store.read_changed_since(first - 1 if first else store.version)
        return changed.withColumnRenamed("bucket_ts", "as_of")

    news = Store(spark, forecasts_path, layouts.FORECASTS).stream_versions()
    return _start_outcome_queries(news, committed, readings, outcomes_path, runner)


def run_self_training_forecasts(
    readings: DataFrame,
    neighbours: DataFrame,
    models_path: str,
    forecasts_path: str,
    runner: Runner,
    policy: RefitPolicy = RefitPolicy(),
) -> list[StreamingQuery]:
    """Forecast from the stream, and refit and swap in models as ``policy`` says, without stopping.

    Each minute is forecast, and revised after late readings, with the version that was in force
    then; without a fitting one its forecast is null. No model thus forecasts a minute that it was
    trained on, and live accuracy stays an honest test. A review is due whenever the network's time
    is in another period than at the last one, so a spell of wrong time blocks no later review.
    """
    spark = readings.sparkSession
    cells = runner.table(spark, "totals", layouts.CELLS)
    clocks = runner.table(spark, "clocks", layouts.MONITOR_CLOCKS)
    reviews = runner.table(spark, "reviews", layouts.ACCURACY_REPORT)
    forecasts = Store(spark, forecasts_path, layouts.LIVE_FORECASTS)
    reviewed = None

    def forecast(changed: DataFrame, models: ModelStore) -> None:
        nearby = cells.read_near(
            changed, "bucket_ts", _FEATURE_LOOKBACK, _FEATURE_LOOKBACK
        )
        times = blocks_to_points(
            materialize(get_affected_blocks(changed, neighbours))
        ).toDF(*FORECAST_KEY)
        versions = models.entries(), models.saved.read()
        answers = forecast_point_in_time(nearby, neighbours, *versions, times)
        forecasts.upsert(with_bucket(answers))

    def review(now: datetime, models: ModelStore) -> None:
        period = [Span.between(*get_training_period(now, policy.lookback))]
        recent = materialize(cells.read_spans(period))
        checked = with_observed_level(forecasts.read_spans(period), recent, "inner")
        in_force = models.entries().filter(
            col("model_version") <= now.strftime(VERSION_FORMAT)
        )
        current = filter_compatible_models(
            current_models(in_force, models.saved.read()), neighbours
        )
        weak = materialize(select_refit_targets(neighbours, current, checked, policy))
        bar = col("live_accuracy")
        outcome = train_and_evaluate(
            recent, weak, now, policy.lookback, min_accuracy=bar
        )
        models.publish(outcome.filter("accepted"))
        reviews.upsert(outcome)

    def handle(batch: DataFrame, receipt: IdempotencyKey) -> None:
        nonlocal reviewed
        changed = accumulate(cells, bucket_speed_stats(batch), receipt)
        models = ModelStore(spark, models_path)
        forecast(changed, models)
        clocks.upsert(
            changed.groupBy("monitor_id").agg(F.max("bucket_ts").alias("bucket_ts"))
        )
        now = get_median_event_time(clocks.read())
        if (
            now
            and (period := get_bucket_start(now, MINUTE * policy.review_minutes))
            != reviewed
        ):
            review(now, models)
            reviewed = period

    return [
        runner.for_each_batch("live_forecasts", filter_valid_readings(readings), handle)
    ]


def get_median_event_time(clocks: DataFrame) -> datetime | None:
    """The minute that the median monitor has reached, which a few wrong clocks cannot move."""
    seconds = clocks.agg(percentile_approx(unix_seconds("bucket_ts"), 0.5)).first()[0]
    return None if seconds is None else from_epoch(seconds)


def select_refit_targets(
    neighbours: DataFrame, current: DataFrame, checked: DataFrame, policy: RefitPolicy
) -> DataFrame:
    """The targets due for a refit, with the ``live_accuracy`` that a new model has to beat."""
    hit = (col("prediction") == col("observed_level")).cast("double")
    scores = checked.groupBy("target_id", "model_version").agg(
        count("*").alias("n_checked"), avg(hit).alias("live_accuracy")
    )
    has_fallen = (col("n_checked") >= policy.min_checked) & (
        col("live_accuracy") < policy.min_accuracy
    )
    return (
        neighbours.join(
            current.select("target_id", "model_version"), "target_id", "left"
        )
        .join(scores, ["target_id", "model_version"], "left")
        .filter(isnull("model_version") | has_fallen)
        .select(
            "target_id",
            "neighbours",
            zeroifnull("live_accuracy").alias("live_accuracy"),
        )
    )


def _start_outcome_queries(
    news: DataFrame,
    forecasts_in: Callable[[DataFrame], DataFrame],
    readings: DataFrame,
    outcomes_path: str,
    runner: Runner,
) -> list[StreamingQuery]:
    """Revise the outcomes of every target and minute that a batch has a forecast or reading for.

    A stream-stream join would hold each reading and pair it with each forecast. This keeps the
    forecasts and the cells as tables, and a batch reads only its own minutes of them.
    """
    spark = readings.sparkSession
    cells = runner.table(spark, "totals", layouts.CELLS)
    asked = runner.table(spark, "asked", layouts.FORECASTS)
    outcomes = Store(spark, outcomes_path, layouts.FORECAST_OUTCOMES)

    def revise(batch: DataFrame, receipt: IdempotencyKey) -> None:
        with cached(batch):
            counted = accumulate(
                cells, bucket_speed_stats(filter_valid_readings(batch)), receipt
            )
            told = forecasts_in(batch.select(news.columns)).withColumn(
                "model_version", lit(None)
            )
            touched = with_bucket(asked.upsert(told)).select(POINT_KEY)
            touched = touched.union(counted.select("monitor_id", "bucket_ts"))
            spans = compute_covering_spans(touched, "bucket_ts")
            observed = with_speed_level(cells.read_spans(spans)).withColumnsRenamed(
                {"monitor_id": "target_id", "speed_level": "observed_level"}
            )
            outcomes.upsert(
                with_bucket(asked.read_spans(spans))
                .join(touched, POINT_KEY, "left_semi")
                .join(observed, POINT_KEY)
                .withColumn("level_error", col("prediction") - col("observed_level"))
                .withColumn("withdrawn", isnull("prediction"))
            )

    both = news.unionByName(
        readings.select("monitor_id", "ts", "speed"), allowMissingColumns=True
    )
    return [runner.for_each_batch("forecast_outcomes", both, revise)]
