"""Command-line interface. Each job is a function whose parameters become its CLI options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.functions.clock import utc
from roadflow.jobs import (
    exchange,
    forecasting,
    maintenance,
    outlook,
    publishing,
    training,
)
from roadflow.operators import hashes
from roadflow.operators.features import Lags
from roadflow.operators.spans import Span
from roadflow.plans.catalog import all_queries
from roadflow.session import build_session
from roadflow.sources import layouts
from roadflow.sources.files import Folder
from roadflow.sources.messages import read_messages
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store
from roadflow.sources.tables import read_cells
from roadflow.streaming import forecasts as live
from roadflow.streaming import ingest as ingestion
from roadflow.streaming import monitors
from roadflow.streaming.publishing import run_live_publish
from roadflow.streaming.runner import DEFAULT_INTERVAL, Runner, await_queries

Options = dict[str, str]

_JOBS: list[Callable] = []

_DEFAULT_SPACINGS = ",".join(
    f"{lags.step_seconds}:{lags.horizon}" for lags in outlook.OUTLOOK_SPACINGS
)

_HELP = {
    "as_of": "time of the run in UTC, as 'yyyy-MM-dd HH:mm:ss' (default: now)",
    "before": "time in UTC, as 'yyyy-MM-dd HH:mm:ss'",
    "cells": "folder of the cell store; jobs that only read it also take a key-value store",
    "checkpoint": "folder from which the stream resumes",
    "clock": "whose time counts: event (the sender's), arrival or processing",
    "data": "folder with the input tables",
    "delivery": "name under which this delivery counts once",
    "dump": "Parquet table with the rows of key-value dumps",
    "examples": "Parquet table of labelled examples",
    "forecasts": "folder of the forecast store",
    "format": "kafka, or a file format such as parquet or json",
    "gap": "seconds of silence that end a session",
    "horizon": "steps from the last feature to the forecast",
    "interval": "time between batches, or 'once' to take what has arrived and stop",
    "length": "window length in seconds",
    "limit": "seconds by which a message's time and its arrival may differ",
    "lookback": "steps of history to train on",
    "min_accuracy": "accuracy that a model has to exceed",
    "mllib": "folder with a saved model in each subfolder TARGET_VERSION",
    "models": "folder of the model store",
    "name": "name of the query; see the README",
    "neighbours": "Parquet table of targets and their neighbour lists",
    "off_time": "folder for valid messages that are too early or too late",
    "options": "Spark options of the topic, such as path=... or subscribe=...",
    "out": "folder to write to",
    "quarantine": "folder for input that cannot be used",
    "readings": "Parquet table of vehicle readings; for a stream, a folder that files arrive in",
    "refused": "folder for cells of minutes that the store has already folded into hours",
    "report": "folder of the accuracy report",
    "requests": "Parquet table of forecast requests",
    "since": "time in UTC from which to read cells; needed once older ones have been folded",
    "slide": "seconds from one window to the next",
    "spacing": "fixed, or scaled to space the features by their age as older models did",
    "spacings": "STEP:HORIZON pairs joined by commas, each step in seconds",
    "step": "seconds per step, in whole minutes",
}


def job(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    _JOBS.append(function)
    return function


@job
def publish(spark, readings: str, format: str, options: Options, quarantine: str):
    """Encode readings as JSON messages and append them to a topic."""
    publishing.run_publish(
        _read_table(spark, readings, schemas.READINGS), format, options, quarantine
    )


@job
def live_publish(
    spark,
    readings: str,
    format: str,
    options: Options,
    quarantine: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
):
    """Publish readings to a topic continuously, as their files arrive."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    await_queries(run_live_publish(stream, format, options, quarantine, runner))


@job
def ingest(
    spark,
    format: str,
    options: Options,
    cells: str,
    quarantine: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    clock: str = "event",
    refused: str | None = None,
):
    """Ingest the message stream into the cell store."""
    messages = read_messages(spark, format, options)
    runner = _create_runner(checkpoint, interval)
    await_queries(
        ingestion.run_ingest(messages, cells, quarantine, runner, clock, refused)
    )


@job
def ingest_sliding(
    spark,
    format: str,
    options: Options,
    out: str,
    quarantine: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    length: int = 20,
    slide: int = 10,
    clock: str = "event",
):
    """Ingest messages into key-value cells, each holding the last sliding window of its minute."""
    messages = read_messages(spark, format, options)
    runner = _create_runner(checkpoint, interval)
    await_queries(
        ingestion.run_sliding_ingest(
            messages, out, quarantine, runner, length, slide, clock
        )
    )


@job
def ingest_punctual(
    spark,
    format: str,
    options: Options,
    cells: str,
    quarantine: str,
    off_time: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    limit: int = 120,
):
    """Ingest only messages that arrive on time, so that old minutes become final."""
    messages = read_messages(spark, format, options)
    runner = _create_runner(checkpoint, interval)
    await_queries(
        ingestion.run_punctual_ingest(
            messages, cells, quarantine, off_time, runner, limit
        )
    )


@job
def ingest_distinct(
    spark,
    format: str,
    options: Options,
    cells: str,
    quarantine: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
):
    """Ingest messages, deduplicating any that were resent."""
    messages = read_messages(spark, format, options)
    runner = _create_runner(checkpoint, interval)
    await_queries(ingestion.run_distinct_ingest(messages, cells, quarantine, runner))


@job
def train(
    spark,
    cells: str,
    neighbours: str,
    models: str,
    report: str,
    as_of: str | None = None,
    lookback: int = 60,
    min_accuracy: float = 0.0,
    horizon: int = 1,
    step: int = 60,
    spacing: str = "fixed",
):
    """Fit and evaluate a model per target, report accuracy and publish the accepted models."""
    neighbours_df = _read_neighbours(spark, neighbours)
    lags = Lags(horizon=horizon, step_seconds=step)
    settings = lookback, lags, min_accuracy, spacing
    training.run_training(cells, neighbours_df, as_of, models, report, *settings)


@job
def train_horizons(
    spark,
    cells: str,
    neighbours: str,
    models: str,
    as_of: str | None = None,
    spacings: str = _DEFAULT_SPACINGS,
    since: str | None = None,
):
    """Fit and publish a model per target and spacing, using the full history."""
    neighbours_df = _read_neighbours(spark, neighbours)
    outlook.run_horizon_training(
        cells, neighbours_df, models, as_of, _parse_spacings(spacings), since
    )


@job
def forecast_horizons(
    spark,
    cells: str,
    neighbours: str,
    models: str,
    out: str,
    as_of: str | None = None,
    spacings: str = _DEFAULT_SPACINGS,
):
    """Store multi-horizon forecasts: one per target and spacing that has a model."""
    neighbours_df = _read_neighbours(spark, neighbours)
    outlook.run_outlook(
        cells, neighbours_df, models, out, as_of, _parse_spacings(spacings)
    ).show()


@job
def promote(spark, examples: str, models: str, min_accuracy: float = 0.0):
    """Evaluate saved but unpublished models and register those that pass."""
    training.run_promotion(
        _read_table(spark, examples, schemas.EXAMPLES), models, min_accuracy
    )


@job
def forecast(
    spark,
    cells: str,
    neighbours: str,
    models: str,
    forecasts: str,
    as_of: str | None = None,
    horizon: int = 1,
    step: int = 60,
):
    """Forecast every target for a single timestamp and store the forecasts."""
    neighbours_df = _read_neighbours(spark, neighbours)
    lags = Lags(horizon=horizon, step_seconds=step)
    forecasting.run_forecast(
        cells, neighbours_df, models, as_of, forecasts, lags
    ).show()


@job
def answer(
    spark,
    cells: str,
    neighbours: str,
    models: str,
    requests: str,
    forecasts: str,
    quarantine: str,
):
    """Process a batch of forecast requests and upsert the results into the forecast store."""
    neighbours_df = _read_neighbours(spark, neighbours)
    requests_df = _read_table(spark, requests, schemas.REQUESTS)
    forecasting.run_requests(
        cells, neighbours_df, models, requests_df, forecasts, quarantine
    )


@job
def backfill(spark, readings: str, cells: str, refused: str | None = None):
    """Recompute cells from archived readings, overwriting the stored ones."""
    maintenance.run_backfill(
        _read_table(spark, readings, schemas.READINGS), cells, refused
    )


@job
def merge(spark, readings: str, cells: str, delivery: str):
    """Add an incremental delivery of readings to the stored totals, exactly once."""
    maintenance.run_merge(
        _read_table(spark, readings, schemas.READINGS), cells, delivery
    )


@job
def compact(spark, cells: str, before: str):
    """Roll up old minute cells into hourly cells."""
    maintenance.run_compaction(spark, cells, before)


@job
def import_dump(
    spark, dump: str, cells: str, forecasts: str, models: str, quarantine: str
):
    """Migrate cells, forecasts and model pointers from key-value dumps."""
    dump_df = _read_table(spark, dump, schemas.DUMP)
    exchange.run_cell_import(dump_df, cells, quarantine)
    exchange.run_forecast_import(dump_df, forecasts)
    ModelStore(spark, models).register_models(
        hashes.get_model_pointers_from_dump(dump_df)
    )


@job
def import_models(spark, mllib: str, neighbours: str, models: str):
    """Migrate classifiers saved by Spark's RDD-based MLlib into the model store."""
    exchange.run_model_import(mllib, _read_neighbours(spark, neighbours), models)


@job
def export_cells(spark, cells: str, out: str, since: str | None = None):
    """Export the cell store's minute cells in key-value format."""
    spans = [Span.since(int(utc(since).timestamp()))] if since else None
    exchange.run_export(hashes.to_hash_rows(read_cells(spark, cells, spans)), out)


@job
def export_forecasts(spark, forecasts: str, out: str):
    """Export the forecast store in key-value format."""
    forecasts_df = Store(spark, forecasts, layouts.FORECASTS).read()
    exchange.run_export(hashes.forecasts_to_hash_rows(forecasts_df), out)


@job
def live_windows(
    spark,
    readings: str,
    out: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    length: int = 20,
    slide: int = 10,
):
    """Maintain a table of sliding-window totals."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    await_queries(ingestion.run_sliding_windows(stream, out, runner, length, slide))


@job
def live_board(
    spark, readings: str, out: str, checkpoint: str, interval: str = DEFAULT_INTERVAL
):
    """Maintain a table of each monitor's latest minute and status."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    await_queries(monitors.run_monitor_board(stream, out, runner))


@job
def live_changes(
    spark, readings: str, out: str, checkpoint: str, interval: str = DEFAULT_INTERVAL
):
    """Log the minutes in which a monitor's status changes to congested or clear."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    await_queries(monitors.run_status_changes(stream, out, runner))


@job
def live_sessions(
    spark,
    readings: str,
    out: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    gap: int = 120,
):
    """Sessionize each monitor's readings into periods of continuous reporting."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    await_queries(monitors.run_reporting_sessions(stream, out, runner, gap))


@job
def live_forecasts(
    spark,
    readings: str,
    neighbours: str,
    models: str,
    out: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    min_accuracy: float | None = None,
):
    """Forecast continuously; with --min-accuracy, also refit the models that fall below it."""
    stream = _read_stream(spark, readings, schemas.READINGS)
    runner = _create_runner(checkpoint, interval)
    inputs = stream, _read_neighbours(spark, neighbours), models, out, runner
    if min_accuracy is None:
        await_queries(live.run_live_forecasts(*inputs))
    else:
        await_queries(
            live.run_self_training_forecasts(*inputs, live.RefitPolicy(min_accuracy))
        )


@job
def live_outcomes(
    spark,
    forecasts: str,
    readings: str,
    out: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
):
    """Join a forecast store, or a directory of incoming forecasts, with the readings stream."""
    inputs = (
        _read_stream(spark, readings, schemas.READINGS),
        out,
        _create_runner(checkpoint, interval),
    )
    if Store.exists(spark, forecasts) or not Folder(spark, forecasts).exists():
        await_queries(live.run_stored_forecast_outcomes(forecasts, *inputs))
    else:
        await_queries(
            live.run_forecast_outcomes(
                _read_stream(spark, forecasts, schemas.FORECASTS), *inputs
            )
        )


@job
def query(spark, name: str, data: str, out: str | None = None):
    """Run a predefined query and show its first rows, or write it to a new Parquet directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data)
    if out:
        result.write.parquet(out)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job, using ``spark`` or a new session."""
    job_args = vars(_build_parser().parse_args(argv))
    job_fn = job_args.pop("job")
    if "options" in job_args:
        job_args["options"] = dict(job_args["options"])
    job_fn(spark or build_session(f"roadflow {job_fn.__name__}"), **job_args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road speed analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for function in _JOBS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
    return parser


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    kwargs = {
        "help": _HELP[parameter.name],
        "required": parameter.default is parameter.empty,
    }
    if parameter.default not in (parameter.empty, None):
        kwargs |= {
            "default": parameter.default,
            "help": kwargs["help"] + " (default: %(default)s)",
        }
    if parameter.annotation == Options:
        return kwargs | {"type": _key_and_value, "nargs": "+", "metavar": "KEY=VALUE"}
    return kwargs | {"type": (*get_args(parameter.annotation), parameter.annotation)[0]}


def _key_and_value(text: str) -> list[str]:
    if "=" not in text:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return text.split("=", 1)


def _parse_spacings(text: str) -> list[Lags]:
    pairs = (pair.split(":") for pair in text.split(","))
    return [
        Lags(horizon=int(horizon), step_seconds=int(step)) for step, horizon in pairs
    ]


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_neighbours(spark: SparkSession, path: str) -> DataFrame:
    return _read_table(spark, path, schemas.NEIGHBOURS)


def _read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def _create_runner(checkpoint: str, interval: str) -> Runner:
    return Runner(checkpoint, None if interval == "once" else interval)
