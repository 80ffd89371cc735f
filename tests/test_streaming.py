"""Test streaming jobs with late data, restarts, crashes and replayed batches."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadflow import schemas
from roadflow.jobs.forecasting import upsert_forecasts
from roadflow.operators.cells import bucket_speed_stats
from roadflow.operators.forecasts import with_observed_level
from roadflow.operators.readings import filter_valid_readings
from roadflow.plans import streams
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.files import Folder
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store
from roadflow.sources.tables import read_table, read_tables, table_path
from roadflow.streaming import forecasts, ingest, monitors
from roadflow.streaming.runner import Runner, await_queries
from tests.brute_force import MINUTE
from tests.support import (
    make_arrow_table,
    assert_same_table,
    parse_utc,
    make_df,
    query,
    collect_sorted_rows,
    run_sql,
)


class StreamingJobHarness:
    """Manage the input, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self._files = count()
        self.runner = Runner(self.path("checkpoint"), interval=None)
        self.out = self.path("out")

    def path(self, name):
        return str(self.root / name)

    def deliver(self, name, arrow_table):
        (self.root / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, self.root / name / f"{next(self._files)}.parquet")

    def stream(self, name):
        return self.spark.readStream.schema(schemas.TABLES[name]).parquet(
            self.path(name)
        )

    def on_messages(self, job, *extra_paths, **options):
        paths = self.out, self.path("quarantine"), *map(self.path, extra_paths)
        return job(self.stream("monitor_messages"), *paths, self.runner, **options)

    def on_readings(self, job, *inputs):
        return job(self.stream("speed_readings"), *inputs, self.out, self.runner)

    def read(self, layout, name="out"):
        return Store(self.spark, self.path(name), layout).read()


def live_forecasts(rig):
    neighbours_df = rig.spark.read.parquet(rig.path("target_neighbours"))
    return rig.on_readings(
        forecasts.run_live_forecasts, neighbours_df, rig.path("models")
    )


def forecast_outcomes(rig):
    input_streams = rig.stream("stored_forecasts"), rig.stream("speed_readings")
    return forecasts.run_forecast_outcomes(*input_streams, rig.out, rig.runner)


JOBS = {
    "ingest_minute_cells": (
        lambda rig: rig.on_messages(ingest.run_ingest),
        layouts.CELLS,
    ),
    "ingest_sliding_cells": (
        lambda rig: rig.on_messages(ingest.run_sliding_ingest),
        layouts.HASH_ROWS,
    ),
    "stream_cells_without_resends": (
        lambda rig: rig.on_messages(ingest.run_distinct_ingest),
        layouts.DISTINCT_CELLS,
    ),
    "sliding_speed_windows": (
        lambda rig: rig.on_readings(ingest.run_sliding_windows),
        layouts.WINDOWS,
    ),
    "stream_latest_monitor_state": (
        lambda rig: rig.on_readings(monitors.run_monitor_board),
        layouts.MONITOR_BOARD,
    ),
    "stream_congestion_changes": (
        lambda rig: rig.on_readings(monitors.run_status_changes),
        layouts.STATUS_CHANGES,
    ),
    "stream_reporting_sessions": (
        lambda rig: rig.on_readings(monitors.run_reporting_sessions),
        layouts.SESSIONS,
    ),
    "stream_live_forecasts": (live_forecasts, layouts.LIVE_FORECASTS),
    "stream_forecast_outcomes": (forecast_outcomes, layouts.FORECAST_OUTCOMES),
}


@pytest.fixture(scope="module")
def battered(request, spark, folders, tmp_path_factory):
    """Run the jobs concurrently on three batches of out-of-order rows, with fault injection.

    During the second batch, each job crashes right after its first commit to any store. It is
    restarted and crashes after its second commit, and so on until it completes.
    """
    commits_until_crash = {}
    original_publish = Folder.publish_text

    def publish_and_crash(folder, name, text):
        original_publish(folder, name, text)
        for root in [
            root
            for root in list(commits_until_crash)
            if folder.path.startswith(f"{root}/")
        ]:
            commits_until_crash[root] -= 1
            if commits_until_crash[root] == 0:
                raise RuntimeError("staged crash")

    def run_with_crashes(name, rig):
        start_job = JOBS[name][0]
        data_dir = folders["odd"]
        n_crashes = 0
        if name == "ingest_minute_cells":
            Store(spark, rig.out, layouts.CELLS).replace(
                read_table(spark, data_dir, "minute_cells")
            )
        if name == "stream_live_forecasts":
            rig.deliver(
                "target_neighbours",
                pq.read_table(table_path(data_dir, "target_neighbours")),
            )
            tables = read_tables(spark, data_dir, "saved_models", "model_registry")
            ModelStore(spark, rig.path("models")).import_tables(*tables)
        for batch_index in range(3):
            for table in ("monitor_messages", "speed_readings", "stored_forecasts"):
                rows = pq.read_table(table_path(data_dir, table))
                rig.deliver(table, rows.take(list(range(batch_index, len(rows), 3))))
            for attempt in count(1):
                commits_until_crash[rig.root] = attempt if batch_index == 1 else -1
                try:
                    await_queries(start_job(rig))
                    break
                except StreamingQueryException as error:
                    assert "staged crash" in str(error)
                    n_crashes += 1
        return rig, n_crashes

    tests = [test for test in request.session.items if "battered" in test.fixturenames]
    job_names = [test.callspec.params["job"] for test in tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Folder, "publish_text", publish_and_crash)
        rigs = {
            name: StreamingJobHarness(spark, tmp_path_factory.mktemp(name))
            for name in job_names
        }
        return {
            name: pool.submit(run_with_crashes, name, rig) for name, rig in rigs.items()
        }


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_ordering_batching_and_crashes(battered, folders, job):
    rig, n_crashes = battered[job].result()
    expected = run_sql(folders["odd"], getattr(streams, f"{job.upper()}_SQL"))
    expected = expected.select(
        [name for name in expected.column_names if name != "cell_day"]
    )
    assert n_crashes > 0
    assert_same_table(rig.read(JOBS[job][1]).select(expected.column_names), expected)


def build_messages(*rows):
    """Build one monitor's messages from (sent, arrived, speed) tuples, allowing invalid values."""
    payload_template = '{"monitor_id":"0005","speed":"%s"}'
    messages = [
        (n, sent and parse_utc(sent), parse_utc(arrived), payload_template % speed)
        for n, (sent, arrived, speed) in enumerate(rows)
    ]
    return make_arrow_table(messages, schemas.MESSAGES)


def test_arrival_time_ingest_allows_null_event_time_and_quarantines_invalid_rows_once(
    spark, tmp_path
):
    rig = StreamingJobHarness(spark, tmp_path)
    rig.deliver(
        "monitor_messages",
        build_messages((None, "00:07:10", 30), ("00:00:00", "00:07:20", "x")),
    )
    for _ in range(2):
        await_queries(rig.on_messages(ingest.run_ingest, clock="arrival"))
    assert collect_sorted_rows(rig.read(layouts.CELLS)) == [
        ("0005", parse_utc("00:07:00"), 30, 1)
    ]
    quarantined_df = rig.read(layouts.QUARANTINE, "quarantine")
    assert collect_sorted_rows(quarantined_df.select("message_id", "problem")) == [
        (1, "bad_speed")
    ]


def test_lateness_filter_is_stateless_and_accounts_for_every_message(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path)
    first_batch = [
        (f"00:{minute:02d}:00", f"00:{minute:02d}:00", 10) for minute in range(30)
    ]
    first_batch += [("08:00:00", "00:30:00", 99), ("00:33:00", "00:31:00", 20)]
    second_batch = [("00:29:00", "00:31:00", 5), ("00:28:59.999999", "00:31:00", 99)]
    out_of_order_batch = [("00:05:30", "00:05:31", 7), ("00:05:30", "00:05:31", "x")]
    for batch in (first_batch, second_batch, out_of_order_batch):
        rig.deliver("monitor_messages", build_messages(*batch))
        queries = rig.on_messages(ingest.run_punctual_ingest, "off_time")
        await_queries(queries)

    cells = collect_sorted_rows(rig.read(layouts.CELLS))
    assert cells[5] == ("0005", parse_utc("00:05:00"), 17, 2)
    assert cells[-3:] == [
        ("0005", parse_utc("00:28:00"), 10, 1),
        ("0005", parse_utc("00:29:00"), 15, 2),
        ("0005", parse_utc("00:33:00"), 20, 1),
    ]
    assert collect_sorted_rows(
        rig.read(layouts.OFF_TIME, "off_time").select("speed")
    ) == [(99,), (99,)]
    assert rig.read(layouts.QUARANTINE, "quarantine").count() == 1
    assert sum(cell[3] for cell in cells) + 2 + 1 == len(
        first_batch + second_batch + out_of_order_batch
    )
    (progress,) = [query.lastProgress for query in queries]
    assert (progress.numInputRows, progress.stateOperators) == (
        len(out_of_order_batch),
        [],
    )


def test_ingest_routes_totals_for_compacted_hours_to_refused_store(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path)
    store = CellStore(spark, rig.out)
    store.replace_minutes(
        make_df(spark, [("0005", parse_utc("00:10:00"), 500, 10)], schemas.CELLS)
    )
    store.fold(parse_utc("01:00:00"))
    late = ("00:00:10", "01:00:00", 30)
    on_time = ("01:00:10", "01:00:11", 40)
    rig.deliver("monitor_messages", build_messages(late, on_time))
    await_queries(rig.on_messages(ingest.run_ingest, refused_path=rig.path("refused")))
    assert collect_sorted_rows(rig.read(layouts.COMPACTED_CELLS)) == [
        ("0005", parse_utc("00:00:00"), 500, 10, 3600),
        ("0005", parse_utc("01:00:00"), 40, 1, None),
    ]
    assert collect_sorted_rows(rig.read(layouts.CELLS, "refused")) == [
        ("0005", parse_utc("00:00:00"), 30, 1)
    ]


@pytest.mark.parametrize("maker", ["batch job", "live job"])
def test_outcomes_reflect_forecast_store_commits(spark, tmp_path, maker):
    rig = StreamingJobHarness(spark, tmp_path)
    minute = parse_utc("00:07:00")
    rig.deliver(
        "speed_readings", make_arrow_table([("a", minute, 45)], schemas.READINGS)
    )

    def upsert_and_collect_errors(*predictions):
        for prediction in predictions:
            forecast_df = make_df(
                spark, [("a", minute, prediction, "1")], layouts.FORECASTS.schema
            )
            if maker == "batch job":
                upsert_forecasts(forecast_df, rig.path("forecasts"))
            else:
                live_df = forecast_df.selectExpr(
                    "*", "as_of AS bucket_ts", "NULL AS status"
                )
                Store(spark, rig.path("forecasts"), layouts.LIVE_FORECASTS).upsert(
                    live_df
                )
        inputs = (
            rig.path("forecasts"),
            rig.stream("speed_readings"),
            rig.out,
            rig.runner,
        )
        await_queries(forecasts.run_stored_forecast_outcomes(*inputs))
        return collect_sorted_rows(
            rig.read(layouts.FORECAST_OUTCOMES).select("as_of", "level_error")
        )

    assert upsert_and_collect_errors() == []
    assert upsert_and_collect_errors(9, 3) == [(minute, -1)]
    assert upsert_and_collect_errors(None) == []


def test_late_reading_updates_status_change_several_days_later(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path)
    friday = [parse_utc(f"2025-03-14 08:0{minute}:00") for minute in range(3)]

    def ingest_and_collect_changes(*readings):
        rig.deliver(
            "speed_readings",
            make_arrow_table([("a", *r) for r in readings], schemas.READINGS),
        )
        await_queries(rig.on_readings(monitors.run_status_changes))
        return collect_sorted_rows(
            rig.read(layouts.STATUS_CHANGES).drop("monitor_id", "avg_speed")
        )

    clear_event = (friday[1], "clear", friday[0])
    assert ingest_and_collect_changes(*zip(friday, (10, 80, 80))) == [
        (friday[0], "congested", None),
        clear_event,
    ]
    assert ingest_and_collect_changes((parse_utc("00:00:00"), 10)) == [
        (parse_utc("00:00:00"), "congested", None),
        clear_event,
    ]
    assert ingest_and_collect_changes((parse_utc("00:00:30"), 90)) == [
        (friday[0], "congested", parse_utc("00:00:00")),
        clear_event,
    ]


def test_outlier_timestamp_rewrites_only_next_cell(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path)
    outlier_ts = parse_utc("2000-01-01 00:00:00")
    week = [parse_utc(f"2025-03-0{day} 08:00:00") for day in range(1, 8)]
    for timestamps in (week, [outlier_ts]):
        rig.deliver(
            "speed_readings",
            make_arrow_table([("a", ts, 80) for ts in timestamps], schemas.READINGS),
        )
        await_queries(rig.on_readings(monitors.run_status_changes))

    written_df = rig.runner.table(
        spark, "linked_cells", layouts.LINKED_CELLS
    ).read_changed_since(1)
    links_df = written_df.filter("car_count > 0").select("bucket_ts", "previous_ts")
    assert collect_sorted_rows(links_df) == [(outlier_ts, None), (week[0], outlier_ts)]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path)
    rig.runner = Runner(rig.path("checkpoint"), interval="200 milliseconds")
    rig.deliver("monitor_messages", build_messages(("00:00:01", "00:00:02", 30)))
    queries = rig.on_messages(ingest.run_ingest)
    try:
        queries[0].processAllAvailable()
        late_df = spark.createDataFrame(build_messages(("00:00:03", "05:00:00", 12)))
        late_df.write.mode("append").parquet(rig.path("monitor_messages"))
        queries[0].processAllAvailable()
    finally:
        for streaming_query in queries:
            streaming_query.stop()
    assert collect_sorted_rows(rig.read(layouts.CELLS)) == [
        ("0005", parse_utc("00:00:00"), 42, 2)
    ]


@query("stream_retrain_and_swap_models", "sample")
def test_retrained_models_forecast_without_data_leakage(spark, result, folders, folder):
    rows = result.drop_null().to_pylist()
    assert (
        len(
            {
                row["model_version"]
                for row in rows
                if row["model_version"] > "202503112359"
            }
        )
        >= 2
    )
    assert all(
        f"{row['bucket_ts']:%Y%m%d%H%M%S}" >= row["model_version"] for row in rows
    )

    baseline = run_sql(folders[folder], streams.STREAM_LIVE_FORECASTS_SQL)
    assert set(baseline["target_id"].to_pylist()) < {row["target_id"] for row in rows}
    readings_df = read_table(spark, folders[folder], "speed_readings")
    cells_df = bucket_speed_stats(filter_valid_readings(readings_df))
    n_correct = [
        with_observed_level(spark.createDataFrame(predictions), cells_df)
        .filter("prediction = observed_level")
        .count()
        for predictions in (baseline, result)
    ]
    assert n_correct[0] < n_correct[1]


def test_clock_skew_does_not_block_refit_and_late_data_uses_point_in_time_model(
    spark, tmp_path
):
    rig = StreamingJobHarness(spark, tmp_path)
    old_version = "20250301000000"
    constant_model_df = make_df(
        spark, [("path", "a", old_version, ["a"], [[0.0] * 3] * 11)], schemas.MODELS
    )
    ModelStore(spark, rig.path("models")).import_tables(
        constant_model_df, constant_model_df
    )
    consecutive_minutes = [
        parse_utc("00:00:00") + minute * MINUTE for minute in range(41)
    ]
    for batch_index, timestamps in enumerate(
        [
            [parse_utc("08:00:00")],
            consecutive_minutes,
            [parse_utc("2025-03-11 23:00:00")],
        ]
    ):
        batch = [("a", ts, 55) for ts in timestamps]
        rig.deliver("speed_readings", make_arrow_table(batch, schemas.READINGS))
        os.utime(
            rig.path(f"speed_readings/{batch_index}.parquet"),
            (batch_index + 1, batch_index + 1),
        )

    stream_reader = spark.readStream.schema(schemas.READINGS).option(
        "maxFilesPerTrigger", 1
    )
    readings_df = stream_reader.parquet(rig.path("speed_readings"))
    inputs = (
        make_df(spark, [("a", ["a"])], schemas.NEIGHBOURS),
        rig.path("models"),
        rig.out,
    )
    await_queries(
        forecasts.run_self_training_forecasts(readings_df, *inputs, rig.runner)
    )

    forecasts_by_minute = {
        row[1]: row[2:4]
        for row in collect_sorted_rows(rig.read(layouts.LIVE_FORECASTS))
    }
    assert len(forecasts_by_minute) == 3 + 43 + 3
    assert forecasts_by_minute[parse_utc("2025-03-11 23:01:00")] == (old_version, 0)
    versions_df = (
        ModelStore(spark, rig.path("models")).entries().select("model_version")
    )
    assert collect_sorted_rows(versions_df) == [(old_version,), ("20250312004000",)]


def test_only_degraded_or_missing_models_are_refitted(spark):
    hits = {"good": [True] * 10, "fallen": [True] + [False] * 9, "young": [False] * 9}
    target_ids = [*hits, "bare"]
    neighbours_df = make_df(
        spark,
        [(target_id, [target_id]) for target_id in target_ids],
        schemas.NEIGHBOURS,
    )
    current_models_df = make_df(
        spark,
        [(target_id, "2") for target_id in hits],
        "target_id string, model_version string",
    )
    rows = [
        (target_id, "2", 4, 4 * hit)
        for target_id, outcomes in hits.items()
        for hit in outcomes
    ]
    outcomes_df = make_df(
        spark,
        rows + [("good", "1", 4, 0)] * 50,
        "target_id string, model_version string, prediction int, observed_level int",
    )
    refit_targets_df = forecasts.select_refit_targets(
        neighbours_df, current_models_df, outcomes_df, forecasts.RefitPolicy()
    )
    assert collect_sorted_rows(refit_targets_df.drop("neighbours")) == [
        ("bare", 0.0),
        ("fallen", 0.1),
    ]


def test_median_event_time_is_robust_to_outliers(spark):
    latest_timestamps = [
        "2000-01-01 00:00:00",
        "00:10:00",
        "00:10:00",
        "00:10:00",
        "08:00:00",
    ]
    cells_df = make_df(
        spark,
        [(str(n), parse_utc(ts), 1, 1) for n, ts in enumerate(latest_timestamps)],
        schemas.CELLS,
    )
    assert forecasts.get_median_event_time(cells_df) == parse_utc("00:10:00")
