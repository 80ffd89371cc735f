"""End-to-end job tests covering the CLI, idempotent reruns and failure recovery."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionModel
from pyspark.sql.functions import lit

from roadflow import cli, schemas
from roadflow.functions.clock import resolve_run_time
from roadflow.jobs.maintenance import run_backfill, run_compaction, run_merge
from roadflow.jobs.training import run_training
from roadflow.operators.models import predict_levels
from roadflow.plans import cells as cell_queries
from roadflow.plans import exchange as exchange_queries
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore, CompactedHoursError
from roadflow.sources.files import Folder
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Store
from roadflow.sources.tables import (
    read_cells,
    read_stats,
    read_table,
    read_tables,
    table_path,
)
from tests.support import (
    assert_same_table,
    parse_utc,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI job runner that passes each name in ``folders`` as ``--name=tmp_path/name``."""

    def run_job(job, *folders, **options):
        options |= {name: tmp_path / name for name in folders}
        cli.main(
            [job, *[f"--{k.replace('_', '-')}={v}" for k, v in options.items()]], spark
        )

    return run_job


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the next commit to a store path fail after writing its files."""
    original_publish = Folder.publish_text
    failing_paths = set()

    def publish_or_fail(folder, name, text):
        if folder.path in failing_paths:
            failing_paths.clear()
            raise InterruptedError
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
    return failing_paths.add


@pytest.fixture
def cells_path(spark, folders, tmp_path):
    path = str(tmp_path / "cells")
    Store(spark, path, layouts.CELLS).replace(
        read_table(spark, folders["odd"], "minute_cells")
    )
    return path


@pytest.fixture
def data(tmp_path):
    """Write an hour of data: a clear monitor, a congested one and a target with no readings."""
    readings = [
        (
            monitor_id,
            parse_utc("2025-03-11 23:30:00") + timedelta(seconds=15 * n),
            base_speed + n % 8,
        )
        for monitor_id, base_speed in (("0005", 41), ("0015", 1))
        for n in range(240)
    ]
    neighbours = [("0005", ["0004", "0005"]), ("0015", ["0015"]), ("0020", ["0020"])]
    return write_tables(tmp_path, speed_readings=readings, target_neighbours=neighbours)


def read_predictions(spark, tmp_path):
    forecasts = Store(spark, f"{tmp_path}/forecasts", layouts.FORECASTS).read()
    return [
        row[1]
        for row in collect_sorted_rows(forecasts.select("target_id", "prediction"))
    ]


def test_published_stream_feeds_sliding_ingest_training_and_forecasts(
    spark, run, tmp_path, data
):
    (tmp_path / "readings").mkdir()
    shutil.copy(table_path(data, "speed_readings"), tmp_path / "readings")
    topic_options = {
        "format": "json",
        "options": f"path={tmp_path / 'topic'}",
        "interval": "once",
    }
    model_options = {
        "neighbours": table_path(data, "target_neighbours"),
        "as_of": "2025-03-12 00:30:20",
    }
    run(
        "live-publish",
        "readings",
        "checkpoint",
        quarantine=tmp_path / "rejected",
        **topic_options,
    )
    run(
        "ingest-sliding",
        "quarantine",
        "checkpoint",
        out=tmp_path / "cells",
        **topic_options,
    )
    run("train", "cells", "models", "report", spacing="scaled", **model_options)
    run("forecast", "cells", "models", "forecasts", **model_options)
    assert read_predictions(spark, tmp_path) == [4, 0, None]


def test_jobs_support_processing_time(spark, run, tmp_path, data):
    topic_options = {"format": "json", "options": f"path={tmp_path / 'topic'}"}
    start_time = resolve_run_time(None)
    run(
        "publish",
        readings=table_path(data, "speed_readings"),
        quarantine=tmp_path / "no",
        **topic_options,
    )
    stream_options = {
        "out": tmp_path / "cells",
        "interval": "once",
        "clock": "processing",
    }
    run("ingest-sliding", "quarantine", "checkpoint", **stream_options, **topic_options)
    run(
        "train",
        "cells",
        "models",
        "report",
        neighbours=table_path(data, "target_neighbours"),
    )
    cells = collect_sorted_rows(read_cells(spark, f"{tmp_path}/cells"))
    assert cells and all(
        abs(cell[1] - start_time) < timedelta(minutes=10) for cell in cells
    )


def test_model_serves_only_its_trained_lag_spacing(spark, run, tmp_path, data):
    model_options = {
        "neighbours": table_path(data, "target_neighbours"),
        "as_of": "2025-03-12 00:30:20",
    }
    run("backfill", "cells", readings=table_path(data, "speed_readings"))
    run("train-horizons", "cells", "models", spacings="300:2", **model_options)
    run("forecast", "cells", "models", "forecasts", **model_options)
    assert read_predictions(spark, tmp_path) == [None, None, None]
    run("train", "cells", "models", "report", **model_options)
    run(
        "forecast", "cells", "models", "forecasts", step=300, horizon=2, **model_options
    )
    assert read_predictions(spark, tmp_path) == [4, 0, None]
    for _ in range(2):
        run("forecast-horizons", "cells", "models", "out", **model_options)
    horizon_forecasts = (
        Store(spark, f"{tmp_path}/out", layouts.OUTLOOKS)
        .read()
        .filter("target_id = '0005'")
    )
    assert collect_sorted_rows(
        horizon_forecasts.select("bucket_ts", "step_seconds", "prediction")
    ) == [
        (parse_utc("00:30:00"), 60, 4),
        (parse_utc("00:35:00"), 300, 4),
    ]


def test_cli_pipeline_produces_forecasts_from_readings(spark, run, tmp_path, data):
    topic_options = {"format": "json", "options": f"path={tmp_path / 'topic'}"}
    model_options = {
        "neighbours": table_path(data, "target_neighbours"),
        "as_of": "2025-03-12 00:30:20",
    }

    readings_path = table_path(data, "speed_readings")
    quarantine_path = tmp_path / "rejected"
    run("publish", readings=readings_path, quarantine=quarantine_path, **topic_options)
    for _ in range(2):
        run(
            "ingest",
            "cells",
            "quarantine",
            "checkpoint",
            interval="once",
            **topic_options,
        )
        run("train", "cells", "models", "report", **model_options)
        run("forecast", "cells", "models", "forecasts", **model_options)

    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "forecasts"), layouts.FORECASTS).read()
    ) == [
        ("0005", parse_utc("00:30:20"), 4, "20250312003020"),
        ("0015", parse_utc("00:30:20"), 0, "20250312003020"),
        ("0020", parse_utc("00:30:20"), None, None),
    ]
    assert ModelStore(spark, str(tmp_path / "models")).registry.read().count() == 2
    files = (
        Store(spark, str(tmp_path / "report"), layouts.ACCURACY_REPORT)
        .read()
        .inputFiles()
    )
    text = "".join(Path(uri.removeprefix("file://")).read_text() for uri in files)
    records = [json.loads(line) for line in text.splitlines()]
    assert sorted(record["target_id"] for record in records) == ["0005", "0015"]
    assert list(records[0]) == [
        "target_id",
        "model_version",
        "n_test",
        "n_correct",
        "accuracy",
    ]


def test_published_and_rejected_counts_sum_to_input_count(
    spark, run, folders, tmp_path
):
    readings_path = table_path(folders["odd"], "speed_readings")
    topic_path = str(tmp_path / "topic")
    run(
        "publish",
        "quarantine",
        readings=readings_path,
        format="parquet",
        options=f"path={topic_path}",
    )
    n_total, n_published, n_rejected = (
        spark.read.parquet(path).count()
        for path in (readings_path, topic_path, str(tmp_path / "quarantine"))
    )
    assert 0 < n_rejected == n_total - n_published


def test_training_registers_only_saved_and_accepted_models_exactly_once(
    spark, folders, cells_path, tmp_path, stop_before_commit
):
    neighbours = read_table(spark, folders["odd"], "target_neighbours")
    models_path = f"{tmp_path}/models"

    def train(as_of, **options):
        run_training(
            cells_path,
            neighbours,
            parse_utc(as_of),
            models_path,
            f"{tmp_path}/report",
            **options,
        )

    def read_versions(table):
        df = (
            getattr(ModelStore(spark, models_path), table)
            .read()
            .filter("target_id = 'stuck'")
        )
        return [row[0][-6:] for row in collect_sorted_rows(df.select("model_version"))]

    train("00:00:00")
    stop_before_commit(f"{models_path}/registry")
    with pytest.raises(InterruptedError):
        train("00:15:00")
    assert (read_versions("saved"), read_versions("registry")) == (
        ["000000", "001500"],
        ["000000"],
    )
    train("00:15:00")
    train("00:30:00", min_accuracy=1.0)
    assert read_versions("saved") == read_versions("registry") == ["000000", "001500"]

    current_models = (
        ModelStore(spark, models_path)
        .load_models(neighbours.filter("target_id = 'stuck'"))
        .collect()
    )
    assert [(model.model_version, model.made_for) for model in current_models] == [
        ("20250312001500", ["stuck", "0001", "halted"])
    ]
    report = Store(spark, f"{tmp_path}/report", layouts.ACCURACY_REPORT).read()
    assert collect_sorted_rows(report.select("model_version").distinct()) == [
        ("20250312003000",)
    ]


def test_promotion_preserves_existing_entries_and_is_idempotent(
    spark, run, folders, tmp_path
):
    saved_models, registry = read_tables(
        spark, folders["odd"], "saved_models", "model_registry"
    )
    saved_models = saved_models.unionByName(
        saved_models.filter("model_path = 'models/0005_20250309120000'").withColumns(
            {"model_path": lit("spare/whole"), "model_version": lit("20250401000000")}
        )
    )
    ModelStore(spark, f"{tmp_path}/models").import_tables(saved_models, registry)
    snapshots = []
    for _ in range(2):
        run(
            "promote",
            "models",
            examples=table_path(folders["odd"], "labelled_examples"),
        )
        snapshots.append(ModelStore(spark, f"{tmp_path}/models").entries())
    assert registry.exceptAll(snapshots[0]).isEmpty()
    assert ("0005", "20250401000000", "spare/whole") in collect_sorted_rows(
        snapshots[0]
    )
    assert collect_sorted_rows(snapshots[0]) == collect_sorted_rows(snapshots[1])


def test_delivery_is_merged_exactly_once_after_failed_commit(
    spark, run, folders, cells_path, stop_before_commit
):
    stop_before_commit(cells_path)
    with pytest.raises(InterruptedError):
        run_merge(
            read_table(spark, folders["odd"], "speed_readings"), cells_path, "march"
        )
    readings_path = table_path(folders["odd"], "speed_readings")
    for _ in range(2):
        run("merge", "cells", readings=readings_path, delivery="march")
    expected = run_sql(folders["odd"], cell_queries.MERGE_ADDITIONAL_READINGS_SQL)
    assert_same_table(read_cells(spark, cells_path), expected)


def test_backfill_preserves_other_partitions_and_is_idempotent(
    spark, run, folders, cells_path
):
    def take_snapshot():
        store = Store(spark, cells_path, layouts.CELLS)
        return sorted(
            store.read(["2025-03-09", "2025-03-10"]).inputFiles()
        ), collect_sorted_rows(store.read())

    snapshots = [take_snapshot()]
    for _ in range(2):
        run("backfill", "cells", readings=table_path(folders["odd"], "speed_readings"))
        snapshots.append(take_snapshot())
    assert snapshots[0][0] == snapshots[1][0]
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_compaction_does_not_lose_or_duplicate_data(
    spark, run, folders, cells_path, stop_before_commit
):
    original_cells = collect_sorted_rows(read_cells(spark, cells_path))
    cutoff = "2025-03-11 12:00:00"
    stop_before_commit(cells_path)
    with pytest.raises(InterruptedError):
        run_compaction(spark, cells_path, cutoff)
    assert collect_sorted_rows(read_cells(spark, cells_path)) == original_cells

    run("compact", "cells", before=cutoff)
    expected = run_sql(folders["odd"], cell_queries.COMPACT_OLD_CELLS_SQL)
    rerun_result = run_compaction(spark, cells_path, cutoff)
    assert_same_table(rerun_result.select(expected.column_names), expected)
    minute_cells = [
        cell for cell in original_cells if cell[1] >= parse_utc(cutoff) and cell[3]
    ]
    assert (
        collect_sorted_rows(
            read_stats(spark, cells_path, cutoff, "2100-01-01 00:00:00")
        )
        == minute_cells
    )
    with pytest.raises(CompactedHoursError, match=cutoff):
        read_cells(spark, cells_path)


def test_writes_to_compacted_hour_do_not_lose_or_duplicate_data(spark, tmp_path):
    path = f"{tmp_path}/cells"
    rejected_path = f"{tmp_path}/refused"
    hour_start = parse_utc("10:00:00")
    minute_cells = [("a", hour_start + timedelta(minutes=n), 50, 1) for n in range(60)]
    Store(spark, path, layouts.CELLS).replace(
        make_df(spark, minute_cells, schemas.CELLS)
    )
    run_compaction(spark, path, parse_utc("11:00:00"))
    timestamps = [hour_start, parse_utc("10:05:00"), parse_utc("11:00:00")]
    readings = make_df(spark, [("a", ts, 10) for ts in timestamps], schemas.READINGS)

    with pytest.raises(CompactedHoursError):
        run_backfill(readings, path)
    with pytest.raises(CompactedHoursError):
        read_stats(spark, path, parse_utc("10:30:00"), parse_utc("10:33:00"))
    assert collect_sorted_rows(run_backfill(readings, path, rejected_path)) == [
        ("a", hour_start, 3000, 60, 3600),
        ("a", timestamps[2], 10, 1, 60),
    ]
    assert collect_sorted_rows(read_cells(spark, rejected_path)) == [
        ("a", ts, 10, 1) for ts in timestamps[:2]
    ]
    run_merge(readings, path, "late")
    assert collect_sorted_rows(run_compaction(spark, path, parse_utc("09:00:00"))) == [
        ("a", hour_start, 3020, 62, 3600),
        ("a", timestamps[2], 20, 2, 60),
    ]


def test_stale_writer_cannot_write_minute_cells_before_compaction_cutoff(
    spark, tmp_path
):
    stale_store = Store(spark, str(tmp_path), layouts.CELLS)
    CellStore(spark, str(tmp_path)).fold(parse_utc("11:00:00"))
    minute_cells = make_df(spark, [("a", parse_utc("10:00:00"), 1, 1)], schemas.CELLS)
    with pytest.raises(FileExistsError):
        stale_store.replace(minute_cells)
    with pytest.raises(Exception, match="closed period"):
        stale_store.upsert(minute_cells)


def test_requests_are_answered_or_quarantined_idempotently(
    spark, run, folders, cells_path, tmp_path
):
    edge_case_dir = folders["odd"]
    tables = read_tables(spark, edge_case_dir, "saved_models", "model_registry")
    ModelStore(spark, f"{tmp_path}/models").import_tables(*tables)
    inputs = {
        "neighbours": table_path(edge_case_dir, "target_neighbours"),
        "requests": table_path(edge_case_dir, "forecast_requests"),
    }
    snapshots = []
    for _ in range(2):
        run("answer", "cells", "models", "forecasts", "quarantine", **inputs)
        forecasts = Store(spark, f"{tmp_path}/forecasts", layouts.FORECASTS).read()
        rejected = Store(
            spark, f"{tmp_path}/quarantine", layouts.REJECTED_REQUESTS
        ).read()
        snapshots.append(
            (collect_sorted_rows(forecasts), collect_sorted_rows(rejected))
        )
    assert snapshots[0] == snapshots[1]
    answered_keys = {(row[0], f"{row[1]:%Y-%m-%d %H:%M:%S}") for row in snapshots[0][0]}
    requests = collect_sorted_rows(
        read_table(spark, edge_case_dir, "forecast_requests")
    )
    assert snapshots[0][1] == [
        request for request in requests if request[1:] not in answered_keys
    ]


def test_dump_import_export_round_trip(spark, run, folders, tmp_path):
    dump_path = table_path(folders["odd"], "cell_dump")
    run("import-dump", "cells", "forecasts", "models", "quarantine", dump=dump_path)
    run("export-cells", "out", cells=table_path(folders["odd"], "minute_cells"))
    run("export-cells", "cells", "out")

    cells = run_sql(folders["odd"], exchange_queries.IMPORT_CELL_DUMP_SQL)
    assert (
        Store(spark, f"{tmp_path}/out", layouts.HASH_ROWS).read().count()
        == cells.num_rows
    )
    quarantined = collect_sorted_rows(
        Store(spark, f"{tmp_path}/quarantine", layouts.DUMP_QUARANTINE).read()
    )
    assert {"model", "20250229_0005"} <= {row[0] for row in quarantined}
    assert ("20250306_0005", "0000", "90-2") not in {row[:3] for row in quarantined}

    run("export-forecasts", "forecasts", "out")
    exported = collect_sorted_rows(
        Store(spark, f"{tmp_path}/out", layouts.HASH_ROWS).read()
    )
    assert exported and set(exported) <= {row[:3] for row in quarantined}


def test_imported_mllib_model_matches_original_predictions(
    spark, run, folders, tmp_path
):
    flat_weights = np.random.default_rng(1).normal(size=10 * 15)
    model = LogisticRegressionModel(
        flat_weights, intercept=0.0, numFeatures=15, numClasses=11
    )
    model_path = f"{tmp_path}/mllib/0005_20250306225200"
    model.save(spark.sparkContext, model_path)
    input_dir = write_tables(
        tmp_path, cell_dump=[("model", "0005", model_path, parse_utc("00:00:00"))]
    )
    dump_path = table_path(input_dir, "cell_dump")
    neighbours_path = table_path(folders["odd"], "target_neighbours")
    run("import-models", "mllib", "models", neighbours=neighbours_path)
    run("import-dump", "cells", "forecasts", "models", "quarantine", dump=dump_path)

    examples = read_table(spark, folders["odd"], "labelled_examples")
    imported_models = ModelStore(spark, f"{tmp_path}/models").load_models()
    scored = predict_levels(examples, imported_models, "inner").collect()
    assert len(scored) == 60
    assert all(row.prediction == model.predict(row.features) for row in scored)


STREAM_JOBS = {
    "ingest-sliding": (layouts.HASH_ROWS, ["out", "quarantine"]),
    "ingest-punctual": (layouts.CELLS, ["cells", "quarantine", "off_time"]),
    "ingest-distinct": (layouts.DISTINCT_CELLS, ["cells", "quarantine"]),
    "live-windows": (layouts.WINDOWS, ["out", "readings"]),
    "live-board": (layouts.MONITOR_BOARD, ["out", "readings"]),
    "live-changes": (layouts.STATUS_CHANGES, ["out", "readings"]),
    "live-sessions": (layouts.SESSIONS, ["out", "readings"]),
    "live-forecasts": (
        layouts.LIVE_FORECASTS,
        ["out", "readings", "neighbours", "models"],
    ),
    "live-outcomes": (layouts.FORECAST_OUTCOMES, ["out", "readings", "forecasts"]),
}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_runs_from_cli(spark, run, folders, tmp_path, job):
    source_tables = {
        "topic": "monitor_messages",
        "readings": "speed_readings",
        "neighbours": "target_neighbours",
        "forecasts": "stored_forecasts",
    }
    for source_dir, table in source_tables.items():
        (tmp_path / source_dir).mkdir()
        shutil.copy(table_path(folders["odd"], table), tmp_path / source_dir)
    layout, folder_names = STREAM_JOBS[job]
    if "models" in folder_names:
        tables = read_tables(spark, folders["odd"], "saved_models", "model_registry")
        ModelStore(spark, f"{tmp_path}/models").import_tables(*tables)
    topic_options = {"format": "parquet", "options": f"path={tmp_path}/topic"}
    run(
        job,
        *folder_names,
        "checkpoint",
        interval="once",
        **({} if "readings" in folder_names else topic_options),
    )
    assert not Store(spark, f"{tmp_path}/{folder_names[0]}", layout).read().isEmpty()


def test_query_job_writes_result_to_output_folder(spark, run, folders, tmp_path):
    run("query", "out", name="minute_congestion_levels", data=folders["odd"])
    expected = run_sql(folders["odd"], cell_queries.MINUTE_CONGESTION_LEVELS_SQL)
    assert_same_table(spark.read.parquet(f"{tmp_path}/out"), expected)
    with pytest.raises(SystemExit, match="unknown query"):
        run("query", name="nothing", data=folders["odd"])
