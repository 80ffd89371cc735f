"""Test that task and shuffle sizes stay bounded as the stored history grows."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, input_file_name, spark_partition_id, when

from roadflow.jobs import training
from roadflow.learning.per_target import train_models, train_on_panels
from roadflow.operators import series
from roadflow.operators.cells import with_mean_speed
from roadflow.operators.features import build_history_panels, explode_examples
from roadflow.plans.training import walk_forward_retraining
from roadflow.plans.workspace import Workspace
from roadflow.session import materialize
from roadflow.sources import layouts, store
from roadflow.sources.cell_store import CellStore
from roadflow.sources.tables import read_tables
from roadflow.streaming.runner import accumulate
from tests.brute_force import MINUTE
from tests.support import parse_utc, collect_sorted_rows, write_tables

START = parse_utc("2025-03-10 00:00:00")
N_MINUTES = 26 * 60
MONITORS = ["a", "b", "c"]
N_CELLS = N_MINUTES * len(MONITORS)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Return a dataset directory where every monitor is a target with one cell per minute."""
    cells = [
        (monitor_id, START + minute * MINUTE, (7 * minute + 31 * index) % 120, 1)
        for index, monitor_id in enumerate(MONITORS)
        for minute in range(N_MINUTES)
    ]
    neighbours = [(monitor_id, MONITORS) for monitor_id in MONITORS]
    folder = tmp_path_factory.mktemp("history")
    return write_tables(folder, minute_cells=cells, target_neighbours=neighbours)


@pytest.fixture
def network(spark, history):
    return read_tables(spark, history, "minute_cells", "target_neighbours")


def count_rows_per_file(df):
    return Counter(name for (name,) in df.select(input_file_name()).collect()).values()


def test_hourly_retraining_does_not_shuffle_feature_vectors(spark, history, capsys):
    models = walk_forward_retraining(spark, history)
    models.explain()
    assert " features" not in capsys.readouterr().out.split("Exchange", 1)[1]
    hours = [START + minute * MINUTE for minute in range(60, N_MINUTES, 60)]
    expected = [(monitor_id, hour, 60, 60) for monitor_id in MONITORS for hour in hours]
    assert [row[:4] for row in collect_sorted_rows(models)] == expected


def test_example_backfill_limits_rows_per_file(network, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "EXAMPLES_PER_WRITE_TASK", 100)
    row_counts = count_rows_per_file(
        training.run_example_backfill(*network, str(tmp_path / "examples"))
    )
    assert sum(row_counts) == N_CELLS and max(row_counts) < 500


def test_filtered_speed_arrays_have_bounded_partition_sizes(network, monkeypatch):
    monkeypatch.setattr(series, "CELLS_PER_TASK", 100)
    cells, _ = network
    bucket_masks = series.build_bucket_masks(cells, "monitor_id")
    speed_arrays = series.build_speed_arrays(with_mean_speed(cells), only=bucket_masks)
    row_counts = Counter(speed_arrays.select(spark_partition_id()).collect()).values()
    assert sum(row_counts) * 60 == N_CELLS and max(row_counts) * 60 < 500


def test_panel_training_matches_example_training_without_shuffling_features(
    network, capsys
):
    panels = materialize(build_history_panels(*network))
    models = train_on_panels(panels)
    models.explain()
    assert " features" not in capsys.readouterr().out.split("Exchange", 1)[1]
    assert collect_sorted_rows(models) == collect_sorted_rows(
        train_models(explode_examples(panels))
    )


def test_training_uses_all_panels_when_target_exceeds_task_limit(network):
    panels = materialize(
        build_history_panels(*network).filter("target_id = 'a' OR block % 2 = 0")
    )
    models = train_on_panels(panels, max_iterations=1, max_examples_per_task=1_000)
    train_counts = models.filter("size(weights) = 11").select("target_id", "n_train")
    assert collect_sorted_rows(train_counts) == [
        ("a", N_MINUTES),
        ("b", N_MINUTES // 2),
        ("c", N_MINUTES // 2),
    ]


def test_loading_single_file_table_limits_rows_per_file(
    spark, history, network, monkeypatch
):
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    cells = CellStore(
        spark, Workspace(spark, history, "load").copy_cell_store()
    ).read_minutes()
    assert collect_sorted_rows(cells) == collect_sorted_rows(
        network[0].select(cells.columns)
    )
    assert max(count_rows_per_file(cells)) < 500


def test_rollup_limits_rows_per_file(spark, history, monkeypatch):
    cell_store = CellStore(spark, Workspace(spark, history, "fold").copy_cell_store())
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    cell_store.fold(START + 60 * MINUTE)
    row_counts = count_rows_per_file(cell_store.read())
    assert sum(row_counts) == N_CELLS - 59 * len(MONITORS) and max(row_counts) < 500


def test_adding_large_batch_limits_rows_per_file(spark, history, network, monkeypatch):
    cell_store = CellStore(spark, Workspace(spark, history, "add").copy_cell_store())
    initial_version = cell_store.version
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    cell_store.add(network[0], store.IdempotencyKey("delivery"))
    doubled = network[0].selectExpr(
        "monitor_id", "bucket_ts", "2 * speed_sum", "2 * car_count"
    )
    assert collect_sorted_rows(cell_store.read_minutes()) == collect_sorted_rows(
        doubled
    )
    assert (
        max(count_rows_per_file(cell_store.read_changed_since(initial_version))) < 500
    )


def test_merge_on_read_without_broadcast_limits_partition_size(
    spark, history, network, monkeypatch
):
    cell_store = CellStore(spark, Workspace(spark, history, "read").copy_cell_store())
    is_changed = expr("monitor_id = 'a' AND speed_sum < 20")
    expected = network[0].withColumn("car_count", when(is_changed, 7).otherwise(1))
    cell_store.replace_minutes(expected.filter(is_changed))
    monkeypatch.setattr(store, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    merged = cell_store.read_minutes()
    assert collect_sorted_rows(merged) == collect_sorted_rows(expected)
    assert max(Counter(merged.select(spark_partition_id()).collect()).values()) < 500


def test_merge_on_read_does_not_shuffle_after_anti_join(
    spark, history, network, monkeypatch, capsys
):
    cell_store = CellStore(
        spark, Workspace(spark, history, "shuffle").copy_cell_store()
    )
    cell_store.replace_minutes(network[0].filter("monitor_id = 'a'"))
    monkeypatch.setattr(store, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    cell_store.read_minutes().explain()
    post_join_plan, _ = capsys.readouterr().out.split("LeftAnti")
    assert "Exchange" not in post_join_plan


def test_accumulating_large_batch_limits_rows_per_file(
    spark, network, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 300)
    totals_store = store.Store(spark, f"{tmp_path}/totals", layouts.CELLS)
    cell_store = CellStore(spark, f"{tmp_path}/cells")
    accumulate(totals_store, network[0], store.IdempotencyKey("feed", 0))
    cell_store.replace_minutes(
        accumulate(totals_store, network[0], store.IdempotencyKey("feed", 1))
    )
    replayed = accumulate(totals_store, network[0], store.IdempotencyKey("feed", 1))
    doubled = network[0].selectExpr(
        "monitor_id", "bucket_ts", "2 * speed_sum", "2 * car_count"
    )
    assert (
        collect_sorted_rows(cell_store.read_minutes())
        == collect_sorted_rows(replayed)
        == collect_sorted_rows(doubled)
    )
    assert max(count_rows_per_file(totals_store.read_changed_since(1))) < 500
    assert max(count_rows_per_file(cell_store.read())) < 500
