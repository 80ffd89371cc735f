"""Test queries on small synthetic inputs against hand-computed results."""

import math

import pytest

from roadflow.plans.catalog import all_queries
from tests.support import parse_utc, collect_sorted_rows, write_tables

EARLY = "20250310000000"
LATE = "20250312000500"
LATEST = "20250312001000"


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted_rows(
            all_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def build_constant_level_weights(level):
    """Build weights that favour the given level for any three input speeds."""
    return [[float(row == level)] * 3 for row in range(11)]


def build_model_row(target_id, version, level, neighbours=None):
    return (
        f"{target_id}/{version}",
        target_id,
        version,
        neighbours or [target_id],
        build_constant_level_weights(level),
    )


def build_registry_entry(target_id, version):
    return target_id, version, f"{target_id}/{version}"


def test_decodes_only_top_level_json_keys_including_escaped_keys(ask):
    cases = {
        '{"monitor_id":{"speed":5},"speed":"7"}': ('{"speed":5}', 7, None),
        '{"monitor_id":[{"monitor_id":1}],"speed":8}': ('[{"monitor_id":1}]', 8, None),
        r'{"monitor_id":"a","sp\u0065ed":-0}': (None, None, "bad_speed"),
        r'{"monitor\u005Fid":1.50,"speed":9}': ("1.50", 9, None),
        r'{"monitor_id":"\"speed\":1}","speed":9}': ('"speed":1}', 9, None),
    }
    messages = [
        (n, parse_utc("00:00:00"), parse_utc("00:00:00"), payload)
        for n, payload in enumerate(cases)
    ]
    assert [row[2:] for row in ask("decode_messages", monitor_messages=messages)] == [
        *cases.values()
    ]


def test_feed_quality(ask):
    payload_1 = '{"monitor_id":"1","speed":"5"}'
    payload_2 = '{"monitor_id":"2","speed":"5"}'
    messages = [
        (1, parse_utc("00:00:10"), parse_utc("00:00:11"), payload_1),
        (2, parse_utc("00:00:10"), parse_utc("00:00:12"), payload_1),
        (3, parse_utc("00:05:00"), parse_utc("00:00:13"), payload_2),
        (4, parse_utc("00:00:10"), parse_utc("00:00:14"), "not a reading"),
        (5, parse_utc("00:00:10"), parse_utc("00:02:10"), payload_1),
        (6, parse_utc("00:00:10"), parse_utc("00:02:11"), payload_2),
    ]
    assert ask("feed_quality_report", monitor_messages=messages) == [
        (parse_utc("00:00:00"), 4, 3, 2, 0, 1, 1),
        (parse_utc("00:02:00"), 2, 2, 2, 1, 0, 1),
    ]


def test_correction_updates_label_and_dependent_lag_features(ask):
    stored_cells = [
        ("a", parse_utc(f"00:0{minute}:00"), 50, 1) for minute in (0, 1, 5, 9)
    ]
    readings = [
        ("a", parse_utc("00:00:30"), 20),
        ("a", parse_utc("00:05:30"), 50),
        ("a", parse_utc("00:06:30"), 70),
    ]
    tables = {"minute_cells": stored_cells, "speed_readings": readings}
    assert ask(
        "refresh_changed_examples", target_neighbours=[("a", ["a"])], **tables
    ) == [
        ("a", parse_utc("00:00:00"), [-1, -1, -1], 2, "changed"),
        ("a", parse_utc("00:01:00"), [-1, -1, 20], 5, "changed"),
        ("a", parse_utc("00:06:00"), [-1, -1, 50], 7, "inserted"),
        ("a", parse_utc("00:09:00"), [70, -1, -1], 5, "changed"),
    ]


def test_replayed_request_uses_point_in_time_model(ask):
    request_times = [
        "2025-03-09 23:59:59",
        "2025-03-12 00:04:59",
        "2025-03-12 00:05:00",
    ]
    assert ask(
        "replay_requests_point_in_time",
        forecast_requests=[
            (n, "a", ts) for n, ts in enumerate([*request_times, "2025-03-12 00:10:00"])
        ],
        minute_cells=[("a", parse_utc("00:03:00"), 50, 1)],
        target_neighbours=[("a", ["a"])],
        saved_models=[
            build_model_row("a", EARLY, 2),
            build_model_row("a", LATE, 7),
            build_model_row("a", LATEST, 9, ["b"]),
        ],
        model_registry=[
            build_registry_entry("a", version) for version in (LATEST, EARLY, LATE)
        ],
    ) == [
        (0, "a", None, None),
        (1, "a", EARLY, 2),
        (2, "a", LATE, 7),
        (3, "a", LATEST, None),
    ]


def test_model_versions_rank_by_accuracy_then_recency(ask):
    examples = [
        (n, "a", parse_utc("00:00:00"), [1.0, 0.0, 0.0], label)
        for n, label in enumerate([3, 3, 3, 5])
    ]
    models = [
        build_model_row("a", EARLY, 3),
        build_model_row("a", LATE, 3),
        build_model_row("a", LATEST, 5),
    ]
    misclassified_log_loss = math.log(math.e + 10)
    assert ask(
        "rank_model_versions", saved_models=models, labelled_examples=examples
    ) == [
        ("a", EARLY, 4, 0.75, pytest.approx(misclassified_log_loss - 0.75), 2),
        ("a", LATE, 4, 0.75, pytest.approx(misclassified_log_loss - 0.75), 1),
        ("a", LATEST, 4, 0.25, pytest.approx(misclassified_log_loss - 0.25), 3),
    ]


def test_current_models_reports_each_serving_status(ask):
    statuses = ["broken", "missing", "ok", "stale", "unregistered"]
    truncated_model = (
        *build_model_row("broken", LATE, 1)[:4],
        build_constant_level_weights(1)[:10],
    )
    stale_model = build_model_row("stale", LATE, 1, ["x"])
    models = [
        truncated_model,
        build_model_row("missing", EARLY, 1),
        build_model_row("ok", LATE, 1),
        stale_model,
    ]
    registry = [build_registry_entry(status, LATE) for status in statuses[:4]] * 2 + [
        build_registry_entry("missing", EARLY)
    ]
    tables = {"saved_models": models, "model_registry": registry}
    rows = ask(
        "current_models",
        target_neighbours=[(status, [status]) for status in statuses],
        **tables,
    )
    assert [(row[1], row[-1]) for row in rows] == list(zip([1, 2, 1, 1, 0], statuses))


def test_last_window_error_metrics(ask):
    readings = [
        ("a", parse_utc("00:00:05"), 80),
        ("a", parse_utc("00:00:35"), 20),
        ("a", parse_utc("00:01:55"), 60),
    ]
    assert ask("last_window_error", speed_readings=readings) == [
        ("a", 2, 2, 1, 1, 1, 2 / 3)
    ]


def test_level_drift_is_total_variation_distance(ask):
    examples = [
        (n, "a", parse_utc("00:00:00"), [], label)
        for n, label in enumerate([1, 1, 1, 2])
    ]
    minute_totals = [(15, 1), (90, 1), (0, 0)]
    cells = [
        ("a", parse_utc(f"00:0{minute}:00"), *totals)
        for minute, totals in enumerate(minute_totals)
    ]
    rows = ask("level_drift", labelled_examples=examples, minute_cells=cells)
    assert rows == [("a", 4, 2, 0.5, 0.5)]


def test_forecast_accuracy_counts_hits_missed_congestion_and_false_alarms(ask):
    cells = [("a", parse_utc("00:00:00"), 25, 1), ("a", parse_utc("00:01:00"), 80, 2)]
    predictions = {
        "00:00:00": 2,
        "00:00:59": 4,
        "00:01:00": 3,
        "00:01:30": None,
        "00:02:00": 5,
    }
    forecasts = [("a", parse_utc(time), level) for time, level in predictions.items()]
    assert ask(
        "stored_forecast_accuracy", stored_forecasts=forecasts, minute_cells=cells
    ) == [("a", parse_utc("00:00:00").date(), 5, 3, 1, 1, 1, 1.0)]
