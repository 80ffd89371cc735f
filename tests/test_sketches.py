"""Test sketch-based estimates against exact counts and ranks."""

from collections import Counter
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import expr, lit

from roadflow.functions.clock import get_bucket_start
from roadflow.operators import sketches
from roadflow.operators.cells import GRAINS
from tests.brute_force import group_by, table
from tests.support import parse_utc, query, collect_sorted_rows


def assert_near_rank(estimate, values, quantile, rank_error):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values)
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values)


def load_timestamped_readings(folder):
    rows = table(folder, "speed_readings")
    return [row for row in rows if row["monitor_id"] is not None and row["ts"]]


@query("approx_speed_percentiles", "odd", "sample")
def test_speed_percentiles(result, folders, folder):
    valid_rows = [
        row
        for row in load_timestamped_readings(folders[folder])
        if row["speed"] is not None
    ]
    valid_rows = [row for row in valid_rows if row["speed"] >= 0]
    groups = group_by(
        valid_rows, lambda row: (row["monitor_id"], get_bucket_start(row["ts"], 3600))
    )
    for monitor_id, hour, car_count, *estimates in collect_sorted_rows(result):
        speeds = [row["speed"] for row in groups.pop((monitor_id, hour))]
        assert car_count == len(speeds)
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.15, 0.5, 0.85)):
            assert_near_rank(estimate, speeds, quantile, 0.01)
    assert not groups


@query("approx_arrival_delays", "odd", "sample")
def test_arrival_delays(result, folders, folder):
    timestamped_rows = [
        row for row in table(folders[folder], "monitor_messages") if row["ts"]
    ]
    groups = group_by(
        timestamped_rows, lambda row: get_bucket_start(row["arrived_at"], 900)
    )
    for period, n_messages, p50, p99, max_delay in collect_sorted_rows(result):
        messages = groups.pop(period)
        delays = [
            (row["arrived_at"] - row["ts"]) // timedelta(milliseconds=1)
            for row in messages
        ]
        assert (n_messages, max_delay) == (len(delays), max(delays))
        assert_near_rank(p50, delays, 0.5, 0.002)
        assert_near_rank(p99, delays, 0.99, 0.002)
    assert not groups


@query("approx_congested_monitors", "odd", "sample")
def test_distinct_monitors(result, folders, folder):
    cells = [
        cell for cell in table(folders[folder], "minute_cells") if cell["car_count"]
    ]
    groups = {}
    for grain, seconds in GRAINS.items():
        groups |= group_by(
            cells, lambda cell: (grain, get_bucket_start(cell["bucket_ts"], seconds))
        )
    for grain, period, n_cells, *estimates in collect_sorted_rows(result):
        reported = groups.pop((grain, period))
        congested = [
            cell for cell in reported if cell["speed_sum"] < 40 * cell["car_count"]
        ]
        assert n_cells == len(reported)
        for estimate, subset in zip(estimates, (reported, congested)):
            exact = len({cell["monitor_id"] for cell in subset})
            assert abs(estimate - exact) <= 0.05 * exact
    assert not groups


@query("approx_busiest_monitors", "odd", "sample")
def test_busiest_monitors(result, folders, folder):
    results_by_hour = group_by(collect_sorted_rows(result), lambda row: row[0])
    readings_by_hour = group_by(
        load_timestamped_readings(folders[folder]),
        lambda row: get_bucket_start(row["ts"], 3600),
    )
    assert results_by_hour.keys() <= readings_by_hour.keys()
    for hour, readings in readings_by_hour.items():
        counts, total = Counter(row["monitor_id"] for row in readings), len(readings)
        frequent_ids = {
            monitor_id for monitor_id, count in counts.items() if count >= 0.01 * total
        }
        assert frequent_ids <= {row[1] for row in results_by_hour[hour]}
        for _, monitor_id, n_total, estimate in results_by_hour[hour]:
            assert n_total == total
            assert (
                abs(estimate - counts[monitor_id])
                <= 0.005 * total
                <= counts[monitor_id]
            )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    monitor_expr = "CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 250 = 1 THEN 'calm' ELSE string(id) END"
    df = spark.range(200_000).select(
        expr(monitor_expr).alias("monitor_id"), lit(parse_utc("00:00:00"))
    )
    (busiest,) = sketches.find_frequent_monitors(df.toDF("monitor_id", "ts")).collect()
    assert busiest.monitor_id == "busy"
    assert abs(busiest.n_estimate - 2_000) <= 1_000

    minutes_df = df.toDF("monitor_id", "bucket_ts")
    cells_df = minutes_df.selectExpr("*", "50 AS speed_sum", "1 AS car_count")
    for period in sketches.estimate_distinct_monitors(cells_df).collect():
        assert abs(period.n_reporting - 197_202) <= 0.05 * 197_202
        assert period.n_congested == 0
