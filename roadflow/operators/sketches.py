"""Approximate aggregates using fixed-size sketches that merge across tasks at any group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from roadflow.functions.clock import HOUR, QUARTER_HOUR, floor_time
from roadflow.functions.speed import is_congested
from roadflow.operators.cells import sum_columns, with_grains, with_mean_speed
from roadflow.operators.readings import delay_micros


def estimate_speed_percentiles(
    readings: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of vehicle speed per monitor and hour."""
    percentiles = percentile_approx(
        "speed", [0.15, 0.5, 0.85], math.ceil(1 / rank_error)
    )
    return readings.groupBy(
        "monitor_id", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("car_count"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p15", "p50", "p85"])],
    )


def estimate_arrival_delays(
    messages: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate p50/p99 and exact max delay in ms per quarter hour of arrival time."""
    micros = delay_micros()
    millis = call_function("div", micros - pmod(micros, lit(1000)), lit(1000))
    percentiles = percentile_approx("delay_ms", [0.5, 0.99], math.ceil(1 / rank_error))
    return (
        messages.filter(F.col("ts").isNotNull())
        .withColumn("delay_ms", millis)
        .groupBy(floor_time("arrived_at", QUARTER_HOUR).alias("period_start"))
        .agg(
            count("*").alias("n_messages"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p99_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
    )


def estimate_distinct_monitors(cells: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct reporting and congested monitor counts per quarter hour, hour and day.

    HyperLogLog sketches are built per quarter hour and merged for the coarser grains. With 2**14
    buckets their standard error is 0.8%. Ids are hashed first, as sketches ignore empty strings.
    """
    monitor_hash = xxhash64("monitor_id")
    sketch_inputs = {
        "n_reporting": monitor_hash,
        "n_congested": when(is_congested("avg_speed"), monitor_hash),
    }
    sketches = (
        with_mean_speed(cells)
        .groupBy(floor_time("bucket_ts", QUARTER_HOUR).alias("quarter"))
        .agg(
            count("*").alias("n_cells"),
            *[
                hll_sketch_agg(col, lg_config_k).alias(name)
                for name, col in sketch_inputs.items()
            ],
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    ]
    periods = with_grains(sketches).groupBy("grain", "period_start")
    return periods.agg(*sum_columns("n_cells"), *estimates)


def find_frequent_monitors(readings: DataFrame, support: float = 0.01) -> DataFrame:
    """Find the monitors whose fraction of an hour's rows is at least ``support``.

    False positives are possible, but none below half of ``support``. A frequent-items sketch with
    ``m`` counters has an error of at most ``3.5 / m`` of the rows. It is sized to keep the error
    under a quarter of ``support``, and the threshold is set at three quarters of ``support``.
    """
    top_k = math.ceil(2 / support)
    n_counters = math.ceil(16 / support)
    sketch = expr(f"approx_top_k(monitor_id, {top_k}, {n_counters})")
    return (
        readings.dropna(subset=["monitor_id", "ts"])
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("n_total"), sketch.alias("frequent"))
        .select(
            "hour_start",
            "n_total",
            inline("frequent").alias("monitor_id", "n_estimate"),
        )
        .filter(F.col("n_estimate") >= F.col("n_total") * 0.75 * support)
        .select("hour_start", "monitor_id", "n_total", "n_estimate")
    )
