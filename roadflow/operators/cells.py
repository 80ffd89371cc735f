"""Speed aggregates (cells) per monitor and time bucket.

Cells store a sum and a count rather than a mean so that they can be merged. Every aggregate here
uses partial aggregation before the shuffle, so even a high-volume monitor contributes only one row
per task and bucket.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from roadflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    floor_time,
    add_seconds,
)
from roadflow.functions.speed import (
    congestion_status,
    is_congested,
    mean_speed,
    speed_level,
)
from roadflow.operators.skew import hint_sort_merge

CELL_KEY = ["monitor_id", "bucket_ts"]
GRAINS = {"quarter_hour": QUARTER_HOUR, "hour": HOUR, "day": DAY}


def reading_aggregates() -> list[Column]:
    """Return the expressions that aggregate readings into a cell."""
    return [F.sum("speed").alias("speed_sum"), count("speed").alias("car_count")]


def cell_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge cells."""
    return sum_columns("speed_sum", "car_count")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def bucket_speed_stats(readings: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Aggregate batch or streaming readings into a cell per monitor and ``step_seconds`` bucket."""
    bucketed = readings.withColumn("bucket_ts", floor_time("ts", step_seconds))
    return bucketed.groupBy(CELL_KEY).agg(*reading_aggregates())


def sliding_speed_stats(
    readings: DataFrame, length_seconds: int = 20, slide_seconds: int = 10
) -> DataFrame:
    """Compute totals per monitor over windows that start at every multiple of ``slide_seconds``."""
    per_minute = _aggregate_windows_by_minute(readings, length_seconds, slide_seconds)
    first_end_offset = (
        f"pmod({length_seconds} - unix_seconds(bucket_ts), {slide_seconds})"
    )
    window_end = add_seconds(
        "bucket_ts", expr(f"{first_end_offset} + slot * {slide_seconds}")
    )
    windows = per_minute.select("*", posexplode("windows").alias("slot", "totals"))
    return drop_empty_cells(
        windows.withColumn("window_end", window_end).select(
            "monitor_id",
            add_seconds("window_end", -length_seconds).alias("window_start"),
            "window_end",
            "totals.*",
        )
    )


def last_window_per_minute(windows: DataFrame) -> DataFrame:
    """Return one cell per monitor and minute, taken from the last window ending in that minute."""
    return windows.groupBy(
        "monitor_id", floor_time("window_end").alias("bucket_ts")
    ).agg(
        max_by("speed_sum", "window_end").alias("speed_sum"),
        max_by("car_count", "window_end").alias("car_count"),
    )


def last_window_cells(
    readings: DataFrame, length_seconds: int = 20, slide_seconds: int = 10
) -> DataFrame:
    """Combine :func:`sliding_speed_stats` and :func:`last_window_per_minute` in one aggregation."""
    return last_windows(readings, length_seconds, slide_seconds).drop("slot")


def last_windows(
    readings: DataFrame, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Return :func:`last_window_cells` with ``slot``, each window's index within its minute."""
    when_clauses = " ".join(
        f"WHEN windows[{i}].car_count > 0 THEN struct({i} AS slot, windows[{i}] AS totals)"
        for i in reversed(range(math.ceil(MINUTE / slide_seconds)))
    )
    per_minute = _aggregate_windows_by_minute(readings, length_seconds, slide_seconds)
    latest = per_minute.withColumn("last", expr(f"CASE {when_clauses} END"))
    return latest.select(*CELL_KEY, "last.totals.*", "last.slot")


def add_to_last_windows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the :func:`last_windows` rows to upsert for new readings.

    A later window replaces the stored one, the same window adds to its totals, and an earlier
    window is dropped.
    """
    existing = stored.select(
        *CELL_KEY, struct("slot", "speed_sum", "car_count").alias("stored")
    )
    totals = [
        f"{name} + if(slot = stored.slot, stored.{name}, 0) AS {name}"
        for name in ("speed_sum", "car_count")
    ]
    joined = fresh.join(hint_sort_merge(existing), CELL_KEY, "left")
    return joined.filter("slot >= coalesce(stored.slot, 0)").selectExpr(
        *CELL_KEY, *totals, "slot"
    )


def drop_empty_cells(cells: DataFrame) -> DataFrame:
    """Keep only the cells or windows with at least one vehicle."""
    return cells.filter(col("car_count") > 0)


def with_mean_speed(cells: DataFrame) -> DataFrame:
    """Drop empty cells and add ``avg_speed``."""
    return drop_empty_cells(cells).withColumn("avg_speed", mean_speed())


def with_speed_level(cells: DataFrame) -> DataFrame:
    """Drop empty cells and add ``avg_speed`` and ``speed_level``."""
    return with_mean_speed(cells).withColumn("speed_level", speed_level("avg_speed"))


def with_status(cells: DataFrame) -> DataFrame:
    """Drop empty cells and add ``avg_speed``, ``speed_level`` and ``status``."""
    return with_speed_level(cells).withColumn(
        "status", congestion_status("speed_level")
    )


def coarsen_cells(cells: DataFrame, step_seconds: int) -> DataFrame:
    """Merge the non-empty cells into buckets of ``step_seconds``."""
    bucket = floor_time("bucket_ts", step_seconds).alias("bucket_ts")
    return drop_empty_cells(cells).groupBy("monitor_id", bucket).agg(*cell_aggregates())


def add_to_stored(
    increments: DataFrame,
    stored: DataFrame,
    measures: Sequence[str] = ("speed_sum", "car_count"),
    key: Sequence[str] = tuple(CELL_KEY),
) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding their ``stored`` measures."""
    existing = stored.select(
        *key, *[col(name).alias(f"stored_{name}") for name in measures]
    )
    totals = [
        (col(name) + zeroifnull(f"stored_{name}")).alias(name) for name in measures
    ]
    return increments.join(hint_sort_merge(existing), list(key), "left").select(
        *key, *totals
    )


def compare_cells(cells: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``outcome``: ``inserted``, ``replaced`` or ``unchanged`` relative to ``previous``."""
    existing = previous.withColumnsRenamed(
        {"speed_sum": "old_sum", "car_count": "old_count"}
    )
    is_equal = (col("speed_sum") == col("old_sum")) & (
        col("car_count") == col("old_count")
    )
    outcome = (
        when(is_equal, "unchanged").when(~is_equal, "replaced").otherwise("inserted")
    )
    joined = cells.join(hint_sort_merge(existing), CELL_KEY, "left")
    return joined.select(*cells.columns, outcome.alias("outcome"))


def compact_old_cells(cells: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop empty cells and merge those before ``cutoff`` into hours, marked by ``step_seconds``."""
    is_old = col("bucket_ts") < lit(cutoff)
    hourly = coarsen_cells(cells.filter(is_old), HOUR).withColumn(
        "step_seconds", lit(HOUR)
    )
    return hourly.unionByName(
        drop_empty_cells(cells.filter(~is_old)), allowMissingColumns=True
    )


def with_grains(quarter_hourly: DataFrame) -> DataFrame:
    """Explode each quarter-hour row into one row per ``grain``, with its ``period_start``."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("quarter", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return quarter_hourly.select("*", inline(array(*periods))).drop("quarter")


def roll_up(cells: DataFrame) -> DataFrame:
    """Compute quarter-hourly, hourly and daily totals per monitor in one pass over the cells."""
    quarter_hourly = (
        with_mean_speed(cells)
        .groupBy("monitor_id", floor_time("bucket_ts", QUARTER_HOUR).alias("quarter"))
        .agg(
            *cell_aggregates(),
            count("*").alias("n_minutes"),
            count_if(is_congested("avg_speed")).alias("n_congested"),
        )
    )
    key = ["monitor_id", "grain", "period_start"]
    totals = ["speed_sum", "car_count"]
    counts = ["n_minutes", "n_congested"]
    periods = (
        with_grains(quarter_hourly).groupBy(key).agg(*sum_columns(*totals, *counts))
    )
    return with_speed_level(periods).select(
        *key, *totals, "avg_speed", "speed_level", *counts
    )


def _aggregate_windows_by_minute(
    readings: DataFrame, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Return the totals of the ``windows`` ending in each minute, per monitor and earliest first.

    Using one row per minute instead of one per window reduces the shuffled rows by a factor of the
    number of windows per minute.
    """
    window = F.window("ts", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    windowed = readings.withColumn("window", window).select(
        "monitor_id",
        "speed",
        floor_time("window.end").alias("bucket_ts"),
        expr(f"pmod(unix_seconds(window.end), {MINUTE}) DIV {slide_seconds} AS slot"),
    )
    totals = ", ".join(
        f"struct(sum(if(slot = {i}, speed, 0)) AS speed_sum, count_if(slot = {i}) AS car_count)"
        for i in range(math.ceil(MINUTE / slide_seconds))
    )
    return windowed.groupBy(CELL_KEY).agg(expr(f"array({totals}) AS windows"))
