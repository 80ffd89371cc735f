"""Queries that aggregate readings into cells, and that read and maintain the cell store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.clock import MINUTE, utc, utc_day
from roadflow.jobs.maintenance import run_backfill, run_compaction, run_merge
from roadflow.operators import cells, health, sketches
from roadflow.operators.readings import (
    parse_messages,
    extract_readings,
    filter_valid_readings,
)
from roadflow.operators.topology import get_neighbour_pairs
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.store import IdempotencyKey
from roadflow.sources.tables import read_stats, read_table


def minute_congestion_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count, average speed and congestion status per monitor and minute."""
    readings = filter_valid_readings(read_table(spark, data_dir, "speed_readings"))
    return cells.with_status(cells.bucket_speed_stats(readings))


MINUTE_CONGESTION_LEVELS_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.speeds_cte("cells", "reading_cells")}
SELECT * RENAME (level AS speed_level), {sql.status_expr("level")} AS status FROM cells
"""


def last_window_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cells from each minute's last sliding window only, as used to train legacy models."""
    readings = filter_valid_readings(read_table(spark, data_dir, "speed_readings"))
    return cells.last_window_per_minute(cells.sliding_speed_stats(readings))


LAST_WINDOW_CELLS_SQL = (
    f"WITH {sql.READINGS_CTE}, {sql.windows_cte('readings')} SELECT * FROM window_cells"
)


def last_window_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of using each minute's last window instead of full-minute totals."""
    return health.compute_last_window_loss(
        filter_valid_readings(read_table(spark, data_dir, "speed_readings"))
    )


LAST_WINDOW_ERROR_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.windows_cte("readings")},
{sql.speeds_cte("f", "reading_cells")}, {sql.speeds_cte("w", "window_cells")}
SELECT monitor_id, count(f.level) AS n_full, count(w.level) AS n_window,
    count(f.level + w.level) AS n_both, count(*) FILTER (f.level <> w.level) AS n_level_differs,
    count(*) FILTER ((f.level < 4) <> (w.level < 4)) AS n_status_differs,
    sum(w.car_count) / sum(f.car_count) AS kept_share
FROM f FULL JOIN w USING (monitor_id, bucket_ts) GROUP BY ALL
"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle speed percentiles per monitor and hour.

    Uses the raw readings because percentiles cannot be derived from sums and counts.
    """
    readings = filter_valid_readings(read_table(spark, data_dir, "speed_readings"))
    return sketches.estimate_speed_percentiles(readings)


def read_cell_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-11 23:30:00",
    end: str = "2025-03-12 00:30:00",
) -> DataFrame:
    """Read the cells in ``[start, end)`` for monitors in any target's neighbour list."""
    workspace = Workspace(spark, data_dir, "cell-range")
    monitor_ids = (
        get_neighbour_pairs(workspace.table("target_neighbours"))
        .select("monitor_id")
        .distinct()
    )
    cells_in_range = read_stats(
        spark, workspace.copy_cell_store(), start, end, monitor_ids
    )
    return cells_in_range.withColumn("cell_day", utc_day("bucket_ts"))


READ_CELL_RANGE_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT *, bucket_ts::DATE AS cell_day FROM minute_cells SEMI JOIN pairs USING (monitor_id)
WHERE bucket_ts >= '2025-03-11 23:30:00' AND bucket_ts < '2025-03-12 00:30:00'
"""


def backfill_minute_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cell store from readings and mark each cell inserted, replaced or unchanged."""
    workspace = Workspace(spark, data_dir, "backfill")
    stored_cells = run_backfill(
        workspace.table("speed_readings"), workspace.copy_cell_store()
    )
    return cells.compare_cells(
        stored_cells.drop("step_seconds"), workspace.table("minute_cells")
    )


BACKFILL_MINUTE_CELLS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT monitor_id, bucket_ts, coalesce(r.speed_sum, s.speed_sum) AS speed_sum,
    coalesce(r.car_count, s.car_count) AS car_count,
    CASE
        WHEN s.car_count IS NULL THEN 'inserted'
        WHEN r.speed_sum <> s.speed_sum OR r.car_count <> s.car_count THEN 'replaced'
        ELSE 'unchanged'
    END AS outcome
FROM minute_cells s FULL JOIN reading_cells r USING (monitor_id, bucket_ts)
"""


def merge_additional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings into the cell store and return its contents.

    The batch is submitted twice but counted once, because the merge is idempotent.
    """
    workspace = Workspace(spark, data_dir, "merge")
    cells_path = workspace.copy_cell_store()
    readings = workspace.table("speed_readings")
    run_merge(readings, cells_path, delivery_id="speed_readings")
    return run_merge(readings, cells_path, delivery_id="speed_readings").drop(
        "step_seconds"
    )


MERGE_ADDITIONAL_READINGS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT monitor_id, bucket_ts, sum(speed_sum)::BIGINT AS speed_sum,
    sum(car_count)::BIGINT AS car_count
FROM (FROM minute_cells UNION ALL FROM reading_cells) GROUP BY ALL
"""


def compact_old_cells(
    spark: SparkSession, data_dir: str, before: str = "2025-03-11 12:00:00"
) -> DataFrame:
    """Compact minute cells older than ``before`` into hourly cells and return all stored cells."""
    cells_path = Workspace(spark, data_dir, "compaction").copy_cell_store()
    compacted = run_compaction(spark, cells_path, before)
    return compacted.select(
        "monitor_id", "bucket_ts", "step_seconds", "speed_sum", "car_count"
    )


COMPACT_OLD_CELLS_SQL = """
SELECT monitor_id, if(is_old, date_trunc('hour', bucket_ts), bucket_ts) AS bucket_ts,
    if(is_old, 3600, 60) AS step_seconds,
    sum(speed_sum)::BIGINT AS speed_sum, sum(car_count)::BIGINT AS car_count
FROM (SELECT *, bucket_ts < '2025-03-11 12:00:00' AS is_old FROM minute_cells WHERE car_count > 0)
GROUP BY 1, 2, 3
"""


def maintain_cell_store(
    spark: SparkSession, data_dir: str, before: str = "2025-03-12 00:00:00"
) -> DataFrame:
    """Compact the cell store, merge late readings, apply corrections and compact again.

    Late readings are added to their minute cells or compacted hourly cells. Corrections built
    from the messages overwrite minute cells, and are rejected if those are already compacted.
    Superseded files are deleted at the end. Returns both the stored and the rejected cells.
    """
    workspace = Workspace(spark, data_dir, "life-cycle")
    store = CellStore(spark, workspace.path("cells"))
    rejected_store = workspace.store("refused", layouts.CELLS)
    late_readings = filter_valid_readings(workspace.table("speed_readings"))
    corrections = extract_readings(
        parse_messages(workspace.table("monitor_messages")), "drop"
    )

    store.replace_minutes(cells.drop_empty_cells(workspace.table("minute_cells")))
    store.fold(before)
    store.add(
        cells.bucket_speed_stats(late_readings),
        IdempotencyKey("delivery speed_readings"),
    )
    store.replace_minutes(cells.bucket_speed_stats(corrections), rejected_store)
    store.fold(utc(before) + timedelta(hours=1))
    store.reclaim()

    rejected_cells = rejected_store.read().selectExpr(
        "*", f"{MINUTE} AS step_seconds", "true AS refused"
    )
    all_cells = (
        store.read_all().selectExpr("*", "false AS refused").unionByName(rejected_cells)
    )
    return all_cells.select(
        *cells.CELL_KEY, "step_seconds", "speed_sum", "car_count", "refused"
    )


MAINTAIN_CELL_STORE_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.MESSAGES_CTE},
corrections AS (
    SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM valid GROUP BY ALL
),
accepted AS (FROM corrections WHERE bucket_ts >= '2025-03-12 00:00:00'),
corrected AS (
    FROM (FROM minute_cells WHERE car_count > 0 UNION ALL FROM reading_cells)
    ANTI JOIN accepted USING (monitor_id, bucket_ts)
    UNION ALL FROM accepted
)
SELECT monitor_id, if(is_old, date_trunc('hour', bucket_ts), bucket_ts) AS bucket_ts,
    if(is_old, 3600, 60) AS step_seconds,
    sum(speed_sum)::BIGINT AS speed_sum, sum(car_count)::BIGINT AS car_count, false AS refused
FROM (SELECT *, bucket_ts < '2025-03-12 01:00:00' AS is_old FROM corrected) GROUP BY 1, 2, 3
UNION ALL
SELECT monitor_id, bucket_ts, 60, speed_sum, car_count, true
FROM corrections WHERE bucket_ts < '2025-03-12 00:00:00'
"""


def rollup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cells to 15-minute, hourly and daily grains, weighting speeds by vehicle count."""
    return cells.roll_up(read_table(spark, data_dir, "minute_cells"))


ROLLUP_CELLS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.PERIODS_CTE}
SELECT monitor_id, grain, period_start, sum(speed_sum)::BIGINT AS speed_sum,
    sum(car_count)::BIGINT AS car_count, sum(speed_sum) / sum(car_count) AS avg_speed,
    {sql.level_expr("sum(speed_sum) / sum(car_count)")} AS speed_level,
    count(*) AS n_minutes, count(*) FILTER (periods.avg_speed < 40) AS n_congested
FROM periods GROUP BY ALL
"""


def fill_cell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each monitor's cells to one row per minute, forward-filling short gaps in speed."""
    return health.fill_gaps(read_table(spark, data_dir, "minute_cells"))


FILL_CELL_GAPS_SQL = f"""
WITH {sql.CELLS_CTE},
grid AS (
    SELECT monitor_id,
        unnest(generate_series(min(bucket_ts), max(bucket_ts), INTERVAL 1 MINUTE)) AS bucket_ts
    FROM cells GROUP BY monitor_id
),
aged AS (
    SELECT grid.*, avg_speed, date_diff('minute', cells.bucket_ts, grid.bucket_ts) AS age_minutes
    FROM grid ASOF JOIN cells USING (monitor_id, bucket_ts)
)
SELECT * REPLACE (if(age_minutes <= 3, avg_speed, NULL) AS avg_speed) FROM aged
"""
