"""Queries on per-monitor congestion and monitor health."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import congestion, health, sketches
from roadflow.plans import shared_sql as sql
from roadflow.sources.tables import read_table


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitor's runs of consecutive congested minutes, with duration and average speed."""
    return congestion.find_congestion_episodes(
        read_table(spark, data_dir, "minute_cells")
    )


CONGESTION_EPISODES_SQL = f"""
WITH {sql.CELLS_CTE},
jammed AS (
    SELECT *,
        bucket_ts - to_minutes(row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_ts))
            AS run
    FROM cells WHERE avg_speed < 40
),
episodes AS (
    SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 MINUTE AS end_ts,
        count(*) AS n_minutes, sum(car_count)::BIGINT AS car_count,
        sum(speed_sum) / sum(car_count) AS avg_speed
    FROM jammed GROUP BY monitor_id, run
)
SELECT e.*, c.monitor_id IS NOT NULL AS cleared
FROM episodes e LEFT JOIN cells c ON c.monitor_id = e.monitor_id AND bucket_ts = end_ts
"""


def most_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested monitors in each hour."""
    return congestion.rank_bottlenecks(read_table(spark, data_dir, "minute_cells"))


MOST_CONGESTED_MONITORS_SQL = f"""
WITH {sql.CELLS_CTE},
hours AS (
    SELECT date_trunc('hour', bucket_ts) AS hour_start, monitor_id, count(*) AS n_congested,
        sum(car_count)::BIGINT AS cars_affected
    FROM cells WHERE avg_speed < 40 GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY n_congested DESC, cars_affected DESC, monitor_id
    )::INTEGER AS place,
    monitor_id, n_congested, cars_affected
FROM hours QUALIFY place <= 10
"""


def approx_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and congested monitors per 15 minutes, hour and day."""
    return sketches.estimate_distinct_monitors(
        read_table(spark, data_dir, "minute_cells")
    )


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's median speed by hour of day, alongside its free-flow speed."""
    return congestion.build_hourly_profile(read_table(spark, data_dir, "minute_cells"))


HOURLY_SPEED_PROFILE_SQL = f"""
WITH {sql.CELLS_CTE},
free AS (
    SELECT monitor_id, quantile_cont(avg_speed, 0.85) AS free_flow_speed FROM cells GROUP BY ALL
)
SELECT monitor_id, hour(bucket_ts)::INTEGER AS hour_of_day, count(*) AS n_minutes,
    count(*) FILTER (avg_speed < 40) / count(*) AS congested_share,
    quantile_cont(avg_speed, 0.5) AS median_speed, free_flow_speed
FROM cells JOIN free USING (monitor_id) GROUP BY ALL
"""


def sudden_speed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents: minutes with a speed below half the trailing 15-minute average."""
    return congestion.detect_speed_drops(read_table(spark, data_dir, "minute_cells"))


SUDDEN_SPEED_DROPS_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT monitor_id, bucket_ts, avg_speed,
    sum(speed_sum) OVER recent / sum(car_count) OVER recent AS baseline_speed,
    (count(*) OVER recent)::INTEGER AS n_baseline
FROM cells
WINDOW recent AS (
    PARTITION BY monitor_id ORDER BY epoch(bucket_ts) RANGE BETWEEN 900 PRECEDING AND 60 PRECEDING
)
QUALIFY n_baseline >= 3 AND avg_speed < baseline_speed / 2
"""


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed level transition probabilities per monitor, as a forecasting baseline."""
    return congestion.compute_transition_probabilities(
        read_table(spark, data_dir, "minute_cells")
    )


LEVEL_TRANSITIONS_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT a.monitor_id, a.level AS from_level, b.level AS to_level, count(*) AS n_transitions,
    n_transitions / sum(n_transitions) OVER (PARTITION BY a.monitor_id, a.level) AS probability
FROM cells a
JOIN cells b ON b.monitor_id = a.monitor_id AND b.bucket_ts = a.bucket_ts + INTERVAL 1 MINUTE
GROUP BY 1, 2, 3
"""


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a monitor reported no data, including ongoing outages."""
    return health.detect_outages(read_table(spark, data_dir, "minute_cells"))


MONITOR_OUTAGES_SQL = f"""
WITH {sql.CELLS_CTE},
gaps AS (
    SELECT monitor_id, bucket_ts + INTERVAL 1 MINUTE AS start_ts,
        lead(bucket_ts) OVER (PARTITION BY monitor_id ORDER BY bucket_ts) AS next_ts,
        coalesce(next_ts, max(bucket_ts) OVER () + INTERVAL 1 MINUTE) AS end_ts
    FROM cells
)
SELECT monitor_id, start_ts, end_ts, date_diff('minute', start_ts, end_ts) AS n_minutes,
    next_ts IS NULL AS is_open
FROM gaps WHERE n_minutes >= 15
"""


def stuck_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monitors stuck at a constant speed, which would corrupt features and labels."""
    return health.detect_stuck_runs(read_table(spark, data_dir, "minute_cells"))


STUCK_MONITORS_SQL = f"""
WITH {sql.CELLS_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_ts)
        - row_number() OVER (PARTITION BY monitor_id, avg_speed ORDER BY bucket_ts) AS run
    FROM cells
)
SELECT monitor_id, min(bucket_ts) AS first_ts, max(bucket_ts) AS last_ts, count(*) AS n_cells,
    sum(car_count)::BIGINT AS car_count, avg_speed AS stuck_speed
FROM runs GROUP BY monitor_id, avg_speed, run HAVING n_cells >= 10
"""
