"""Queries on the neighbour lists and on the road network that they describe."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import congestion, correlation, imputation, network, topology
from roadflow.plans import shared_sql as sql
from roadflow.sources.tables import read_table, read_tables

_NETWORK = ("minute_cells", "target_neighbours")

_GRAPH = f"""
{sql.ENTRIES_CTE},
monitors AS (SELECT monitor_id FROM pairs UNION SELECT target_id FROM target_neighbours),
links(here, there) AS (FROM pairs UNION SELECT monitor_id, target_id FROM pairs)"""

_CORRELATIONS = """
correlations AS (
    SELECT w.target_id, w.monitor_id, lag_minutes, count(*) AS n_pairs,
        if(
            count(DISTINCT own.avg_speed) > 1 AND count(DISTINCT c.avg_speed) > 1,
            corr(own.avg_speed, c.avg_speed), NULL
        ) AS correlation
    FROM wanted w
    JOIN cells own ON own.monitor_id = w.target_id
    JOIN cells c
        ON c.monitor_id = w.monitor_id AND c.bucket_ts = own.bucket_ts - to_minutes(lag_minutes)
    GROUP BY ALL
)"""


def audit_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained neighbour lists against the cell store before training."""
    return topology.audit_lists(*read_tables(spark, data_dir, *_NETWORK))


AUDIT_NEIGHBOUR_LISTS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
silent AS (FROM pairs ANTI JOIN cells USING (monitor_id)),
one_way AS (
    SELECT p.* FROM pairs p JOIN target_neighbours t ON t.target_id = p.monitor_id
    WHERE NOT list_contains(t.neighbours, p.target_id)
),
audit AS (
    SELECT target_id, len(neighbours)::INTEGER AS n_entries,
        list_unique(neighbours)::INTEGER AS n_distinct,
        list_contains(neighbours, target_id) AS lists_itself,
        (SELECT count(*) FROM silent s WHERE s.target_id = t.target_id)::INTEGER AS n_silent,
        (SELECT count(*) FROM one_way o WHERE o.target_id = t.target_id)::INTEGER AS n_one_way
    FROM target_neighbours t
)
SELECT *, lists_itself AND n_distinct = n_entries AND n_silent = 0 AS is_sound FROM audit
"""


def stretch_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed, status and slowest monitor of the road segment around each target."""
    return topology.compute_segment_speeds(*read_tables(spark, data_dir, *_NETWORK))


STRETCH_SPEED_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}
SELECT target_id, bucket_ts, count(*)::INTEGER AS n_reporting,
    sum(speed_sum) / sum(car_count) AS avg_speed,
    if(sum(speed_sum) / sum(car_count) >= 40, 'clear', 'congested') AS status,
    first(monitor_id ORDER BY cells.avg_speed, monitor_id) AS slowest_monitor
FROM pairs JOIN cells USING (monitor_id) GROUP BY ALL
"""


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each target's speed with its neighbours' speeds at lags of one to three minutes."""
    return correlation.compute_neighbour_correlations(
        *read_tables(spark, data_dir, *_NETWORK)
    )


NEIGHBOUR_LAG_CORRELATION_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
wanted AS (SELECT *, unnest([1, 2, 3]) AS lag_minutes FROM pairs),
{_CORRELATIONS}
SELECT wanted.*, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM wanted LEFT JOIN correlations USING (target_id, monitor_id, lag_minutes)
"""


def suggest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top four nearby monitors for each target by lagged speed correlation."""
    return correlation.select_top_predictors(*read_tables(spark, data_dir, *_NETWORK))


SUGGEST_NEIGHBOURS_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
wanted AS (
    SELECT *, 1 AS lag_minutes FROM (
        FROM pairs
        UNION
        SELECT a.target_id, b.monitor_id FROM pairs a JOIN pairs b ON b.target_id = a.monitor_id
    )
    WHERE target_id <> monitor_id
),
{_CORRELATIONS}
SELECT target_id,
    row_number() OVER (
        PARTITION BY target_id ORDER BY round(correlation, 6) DESC, monitor_id
    )::INTEGER AS place,
    monitor_id, correlation, list_contains(neighbours, monitor_id) AS is_listed
FROM correlations JOIN target_neighbours USING (target_id)
WHERE n_pairs >= 30 AND correlation IS NOT NULL QUALIFY place <= 4
"""


def congestion_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each neighbour congests before its target, and compute the mean lead time."""
    return congestion.compute_lead_times(*read_tables(spark, data_dir, *_NETWORK))


CONGESTION_LEAD_TIMES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
onsets AS (
    SELECT b.monitor_id, epoch(b.bucket_ts) / 60 AS minute FROM cells a
    JOIN cells b ON b.monitor_id = a.monitor_id AND b.bucket_ts = a.bucket_ts + INTERVAL 1 MINUTE
    WHERE a.avg_speed >= 40 AND b.avg_speed < 40
),
leads AS (
    SELECT p.*, own.minute, min(own.minute - other.minute) AS warning
    FROM pairs p
    LEFT JOIN onsets own ON own.monitor_id = p.target_id
    LEFT JOIN onsets other
        ON other.monitor_id = p.monitor_id AND own.minute - other.minute BETWEEN 1 AND 10
    WHERE p.target_id <> p.monitor_id GROUP BY ALL
)
SELECT target_id, monitor_id, count(minute) AS n_onsets, count(warning) AS n_warned,
    avg(warning) AS mean_lead_minutes
FROM leads GROUP BY ALL
"""


def expand_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each target's neighbourhood to three hops, as input for longer-horizon forecasts."""
    return topology.widen_neighbourhoods(
        read_table(spark, data_dir, "target_neighbours")
    )


EXPAND_NEIGHBOURHOODS_SQL = f"""
WITH RECURSIVE {sql.ENTRIES_CTE},
walks(target_id, monitor_id, steps) AS (
    SELECT target_id, target_id, 0 FROM target_neighbours
    UNION
    SELECT w.target_id, p.monitor_id, steps + 1
    FROM walks w JOIN pairs p ON p.target_id = w.monitor_id WHERE steps < 3
)
SELECT target_id, monitor_id, min(steps) AS hops,
    (row_number() OVER (PARTITION BY target_id ORDER BY hops, monitor_id) - 1)::INTEGER
        AS list_position
FROM walks GROUP BY 1, 2
"""


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road graph's connected components, which can be trained and served independently."""
    return network.find_road_networks(read_table(spark, data_dir, "target_neighbours"))


ROAD_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
reach(monitor_id, origin) AS (
    SELECT monitor_id, monitor_id FROM monitors
    UNION SELECT there, origin FROM reach JOIN links ON here = monitor_id
)
SELECT monitor_id, component_id, count(*) OVER component AS n_monitors,
    count(target_id) OVER component AS n_targets
FROM (SELECT monitor_id, min(origin) AS component_id FROM reach GROUP BY ALL)
LEFT JOIN target_neighbours ON target_id = monitor_id
WINDOW component AS (PARTITION BY component_id)
"""


def hops_to_congestion(
    spark: SparkSession, data_dir: str, at: str = "2025-03-12 00:00:00"
) -> DataFrame:
    """Compute each monitor's hop distance to the nearest congested monitor in a given minute."""
    return network.find_nearest_jams(*read_tables(spark, data_dir, *_NETWORK), at)


HOPS_TO_CONGESTION_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE}, {_GRAPH},
reached(monitor_id, hops, nearest_id) USING KEY (monitor_id) AS (
    SELECT monitor_id, 0, monitor_id FROM cells
    WHERE bucket_ts = '2025-03-12 00:00:00' AND avg_speed < 40
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_id) FROM reached JOIN links ON here = monitor_id
    WHERE there NOT IN (SELECT monitor_id FROM recurring.reached) GROUP BY there
)
SELECT * FROM monitors LEFT JOIN reached USING (monitor_id)
"""


def impute_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing per-minute speeds from the nearest reporting monitors."""
    return imputation.impute_speeds(*read_tables(spark, data_dir, *_NETWORK))


IMPUTE_FROM_NEIGHBOURS_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE}, {_GRAPH},
filled(monitor_id, bucket_ts, avg_speed, fill_round) USING KEY (monitor_id, bucket_ts) AS (
    SELECT monitor_id, bucket_ts, avg_speed, 0 FROM cells
    UNION ALL
    SELECT there, f.bucket_ts, avg(avg_speed), min(fill_round) + 1
    FROM filled f JOIN links ON here = f.monitor_id
    ANTI JOIN recurring.filled known ON known.monitor_id = there AND known.bucket_ts = f.bucket_ts
    GROUP BY there, f.bucket_ts
)
SELECT * FROM filled WHERE fill_round > 0
"""


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congested cells adjacent in space or time, and report their extent and duration."""
    return network.detect_jams(*read_tables(spark, data_dir, *_NETWORK))


CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
jammed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY bucket_ts, monitor_id) AS id
    FROM cells WHERE avg_speed < 40
),
touches(here, there) AS MATERIALIZED (
    SELECT unnest([a, b]), unnest([b, a]) FROM (
        SELECT a.id AS a, b.id AS b FROM jammed a JOIN jammed b
            ON b.monitor_id = a.monitor_id AND b.bucket_ts = a.bucket_ts + INTERVAL 1 MINUTE
        UNION
        SELECT a.id, b.id FROM jammed a JOIN pairs p ON p.target_id = a.monitor_id
        JOIN jammed b ON b.monitor_id = p.monitor_id AND b.bucket_ts = a.bucket_ts
    )
),
labels(id, jam) USING KEY (id) AS (
    SELECT id, id FROM jammed
    UNION ALL
    SELECT there, min(l.jam) FROM labels l JOIN touches ON here = l.id
    JOIN recurring.labels known ON known.id = there AND l.jam < known.jam GROUP BY there
)
SELECT min(bucket_ts) AS first_ts, arg_min(monitor_id, id) AS first_monitor,
    max(bucket_ts) AS last_ts, count(*) AS n_cells, count(DISTINCT monitor_id) AS n_monitors,
    sum(car_count)::BIGINT AS car_count
FROM jammed JOIN labels USING (id) GROUP BY jam
"""
