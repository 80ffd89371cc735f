"""Queries that build feature vectors and labelled examples."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.training import run_example_backfill
from roadflow.operators import anchors, features
from roadflow.operators.cells import bucket_speed_stats
from roadflow.operators.readings import filter_valid_readings
from roadflow.operators.topology import get_neighbour_cells
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.sources.tables import read_table, read_tables

_NETWORK = ("minute_cells", "target_neighbours")


def neighbour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute time series of each target's neighbours, with their list positions."""
    return get_neighbour_cells(*read_tables(spark, data_dir, *_NETWORK))


NEIGHBOUR_SERIES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}
SELECT target_id, list_position, bucket_ts, monitor_id, car_count, avg_speed
FROM entries JOIN cells USING (monitor_id)
"""


def training_examples(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:30:00"
) -> DataFrame:
    """Build training examples for the hour before ``as_of``.

    The features are three minutes of neighbour speeds; the label is the next minute's speed level.
    """
    return features.training_examples(*read_tables(spark, data_dir, *_NETWORK), as_of)


TRAINING_EXAMPLES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.examples_cte()}
SELECT target_id, bucket_ts - INTERVAL 3 MINUTE AS anchor_ts, bucket_ts, features, label
FROM examples WHERE bucket_ts BETWEEN '2025-03-11 23:33:00' AND '2025-03-12 00:29:00'
"""


def training_examples_scaled(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:30:20"
) -> DataFrame:
    """Build float32 examples with age-scaled spacing, as used to train legacy models."""
    cells, neighbours = read_tables(spark, data_dir, *_NETWORK)
    return anchors.build_anchored_examples(
        cells, neighbours, as_of, spacing="scaled", float32=True
    )


TRAINING_EXAMPLES_SCALED_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
slots AS (
    SELECT target_id, slot, TIMESTAMPTZ '2025-03-12 00:30:20' - to_minutes(age) AS start,
        date_trunc('minute', start) AS anchor_ts,
        date_trunc('minute', start + to_seconds(age * slot)) AS slot_ts,
        date_trunc('minute', start + to_seconds(age * 3 + 60)) AS label_ts
    FROM target_neighbours, range(3, 61) ages(age), range(3) slots(slot)
)
SELECT s.target_id, anchor_ts, label_ts AS bucket_ts,
    coalesce(
        list(coalesce(c.avg_speed, -1)::FLOAT ORDER BY slot, list_position)
            FILTER (list_position IS NOT NULL),
        []
    ) AS features,
    own.level AS label
FROM slots s
JOIN cells own ON own.monitor_id = s.target_id AND own.bucket_ts = label_ts
LEFT JOIN entries e USING (target_id)
LEFT JOIN cells c ON c.monitor_id = e.monitor_id AND c.bucket_ts = slot_ts
GROUP BY s.target_id, anchor_ts, label_ts, own.level
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each valid forecast request from the minutes preceding it."""
    requests = features.filter_valid_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    return features.serving_features(*read_tables(spark, data_dir, *_NETWORK), requests)


SERVING_FEATURES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.REQUESTS_CTE}, {sql.features_cte("vectors", "requests")}
SELECT request_id, target_id, as_of, features,
    len(list_filter(features, lambda speed: speed = -1))::INTEGER AS n_missing
FROM requests JOIN vectors USING (target_id, bucket_ts)
"""


def backfill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an examples table from the full cell history and read it back."""
    examples_path = Workspace(spark, data_dir, "examples").path("examples")
    return run_example_backfill(*read_tables(spark, data_dir, *_NETWORK), examples_path)


BACKFILL_EXAMPLES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE}, {sql.examples_cte()}
SELECT target_id, bucket_ts, features, label FROM examples
"""


def five_minute_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples with five-minute steps and a two-step horizon, for longer-range forecasts."""
    lag_config = features.Lags(horizon=2, step_seconds=300)
    examples = features.build_history_examples(
        *read_tables(spark, data_dir, *_NETWORK), lag_config
    )
    return examples.select("target_id", "bucket_ts", "features", "label")


FIVE_MINUTE_EXAMPLES_SQL = f"""
WITH totals AS (
    SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, bucket_ts) AS bucket_ts,
        sum(speed_sum) AS speed_sum, sum(car_count) AS car_count
    FROM minute_cells WHERE car_count > 0 GROUP BY 1, 2
),
{sql.speeds_cte("cells", "totals")}, {sql.ENTRIES_CTE}, {sql.examples_cte(lags="[20, 15, 10]")}
SELECT target_id, bucket_ts, features, label FROM examples
"""


def refresh_changed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the examples that are added or changed by recomputing cells from the readings."""
    cells, neighbours = read_tables(spark, data_dir, *_NETWORK)
    corrections = bucket_speed_stats(
        filter_valid_readings(read_table(spark, data_dir, "speed_readings"))
    )
    return features.get_changed_examples(cells, corrections, neighbours)


REFRESH_CHANGED_EXAMPLES_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.READINGS_CTE}, {sql.ENTRIES_CTE},
totals AS (
    FROM minute_cells ANTI JOIN reading_cells USING (monitor_id, bucket_ts)
    UNION ALL FROM reading_cells
),
{sql.speeds_cte("new_cells", "totals")}, {sql.examples_cte("o")}, {sql.examples_cte("n", "new_cells")}
SELECT target_id, bucket_ts, n.features, n.label,
    if(o.label IS NULL, 'inserted', 'changed') AS outcome
FROM n LEFT JOIN o USING (target_id, bucket_ts)
WHERE o.label IS NULL OR o.label <> n.label OR o.features <> n.features
"""


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-feature rate per target and neighbour, to find uninformative inputs."""
    return features.compute_feature_coverage(*read_tables(spark, data_dir, *_NETWORK))


FEATURE_COVERAGE_SQL = f"""
WITH {sql.CELLS_CTE}, {sql.ENTRIES_CTE},
lookups AS (
    SELECT e.*, own.bucket_ts, unnest([1, 2, 3]) AS lag
    FROM entries e JOIN cells own ON own.monitor_id = e.target_id
),
minutes AS (
    SELECT target_id, list_position, l.bucket_ts, 3 - count(c.avg_speed) AS absent
    FROM lookups l
    LEFT JOIN cells c ON c.monitor_id = l.monitor_id AND c.bucket_ts = l.bucket_ts - to_minutes(lag)
    GROUP BY ALL
)
SELECT target_id, list_position, monitor_id, count(absent) AS n_examples,
    coalesce(sum(absent), 0)::BIGINT AS n_missing, count(*) FILTER (absent = 3) AS n_blind,
    sum(absent) / (3 * count(absent)) AS missing_share
FROM entries LEFT JOIN minutes USING (target_id, list_position) GROUP BY ALL
"""
