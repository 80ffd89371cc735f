"""Queries that replay the input tables through the streaming jobs and return the final stores.

Each job is stopped at every timestamp in ``stops`` and resumed from its checkpoint. Messages are
replayed in arrival order, and one in twenty readings arrives up to three hours late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from roadflow import schemas
from roadflow.functions.clock import floor_time, utc_day
from roadflow.functions.payload import decode_payload
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import REPLAY_STOPS, Workspace
from roadflow.sources import layouts
from roadflow.sources.messages import read_messages
from roadflow.streaming import forecasts, ingest, monitors
from roadflow.streaming.publishing import run_live_publish
from roadflow.streaming.runner import Runner

StopTimes = Sequence[str]

# Timestamps that split the readings into batches without restarting the job.
LIVE_CUTS = ("2025-03-12 00:00:35", "2025-03-12 01:00:35")


def ingest_minute_cells(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Ingest the message stream and return the updated cell store."""
    workspace = Workspace(spark, data_dir, "ingest")
    feed = workspace.feed("monitor_messages", "arrived_at")
    paths = workspace.copy_cell_store(), workspace.path("quarantine")
    workspace.replay(
        stops, lambda runner: ingest.run_ingest(feed.stream(), *paths, runner)
    )
    return (
        workspace.store("cells", layouts.CELLS)
        .read()
        .withColumn("cell_day", utc_day("bucket_ts"))
    )


INGEST_MINUTE_CELLS_SQL = f"""
WITH {sql.MESSAGES_CTE},
fresh AS (
    SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM valid GROUP BY ALL
)
SELECT *, bucket_ts::DATE AS cell_day
FROM (FROM minute_cells ANTI JOIN fresh USING (monitor_id, bucket_ts) UNION ALL FROM fresh)
"""


def ingest_sliding_cells(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Return key-value cells holding the totals of each minute's last 20-second sliding window."""
    workspace = Workspace(spark, data_dir, "sliding-ingest")
    feed = workspace.feed("monitor_messages", "arrived_at")
    paths = workspace.path("hashes"), workspace.path("quarantine")
    workspace.replay(
        stops, lambda runner: ingest.run_sliding_ingest(feed.stream(), *paths, runner)
    )
    return workspace.store("hashes", layouts.HASH_ROWS).read()


INGEST_SLIDING_CELLS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.windows_cte("valid")} {sql.hash_rows_query("window_cells")}
"""


def stream_cells_without_resends(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Deduplicate the message stream and aggregate it into minute cells."""
    workspace = Workspace(spark, data_dir, "distinct-ingest")
    feed = workspace.feed("monitor_messages", "arrived_at")
    paths = workspace.path("cells"), workspace.path("quarantine")
    workspace.replay(
        stops, lambda runner: ingest.run_distinct_ingest(feed.stream(), *paths, runner)
    )
    return workspace.store("cells", layouts.DISTINCT_CELLS).read()


STREAM_CELLS_WITHOUT_RESENDS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count,
    sum(copies - 1)::BIGINT AS n_resent
FROM (SELECT monitor_id, bucket_ts, speed, ts, payload, count(*) AS copies FROM valid GROUP BY ALL)
GROUP BY ALL
"""


def stream_cells_with_lateness_limit(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Build minute cells from messages that arrived within two minutes of their event time."""
    workspace = Workspace(spark, data_dir, "punctual-ingest")
    feed = workspace.feed("monitor_messages", "arrived_at")
    paths = (
        workspace.path("cells"),
        workspace.path("quarantine"),
        workspace.path("off_time"),
    )
    workspace.replay(
        stops, lambda runner: ingest.run_punctual_ingest(feed.stream(), *paths, runner)
    )
    return workspace.store("cells", layouts.CELLS).read()


STREAM_CELLS_WITH_LATENESS_LIMIT_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
FROM valid WHERE abs(epoch_us(arrived_at) - epoch_us(ts)) <= 120000000 GROUP BY ALL
"""


def sliding_speed_windows(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Aggregate readings per monitor over 20-second windows that slide by 10 seconds."""
    workspace = Workspace(spark, data_dir, "windows")
    feed = workspace.reading_feed()
    path = workspace.path("windows")
    workspace.replay(
        stops, lambda runner: ingest.run_sliding_windows(feed.stream(), path, runner)
    )
    return workspace.store("windows", layouts.WINDOWS).read()


SLIDING_SPEED_WINDOWS_SQL = (
    f"WITH {sql.READINGS_CTE}, {sql.windows_cte('readings')} SELECT * FROM windows"
)


def stream_latest_monitor_state(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Return each monitor's latest minute metrics and status for the live dashboard."""
    workspace = Workspace(spark, data_dir, "board")
    feed = workspace.reading_feed()
    path = workspace.path("board")
    workspace.replay(
        stops, lambda runner: monitors.run_monitor_board(feed.stream(), path, runner)
    )
    return workspace.store("board", layouts.MONITOR_BOARD).read().drop("speed_sum")


STREAM_LATEST_MONITOR_STATE_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.speeds_cte("cells", "reading_cells")},
newest AS (
    SELECT monitor_id, max(ts) AS last_ts, max(bucket_ts) AS bucket_ts, count(*) AS n_readings
    FROM readings GROUP BY ALL
)
SELECT monitor_id, last_ts, n_readings, car_count, avg_speed, {sql.status_expr("level")} AS status
FROM newest JOIN cells USING (monitor_id, bucket_ts)
"""


def stream_congestion_changes(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Return the change log of each monitor's transitions between congested and clear."""
    workspace = Workspace(spark, data_dir, "changes")
    feed = workspace.reading_feed()
    path = workspace.path("changes")
    workspace.replay(
        stops, lambda runner: monitors.run_status_changes(feed.stream(), path, runner)
    )
    return workspace.store("changes", layouts.STATUS_CHANGES).read()


STREAM_CONGESTION_CHANGES_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.speeds_cte("cells", "reading_cells")}
SELECT monitor_id, bucket_ts, {sql.status_expr("level")} AS status, avg_speed,
    lag(bucket_ts) OVER series AS previous_ts
FROM cells
WINDOW series AS (PARTITION BY monitor_id ORDER BY bucket_ts)
QUALIFY status <> lag(status, 1, 'clear') OVER series
"""


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Sessionize each monitor's readings, including sessions that are still open."""
    workspace = Workspace(spark, data_dir, "sessions")
    feed = workspace.reading_feed()
    path = workspace.path("sessions")
    workspace.replay(
        stops,
        lambda runner: monitors.run_reporting_sessions(feed.stream(), path, runner),
    )
    return workspace.store("sessions", layouts.SESSIONS).read()


STREAM_REPORTING_SESSIONS_SQL = """
WITH marked AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY monitor_id ORDER BY ts) + INTERVAL 120 SECOND AS starts
    FROM speed_readings WHERE monitor_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY monitor_id ORDER BY ts) AS spell
    FROM marked
)
SELECT monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    count(*) FILTER (speed IS NULL OR speed < 0) AS n_bad_speed
FROM numbered GROUP BY monitor_id, spell
"""


def stream_live_forecasts(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Generate next-minute forecasts for each target and update them as readings arrive."""
    workspace = Workspace(spark, data_dir, "live-forecasts")
    feed = workspace.reading_feed()
    inputs = (
        workspace.table("target_neighbours"),
        workspace.copy_model_store(),
        workspace.path("forecasts"),
    )
    workspace.replay(
        stops,
        lambda runner: forecasts.run_live_forecasts(feed.stream(), *inputs, runner),
    )
    return (
        workspace.store("forecasts", layouts.LIVE_FORECASTS)
        .read()
        .drop("model_version")
    )


STREAM_LIVE_FORECASTS_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.speeds_cte("cells", "reading_cells")}, {sql.ENTRIES_CTE}, {sql.MODELS_CTE},
fed AS (
    SELECT target_id, bucket_ts + to_minutes(unnest([1, 2, 3])) AS bucket_ts
    FROM pairs JOIN cells USING (monitor_id)
),
{sql.features_cte("vectors", "fed")}
SELECT target_id, bucket_ts, {sql.PREDICTION_EXPR} AS prediction, {sql.status_expr("prediction")} AS status
FROM vectors JOIN fitting_models USING (target_id)
"""


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, stops: StopTimes = REPLAY_STOPS
) -> DataFrame:
    """Match the forecast stream with the reading stream to compute each forecast's error."""
    workspace = Workspace(spark, data_dir, "outcomes")
    forecast_feed = workspace.feed("stored_forecasts", "as_of")
    reading_feed = workspace.reading_feed()
    path = workspace.path("outcomes")
    workspace.replay(
        stops,
        lambda runner: forecasts.run_forecast_outcomes(
            forecast_feed.stream(), reading_feed.stream(), path, runner
        ),
    )
    return workspace.store("outcomes", layouts.FORECAST_OUTCOMES).read()


STREAM_FORECAST_OUTCOMES_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.speeds_cte("cells", "reading_cells")}
SELECT f.*, car_count, level AS observed_level, prediction - level AS level_error
FROM stored_forecasts f
JOIN cells ON monitor_id = target_id AND bucket_ts = date_trunc('minute', as_of)
WHERE prediction IS NOT NULL
"""


def stream_retrain_and_swap_models(
    spark: SparkSession, data_dir: str, cuts: StopTimes = LIVE_CUTS
) -> DataFrame:
    """Return live forecasts and their model versions, retraining underperforming models.

    The query runs without restarts and evaluates its models after each batch, i.e. at ``cuts``.
    """
    workspace = Workspace(spark, data_dir, "self-training")
    feed = workspace.reading_feed()
    inputs = (
        workspace.table("target_neighbours"),
        workspace.copy_model_store(),
        workspace.path("forecasts"),
    )
    workspace.replay_live(
        cuts,
        lambda runner: forecasts.run_self_training_forecasts(
            feed.stream(), *inputs, runner
        ),
    )
    return workspace.store("forecasts", layouts.LIVE_FORECASTS).read()


def stream_publish_and_ingest(
    spark: SparkSession,
    data_dir: str,
    stops: StopTimes = REPLAY_STOPS,
    cuts: StopTimes = LIVE_CUTS[1:],
) -> DataFrame:
    """Publish and ingest the readings concurrently, then count them by outcome."""
    workspace = Workspace(spark, data_dir, "publish-and-ingest")
    feed = workspace.reading_feed()
    topic = ("parquet", {"path": workspace.path("topic")})
    store_paths = workspace.path("cells"), workspace.path("quarantine")

    def start_queries(runner: Runner) -> list[StreamingQuery]:
        publish_queries = run_live_publish(
            feed.stream(), *topic, workspace.path("rejected"), runner
        )
        return publish_queries + ingest.run_ingest(
            read_messages(spark, *topic), *store_paths, runner
        )

    def count_excluded(outcome: str, df: DataFrame) -> DataFrame:
        minute = floor_time("ts").alias("bucket_ts")
        groups = df.groupBy(lit(outcome).alias("outcome"), "monitor_id", minute)
        return groups.agg(
            count("*").alias("n_readings"), expr("bigint(NULL) AS speed_sum")
        )

    workspace.replay_live(cuts, start_queries, stops)
    rejected = spark.read.schema(schemas.READINGS).parquet(workspace.path("rejected"))
    quarantined = workspace.store("quarantine", layouts.QUARANTINE).read()
    quarantined = quarantined.withColumn(
        "monitor_id", decode_payload("payload")["monitor_id"]
    )
    cells = workspace.store("cells", layouts.CELLS).read()
    ingested_counts = cells.selectExpr(
        "'counted'", "monitor_id", "bucket_ts", "car_count", "speed_sum"
    )
    excluded_counts = count_excluded("rejected", rejected).union(
        count_excluded("quarantined", quarantined)
    )
    return excluded_counts.union(ingested_counts)


STREAM_PUBLISH_AND_INGEST_SQL = """
WITH judged AS (
    SELECT *,
        CASE
            WHEN monitor_id IS NULL OR speed IS NULL OR speed < 0 THEN 'rejected'
            WHEN ts IS NULL THEN 'quarantined'
            ELSE 'counted'
        END AS outcome
    FROM speed_readings
)
SELECT outcome,
    if(outcome = 'rejected' OR length(monitor_id) > 4, monitor_id, lpad(monitor_id, 4, '0'))
        AS monitor_id,
    date_trunc('minute', ts) AS bucket_ts, count(*) AS n_readings,
    (sum(speed) FILTER (outcome = 'counted'))::BIGINT AS speed_sum
FROM judged GROUP BY 1, 2, 3
"""
