"""Queries on the message feed: publishing, decoding and data quality."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.publishing import run_publish
from roadflow.operators import health, sketches
from roadflow.operators.readings import parse_messages, extract_readings
from roadflow.plans import shared_sql as sql
from roadflow.plans.workspace import Workspace
from roadflow.session import repartition_small_scan
from roadflow.sources.messages import read_messages
from roadflow.sources.tables import read_table


def publish_readings(
    spark: SparkSession, data_dir: str, format: str = "parquet"
) -> DataFrame:
    """Publish the readings as JSON messages to a directory and read the messages back."""
    workspace = Workspace(spark, data_dir, "publish")
    topic_options = {"path": workspace.path("topic")}
    run_publish(
        repartition_small_scan(workspace.table("speed_readings")),
        format,
        topic_options,
        workspace.path("rejected"),
    )
    return read_messages(spark, format, topic_options, streaming=False).select(
        "ts", "payload"
    )


PUBLISH_READINGS_SQL = """
SELECT ts, json_object(
    'monitor_id', repeat('0', 4 - length(monitor_id)) || monitor_id, 'speed', printf('%03d', speed)
)::VARCHAR AS payload
FROM speed_readings WHERE monitor_id IS NOT NULL AND speed >= 0
"""


def decode_messages(
    spark: SparkSession, data_dir: str, on_error: str = "report"
) -> DataFrame:
    """Parse each message into a typed reading, reporting validation errors in ``problem``.

    With ``on_error="fail"`` an invalid message fails the query; with ``"drop"`` it is dropped.
    """
    parsed = parse_messages(read_table(spark, data_dir, "monitor_messages"))
    if on_error != "report":
        parsed = extract_readings(parsed, on_error).selectExpr(
            "*", "string(NULL) AS problem"
        )
    return parsed.select("message_id", "ts", "monitor_id", "speed", "problem")


DECODE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, ts, if(problem IS NULL, monitor_id, NULL) AS monitor_id,
    if(problem IS NULL, speed, NULL) AS speed, problem
FROM decoded
"""


def arrival_clock_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cells by arrival time, for producers with missing or incorrect event times."""
    return health.aggregate_cells_by_arrival(
        read_table(spark, data_dir, "monitor_messages")
    )


ARRIVAL_CLOCK_CELLS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT monitor_id, date_trunc('minute', arrived_at) AS bucket_ts,
    sum(speed)::BIGINT AS speed_sum, count(*) AS car_count,
    count(*) FILTER (date_trunc('minute', ts) <> date_trunc('minute', arrived_at)) AS n_moved,
    count(*) FILTER (ts IS NULL) AS n_undated
FROM decoded WHERE problem IS NULL OR problem = 'no_time' GROUP BY ALL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, late, early and duplicate messages and reporting monitors per arrival minute."""
    return health.compute_feed_quality(read_table(spark, data_dir, "monitor_messages"))


FEED_QUALITY_REPORT_SQL = f"""
WITH {sql.MESSAGES_CTE},
numbered AS (
    SELECT *, problem IS NULL AS ok,
        row_number() OVER (PARTITION BY ts, payload ORDER BY arrived_at, message_id) AS nth
    FROM decoded
)
SELECT date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS n_messages,
    count(*) FILTER (ok) AS n_valid, count(DISTINCT monitor_id) FILTER (ok) AS n_monitors,
    count(*) FILTER (ok AND arrived_at > ts + INTERVAL 120 SECOND) AS n_late,
    count(*) FILTER (ok AND ts > arrived_at) AS n_ahead,
    count(*) FILTER (ok AND nth > 1) AS n_resent
FROM numbered GROUP BY ALL
"""


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message arrival delays, to help set the ingest stream's allowed lateness."""
    return sketches.estimate_arrival_delays(
        read_table(spark, data_dir, "monitor_messages")
    )


def approx_busiest_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monitors that account for at least 1% of an hour's readings."""
    return sketches.find_frequent_monitors(
        read_table(spark, data_dir, "speed_readings")
    )
