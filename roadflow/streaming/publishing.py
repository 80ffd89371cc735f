"""Publish a stream of vehicle readings as messages for the ingest job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.readings import encode_readings, is_publishable
from roadflow.sources.messages import message_writer
from roadflow.streaming.runner import Runner


def run_live_publish(
    readings: DataFrame,
    format: str,
    options: dict[str, str],
    rejected_path: str,
    runner: Runner,
) -> list[StreamingQuery]:
    """Publish one message per reading to a topic, and write rejected readings to ``rejected_path``.

    Spark's file sink records each batch's files in a metadata log that Spark's readers honour.
    Delivery across restarts is therefore exactly-once for file sinks and at-least-once for Kafka.
    """
    spark = readings.sparkSession
    rejected_writer = readings.filter(~is_publishable()).writeStream
    return [
        runner.start(
            "publish", message_writer(encode_readings(readings), format, options), spark
        ),
        runner.start(
            "reject",
            rejected_writer.format("parquet").option("path", rejected_path),
            spark,
        ),
    ]
