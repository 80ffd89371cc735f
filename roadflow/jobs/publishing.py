"""Publish vehicle readings as messages for the ingest job."""

from pyspark.sql import DataFrame

from roadflow.operators.readings import encode_readings, is_publishable
from roadflow.sources.messages import write_messages


def run_publish(
    readings: DataFrame, format: str, options: dict[str, str], rejected_path: str
) -> None:
    """Append one message per reading to a topic, and unpublishable readings to ``rejected_path``.

    Topics are append-only, so republishing the same readings produces duplicate messages.
    """
    readings.filter(~is_publishable()).write.mode("append").parquet(rejected_path)
    write_messages(encode_readings(readings), format, options)
