"""Read and write message topics backed by Kafka or by files in any Spark-supported format.

Kafka requires Spark's Kafka connector on the classpath. The payload has no timestamp, so the
sender's event time is stored separately: as a column in files, and as a record header in Kafka.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow import schemas

KAFKA = "kafka"
TIME_HEADER = "ts_micros"

# Text formats would otherwise truncate timestamps to milliseconds.
_FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}
_KAFKA_SOURCE_OPTIONS = {"includeHeaders": "true"}
_KAFKA_SINK_OPTIONS = {"kafka.acks": "all"}


def read_messages(
    spark: SparkSession, format: str, options: dict[str, str], streaming: bool = True
) -> DataFrame:
    """Read a topic as a stream, or as a batch when ``streaming=False``."""
    reader = (spark.readStream if streaming else spark.read).format(format)
    if format == KAFKA:
        return from_kafka_records(
            reader.options(**_KAFKA_SOURCE_OPTIONS | options).load()
        )
    return reader.schema(schemas.MESSAGES).options(**_FILE_OPTIONS | options).load()


def write_messages(
    messages: DataFrame, format: str, options: dict[str, str]
) -> StreamingQuery | None:
    """Append keyless messages to a topic. A stream needs ``checkpointLocation`` in ``options``."""
    writer = message_writer(messages, format, options)
    return writer.start() if messages.isStreaming else writer.mode("append").save()


def message_writer(
    messages: DataFrame, format: str, options: dict[str, str]
) -> DataFrameWriter | DataStreamWriter:
    """Build the batch or streaming writer that sends ``messages`` to a topic."""
    if format == KAFKA:
        messages = to_kafka_records(messages)
        options = _KAFKA_SINK_OPTIONS | options
    else:
        options = _FILE_OPTIONS | options
    writer = messages.writeStream if messages.isStreaming else messages.write
    return writer.format(format).options(**options)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    event_time = unix_micros("ts").cast("string").cast("binary")
    header = struct(lit(TIME_HEADER).alias("key"), event_time.alias("value"))
    return messages.select(
        col("payload").alias("value"), array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the record timestamp if there is no time header."""
    header = get(F.filter("headers", lambda h: h["key"] == TIME_HEADER), 0)
    event_time = timestamp_micros(header["value"].cast("string").try_cast("long"))
    return records.select(
        col("offset").alias("message_id"),
        when(header.isNull(), col("timestamp")).otherwise(event_time).alias("ts"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
