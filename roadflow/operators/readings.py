"""Serialization of readings to messages, and parsing of messages back to readings."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    unix_micros,
    when,
)

from roadflow.functions.clock import MICROS_PER_SECOND
from roadflow.functions.columns import with_pushdown_barrier
from roadflow.functions.payload import decode_payload, encode_payload, parse_speed

Clock = Literal["event", "arrival", "processing"]


def is_publishable() -> Column:
    """Check that a reading has the required payload fields: a monitor and a non-negative speed."""
    return (
        col("monitor_id").isNotNull() & col("speed").isNotNull() & (col("speed") >= 0)
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings valid for cell aggregation. Duplicate and late ones still count as vehicles."""
    return readings.filter(is_publishable() & col("ts").isNotNull())


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode each publishable reading as a (``ts``, ``payload``) message."""
    payload = encode_payload("monitor_id", "speed")
    return readings.filter(is_publishable()).select("ts", payload.alias("payload"))


def assign_time(messages: DataFrame, clock: Clock = "event") -> DataFrame:
    """Set ``ts`` to the event time, log arrival time or processing time."""
    time_cols = {
        "event": col("ts"),
        "arrival": col("arrived_at"),
        "processing": current_timestamp(),
    }
    if clock not in time_cols:
        raise ValueError(f"clock must be one of {sorted(time_cols)}, got {clock!r}")
    return messages.withColumn("ts", time_cols[clock])


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, adding ``monitor_id``, ``speed`` and ``problem``.

    ``problem`` is the first validation error: ``not_object``, ``no_monitor``, ``no_speed``,
    ``bad_speed`` or ``no_time``. When it is set, ``monitor_id`` and ``speed`` are null.
    """
    monitor_id = col("fields.monitor_id")
    raw_speed = col("fields.speed")
    error_reason = (
        when(col("fields").isNull(), "not_object")
        .when(monitor_id.isNull(), "no_monitor")
        .when(raw_speed.isNull(), "no_speed")
        .when(col("number").isNull(), "bad_speed")
        .when(col("ts").isNull(), "no_time")
    )
    decoded = with_pushdown_barrier(messages, "fields", decode_payload("payload"))
    decoded = with_pushdown_barrier(decoded, "number", parse_speed(raw_speed))
    is_valid = col("problem").isNull()
    return decoded.withColumn("problem", error_reason).select(
        *messages.columns,
        when(is_valid, monitor_id).alias("monitor_id"),
        when(is_valid, col("number")).alias("speed"),
        "problem",
    )


def extract_readings(
    parsed: DataFrame, on_error: Literal["fail", "drop"] = "fail"
) -> DataFrame:
    """Extract readings from parsed messages. Invalid messages fail the job or are dropped."""
    is_valid = col("problem").isNull()
    if on_error == "fail":
        error_message = format_string(
            "message %s is invalid: %s", "message_id", "problem"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    return parsed.filter(is_valid).drop("problem")


def get_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original columns and ``problem``."""
    return parsed.filter(col("problem").isNotNull()).drop("monitor_id", "speed")


def delay_micros() -> Column:
    """Return the arrival delay in microseconds; negative if the sender's clock is ahead."""
    return unix_micros("arrived_at") - unix_micros("ts")


def is_on_time(tolerance_seconds: int) -> Column:
    """Check that event and arrival time are both set and at most ``tolerance_seconds`` apart."""
    return coalesce(
        F.abs(delay_micros()) <= tolerance_seconds * MICROS_PER_SECOND, lit(False)
    )
