"""Ingest jobs that aggregate the message stream into speed totals.

Each job returns its running query. A batch is read and parsed once, and every message is either
aggregated, however late it is, or written to a side table. Invalid messages never fail a job; they
are quarantined with the rejection reason. Executors hold no state between batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import floor_time
from roadflow.operators.cells import (
    add_to_last_windows,
    add_to_stored,
    bucket_speed_stats,
    last_windows,
    sliding_speed_stats,
)
from roadflow.operators.hashes import to_hash_rows
from roadflow.operators.readings import (
    Clock,
    assign_time,
    get_invalid_messages,
    is_on_time,
    parse_messages,
    extract_readings,
    filter_valid_readings,
)
from roadflow.operators.skew import hint_sort_merge
from roadflow.session import cached, run_concurrently
from roadflow.sources import layouts
from roadflow.sources.cell_store import CellStore
from roadflow.sources.store import IdempotencyKey, Store
from roadflow.streaming.runner import Runner, accumulate


def run_ingest(
    messages: DataFrame,
    cells_path: str,
    quarantine_path: str,
    runner: Runner,
    clock: Clock = "event",
    refused_path: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the cell store, overwriting each affected minute with its running total.

    Totals for minutes already rolled up into hours are written to ``refused_path``, which defaults
    to the ``refused_cells`` store in the checkpoint directory.
    """
    spark = messages.sparkSession
    cell_store = CellStore(spark, cells_path)
    totals_store = runner.table(spark, "totals", layouts.CELLS)
    rejected_store = Store(
        spark, refused_path or f"{runner.checkpoint}/refused_cells", layouts.CELLS
    )

    def process_readings(readings: DataFrame, idempotency_key: IdempotencyKey) -> None:
        cell_store.replace_minutes(
            accumulate(totals_store, bucket_speed_stats(readings), idempotency_key),
            rejected_store,
        )

    return _ingest(
        assign_time(messages, clock), quarantine_path, runner, process_readings
    )


def run_sliding_ingest(
    messages: DataFrame,
    hashes_path: str,
    quarantine_path: str,
    runner: Runner,
    length_seconds: int = 20,
    slide_seconds: int = 10,
    clock: Clock = "event",
) -> list[StreamingQuery]:
    """Maintain key-value cells, each holding the last sliding window that ended in its minute."""
    hash_store = Store(messages.sparkSession, hashes_path, layouts.HASH_ROWS)
    totals_store = runner.table(messages.sparkSession, "totals", layouts.LAST_WINDOWS)

    def process_readings(readings: DataFrame, idempotency_key: IdempotencyKey) -> None:
        increments = last_windows(readings, length_seconds, slide_seconds)
        hash_store.upsert(
            to_hash_rows(
                accumulate(
                    totals_store, increments, idempotency_key, add_to_last_windows
                )
            )
        )

    return _ingest(
        assign_time(messages, clock), quarantine_path, runner, process_readings
    )


def run_sliding_windows(
    readings: DataFrame,
    windows_path: str,
    runner: Runner,
    length_seconds: int = 20,
    slide_seconds: int = 10,
) -> list[StreamingQuery]:
    """Maintain a table of all sliding window aggregates from a stream of decoded readings."""
    window_store = Store(readings.sparkSession, windows_path, layouts.WINDOWS)
    merge_totals = partial(
        add_to_stored, key=["monitor_id", "window_start", "window_end"]
    )

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        accumulate(
            window_store,
            sliding_speed_stats(batch, length_seconds, slide_seconds),
            idempotency_key,
            merge_totals,
        )

    return [
        runner.for_each_batch("windows", filter_valid_readings(readings), process_batch)
    ]


def run_punctual_ingest(
    messages: DataFrame,
    cells_path: str,
    quarantine_path: str,
    off_time_path: str,
    runner: Runner,
    limit_seconds: int = 120,
) -> list[StreamingQuery]:
    """Add messages that arrived within ``limit_seconds`` of their event time to the cell store.

    The rest are written to ``off_time_path``. The check uses only a message's own event and arrival
    times, so neither clock skew elsewhere nor uneven partition lag can exclude an on-time message.
    The job keeps no per-minute state.
    """
    cell_store = CellStore(messages.sparkSession, cells_path)
    on_time = is_on_time(limit_seconds)
    off_time_store = Store(messages.sparkSession, off_time_path, layouts.OFF_TIME)

    def process_readings(readings: DataFrame, idempotency_key: IdempotencyKey) -> None:
        cell_store.add(bucket_speed_stats(readings.filter(on_time)), idempotency_key)
        off_time_store.upsert(readings.filter(~on_time), idempotency_key)

    return _ingest(messages, quarantine_path, runner, process_readings)


def run_distinct_ingest(
    messages: DataFrame, cells_path: str, quarantine_path: str, runner: Runner
) -> list[StreamingQuery]:
    """Ingest messages deduplicated by timestamp and payload, and count the duplicates.

    A duplicate can arrive arbitrarily late, so seen messages are stored in a day-partitioned table
    in the checkpoint directory, and each batch reads only its own time ranges. Duplicates within a
    batch are counted before the shuffle; streaming deduplication would send them all to one task.
    """
    cell_store = Store(messages.sparkSession, cells_path, layouts.DISTINCT_CELLS)
    seen_store = runner.table(
        messages.sparkSession, "seen_messages", layouts.SEEN_MESSAGES
    )

    def process_readings(readings: DataFrame, idempotency_key: IdempotencyKey) -> None:
        grouped = readings.groupBy("ts", "payload", "monitor_id", "speed")
        with cached(grouped.agg(count("*").alias("n_copies"))) as message_counts:
            seen_messages = seen_store.read_near(message_counts, "ts").withColumn(
                "is_new", lit(False)
            )
            flagged_messages = message_counts.join(
                hint_sort_merge(seen_messages), seen_store.columns, "left"
            )
            flagged_messages = flagged_messages.fillna(True, ["is_new"])
            stored_cells = cell_store.read_near(message_counts, "ts")
            measures = ("speed_sum", "car_count", "n_resent")
            # Write cells first so that a replayed batch does not count its own messages as duplicates.
            cell_store.upsert(
                add_to_stored(
                    _aggregate_increments(flagged_messages), stored_cells, measures
                ),
                idempotency_key,
            )
            seen_store.upsert(flagged_messages.filter("is_new"), idempotency_key)

    return _ingest(messages, quarantine_path, runner, process_readings)


def _ingest(
    messages: DataFrame,
    quarantine_path: str,
    runner: Runner,
    process_readings: Callable[[DataFrame, IdempotencyKey], None],
) -> list[StreamingQuery]:
    """Start a query that passes valid readings to ``process_readings`` and quarantines the rest."""
    quarantine_store = Store(messages.sparkSession, quarantine_path, layouts.QUARANTINE)

    def process_batch(parsed: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(parsed):
            run_concurrently(
                parsed.sparkSession,
                lambda: process_readings(
                    extract_readings(parsed, "drop"), idempotency_key
                ),
                lambda: quarantine_store.upsert(
                    get_invalid_messages(parsed), idempotency_key
                ),
            )

    return [runner.for_each_batch("ingest", parse_messages(messages), process_batch)]


def _aggregate_increments(flagged_messages: DataFrame) -> DataFrame:
    n_new = count_if("is_new")
    return flagged_messages.groupBy(
        "monitor_id", floor_time("ts").alias("bucket_ts")
    ).agg(
        F.sum(when(col("is_new"), col("speed")).otherwise(0)).alias("speed_sum"),
        n_new.alias("car_count"),
        (F.sum("n_copies") - n_new).alias("n_resent"),
    )
