"""Helpers to start, checkpoint and await streaming queries, and to maintain running totals."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.operators.cells import add_to_stored
from roadflow.session import cached, get_cpu_partition_count
from roadflow.sources.store import Layout, IdempotencyKey, Store

DEFAULT_INTERVAL = "5 seconds"

_QUERY_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Runner:
    """Starts a job's queries, each with its own checkpoint location under ``checkpoint``.

    A micro-batch is triggered every ``interval``. With ``interval=None``, a query processes all
    available data and stops. Restarting a job with the same ``checkpoint`` resumes it.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def table(self, spark: SparkSession, name: str, layout: Layout) -> Store:
        """Return a store for job state in the checkpoint directory."""
        return Store(spark, f"{self.checkpoint}/{name}", layout)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, IdempotencyKey], object],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch, with an idempotency key stable across replays."""
        spark_context = df.sparkSession.sparkContext

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = (
                spark_context.getLocalProperty("sql.streaming.queryId")
                or self.checkpoint
            )
            process_batch(batch, IdempotencyKey(f"stream {query_id}", batch_id))

        return self.start(name, df.writeStream.foreachBatch(on_batch), df.sparkSession)

    def start(
        self, name: str, writer: DataStreamWriter, spark: SparkSession
    ) -> StreamingQuery:
        """Start a query that writes to any sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        with _QUERY_START_LOCK, _default_shuffle_partitions(spark):
            return writer.start()


def accumulate(
    totals_store: Store,
    increments: DataFrame,
    idempotency_key: IdempotencyKey,
    merge_totals: Callable[[DataFrame, DataFrame], DataFrame] = add_to_stored,
) -> DataFrame:
    """Add a batch's ``increments`` to ``totals_store`` exactly once and return the affected totals.

    A streaming aggregation would need unbounded state, or drop rows older than its watermark. A
    day-partitioned table accepts arbitrarily late rows, and a batch reads only its own time ranges.
    A backlog can make a batch arbitrarily large, so it is joined and returned in size-bounded
    partitions.
    """
    with cached(increments):
        stored = totals_store.read_near(increments, totals_store.layout.time)
        incoming, stored = totals_store.in_parts_by_key(increments, stored)
        if totals_store.has(idempotency_key):
            return stored.join(incoming, list(totals_store.layout.key), "left_semi")
        return totals_store.in_bounded_parts(
            totals_store.upsert(merge_totals(incoming, stored), idempotency_key)
        )


def await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all of a job's queries terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count if unset. A query copies the config on start."""
    is_unset = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    try:
        if is_unset:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_cpu_partition_count(spark))
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
