"""Replay an archived table through a streaming job in batches to simulate incremental arrival."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import HOUR, add_seconds, utc
from roadflow.functions.columns import ColumnOrName, to_column
from roadflow.sources.files import Folder
from roadflow.streaming.runner import Runner, await_queries

Job = Callable[[Runner], list[StreamingQuery]]
Times = Sequence[str | datetime]

_POLLING_INTERVAL = "200 milliseconds"


class ReplayFeed:
    """Writes ``archive`` to the directory ``landing_path`` in batches ordered by ``time``."""

    def __init__(self, archive: DataFrame, time: ColumnOrName, landing_path: str):
        self._archive = archive
        self._time = to_column(time)
        self._inbox = Folder(archive.sparkSession, landing_path)
        self._numbers = count()

    def deliver(self, start: datetime | None, end: datetime | None) -> None:
        """Write the rows in ``[start, end)`` as one batch. Null timestamps go in the first batch."""
        df, batch_id = self._archive, next(self._numbers)
        if start:
            df = df.filter(self._time >= lit(start))
        if end:
            df = df.filter((self._time < lit(end)) | self._time.isNull())
        df.write.parquet(f"{self._inbox.path}/pending-{batch_id}")
        self._inbox.rename(f"pending-{batch_id}", f"delivery-{batch_id}")

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._archive.sparkSession.readStream.schema(self._archive.schema)
        return reader.parquet(f"{self._inbox.path}/delivery-*")


def simulate_arrival_time(
    time: str, late_one_in: int = 20, max_delay_seconds: int = 3 * HOUR
) -> Column:
    """Simulate arrival times for an archive without them, delaying a hash-based sample of rows."""
    hash_bucket = pmod(xxhash64("*"), lit(late_one_in * max_delay_seconds))
    return add_seconds(
        time, when(hash_bucket < max_delay_seconds, hash_bucket).otherwise(0)
    )


def replay(
    feeds: Sequence[ReplayFeed], restart_times: Times, start_job: Job, checkpoint: str
) -> None:
    """Run a job over entire feeds, restarting from its checkpoint at each of ``restart_times``."""
    for start, end in pairwise([None, *sorted(map(utc, restart_times)), None]):
        for feed in feeds:
            feed.deliver(start, end)
        await_queries(start_job(Runner(checkpoint, interval=None)))


def replay_live(
    feeds: Sequence[ReplayFeed],
    batch_boundaries: Times,
    start_job: Job,
    checkpoint: str,
    restart_times: Times = (),
) -> None:
    """Like :func:`replay`, but the queries keep running concurrently across ``batch_boundaries``.

    A query that reads another query's output must come after it in the job's list.
    """
    queries = []
    restart_times = set(map(utc, restart_times))
    try:
        for start, end in pairwise(
            [None, *sorted({*map(utc, batch_boundaries), *restart_times}), None]
        ):
            while queries and start in restart_times:
                queries.pop().stop()
            for feed in feeds:
                feed.deliver(start, end)
            queries = queries or start_job(Runner(checkpoint, _POLLING_INTERVAL))
            for query in queries:
                # Wait twice: the first call may return on a source poll that predates the delivery.
                query.processAllAvailable()
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
