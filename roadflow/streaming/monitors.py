"""Live views of the monitors: their latest state, status changes and reporting sessions.

Each batch is pre-aggregated to one row per monitor and minute before it is merged with the stored
state. A high-volume monitor therefore cannot overload a task, and late rows are never dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import DAY, add_seconds, to_bucket_index
from roadflow.functions.speed import congestion_status, mean_speed, speed_level
from roadflow.operators.cells import (
    CELL_KEY,
    bucket_speed_stats,
    cell_aggregates,
    sum_columns,
    with_status,
)
from roadflow.operators.health import (
    SESSION_COUNT_COLUMNS,
    build_partial_sessions,
    with_session,
)
from roadflow.operators.readings import filter_valid_readings
from roadflow.operators.series import with_adjacent
from roadflow.operators.spans import MAX_EPOCH_SECOND, Span, compute_covering_spans
from roadflow.session import cached
from roadflow.sources import layouts
from roadflow.sources.session_store import SessionStore
from roadflow.sources.store import IdempotencyKey, Store
from roadflow.streaming.runner import Runner

# Each monitor's linked cells end with an empty sentinel at this time, pointing to the latest cell.
_CHAIN_END_SENTINEL = MAX_EPOCH_SECOND - DAY


def run_monitor_board(
    readings: DataFrame, board_path: str, runner: Runner
) -> list[StreamingQuery]:
    """Maintain one row per monitor with its latest minute. Late readings never move it backwards.

    The board table is the job's only state.
    """
    board_store = Store(readings.sparkSession, board_path, layouts.MONITOR_BOARD)

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        stored_rows = (
            board_store.read().select(batch.columns).withColumn("is_fresh", lit(False))
        )
        minute_totals = (
            stored_rows.unionByName(batch.withColumn("is_fresh", lit(True)))
            .groupBy("monitor_id", to_bucket_index("last_ts"))
            .agg(
                F.max("last_ts").alias("last_ts"),
                bool_or("is_fresh").alias("is_fresh"),
                *sum_columns("n_readings"),
                *cell_aggregates(),
            )
        )
        latest_state = minute_totals.groupBy("monitor_id").agg(
            F.max("last_ts").alias("last_ts"),
            bool_or("is_fresh").alias("is_fresh"),
            *sum_columns("n_readings"),
            *[
                max_by(name, "last_ts").alias(name)
                for name in ("speed_sum", "car_count")
            ],
        )
        board_store.upsert(
            with_status(latest_state.filter("is_fresh")), idempotency_key
        )

    increments = filter_valid_readings(readings).selectExpr(
        "monitor_id",
        "ts AS last_ts",
        "1 AS n_readings",
        "speed AS speed_sum",
        "1 AS car_count",
    )
    return [runner.for_each_batch("board", increments, process_batch)]


def run_status_changes(
    readings: DataFrame, changes_path: str, runner: Runner
) -> list[StreamingQuery]:
    """Maintain a log of the minutes in which a monitor becomes congested or clear.

    A late reading can add or retract a change in its own minute and in the monitor's next recorded
    minute, which may be days later. The job stores cells in the checkpoint directory, each linked
    to its predecessor's timestamp and status. A batch therefore reads nothing older than its
    earliest reading, and writes only its own cells and their immediate successors.
    """
    log_store = Store(readings.sparkSession, changes_path, layouts.STATUS_CHANGES)
    cell_store = runner.table(
        readings.sparkSession, "linked_cells", layouts.LINKED_CELLS
    )

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(bucket_speed_stats(batch)) as increments:
            spans = _spans_from_earliest(increments, "bucket_ts")
            lower_bounds = increments.groupBy("monitor_id").agg(
                F.min("bucket_ts").alias("since")
            )
            linked_cells = lower_bounds.join(cell_store.read_spans(spans), "monitor_id")
            linked_cells = linked_cells.filter("bucket_ts >= since")
            if not cell_store.has(idempotency_key):
                linked_cells = cell_store.upsert(
                    _relink_cells(linked_cells, increments), idempotency_key
                )
            log_store.upsert(
                _diff_status_log(with_status(linked_cells), log_store.read_spans(spans))
            )

    return [
        runner.for_each_batch(
            "status_changes", filter_valid_readings(readings), process_batch
        )
    ]


def run_reporting_sessions(
    readings: DataFrame, sessions_path: str, runner: Runner, gap_seconds: int = 120
) -> list[StreamingQuery]:
    """Sessionize each monitor's readings, splitting on gaps longer than ``gap_seconds``.

    Spark's session windows only emit a session once a watermark has closed it. Here the table is
    the state: open sessions are visible, and one merged into another by a late row is retracted.
    Sessions are stored by end time, and a batch reads only those that could merge with its rows.
    """
    session_store = SessionStore(readings.sparkSession, sessions_path)

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(build_partial_sessions(batch, gap_seconds)) as batch_sessions:
            time_bounds = batch_sessions.groupBy("monitor_id").agg(
                add_seconds(F.min("first_ts"), -gap_seconds).alias("since"),
                add_seconds(F.max("last_ts"), gap_seconds).alias("until"),
            )
            stored_sessions = (
                session_store.read_touching(batch_sessions, gap_seconds)
                .join(time_bounds, "monitor_id")
                .filter("last_ts >= since AND first_ts <= until")
                .select(*batch_sessions.columns, lit(True).alias("is_stored"))
            )
            partial_sessions = batch_sessions.withColumn(
                "is_stored", lit(False)
            ).unionByName(stored_sessions)
            session_store.upsert(
                _merge_sessions(with_session(partial_sessions, gap_seconds)),
                idempotency_key,
            )

    return [runner.for_each_batch("sessions", readings, process_batch)]


def _spans_from_earliest(df: DataFrame, time_col: str) -> list[Span]:
    return [
        Span.since(span.start)
        for span in compute_covering_spans(df, time_col, max_spans=1)
    ]


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Return new or updated sessions, plus tombstones for stored sessions that now end later."""
    session_key = ["monitor_id", "session_ts"]
    merged = partial_sessions.groupBy(session_key).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        bool_and("is_stored").alias("is_stored"),
        *sum_columns(*SESSION_COUNT_COLUMNS),
    )
    with_end_time = partial_sessions.withColumn(
        "ends_at", F.max("last_ts").over(Window.partitionBy(session_key))
    )
    superseded = with_end_time.filter("is_stored AND last_ts < ends_at").drop("ends_at")
    changes = merged.filter("NOT is_stored").unionByName(superseded)
    return changes.withColumnRenamed("is_stored", "withdrawn")


def _relink_cells(linked_cells: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge ``increments`` into the linked cells from ``since`` on and return the changed cells."""
    sentinels = increments.selectExpr(
        "monitor_id", f"timestamp_seconds({_CHAIN_END_SENTINEL})", "0", "0"
    )
    new_cells = increments.union(sentinels).withColumn("is_fresh", lit(True))
    combined = new_cells.union(linked_cells.select(*increments.columns, lit(False)))
    status = congestion_status(speed_level(mean_speed()))
    totals = combined.groupBy(CELL_KEY).agg(
        *cell_aggregates(), bool_or("is_fresh").alias("is_fresh")
    )
    cells = totals.withColumn("status", status)
    predecessors = linked_cells.filter("previous_ts < since").selectExpr(
        "monitor_id", "previous_ts AS bucket_ts", "previous_status AS status"
    )
    series = cells.unionByName(predecessors, allowMissingColumns=True)
    relinked = with_adjacent(
        series,
        -1,
        previous_ts="bucket_ts",
        previous_status="status",
        follows_fresh="is_fresh",
    )
    return relinked.filter("is_fresh OR follows_fresh")


def _diff_status_log(cells: DataFrame, log: DataFrame) -> DataFrame:
    """Return upserts and tombstones that sync the log with linked cells. Initial status is clear."""
    is_change = col("status") != coalesce("previous_status", lit("clear"))
    entry = struct("status", "avg_speed", "previous_ts")
    return (
        cells.join(log.select(*CELL_KEY, entry.alias("logged")), CELL_KEY, "left")
        .filter(~col("logged").eqNullSafe(when(is_change, entry)))
        .withColumn("withdrawn", ~is_change)
    )
