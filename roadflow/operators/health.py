"""Health checks and data quality metrics for monitors and their feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from roadflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    MINUTES_PER_DAY,
    floor_time,
    minutes_between,
    add_seconds,
    to_bucket_index,
)
from roadflow.functions.speed import mean_speed, is_same_status, speed_level
from roadflow.operators.cells import (
    CELL_KEY,
    bucket_speed_stats,
    drop_empty_cells,
    last_window_cells,
    reading_aggregates,
    sum_columns,
    with_mean_speed,
)
from roadflow.operators.readings import (
    assign_time,
    delay_micros,
    parse_messages,
    extract_readings,
)
from roadflow.operators.series import merge_runs, with_adjacent

SESSION_COUNT_COLUMNS = ["n_rows", "n_bad_speed"]


def fill_gaps(cells: DataFrame, max_age: int = 3) -> DataFrame:
    """Return a row for every minute from a monitor's first cell to its last.

    Speeds are forward-filled for up to ``max_age`` minutes. Gaps are expanded in one-day chunks so
    that a multi-year gap does not produce a single huge array.
    """
    speeds = with_mean_speed(cells).select(*CELL_KEY, "avg_speed")
    last_age = coalesce(minutes_between("bucket_ts", "next_ts") - 1, lit(0))
    first_age = col("first_age")
    age = col("age_minutes")
    chunk_starts = sequence(lit(0), last_age, lit(MINUTES_PER_DAY))
    ages = sequence(first_age, least(first_age + MINUTES_PER_DAY - 1, last_age))
    return (
        with_adjacent(speeds, 1, next_ts="bucket_ts")
        .withColumn("first_age", explode(chunk_starts))
        .withColumn("age_minutes", explode(ages))
        .select(
            "monitor_id",
            add_seconds("bucket_ts", age * MINUTE).alias("bucket_ts"),
            when(age <= max_age, col("avg_speed")).alias("avg_speed"),
            age,
        )
    )


def detect_outages(cells: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Find gaps of at least ``min_minutes``. ``is_open`` marks those that reach the end of the data.

    Such a gap cannot lie between two cells in the same ``min_minutes`` period, so only the first
    and last timestamps of each period are shuffled.
    """
    non_empty_cells = drop_empty_cells(cells)
    data_end_ts = non_empty_cells.select(
        add_seconds(F.max("bucket_ts"), MINUTE)
    ).scalar()
    period = to_bucket_index("bucket_ts", min_minutes * MINUTE).alias("period")
    period_bounds = non_empty_cells.groupBy("monitor_id", period).agg(
        F.min("bucket_ts").alias("bucket_ts"), F.max("bucket_ts").alias("last_ts")
    )
    gaps = with_adjacent(period_bounds, 1, next_ts="bucket_ts").select(
        "monitor_id",
        add_seconds("last_ts", MINUTE).alias("start_ts"),
        coalesce("next_ts", data_end_ts).alias("end_ts"),
        isnull("next_ts").alias("is_open"),
    )
    return (
        gaps.withColumn("n_minutes", minutes_between("start_ts", "end_ts"))
        .filter(col("n_minutes") >= min_minutes)
        .select("monitor_id", "start_ts", "end_ts", "n_minutes", "is_open")
    )


def detect_stuck_runs(cells: DataFrame, min_cells: int = 10) -> DataFrame:
    """Find runs of at least ``min_cells`` consecutive cells with an identical mean speed."""
    return merge_runs(
        drop_empty_cells(cells).select(
            *CELL_KEY, "car_count", mean_speed().alias("stuck_speed")
        ),
        continues=lambda previous: previous("stuck_speed") == col("stuck_speed"),
        totals=[*sum_columns("car_count"), F.max("stuck_speed").alias("stuck_speed")],
        min_cells=min_cells,
    )


def build_partial_sessions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate readings per monitor and ``gap_seconds`` period, which never spans two sessions."""
    is_invalid_speed = isnull("speed") | (col("speed") < 0)
    return (
        readings.dropna(subset=["monitor_id", "ts"])
        .groupBy("monitor_id", to_bucket_index("ts", gap_seconds).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_rows"),
            count_if(is_invalid_speed).alias("n_bad_speed"),
        )
        .drop("period")
    )


def with_session(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_ts``, the start of the enclosing session, to each partial session, old or new."""
    monitor_window = Window.partitionBy("monitor_id").orderBy("first_ts", "last_ts")
    previous_end_ts = F.max("last_ts").over(
        monitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("first_ts") <= add_seconds(previous_end_ts, gap_seconds)
    marked = partial_sessions.withColumn(
        "session_ts", when(continues_session, None).otherwise(col("first_ts"))
    )
    return marked.withColumn("session_ts", F.max("session_ts").over(monitor_window))


def compute_feed_quality(messages: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Count valid, late, future-dated and duplicate messages per arrival minute.

    Duplicates are pre-aggregated per minute before being compared, so even a heavily duplicated
    message reduces to one row per minute.
    """
    is_valid = isnull("problem")
    dedup_keys = [when(is_valid, col(name)).alias(name) for name in ("ts", "payload")]
    message_counts = (
        parse_messages(messages)
        .groupBy(
            floor_time("arrived_at").alias("arrival_minute"), "monitor_id", *dedup_keys
        )
        .agg(
            count("*").alias("n_messages"),
            count_if(is_valid).alias("n_valid"),
            count_if(
                is_valid & (delay_micros() > late_seconds * MICROS_PER_SECOND)
            ).alias("n_late"),
            count_if(is_valid & (delay_micros() < 0)).alias("n_ahead"),
        )
    )
    first_minute = F.min("arrival_minute").over(Window.partitionBy("ts", "payload"))
    has_original = (col("n_valid") > 0) & (col("arrival_minute") == first_minute)
    return (
        message_counts.withColumn("n_resent", col("n_valid") - has_original.cast("int"))
        .groupBy("arrival_minute")
        .agg(
            *sum_columns("n_messages", "n_valid"),
            count_distinct("monitor_id").alias("n_monitors"),
            *sum_columns("n_late", "n_ahead", "n_resent"),
        )
    )


def aggregate_cells_by_arrival(messages: DataFrame) -> DataFrame:
    """Aggregate cells by arrival time, counting readings whose event minute differs or is missing."""
    timestamped = assign_time(
        messages.withColumn("sent_minute", floor_time("ts")), "arrival"
    )
    return (
        extract_readings(parse_messages(timestamped), on_error="drop")
        .withColumn("bucket_ts", floor_time("ts"))
        .groupBy(CELL_KEY)
        .agg(
            *reading_aggregates(),
            count_if(col("sent_minute") != col("bucket_ts")).alias("n_moved"),
            count_if(isnull("sent_minute")).alias("n_undated"),
        )
    )


def compute_last_window_loss(readings: DataFrame) -> DataFrame:
    """Compare cells built from only each minute's last window with full cells, per monitor."""

    def summarize(cells: DataFrame, prefix: str) -> DataFrame:
        level = speed_level(mean_speed()).alias(f"{prefix}_level")
        return cells.select(*CELL_KEY, col("car_count").alias(f"{prefix}_count"), level)

    full_cells = summarize(bucket_speed_stats(readings), "full")
    joined = full_cells.join(
        summarize(last_window_cells(readings), "window"), CELL_KEY, "full"
    )
    level_differs = col("full_level") != col("window_level")
    return joined.groupBy("monitor_id").agg(
        count("full_count").alias("n_full"),
        count("window_count").alias("n_window"),
        count(level_differs).alias("n_both"),
        count_if(level_differs).alias("n_level_differs"),
        count_if(~is_same_status("full_level", "window_level")).alias(
            "n_status_differs"
        ),
        (F.sum("window_count") / F.sum("full_count")).alias("kept_share"),
    )
