"""Time series analysis of congestion at individual monitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    percentile,
    row_number,
    sequence,
    when,
)

from roadflow.functions.clock import HOUR, MINUTE, floor_time, hour_of_day, add_seconds
from roadflow.functions.speed import is_congested, mean_speed
from roadflow.operators.cells import (
    CELL_KEY,
    cell_aggregates,
    drop_empty_cells,
    sum_columns,
    with_mean_speed,
    with_speed_level,
)
from roadflow.operators.series import (
    merge_runs,
    with_cell_exists,
    with_rolling_aggregates,
)
from roadflow.operators.topology import (
    PAIR_KEY,
    join_neighbour_series,
    get_neighbour_pairs,
)
from roadflow.session import materialize


def filter_congested_cells(cells: DataFrame) -> DataFrame:
    """Return the non-empty cells whose mean speed indicates congestion."""
    return drop_empty_cells(cells).filter(is_congested(mean_speed()))


def filter_clear_cells(cells: DataFrame) -> DataFrame:
    """Return the non-empty cells that are not congested."""
    return drop_empty_cells(cells).filter(~is_congested(mean_speed()))


def find_congestion_episodes(cells: DataFrame) -> DataFrame:
    """Find runs of consecutive congested minutes and flag those followed by a clear minute."""
    episodes = merge_runs(
        filter_congested_cells(cells),
        continues=lambda previous: add_seconds(previous("last_ts"), MINUTE)
        == col("first_ts"),
        totals=cell_aggregates(),
    ).select(
        "monitor_id",
        col("first_ts").alias("start_ts"),
        add_seconds("last_ts", MINUTE).alias("end_ts"),
        col("n_cells").alias("n_minutes"),
        "car_count",
        mean_speed().alias("avg_speed"),
    )
    return with_cell_exists(
        episodes, "cleared", filter_clear_cells(cells), col("end_ts")
    )


def rank_bottlenecks(cells: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` monitors per hour by congested minutes, then by vehicles affected.

    Spark applies the rank limit within each task before the shuffle, which avoids sending all of an
    hour's monitors to a single task.
    """
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("n_congested"), desc("cars_affected"), "monitor_id"
    )
    return (
        filter_congested_cells(cells)
        .groupBy(floor_time("bucket_ts", HOUR).alias("hour_start"), "monitor_id")
        .agg(count("*").alias("n_congested"), F.sum("car_count").alias("cars_affected"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_start", "place", "monitor_id", "n_congested", "cars_affected")
    )


def build_hourly_profile(cells: DataFrame) -> DataFrame:
    """Compute each monitor's median speed by hour of day and its free-flow (85th percentile) speed.

    The percentiles are exact. They are computed from counts per distinct mean speed, so memory use
    scales with the number of distinct means rather than the length of the history.
    """
    counts = (
        with_mean_speed(cells)
        .groupBy(
            "monitor_id", hour_of_day("bucket_ts").alias("hour_of_day"), "avg_speed"
        )
        .agg(count("*").alias("n_minutes"))
    )
    n_congested = F.sum(when(is_congested("avg_speed"), col("n_minutes")).otherwise(0))
    hourly = counts.groupBy("monitor_id", "hour_of_day").agg(
        *sum_columns("n_minutes"),
        (n_congested / F.sum("n_minutes")).alias("congested_share"),
        percentile("avg_speed", 0.5, col("n_minutes")).alias("median_speed"),
    )
    free_flow = percentile("avg_speed", 0.85, col("n_minutes")).alias("free_flow_speed")
    return hourly.join(counts.groupBy("monitor_id").agg(free_flow), "monitor_id")


def detect_speed_drops(
    cells: DataFrame,
    baseline_minutes: int = 15,
    min_cells: int = 3,
    threshold_ratio: float = 0.5,
) -> DataFrame:
    """Return the cells whose speed is below ``threshold_ratio`` times their baseline.

    The baseline is the mean speed over the preceding ``baseline_minutes``.
    """
    rolling = with_rolling_aggregates(
        drop_empty_cells(cells),
        baseline_minutes,
        recent_sum=F.sum("speed_sum"),
        recent_count=F.sum("car_count"),
        n_baseline=count("*"),
    )
    speeds = rolling.select(
        *CELL_KEY,
        mean_speed().alias("avg_speed"),
        mean_speed("recent_sum", "recent_count").alias("baseline_speed"),
        col("n_baseline").cast("int"),
    )
    has_dropped = col("avg_speed") < col("baseline_speed") * threshold_ratio
    return speeds.filter((col("n_baseline") >= min_cells) & has_dropped)


def compute_transition_probabilities(cells: DataFrame) -> DataFrame:
    """Compute minute-to-minute transition probabilities between speed levels for each monitor."""
    levels = with_speed_level(cells).select(
        *CELL_KEY, col("speed_level").alias("to_level")
    )
    from_level_total = F.sum("n_transitions").over(
        Window.partitionBy("monitor_id", "from_level")
    )
    return (
        with_rolling_aggregates(levels, 1, from_level=F.max("to_level"))
        .filter(col("from_level").isNotNull())
        .groupBy("monitor_id", "from_level", "to_level")
        .agg(count("*").alias("n_transitions"))
        .withColumn("probability", col("n_transitions") / from_level_total)
    )


def get_congestion_onsets(cells: DataFrame) -> DataFrame:
    """Return the keys of congested cells that directly follow a clear minute."""
    congested = filter_congested_cells(cells).select(CELL_KEY)
    prev_minute = add_seconds("bucket_ts", -MINUTE)
    flagged = with_cell_exists(
        congested, "was_clear", filter_clear_cells(cells), prev_minute
    )
    return flagged.filter("was_clear").select(CELL_KEY)


def compute_lead_times(
    cells: DataFrame, neighbours: DataFrame, max_lead: int = 10
) -> DataFrame:
    """Count a target's onsets preceded by an onset at each neighbour, and average the lead time.

    Each onset is exploded over the following ``max_lead`` minutes, which turns the as-of join to
    the latest earlier onset into an equi-join.
    """
    onsets = materialize(get_congestion_onsets(cells))
    target_onsets = onsets.withColumnRenamed("monitor_id", "target_id")
    lead_times = (
        onsets.withColumn("lead", explode(sequence(lit(1), lit(max_lead))))
        .groupBy(
            "monitor_id",
            add_seconds("bucket_ts", col("lead") * MINUTE).alias("bucket_ts"),
        )
        .agg(F.min("lead").alias("lead"))
    )
    pairs = get_neighbour_pairs(neighbours).filter(
        col("target_id") != col("monitor_id")
    )
    lead_stats = (
        join_neighbour_series(pairs, lead_times)
        .join(target_onsets, ["target_id", "bucket_ts"], "left_semi")
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("n_warned"), avg("lead").alias("mean_lead_minutes"))
    )
    onset_counts = target_onsets.groupBy("target_id").agg(count("*").alias("n_onsets"))
    report = pairs.join(onset_counts, "target_id", "left").join(
        lead_stats, PAIR_KEY, "left"
    )
    return report.fillna(0, ["n_onsets", "n_warned"])
