"""Road network topology derived from the targets' neighbour lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_prepend,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    stack,
    struct,
    zeroifnull,
)

from roadflow.functions.speed import congestion_status, mean_speed, speed_level
from roadflow.operators.cells import drop_empty_cells, with_mean_speed
from roadflow.operators.skew import salted_join
from roadflow.session import materialize_and_count

PAIR_KEY = ["target_id", "monitor_id"]

# A series has at most one row per minute, so this bounds a task's output rows for one monitor.
_LISTINGS_PER_TASK = 16


def explode_neighbours(neighbours: DataFrame) -> DataFrame:
    """Return one row per position in each target's list, including duplicate and null entries."""
    entry = posexplode("neighbours").alias("list_position", "monitor_id")
    return neighbours.select("target_id", entry)


def get_neighbour_pairs(neighbours: DataFrame) -> DataFrame:
    """Return one row per target and distinct non-null monitor in its neighbour list."""
    monitor_ids = array_distinct(array_compact("neighbours"))
    return neighbours.select("target_id", explode(monitor_ids).alias("monitor_id"))


def get_network_monitors(neighbours: DataFrame) -> DataFrame:
    """Return all distinct targets and listed monitors, with an ``is_target`` flag."""
    monitor_ids = array_compact(array_prepend("neighbours", col("target_id")))
    return (
        neighbours.select("target_id", explode(monitor_ids).alias("monitor_id"))
        .groupBy("monitor_id")
        .agg(bool_or(col("monitor_id") == col("target_id")).alias("is_target"))
    )


def get_network_links(neighbours: DataFrame) -> DataFrame:
    """Return the distinct target-neighbour links in both directions, excluding self-loops."""
    pairs = get_neighbour_pairs(neighbours).filter(
        col("target_id") != col("monitor_id")
    )
    bidirectional = stack(lit(2), "target_id", "monitor_id", "monitor_id", "target_id")
    return pairs.select(bidirectional.alias("monitor_id", "linked_id")).distinct()


def join_neighbour_series(
    pairs: DataFrame, series: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each (``target_id``, ``monitor_id``) pair to that monitor's rows in ``series``.

    Each pair is shuffled once. A junction listed by many targets is a hot key: its pairs are salted
    across tasks, and only its series is replicated.
    """
    join_keys = ["monitor_id", *extra_keys]
    return salted_join(
        pairs, series, join_keys, ["target_id"], rows_per_task=_LISTINGS_PER_TASK
    )


def get_neighbour_cells(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the non-empty cells of the monitor at each position in each target's list."""
    return join_neighbour_series(
        explode_neighbours(neighbours), with_mean_speed(cells)
    ).select(
        "target_id",
        "list_position",
        "bucket_ts",
        "monitor_id",
        "car_count",
        "avg_speed",
    )


def compute_segment_speeds(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute per-minute speed, status and slowest monitor over each target's neighbour list."""
    return (
        join_neighbour_series(get_neighbour_pairs(neighbours), with_mean_speed(cells))
        .groupBy("target_id", "bucket_ts")
        .agg(
            count("*").cast("int").alias("n_reporting"),
            mean_speed(F.sum("speed_sum"), F.sum("car_count")).alias("avg_speed"),
            F.min(struct("avg_speed", "monitor_id")).alias("slowest"),
        )
        .withColumn("status", congestion_status(speed_level("avg_speed")))
        .withColumn("slowest_monitor", col("slowest.monitor_id"))
        .drop("slowest")
    )


def audit_lists(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Run data quality checks on the manually maintained neighbour lists.

    Reports duplicates, targets missing from their own list, monitors with no data and one-way
    links.
    """
    pairs = get_neighbour_pairs(neighbours)
    reporting = drop_empty_cells(cells).select("monitor_id", lit(True).alias("reports"))
    targets = neighbours.select(
        col("target_id").alias("monitor_id"), lit(True).alias("lists")
    )
    monitors = (
        reporting.unionByName(targets, allowMissingColumns=True)
        .groupBy("monitor_id")
        .agg(F.max("reports").alias("reports"), F.max("lists").alias("lists"))
    )
    reversed_pairs = pairs.toDF("monitor_id", "target_id").withColumn(
        "lists_back", lit(True)
    )
    list_stats = (
        salted_join(pairs, monitors, ["monitor_id"], ["target_id"], "left")
        .join(reversed_pairs, PAIR_KEY, "left")
        .groupBy("target_id")
        .agg(
            count("*").alias("n_distinct"),
            count_if(isnull("reports")).alias("n_silent"),
            count_if(col("lists") & isnull("lists_back")).alias("n_one_way"),
        )
    )
    audit = neighbours.join(list_stats, "target_id", "left").select(
        "target_id",
        array_size("neighbours").alias("n_entries"),
        zeroifnull("n_distinct").cast("int").alias("n_distinct"),
        (array_position("neighbours", col("target_id")) > 0).alias("lists_itself"),
        zeroifnull("n_silent").cast("int").alias("n_silent"),
        zeroifnull("n_one_way").cast("int").alias("n_one_way"),
    )
    is_valid = expr("lists_itself AND n_distinct = n_entries AND n_silent = 0")
    return audit.withColumn("is_sound", is_valid)


def find_reachable_monitors(neighbours: DataFrame, max_hops: int) -> DataFrame:
    """Find the monitors reachable from each target within ``max_hops``, with the minimum ``hops``.

    This breadth-first search expands only the newly reached monitors in each iteration, so the
    cost grows with neighbourhood size rather than with the number of paths.
    """
    pairs = get_neighbour_pairs(neighbours)
    edges = pairs.toDF("monitor_id", "next_id")
    monitor_ids = array_distinct(
        array_compact(array_prepend("neighbours", col("target_id")))
    )
    visited = neighbours.select("target_id", explode(monitor_ids).alias("monitor_id"))
    visited = visited.withColumn(
        "hops", (col("monitor_id") != col("target_id")).cast("int")
    )
    for hops in range(2, max_hops + 1):
        if hops > 2:
            visited, _ = materialize_and_count(visited)
        next_hop = join_neighbour_series(
            visited.filter(col("hops") == hops - 1), edges
        ).select(
            "target_id", col("next_id").alias("monitor_id"), lit(hops).alias("hops")
        )
        visited = (
            visited.unionByName(next_hop)
            .groupBy(PAIR_KEY)
            .agg(F.min("hops").alias("hops"))
        )
    return visited.filter(col("hops") <= max_hops)


def widen_neighbourhoods(neighbours: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return :func:`find_reachable_monitors` with a ``list_position`` ordered by hops, then id."""
    rank_window = Window.partitionBy("target_id").orderBy("hops", "monitor_id")
    position = row_number().over(rank_window) - 1
    return find_reachable_monitors(neighbours, max_hops).withColumn(
        "list_position", position
    )
