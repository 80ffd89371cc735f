"""Graph analysis of the road network."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
)

from roadflow.functions.clock import (
    DAY,
    MINUTE,
    get_bucket_start,
    add_seconds,
    to_bucket_index,
)
from roadflow.operators.cells import CELL_KEY, sum_columns
from roadflow.operators.congestion import filter_congested_cells
from roadflow.operators.graph import connected_components, find_nearest_sources
from roadflow.operators.skew import salted_join
from roadflow.operators.topology import (
    join_neighbour_series,
    get_neighbour_pairs,
    get_network_links,
    get_network_monitors,
)
from roadflow.session import materialize


def find_road_networks(neighbours: DataFrame) -> DataFrame:
    """Return the id (minimum monitor id) and size of each monitor's connected component."""
    components = connected_components(get_neighbour_pairs(neighbours)).toDF(
        "monitor_id", "component"
    )
    members = materialize(
        get_network_monitors(neighbours)
        .join(components, "monitor_id", "left")
        .withColumn("component", coalesce("component", "monitor_id"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("monitor_id").alias("component_id"),
        count("*").alias("n_monitors"),
        count_if("is_target").alias("n_targets"),
    )
    joined = salted_join(members, component_stats, ["component"], ["monitor_id"])
    return joined.drop("component", "is_target")


def find_nearest_jams(
    cells: DataFrame, neighbours: DataFrame, as_of: str | datetime
) -> DataFrame:
    """Return each monitor's hop count to the nearest congested one in the minute of ``as_of``."""
    congested = filter_congested_cells(
        cells.filter(col("bucket_ts") == lit(get_bucket_start(as_of)))
    )
    distances = find_nearest_sources(
        congested.select("monitor_id"), get_network_links(neighbours)
    )
    return (
        get_network_monitors(neighbours)
        .drop("is_target")
        .join(distances, "monitor_id", "left")
    )


def detect_jams(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group congested cells adjacent in time (same monitor) or space (same minute) into jams.

    Each graph node is a run of a monitor's consecutive congested cells within a day rather than a
    single cell, so edges are only needed between monitors and across midnight.
    """
    day = to_bucket_index("bucket_ts", DAY)
    day_window = Window.partitionBy("monitor_id", day).orderBy("bucket_ts")
    run_key = to_bucket_index("bucket_ts") - row_number().over(day_window)
    node_id = concat_ws("|", "monitor_id", day, run_key).alias("node")
    congested = materialize(
        filter_congested_cells(cells).select(*CELL_KEY, "car_count", node_id)
    )

    pairs = get_neighbour_pairs(neighbours).filter(
        col("target_id") != col("monitor_id")
    )
    neighbour_cells = join_neighbour_series(pairs, congested).select(
        "target_id", "bucket_ts", "node"
    )
    next_minute = add_seconds("bucket_ts", MINUTE)
    day_end_cells = congested.filter(to_bucket_index(next_minute, DAY) != day)
    adjacent_cells = neighbour_cells.union(
        day_end_cells.select("monitor_id", next_minute, "node")
    )
    edges = congested.join(adjacent_cells.toDF(*CELL_KEY, "other"), CELL_KEY).select(
        "node", "other"
    )

    runs = congested.groupBy("node", "monitor_id").agg(
        F.min("bucket_ts").alias("first_ts"),
        F.max("bucket_ts").alias("last_ts"),
        count("*").alias("n_cells"),
        *sum_columns("car_count"),
    )
    origin = F.min(struct("first_ts", col("monitor_id").alias("first_monitor")))
    return (
        runs.join(connected_components(edges.distinct()), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            origin.alias("origin"),
            F.max("last_ts").alias("last_ts"),
            count_distinct("monitor_id").alias("n_monitors"),
            *sum_columns("n_cells", "car_count"),
        )
        .select("origin.*", "last_ts", "n_cells", "n_monitors", "car_count")
    )
