"""Impute missing cells by propagating speeds from the monitors that reported in the same minute.

In each round, a monitor without a value gets the unweighted mean of its linked monitors that have
one. Rounds repeat until no new cell is filled, and ``fill_round`` numbers them from 1.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.operators.cells import CELL_KEY, with_mean_speed
from roadflow.operators.skew import (
    ROWS_PER_FAN_OUT_TASK,
    with_salt,
    find_hot_keys,
    count_rows_by_key,
    replicate_per_salt,
)
from roadflow.operators.topology import get_network_links
from roadflow.session import materialize_and_count, new_workspace_path

_ESTIMATES_SCHEMA = (
    "monitor_id string, bucket_ts timestamp, avg_speed double, fill_round int"
)


def impute_speeds(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Impute a speed for each missing monitor and minute reachable from a reporting monitor.

    Each round is one join over all minutes. Links are bidirectional, so a round can only revisit
    cells from the previous two rounds.
    """
    speeds = with_mean_speed(cells).select(*CELL_KEY, "avg_speed")
    links, _ = materialize_and_count(get_network_links(neighbours))
    hot_keys, _ = materialize_and_count(
        find_hot_keys(count_rows_by_key(links, ["monitor_id"]), ROWS_PER_FAN_OUT_TASK)
    )
    links, _ = materialize_and_count(
        with_salt(links, hot_keys, ["monitor_id"], ["linked_id"])
    )
    # Clamp because floating-point error could push the mean of equal speeds outside their range.
    clamped_mean = expr(
        "greatest(min(avg_speed), least(max(avg_speed), avg(avg_speed))) AS avg_speed"
    )

    checkpoint_dir = new_workspace_path(cells.sparkSession, "waves")
    frontier = speeds
    previous_frontier = speeds.limit(0)
    for fill_round in count(1):
        candidates = (
            replicate_per_salt(frontier, hot_keys, ["monitor_id"])
            .join(links, ["monitor_id", "salt"])
            .selectExpr(
                "linked_id AS monitor_id", "bucket_ts", "avg_speed", "false AS known"
            )
        )
        visited = frontier.unionByName(previous_frontier).selectExpr(
            *CELL_KEY, "NULL", "true"
        )
        estimates = (
            candidates.union(visited)
            .groupBy(CELL_KEY)
            .agg(clamped_mean, expr("any(known) AS known"))
        )
        previous_frontier = frontier
        frontier, n_imputed = materialize_and_count(
            estimates.filter("NOT known").drop("known"),
            f"{checkpoint_dir}/fill_round={fill_round}",
        )
        if not n_imputed:
            return cells.sparkSession.read.schema(_ESTIMATES_SCHEMA).parquet(
                checkpoint_dir
            )
