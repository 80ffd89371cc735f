"""Lagged correlations that measure how well a monitor's speed predicts a target's speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from roadflow.functions.speed import MISSING
from roadflow.operators.cells import with_mean_speed
from roadflow.operators.series import BLOCK_STEPS, build_speed_arrays
from roadflow.operators.skew import hint_sort_merge
from roadflow.operators.topology import (
    PAIR_KEY,
    join_neighbour_series,
    get_neighbour_pairs,
    find_reachable_monitors,
)
from roadflow.session import materialize


def compute_lagged_correlations(
    cells: DataFrame, pairs: DataFrame, max_lag: int
) -> DataFrame:
    """Compute the Pearson correlation of a target's speed with a monitor's lagged speed.

    Returns one row per pair and ``lag_minutes`` (1 to ``max_lag``) with at least one overlapping
    minute. The series are joined as hourly arrays and only exploded for the final partial
    aggregation.
    """
    speed_arrays = materialize(
        build_speed_arrays(with_mean_speed(cells), reach=max_lag)
    )
    target_arrays = speed_arrays.toDF("target_id", "block", "own")
    target_speeds = posexplode(F.slice("own", max_lag + 1, BLOCK_STEPS)).alias(
        "offset", "later"
    )
    speeds = (
        join_neighbour_series(pairs, speed_arrays)
        .join(hint_sort_merge(target_arrays), ["target_id", "block"])
        .withColumn("lag_minutes", explode(sequence(lit(1), lit(max_lag))))
        .select("*", target_speeds)
        .withColumn(
            "earlier", get("strip", col("offset") + max_lag - col("lag_minutes"))
        )
        .filter((col("earlier") != MISSING) & (col("later") != MISSING))
    )
    both_vary = (F.min("earlier") < F.max("earlier")) & (
        F.min("later") < F.max("later")
    )
    stddev_product = stddev_pop("earlier") * stddev_pop("later")
    correlation = try_divide(covar_pop("earlier", "later"), stddev_product)
    clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
    return speeds.groupBy(*pairs.columns, "lag_minutes").agg(
        count("*").alias("n_pairs"), when(both_vary, clamped).alias("correlation")
    )


def compute_neighbour_correlations(
    cells: DataFrame, neighbours: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Run :func:`compute_lagged_correlations` for all listed monitors, even those with no data."""
    pairs = get_neighbour_pairs(neighbours)
    pair_lags = pairs.withColumn("lag_minutes", explode(sequence(lit(1), lit(max_lag))))
    correlations = compute_lagged_correlations(cells, pairs, max_lag)
    return pair_lags.join(correlations, [*PAIR_KEY, "lag_minutes"], "left").fillna(
        0, ["n_pairs"]
    )


def select_top_predictors(
    cells: DataFrame, neighbours: DataFrame, top_n: int = 4, min_pairs: int = 30
) -> DataFrame:
    """Select each target's ``top_n`` monitors within two hops by one-minute lagged correlation."""
    candidates = materialize(
        find_reachable_monitors(neighbours, max_hops=2).filter("hops > 0")
    )
    rank_window = Window.partitionBy("target_id").orderBy(
        F.round("correlation", 6).desc(), "monitor_id"
    )
    return (
        compute_lagged_correlations(cells, candidates, max_lag=1)
        .filter((col("n_pairs") >= min_pairs) & isnotnull("correlation"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("is_listed", col("hops") == 1)
        .select("target_id", "place", "monitor_id", "correlation", "is_listed")
    )
