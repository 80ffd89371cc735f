"""Window operations over each monitor's per-minute time series.

A window partitioned by monitor alone would put its entire history into one task. These helpers
partition by monitor and UTC day (at most 1,440 cells), then handle day boundaries using only the
first and last row of each day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    sequence,
)

from roadflow.functions.clock import DAY, MINUTE, MINUTES_PER_DAY, to_bucket_index
from roadflow.functions.columns import sql_let
from roadflow.functions.speed import MISSING

# Buckets per block: one hour of minute buckets, which fits a 64-bit mask at one bit per bucket.
BLOCK_STEPS = 60

# Approximate cap on cells per task when building selected speed arrays, as each task sorts them.
CELLS_PER_TASK = 1_000_000

LagColumnFn = Callable[[str], Column]


def with_rolling_aggregates(
    cells: DataFrame, minutes: int, **aggregates: Column
) -> DataFrame:
    """Add per-monitor rolling aggregates over the ``minutes`` minutes preceding each cell.

    Cells near the end of a day are replicated into the next day's partition, so day boundaries
    need no second pass.
    """
    minute = col("minute")
    source_day = floor(minute / MINUTES_PER_DAY)
    partition_days = sequence(source_day, floor((minute + minutes) / MINUTES_PER_DAY))
    lookback_window = (
        Window.partitionBy("monitor_id", "day")
        .orderBy(minute)
        .rangeBetween(-minutes, -1)
    )
    return (
        cells.withColumn("minute", to_bucket_index("bucket_ts"))
        .withColumn("day", explode(partition_days))
        .withColumns(
            {name: agg.over(lookback_window) for name, agg in aggregates.items()}
        )
        .filter(col("day") == source_day)
        .drop("minute", "day")
    )


def with_adjacent(cells: DataFrame, offset: int, **columns: str) -> DataFrame:
    """Add columns from the monitor's next (``offset`` 1) or previous (-1) cell, across any gap.

    ``columns`` maps each new column name to its source column.
    """

    def build_lead_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window) for name, source in columns.items()
        }

    day_window = Window.partitionBy("monitor_id", "day").orderBy("bucket_ts")
    flagged = cells.withColumn("day", to_bucket_index("bucket_ts", DAY)).withColumns(
        {
            **build_lead_cols(day_window),
            "looks_out": lead("bucket_ts", offset).over(day_window).isNull(),
            "looked_at": lag("bucket_ts", offset).over(day_window).isNull(),
        }
    )
    monitor_window = Window.partitionBy("monitor_id").orderBy("bucket_ts")
    boundary_cells = flagged.filter("looks_out OR looked_at").withColumns(
        build_lead_cols(monitor_window)
    )
    combined = flagged.filter("NOT looks_out").unionByName(
        boundary_cells.filter("looks_out")
    )
    return combined.drop("day", "looks_out", "looked_at")


def merge_runs(
    cells: DataFrame,
    continues: Callable[[LagColumnFn], Column],
    totals: list[Column],
    min_cells: int = 1,
) -> DataFrame:
    """Merge each monitor's consecutive cells into runs: ``first_ts``, ``last_ts`` and ``n_cells``.

    ``continues`` takes an accessor for the previous row's columns and returns whether the current
    row extends that row's run. ``totals`` are aggregates aliased to their input column. Both are
    applied to cells and again to the runs at day boundaries, so they must be valid for either.
    """
    day_window = Window.partitionBy("monitor_id", "day").orderBy("first_ts")
    extends_run = coalesce(
        continues(lambda name: lag(name).over(day_window)), lit(False)
    )

    def aggregate_runs(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        running_window = day_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_aggs = [
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
            "sum(n_cells) AS n_cells",
        ]
        numbered = df.withColumn("run", count_if(~col("joins")).over(running_window))
        runs = numbered.groupBy("monitor_id", "day", "run")
        return runs.agg(*map(expr, run_aggs), *totals, *extra_aggs).drop("run")

    cell_runs = cells.selectExpr(
        "*", "bucket_ts AS first_ts", "bucket_ts AS last_ts", "1 AS n_cells"
    )
    cell_runs = cell_runs.withColumn(
        "day", to_bucket_index("bucket_ts", DAY)
    ).withColumns(
        {
            "joins": extends_run,
            "opens_day": lag("first_ts").over(day_window).isNull(),
            "closes_day": lead("first_ts").over(day_window).isNull(),
        }
    )
    if min_cells > 1:
        cell_runs = cell_runs.withColumn("is_joined", lead("joins").over(day_window))
        cell_runs = cell_runs.filter("joins OR is_joined OR opens_day OR closes_day")
    daily_runs = aggregate_runs(
        cell_runs, *[bool_or(name).alias(name) for name in ("opens_day", "closes_day")]
    )

    # Move all of a monitor's day-boundary runs into one window partition. Only the first run of
    # a day can extend the previous run.
    candidate_runs = (
        daily_runs.filter(f"opens_day OR closes_day OR n_cells >= {min_cells}")
        .withColumn("day", expr("if(opens_day OR closes_day, NULL, day)"))
        .withColumn("joins", col("opens_day") & extends_run)
    )
    return (
        aggregate_runs(candidate_runs).filter(col("n_cells") >= min_cells).drop("day")
    )


def with_cell_exists(
    df: DataFrame, name: str, cells: DataFrame, minute: Column
) -> DataFrame:
    """Add a flag ``name`` for whether ``cells`` has a cell for the row's monitor at ``minute``.

    The cells are aggregated into one bitmask per monitor and hour before the shuffle.
    """
    masks = build_bucket_masks(cells, "monitor_id").withColumnRenamed("mask", "present")
    bucketed = df.withColumn("step", to_bucket_index(minute))
    return (
        bucketed.withColumn("block", expr(f"floor(step / {BLOCK_STEPS})"))
        .join(masks, ["monitor_id", "block"], "left")
        .withColumn(
            name, expr(f"getbit(present, int(pmod(step, {BLOCK_STEPS}))) <=> 1")
        )
        .select(*df.columns, name)
    )


def build_bucket_masks(
    df: DataFrame, key_col: str, step_seconds: int = MINUTE
) -> DataFrame:
    """Build a ``mask`` per ``key_col`` and ``block``, with one bit set for each ``bucket_ts``."""
    return (
        df.withColumn("step", to_bucket_index("bucket_ts", step_seconds))
        .groupBy(key_col, expr(f"floor(step / {BLOCK_STEPS}) AS block"))
        .agg(expr(f"bit_or(shiftleft(1L, int(pmod(step, {BLOCK_STEPS})))) AS mask"))
    )


def build_speed_arrays(
    speeds: DataFrame,
    reach: int = 0,
    step_seconds: int = MINUTE,
    only: DataFrame | None = None,
) -> DataFrame:
    """Collect ``avg_speed`` into one dense array (``strip``) per monitor and ``block``.

    Each array starts ``reach`` buckets before its block, and gaps are filled with ``MISSING``.
    ``only`` optionally restricts the output to its (``monitor_id``, ``block``) keys. It is counted
    to choose the number of partitions, so it should come from a materialized table.
    """
    blocks = f"sequence(floor(step / {BLOCK_STEPS}), floor((step + {reach}) / {BLOCK_STEPS}))"
    sparse = f"map_from_entries(collect_list(struct(int(step - block * {BLOCK_STEPS}), avg_speed)))"
    offsets = f"sequence({-reach}, {BLOCK_STEPS - 1})"
    dense = f"transform({offsets}, place -> coalesce(by_place[place], {MISSING}D))"
    keys = ["monitor_id", "block"]
    bucketed = speeds.withColumn("step", to_bucket_index("bucket_ts", step_seconds))
    bucketed = bucketed.selectExpr("*", f"explode({blocks}) AS block")
    if only is not None:
        n_partitions = -(-only.count() * (reach + BLOCK_STEPS) // CELLS_PER_TASK)
        if n_partitions > 1:
            n_cores = speeds.sparkSession.sparkContext.defaultParallelism
            bucketed = bucketed.repartition(max(n_partitions, n_cores), *keys)
        required_keys = only.select(keys).distinct().hint("shuffle_hash")
        bucketed = bucketed.join(required_keys, keys, "left_semi")
    return bucketed.groupBy(keys).agg(
        expr(sql_let("by_place", sparse, dense)).alias("strip")
    )
