"""Feature vectors: the mean speeds of a target's neighbours in the buckets before a forecast.

A vector is ordered by bucket, oldest first, then by position in the neighbour list. Lookups match
the exact bucket only, and absent cells are filled with ``MISSING``.

Joining each value separately would shuffle each cell once per lag and per target that lists it.
Instead the cells are shuffled once, into speed arrays (``strips``): one per monitor and block of
60 buckets, including the block's lookback buckets. A target's arrays are interleaved by bucket
into a *panel*, so each feature vector in the block is one slice of that panel. Group size is
bounded by the block size or the neighbour count, and training and serving share the same code.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bit_or,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from roadflow.functions.clock import (
    MINUTE,
    get_bucket_start,
    floor_time,
    parse_utc,
    add_seconds,
)
from roadflow.functions.columns import sql_let, with_pushdown_barrier
from roadflow.functions.speed import MISSING, mean_speed, speed_level
from roadflow.operators.cells import (
    CELL_KEY,
    coarsen_cells,
    drop_empty_cells,
    with_mean_speed,
)
from roadflow.operators.series import (
    BLOCK_STEPS,
    build_bucket_masks,
    build_speed_arrays,
)
from roadflow.operators.skew import hint_sort_merge, salted_join
from roadflow.operators.spans import Span, compute_covering_spans, timestamp_in_spans
from roadflow.operators.topology import (
    join_neighbour_series,
    explode_neighbours,
    get_neighbour_pairs,
)
from roadflow.session import materialize, get_cpu_partition_count

POINT_KEY = ["target_id", "bucket_ts"]
BLOCK_KEY = ["target_id", "block"]

# Sentinel list position for the target's own speed array in the ``strips`` map.
_TARGET_POSITION = -1

_SUM_COLUMNS = ("speed_sum", "car_count")


@dataclass(frozen=True)
class Lags:
    """Lag settings: ``count`` buckets, the last one ``horizon`` steps before the forecast."""

    count: int = 3
    horizon: int = 1
    step_seconds: int = MINUTE

    def __post_init__(self):
        if (
            min(self.count, self.horizon, self.step_seconds) < 1
            or self.step_seconds % MINUTE
        ):
            raise ValueError(
                f"lags must be positive, in steps of whole minutes: {self}"
            )

    @property
    def reach(self) -> int:
        """Number of steps from the oldest feature bucket to the forecast bucket."""
        return self.count + self.horizon - 1

    @property
    def columns(self) -> dict[str, int]:
        """Column values that record this configuration on a model or forecast."""
        return {
            "lags": self.count,
            "step_seconds": self.step_seconds,
            "horizon": self.horizon,
        }

    @property
    def reach_seconds(self) -> int:
        return self.reach * self.step_seconds


def build_history_panels(
    cells: DataFrame,
    neighbours: DataFrame,
    lags: Lags = Lags(),
    n_tasks: int | None = None,
) -> DataFrame:
    """Build each target's ``own`` speed array and neighbour ``panel`` for blocks where it has data."""
    positions = neighbours.selectExpr(
        "target_id",
        "array_size(neighbours) AS width",
        "posexplode(array_prepend(neighbours, target_id)) AS (place, monitor_id)",
    ).withColumn("list_position", col("place") + _TARGET_POSITION)
    return (
        _collect_speed_arrays(cells, positions, lags, "width", n_tasks=n_tasks)
        .selectExpr(
            *BLOCK_KEY,
            "width",
            f"strips[{_TARGET_POSITION}] AS own",
            _panel_expr(lags.reach + BLOCK_STEPS),
        )
        .filter("own IS NOT NULL")
    )


def explode_examples(panels: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Explode :func:`build_history_panels` output into one example per bucket with a target cell.

    Each example has ``features``, ``label``, its ``offset`` in the block, the target's
    ``avg_speed`` and ``own_features`` (the target's speeds in the feature buckets). Extra columns
    joined to the panels are preserved.
    """
    explode_speeds_expr = f"posexplode(slice(own, {lags.reach + 1}, {BLOCK_STEPS})) AS (offset, avg_speed)"
    return (
        panels.selectExpr("*", explode_speeds_expr)
        .filter(f"avg_speed <> {MISSING}")
        .selectExpr(
            "*",
            *_feature_exprs(lags),
            f"slice(own, offset + 1, {lags.count}) AS own_features",
        )
        .withColumn("anchor_ts", add_seconds("bucket_ts", -lags.reach_seconds))
        .withColumn("label", speed_level("avg_speed"))
        .drop("block", "own", "panel")
    )


def build_history_examples(
    cells: DataFrame,
    neighbours: DataFrame,
    lags: Lags = Lags(),
    n_tasks: int | None = None,
) -> DataFrame:
    """Build a labelled example for every bucket in which a target has its own cell.

    ``n_tasks`` optionally sets the number of partitions without shuffling the examples.
    """
    return explode_examples(
        build_history_panels(cells, neighbours, lags, n_tasks), lags
    )


def get_training_period(
    as_of: str | datetime, lookback: int = 60, lags: Lags = Lags()
) -> tuple[datetime, datetime]:
    """Return the start and end of the last ``lookback`` buckets that are complete at ``as_of``."""
    end = get_bucket_start(as_of, lags.step_seconds)
    return end - timedelta(seconds=lookback * lags.step_seconds), end


def training_examples(
    cells: DataFrame,
    neighbours: DataFrame,
    as_of: str | datetime,
    lookback: int = 60,
    lags: Lags = Lags(),
) -> DataFrame:
    """Build the examples whose features and label all fall within :func:`get_training_period`."""
    start, end = get_training_period(as_of, lookback, lags)
    recent_cells = cells.filter(
        timestamp_in_spans("bucket_ts", [Span.between(start, end)])
    )
    return (
        build_history_examples(recent_cells, neighbours, lags)
        .filter(col("anchor_ts") >= lit(start))
        .select("target_id", "anchor_ts", "bucket_ts", "features", "label")
    )


def build_labelled_blocks(panels: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Convert :func:`build_history_panels` output to ``n_examples`` and packed ``examples``.

    ``examples`` is a struct of the ``panel`` and per-bucket labels, null without a target cell.
    """
    speeds = F.slice("own", lags.reach + 1, BLOCK_STEPS)
    labels = transform(speeds, lambda speed: when(speed != MISSING, speed_level(speed)))
    return panels.select(
        *BLOCK_KEY,
        "width",
        array_size(array_remove(speeds, MISSING)).cast("long").alias("n_examples"),
        struct(labels.alias("labels"), "panel").alias("examples"),
    )


def points_to_blocks(points: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Encode ``points`` (``target_id``, ``bucket_ts``) as a bit ``mask`` per target and block.

    Points are aggregated map-side, so duplicates do not increase the shuffle size.
    """
    return build_bucket_masks(points, "target_id", lags.step_seconds)


def blocks_to_points(blocks: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Decode block masks into points; the inverse of :func:`points_to_blocks`."""
    return _explode_mask_offsets(blocks).selectExpr("target_id", _bucket_ts_expr(lags))


def get_affected_blocks(
    cells: DataFrame, neighbours: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Return :func:`points_to_blocks` masks for the points whose features depend on ``cells``."""
    cells_with_steps = cells.selectExpr(
        "*", f"explode(sequence({lags.horizon}, {lags.reach})) AS steps"
    )
    shifted = cells_with_steps.withColumn(
        "bucket_ts", add_seconds("bucket_ts", col("steps") * lags.step_seconds)
    )
    masks = build_bucket_masks(shifted, "monitor_id", lags.step_seconds)
    neighbour_masks = join_neighbour_series(get_neighbour_pairs(neighbours), masks)
    return neighbour_masks.groupBy(BLOCK_KEY).agg(bit_or("mask").alias("mask"))


def build_requested_panels(
    cells: DataFrame, neighbours: DataFrame, blocks: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Build panels for the ``blocks`` of known targets, with any extra ``neighbours`` columns."""
    blocks = materialize(
        blocks.join(neighbours.select("target_id", "neighbours"), "target_id")
    )
    positions = blocks.selectExpr(
        *BLOCK_KEY, "posexplode(neighbours) AS (list_position, monitor_id)"
    )
    panels = (
        blocks.withColumn("width", array_size("neighbours"))
        .join(
            hint_sort_merge(_collect_speed_arrays(cells, positions, lags)),
            BLOCK_KEY,
            "left",
        )
        .selectExpr(
            "* EXCEPT (neighbours, strips)", _panel_expr(lags.reach + BLOCK_STEPS)
        )
    )
    target_attributes = neighbours.drop("neighbours")
    return (
        panels
        if target_attributes.columns == ["target_id"]
        else panels.join(target_attributes, "target_id")
    )


def explode_requested_features(panels: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Explode :func:`build_requested_panels` output into ``offset`` and ``features`` per point."""
    points = _explode_mask_offsets(panels)
    return points.selectExpr(
        "* EXCEPT (block, mask, width, panel)", *_feature_exprs(lags)
    )


def build_features_for_points(
    cells: DataFrame, neighbours: DataFrame, points: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Build forecast ``features`` for each distinct target and bucket in materialized ``points``.

    Reads only the required lookback ranges and builds speed arrays only for the requested targets.
    """
    lookback_spans = compute_covering_spans(
        points, "bucket_ts", before=lags.reach_seconds // MINUTE, after=-1
    )
    cells = cells.filter(timestamp_in_spans("bucket_ts", lookback_spans))
    panels = build_requested_panels(
        cells, neighbours, points_to_blocks(points, lags), lags
    )
    return explode_requested_features(panels, lags).drop("offset")


def get_feature_period(
    as_of: str | datetime, lags: Lags = Lags()
) -> tuple[datetime, datetime]:
    """Return the start and end of the feature buckets used to forecast the ``as_of`` bucket."""
    start = get_bucket_start(as_of, lags.step_seconds) - timedelta(
        seconds=lags.reach_seconds
    )
    return start, start + timedelta(seconds=lags.count * lags.step_seconds)


def build_features_for_all_targets(
    cells: DataFrame, neighbours: DataFrame, as_of: str | datetime, lags: Lags = Lags()
) -> DataFrame:
    """Add the ``features`` for the ``as_of`` bucket to each row of ``neighbours``.

    A single bucket needs no blocks: each speed array holds only the lagged speeds, so the panel
    is the feature vector.
    """
    period = Span.between(*get_feature_period(as_of, lags))
    bucket_index = f"(unix_seconds(bucket_ts) - {period.start}) DIV {lags.step_seconds}"
    speeds = [
        mean_speed(
            *(
                expr(f"sum({name}) FILTER (WHERE {bucket_index} = {i})")
                for name in _SUM_COLUMNS
            )
        )
        for i in range(lags.count)
    ]
    recent_cells = drop_empty_cells(
        cells.filter(timestamp_in_spans("bucket_ts", [period]))
    )
    speed_arrays = recent_cells.groupBy("monitor_id").agg(array(*speeds).alias("strip"))
    neighbour_speeds = join_neighbour_series(
        explode_neighbours(neighbours), speed_arrays
    )
    return (
        neighbours.withColumn("width", array_size("neighbours"))
        .join(
            neighbour_speeds.groupBy("target_id").agg(_collect_position_map()),
            "target_id",
            "left",
        )
        .selectExpr(*neighbours.columns, _panel_expr(lags.count))
        .withColumnRenamed("panel", "features")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``as_of`` and ``is_valid``, true if the request has a target and a valid timestamp."""
    parsed = with_pushdown_barrier(requests, "as_of", parse_utc("as_of_text"))
    return parsed.withColumn("is_valid", isnotnull("target_id") & isnotnull("as_of"))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have a target and a valid timestamp, parsed into ``as_of``."""
    return parse_requests(requests).filter("is_valid").drop("is_valid", "as_of_text")


def with_bucket(requests: DataFrame, lags: Lags = Lags()) -> DataFrame:
    """Add ``bucket_ts``, the start of the bucket containing each request's ``as_of``."""
    return requests.withColumn("bucket_ts", floor_time("as_of", lags.step_seconds))


def serving_features(
    cells: DataFrame, neighbours: DataFrame, requests: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Add ``features`` and ``n_missing`` to every valid request for a known target."""
    points = materialize(with_bucket(requests, lags))
    n_missing = array_size("features") - array_size(array_remove("features", MISSING))
    vectors = build_features_for_points(cells, neighbours, points, lags).withColumn(
        "n_missing", n_missing
    )
    enriched_requests = salted_join(
        points, vectors, POINT_KEY, spread_by=requests.columns
    )
    return enriched_requests.select(*requests.columns, "features", "n_missing")


def get_changed_examples(
    cells: DataFrame, corrections: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the examples ``inserted`` or ``changed`` by upserting ``corrections`` into ``cells``.

    Reads only the cells close in time to the corrections. Old and new examples are compared at
    panel level to avoid shuffling individual examples.
    """
    lags = Lags()
    corrections = materialize(corrections)
    affected_spans = compute_covering_spans(
        corrections, "bucket_ts", before=lags.reach, after=lags.reach
    )
    cells = cells.filter(timestamp_in_spans("bucket_ts", affected_spans))
    unchanged_cells = cells.join(hint_sort_merge(corrections), CELL_KEY, "left_anti")
    old_panels = build_history_panels(cells, neighbours, lags)
    panels = (
        build_history_panels(unchanged_cells.unionByName(corrections), neighbours, lags)
        .join(
            old_panels.selectExpr(*BLOCK_KEY, "own AS old_own", "panel AS old_panel"),
            BLOCK_KEY,
            "left",
        )
        .filter("NOT (own <=> old_own AND panel <=> old_panel)")
    )
    old_speed = expr(f"nullif(old_own[offset + {lags.reach}], {MISSING})")
    old_features = expr(_panel_slice_expr("old_panel", lags))
    is_changed = (speed_level(old_speed) != col("label")) | (
        old_features != col("features")
    )
    outcome = when(old_speed.isNull(), "inserted").when(is_changed, "changed")
    return (
        explode_examples(panels, lags)
        .select(*POINT_KEY, "features", "label", outcome.alias("outcome"))
        .filter("outcome IS NOT NULL")
    )


def compute_feature_coverage(
    cells: DataFrame, neighbours: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Compute how often each neighbour list position is ``MISSING`` in a target's examples."""
    position = expr("posexplode(slice(features, 1, width)) AS (list_position, oldest)")
    lookups = [f"features[width * {lag} + list_position]" for lag in range(lags.count)]
    n_missing = expr(" + ".join(f"int({value} = {MISSING})" for value in lookups))
    counts = (
        build_history_examples(cells, neighbours, lags)
        .select("target_id", "features", "width", position)
        .groupBy("target_id", "list_position")
        .agg(
            F.count("*").alias("n_examples"),
            F.sum(n_missing).alias("n_missing"),
            count_if(n_missing == lags.count).alias("n_blind"),
        )
    )
    return (
        explode_neighbours(neighbours)
        .join(counts, ["target_id", "list_position"], "left")
        .fillna(0, ["n_examples", "n_missing", "n_blind"])
        .withColumn(
            "missing_share", try_divide("n_missing", col("n_examples") * lags.count)
        )
    )


def _collect_speed_arrays(
    cells: DataFrame,
    positions: DataFrame,
    lags: Lags,
    *extra_group_keys: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Collect ``strips``, a map from list position to speed array, per target and block.

    If ``positions`` has a ``block`` column, each row is joined to that block only. Each output row
    expands into many vectors, so rows are repartitioned across all tasks regardless of data size.
    """
    if lags.step_seconds != MINUTE:
        cells = coarsen_cells(cells, lags.step_seconds)
    extra_join_keys, required_blocks = (
        (["block"], positions) if "block" in positions.columns else ([], None)
    )
    speed_arrays = build_speed_arrays(
        with_mean_speed(cells), lags.reach, lags.step_seconds, required_blocks
    )
    return (
        join_neighbour_series(positions, speed_arrays, *extra_join_keys)
        .repartition(n_tasks or get_cpu_partition_count(cells.sparkSession), *BLOCK_KEY)
        .groupBy(*BLOCK_KEY, *extra_group_keys)
        .agg(_collect_position_map())
    )


def _collect_position_map() -> Column:
    return expr(
        "map_from_entries(collect_list(struct(list_position, strip))) AS strips"
    )


def _panel_expr(n_buckets: int) -> str:
    """Return SQL that interleaves ``strips`` by bucket, with ``MISSING`` for absent positions."""
    ordered_arrays = (
        "transform(array_repeat(0, width), (unused, position) -> strips[position])"
    )
    bucket_speeds = f"transform(listed, strip -> coalesce(strip[place], {MISSING}D))"
    interleaved = (
        f"flatten(transform(sequence(0, {n_buckets - 1}), place -> {bucket_speeds}))"
    )
    return f"{sql_let('listed', ordered_arrays, interleaved)} AS panel"


def _explode_mask_offsets(blocks: DataFrame) -> DataFrame:
    offsets = blocks.selectExpr(
        "*", f"explode(sequence(0, {BLOCK_STEPS - 1})) AS offset"
    )
    return offsets.filter("getbit(mask, offset) = 1")


def _panel_slice_expr(panel_col: str, lags: Lags) -> str:
    return f"slice({panel_col}, offset * width + 1, width * {lags.count})"


def _bucket_ts_expr(lags: Lags) -> str:
    return f"timestamp_seconds((block * {BLOCK_STEPS} + offset) * {lags.step_seconds}) AS bucket_ts"


def _feature_exprs(lags: Lags) -> list[str]:
    """Return SQL expressions for ``bucket_ts`` and ``features`` at ``offset`` in a block."""
    return [_bucket_ts_expr(lags), f"{_panel_slice_expr('panel', lags)} AS features"]
