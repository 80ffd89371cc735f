"""Build training examples from explicit lists of feature timestamps.

An *anchor* specifies the feature buckets and the label bucket of one example. This supports
arbitrary spacing at the cost of one lookup per value; :mod:`roadflow.operators.features` is faster
for evenly spaced lags.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from roadflow.functions.clock import MINUTE, floor_time, utc
from roadflow.functions.speed import MISSING
from roadflow.operators.cells import (
    CELL_KEY,
    coarsen_cells,
    with_mean_speed,
    with_speed_level,
)
from roadflow.operators.features import POINT_KEY, Lags, get_training_period
from roadflow.operators.skew import salted_join
from roadflow.operators.spans import Span, timestamp_in_spans

Spacing = Literal["fixed", "scaled"]


def build_training_anchors(
    targets: DataFrame,
    as_of: str | datetime,
    lookback: int = 60,
    lags: Lags = Lags(),
    spacing: Spacing = "fixed",
) -> DataFrame:
    """Return one row per target and anchor, with ``anchor_ts``, ``slot_ts`` and ``bucket_ts``.

    Anchors range from ``lags.reach`` to ``lookback`` steps old. ``fixed`` spaces the features one
    step apart. ``scaled`` is how older models were trained: for an anchor ``n`` minutes old, the
    features are ``n`` seconds apart, and the label follows the last by ``n`` seconds plus a minute.
    """
    if spacing not in ("fixed", "scaled"):
        raise ValueError(f"spacing must be 'fixed' or 'scaled', got {spacing!r}")
    if spacing == "scaled" and lags != Lags():
        raise ValueError("scaled spacing is defined for three one-minute lags only")
    age = col("age").cast("long")
    start = int(utc(as_of).timestamp()) - age * lags.step_seconds
    if spacing == "scaled":
        stride, label_time = age, start + age * lags.count + MINUTE
    else:
        stride, label_time = lags.step_seconds, start + lags.reach_seconds

    def to_bucket(seconds: Column) -> Column:
        return floor_time(timestamp_seconds(seconds), lags.step_seconds)

    exploded = targets.withColumn("age", explode(sequence(lit(0), lit(lookback))))
    return exploded.filter(age >= lags.reach).select(
        *targets.columns,
        to_bucket(start).alias("anchor_ts"),
        array(*[to_bucket(start + stride * slot) for slot in range(lags.count)]).alias(
            "slot_ts"
        ),
        to_bucket(label_time).alias("bucket_ts"),
    )


def attach_labels(anchors: DataFrame, cells: DataFrame) -> DataFrame:
    """Join the target's speed level in the label bucket, dropping anchors without a label."""
    labels = with_speed_level(cells).select(
        col("monitor_id").alias("target_id"),
        "bucket_ts",
        col("speed_level").alias("label"),
    )
    return anchors.join(labels, POINT_KEY)


def lookup_lagged_speeds(
    anchors: DataFrame, cells: DataFrame, fill_value: float = MISSING
) -> DataFrame:
    """Return one row per anchor, ``slot`` and ``list_position``, with the mean speed as ``value``.

    ``anchors`` must have a ``neighbours`` column. An empty list yields rows with a null position.
    """
    lookups = (
        anchors.withColumnRenamed("bucket_ts", "label_ts")
        .select("*", posexplode("slot_ts").alias("slot", "bucket_ts"))
        .select(
            "*", posexplode_outer("neighbours").alias("list_position", "monitor_id")
        )
        .drop("slot_ts", "neighbours")
    )
    speeds = with_mean_speed(cells).select(*CELL_KEY, col("avg_speed").alias("value"))
    return (
        salted_join(lookups, speeds, CELL_KEY, ["target_id"], "left")
        .fillna(fill_value, ["value"])
        .drop(*CELL_KEY)
        .withColumnRenamed("label_ts", "bucket_ts")
    )


def assemble_features(lookups: DataFrame) -> DataFrame:
    """Collect each anchor's lookups into ``features``, oldest slot first, then by list position."""
    entry_cols = ["slot", "list_position", "value"]
    entry = when(col("list_position").isNotNull(), struct(*entry_cols))
    anchor_cols = [name for name in lookups.columns if name not in entry_cols]
    return lookups.groupBy(anchor_cols).agg(
        sort_array(collect_list(entry))["value"].alias("features")
    )


def build_anchored_examples(
    cells: DataFrame,
    neighbours: DataFrame,
    as_of: str | datetime,
    lookback: int = 60,
    lags: Lags = Lags(),
    spacing: Spacing = "scaled",
    float32: bool = False,
) -> DataFrame:
    """Build labelled examples for the anchors before ``as_of``, optionally in single precision."""
    period = Span.between(*get_training_period(as_of, lookback, lags))
    cells = cells.filter(timestamp_in_spans("bucket_ts", [period]))
    if lags.step_seconds != MINUTE:
        cells = coarsen_cells(cells, lags.step_seconds)
    targets = neighbours.select("target_id", "neighbours")
    anchors = attach_labels(
        build_training_anchors(targets, as_of, lookback, lags, spacing), cells
    )
    features = col("features").cast("array<float>" if float32 else "array<double>")
    examples = assemble_features(lookup_lagged_speeds(anchors, cells))
    return examples.select("target_id", "anchor_ts", "bucket_ts", features, "label")
