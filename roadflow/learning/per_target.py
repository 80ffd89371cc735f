"""Train one speed-level classifier per group of examples, for a large number of groups."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    timestamp_seconds,
)

from roadflow.functions.clock import DAY, HOUR
from roadflow.learning.bulk_scoring import predict_levels
from roadflow.learning.lbfgs import MAX_ITERATIONS
from roadflow.learning.piecewise import fit_distributed
from roadflow.learning.softmax import fit_batch
from roadflow.operators.features import Lags, build_labelled_blocks, explode_examples
from roadflow.operators.series import BLOCK_STEPS
from roadflow.session import materialize_and_count, get_cpu_partition_count
from roadflow.tasks import group_indices_by_value

# Per-task limit on a group's examples. It affects where sums are computed, not the fitted model.
MAX_EXAMPLES_PER_TASK = 100_000

# Small fits are batched up to this many feature values so that a batch stays in the CPU cache.
_VALUES_PER_BATCH = 65_536

_FIT_SCHEMA = "weights array<array<double>>, log_loss double"


def train_models(
    examples: DataFrame,
    keys: tuple[str, ...] = ("target_id",),
    max_iterations: int = MAX_ITERATIONS,
    max_examples_per_task: int = MAX_EXAMPLES_PER_TASK,
) -> DataFrame:
    """Fit a multinomial logistic regression per group, with no intercept or regularisation.

    Groups by ``keys`` and ``n_features`` and returns one row per group with ``n_train``,
    ``weights`` and ``log_loss``. Every group is fitted on all its examples with the same optimiser.
    Groups larger than ``max_examples_per_task`` are sharded across tasks; the rest run all their
    iterations within a single task.
    """
    group_keys = [*keys, "n_features"]
    rows = examples.select(
        *keys, array_size("features").alias("n_features"), "features", "label"
    )
    group_sizes = rows.groupBy(group_keys).agg(
        count("*").alias("n_train"),
        ceil(count("*") / max_examples_per_task).alias("n_pieces"),
    )
    large_groups, n_large = materialize_and_count(
        group_sizes.filter("n_pieces > 1").withColumn(
            "fit", monotonically_increasing_id()
        )
    )
    small_group_rows = (
        rows.join(large_groups, group_keys, "left_anti") if n_large else rows
    )
    models = fit_and_score(
        small_group_rows.withColumn("trains", lit(True)), group_keys, max_iterations
    )
    models = models.drop("n_test", "n_correct")
    if not n_large:
        return models
    return models.union(
        fit_distributed(
            rows.join(large_groups, group_keys), large_groups, max_iterations
        )[models.columns]
    )


def train_on_panels(
    panels: DataFrame,
    lags: Lags = Lags(),
    max_iterations: int = MAX_ITERATIONS,
    max_examples_per_task: int = MAX_EXAMPLES_PER_TASK,
) -> DataFrame:
    """Train as in :func:`train_models`, from the materialized output of ``build_history_panels``.

    Targets that fit in one task are shuffled as panels and only expanded to examples in that task.
    """
    blocks = build_labelled_blocks(panels, lags)
    n_train = F.sum("n_examples").alias("n_train")
    target_sizes = blocks.groupBy("target_id").agg(n_train)
    large_targets, n_large = materialize_and_count(
        target_sizes.filter(col("n_train") > max_examples_per_task)
    )
    grouped = (
        (blocks.join(large_targets, "target_id", "left_anti") if n_large else blocks)
        .repartition(get_cpu_partition_count(panels.sparkSession), "target_id")
        .groupBy("target_id", (col("width") * lags.count).alias("n_features"))
        .agg(n_train, collect_list("examples").alias("train"))
        .filter("n_train > 0")
        .withColumn("test", F.slice("train", 1, 0))
    )
    fits = _with_fit(grouped, max_iterations, folded=lags)
    models = fits.select(
        "target_id", "n_features", "n_train", "fit.weights", "fit.log_loss"
    )
    if not n_large:
        return models
    large_target_examples = explode_examples(
        panels.join(large_targets, "target_id", "left_semi"), lags
    )
    return models.union(
        train_models(
            large_target_examples, ("target_id",), max_iterations, max_examples_per_task
        )
    )


def fit_and_score(
    examples: DataFrame, keys: list[str], max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit each group on the examples where ``trains`` is true and evaluate it on the rest.

    Each group is processed in one task, so its size must be bounded. Returns one row per group with
    ``n_train``, ``n_test``, ``weights``, ``log_loss`` and ``n_correct``; the last three are null
    without training examples. Examples are sorted so that models do not depend on partitioning.
    """
    grouped = (
        examples.select(*keys, "trains", struct("label", "features").alias("example"))
        .repartition(get_cpu_partition_count(examples.sparkSession), *keys)
        .groupBy(keys)
        .agg(
            expr("count_if(trains) AS n_train"),
            expr("count_if(NOT trains) AS n_test"),
            expr("sort_array(collect_list(example) FILTER (WHERE trains)) AS train"),
            expr("collect_list(example) FILTER (WHERE NOT trains) AS test"),
        )
    )
    return _with_fit(grouped, max_iterations).select(
        *keys, "n_train", "n_test", "fit.*"
    )


def validate_walk_forward(
    panels: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit a model per target and hour, and evaluate it on the following hour.

    ``panels`` comes from ``build_history_panels`` with the default lag config, where each block is
    one hour. Blocks are shuffled once, by target and day, and each day's last hour is duplicated
    into the next day's partition.
    """
    block_day, next_block_day = (
        floor((col("block") + offset) * HOUR / DAY) for offset in (0, 1)
    )
    day_window = Window.partitionBy("target_id", "day").orderBy("block")
    lag_columns = {"last_block": "block", "n_train": "n_test", "train": "test"}
    hourly_splits = (
        build_labelled_blocks(panels)
        .selectExpr(
            "target_id", "block", "n_examples AS n_test", "array(examples) AS test"
        )
        .withColumn("day", explode(sequence(block_day, next_block_day)))
        .repartition(get_cpu_partition_count(panels.sparkSession), "target_id", "day")
        .withColumns(
            {name: lag(source).over(day_window) for name, source in lag_columns.items()}
        )
        .filter("last_block = block - 1 AND n_train > 0 AND n_test > 0")
        .withColumn("hour_start", timestamp_seconds(col("block") * HOUR))
    )
    fits = _with_fit(hourly_splits, max_iterations, folded=Lags())
    return fits.select("target_id", "hour_start", "n_train", "n_test", "fit.*").drop(
        "log_loss"
    )


def _with_fit(
    groups: DataFrame, max_iterations: int, folded: Lags | None = None
) -> DataFrame:
    """Add a ``fit`` column by training on each row's ``train`` array and evaluating on ``test``.

    The arrays hold individual examples or, if ``folded`` is set, blocks built by
    ``build_labelled_blocks`` with that lag config.
    """

    @arrow_udf(f"{_FIT_SCHEMA}, n_correct bigint")
    def fit_udf(train: pa.Array, test: pa.Array) -> pa.Array:
        if folded:
            train = _expand_blocks(train, folded)
            test = _expand_blocks(test, folded)
        return _fit_groups(train, test, max_iterations)

    return groups.withColumn("fit", fit_udf("train", "test"))


def _expand_blocks(groups: pa.ListArray, lags: Lags) -> pa.ListArray:
    """Expand each group's blocks into individual examples, sorted by label and features."""
    blocks = groups.flatten()
    levels = blocks.field("labels").flatten()
    panels = blocks.field("panel")
    values = panels.flatten().to_numpy()
    lengths = panels.value_lengths().to_numpy()
    has_label = levels.is_valid().to_numpy(zero_copy_only=False)
    block_indices, step_offsets = np.divmod(np.flatnonzero(has_label), BLOCK_STEPS)
    widths = lengths[block_indices] // (lags.reach + BLOCK_STEPS)
    feature_starts = (np.cumsum(lengths) - lengths)[
        block_indices
    ] + step_offsets * widths
    group_offsets = np.searchsorted(
        block_indices, np.append(0, np.cumsum(groups.value_lengths().to_numpy()))
    )

    labels = levels.drop_null().to_numpy().copy()
    features = [values[:0]]
    for start, end in pairwise(np.unique(group_offsets)):
        rows = values[
            feature_starts[start:end, None] + np.arange(widths[start] * lags.count)
        ]
        features.append(rows[np.lexsort((*rows.T[::-1], labels[start:end]))].ravel())
        labels[start:end].sort()
    vector_offsets = np.append(0, np.cumsum(widths * lags.count))
    vectors = pa.ListArray.from_arrays(vector_offsets, np.concatenate(features))
    examples = pa.StructArray.from_arrays([labels, vectors], ["label", "features"])
    return pa.ListArray.from_arrays(group_offsets, examples)


def _fit_groups(
    train: pa.ListArray, test: pa.ListArray, max_iterations: int
) -> pa.StructArray:
    """Fit groups in batches of equal padded shape. A group's padding is independent of other groups."""
    sizes = train.value_lengths().to_numpy()
    nonempty_indices = np.flatnonzero(sizes)
    first_examples = train.flatten().take((np.cumsum(sizes) - sizes)[nonempty_indices])
    feature_counts = (
        first_examples.field("features").value_lengths().to_numpy().astype(np.int64)
    )
    padded_sizes = 2 ** np.ceil(
        np.log2(np.maximum(sizes[nonempty_indices], 32))
    ).astype(np.int64)

    weights = [None] * len(train)
    losses = np.zeros(len(train))
    n_correct = np.zeros(len(train), np.int64)
    for indices in group_indices_by_value(feature_counts << 32 | padded_sizes):
        padded_size = padded_sizes[indices[0]]
        n_features = feature_counts[indices[0]]
        batch_size = max(1, _VALUES_PER_BATCH // (padded_size * (n_features + 1)))
        for batch_indices in np.split(
            nonempty_indices[indices], range(batch_size, len(indices), batch_size)
        ):
            features, labels = _pad_groups(
                train.take(batch_indices), n_features, padded_size
            )
            models, losses[batch_indices] = fit_batch(features, labels, max_iterations)
            features, labels = _pad_groups(test.take(batch_indices), n_features)
            n_correct[batch_indices] = (predict_levels(models, features) == labels).sum(
                axis=1
            )
            for group_idx, model in zip(batch_indices, models):
                weights[group_idx] = list(model)
    columns = [pa.array(weights, pa.list_(pa.list_(pa.float64()))), losses, n_correct]
    names = ["weights", "log_loss", "n_correct"]
    return pa.StructArray.from_arrays(columns, names, mask=pa.array(sizes == 0))


def _pad_groups(
    groups: pa.ListArray, n_features: int, min_size: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels with all groups padded to one size. Padding rows have label -1."""
    sizes = groups.value_lengths().to_numpy()
    examples = groups.flatten()
    valid_mask = np.arange(max(min_size, sizes.max())) < sizes[:, None]
    features = np.zeros((*valid_mask.shape, n_features))
    labels = np.full(valid_mask.shape, -1)
    features[valid_mask] = (
        examples.field("features")
        .flatten()
        .to_numpy()
        .reshape(len(examples), n_features)
    )
    labels[valid_mask] = examples.field("label").to_numpy()
    return features, labels
