"""Model selection, scoring and evaluation for the per-target models.

Models are stored as rows and their number grows with the number of targets, so they are joined
like any other table, without a broadcast hint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    substring,
    unix_seconds,
    when,
    zeroifnull,
)

from roadflow.functions.clock import format_utc
from roadflow.functions.columns import with_pushdown_barrier
from roadflow.functions.scoring import argmax_level, log_loss, model_feature_count
from roadflow.functions.speed import congestion_status
from roadflow.learning.bulk_scoring import compute_row_margins
from roadflow.operators.features import Lags
from roadflow.operators.skew import (
    ROWS_PER_LOOKUP_TASK,
    count_join_rows_by_key,
    salted_join,
)
from roadflow.session import materialize

# A model's version is the timestamp of its training run.
VERSION_FORMAT = "%Y%m%d%H%M%S"

_SPLIT_BUCKETS = 10_000


def split_examples(
    examples: DataFrame, train_fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """Add ``split_name`` (``train`` or ``test``) based on a hash of the seed, target and anchor.

    Unlike a random split, this does not depend on partitioning, and duplicate examples always
    land in the same split.
    """
    split_key = concat_ws("|", lit(seed), "target_id", unix_seconds("anchor_ts"))
    bucket = conv(substring(md5(split_key), 1, 8), 16, 10).cast("long") % _SPLIT_BUCKETS
    is_train = bucket < round(train_fraction * _SPLIT_BUCKETS)
    return examples.withColumn("split_name", when(is_train, "train").otherwise("test"))


def with_lag_config(df: DataFrame) -> DataFrame:
    """Fill missing or null lag config columns of models or registry entries with the defaults."""
    existing_cols = {name: col(name) for name in df.columns}
    lag_cols = {
        name: coalesce(existing_cols.get(name, lit(None)), lit(default))
        for name, default in Lags().columns.items()
    }
    return df.withColumns(lag_cols)


def filter_by_lag_config(df: DataFrame, lags: Lags) -> DataFrame:
    """Return the models or registry entries whose lag config matches ``lags``."""
    predicate = " AND ".join(
        f"{name} = {value}" for name, value in lags.columns.items()
    )
    return with_lag_config(df).filter(predicate)


def get_current_entries(registry: DataFrame) -> DataFrame:
    """Return the latest registered version, its path and ``n_versions`` for each target."""
    latest_entry = F.max(struct("model_version", "model_path")).alias("entry")
    entries = registry.groupBy("target_id").agg(
        latest_entry, count_distinct("model_version").alias("n_versions")
    )
    return entries.select("target_id", "n_versions", "entry.*")


def with_saved_model(
    entries: DataFrame, saved_models: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the saved ``weights``, lag config and neighbour list (``made_for``) on model path."""
    lag_cols = Lags().columns
    model_neighbours = col("neighbours").alias("made_for")
    models = with_lag_config(saved_models).select(
        "model_path", model_neighbours, "weights", *lag_cols
    )
    return entries.drop(*lag_cols).join(models, "model_path", how)


def current_models(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return each target's current model, with no fallback if that version was never saved."""
    return with_saved_model(
        get_current_entries(registry).drop("n_versions"), saved_models
    )


def get_registered_models(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return all current and past registered models, deduplicating registry entries."""
    return with_saved_model(registry.distinct(), saved_models)


def filter_compatible_models(
    models: DataFrame, neighbours: DataFrame, lags: Lags = Lags()
) -> DataFrame:
    """Keep models that match ``lags``, the current ``neighbours`` and the expected feature count."""
    joined = filter_by_lag_config(models, lags).join(
        neighbours.select("target_id", "neighbours"), "target_id"
    )
    compatible = joined.filter(_neighbours_match() & _feature_count_matches(lags))
    return compatible.select("target_id", "model_version", "neighbours", "weights")


def get_model_states(
    registry: DataFrame,
    saved_models: DataFrame,
    neighbours: DataFrame,
    lags: Lags = Lags(),
) -> DataFrame:
    """Return each target's current model and its ``model_state``: ``ok`` or why it is unusable."""
    state = (
        when(isnull("model_version"), "unregistered")
        .when(isnull("made_for"), "missing")
        .when(~_neighbours_match(), "stale")
        .when(_feature_count_matches(lags), "ok")
        .otherwise("broken")
    )
    models = with_saved_model(
        get_current_entries(filter_by_lag_config(registry, lags)), saved_models, "left"
    )
    return neighbours.join(models, "target_id", "left").select(
        "target_id",
        zeroifnull("n_versions").alias("n_versions"),
        "model_version",
        "model_path",
        "weights",
        state.alias("model_state"),
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Score rows from their ``features`` and ``weights``, adding ``prediction`` and ``status``."""
    scored = with_pushdown_barrier(df, "margins", compute_row_margins()).drop("weights")
    scored = scored.withColumn("prediction", argmax_level("margins"))
    return scored.withColumn("status", congestion_status("prediction"))


def predict_levels(
    examples: DataFrame, models: DataFrame, how: str = "left"
) -> DataFrame:
    """Score each example with every model that matches its target and feature count.

    Unmatched examples get nulls, or are dropped with ``how="inner"``.
    """
    keyed_models = materialize(models.withColumn("n_features", model_feature_count()))
    keyed_examples = examples.withColumn("n_features", array_size("features"))
    salt_cols = [name for name in examples.columns if name != "features"]
    join_keys = ["target_id", "n_features"]
    hot_keys = materialize(
        count_join_rows_by_key(keyed_examples, keyed_models, join_keys).filter(
            f"load > {ROWS_PER_LOOKUP_TASK}"
        )
    )
    joined = salted_join(
        keyed_examples, keyed_models, join_keys, salt_cols, how, loads=hot_keys
    )
    return with_prediction(joined).drop("n_features")


def compute_model_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``n_test``, ``n_correct``, ``accuracy`` and ``log_loss`` per target and version."""
    n_correct = count_if(col("prediction") == col("label"))
    return (
        scored.filter(col("margins").isNotNull())
        .groupBy("target_id", "model_version")
        .agg(
            count("*").alias("n_test"),
            n_correct.alias("n_correct"),
            (n_correct / count("*")).alias("accuracy"),
            avg(log_loss("margins")).alias("log_loss"),
        )
    )


def evaluate_models(models: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute metrics for every model that can score at least one of ``examples``."""
    candidates = models.select("target_id", "model_version", "weights")
    return compute_model_metrics(predict_levels(examples, candidates, "inner"))


def gate_models(metrics: DataFrame, min_accuracy: float | Column = 0.0) -> DataFrame:
    """Add ``accepted``: whether a model has an ``accuracy`` strictly above ``min_accuracy``."""
    return metrics.withColumn(
        "accepted", coalesce(col("accuracy") > min_accuracy, lit(False))
    )


def with_current_version(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the latest registered version of each row's target as ``current_version``."""
    versions = registry.groupBy("target_id").agg(
        F.max("model_version").alias("current_version")
    )
    return df.join(versions, "target_id", "left")


def rank_versions(saved_models: DataFrame, examples: DataFrame) -> DataFrame:
    """Rank each target's saved models by accuracy, breaking ties by newest version."""
    rank_window = Window.partitionBy("target_id").orderBy(
        desc("accuracy"), desc("model_version")
    )
    metrics = evaluate_models(saved_models, examples).drop("n_correct")
    return metrics.withColumn("place", row_number().over(rank_window))


def get_versions_as_of(timestamps: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ``model_version`` in effect for each distinct (``target_id``, ``as_of``).

    This as-of join avoids joining each timestamp to all of a target's versions. Timestamps and
    versions are sorted together per target and day, and the latest version is forward-filled.
    Each day starts with the latest version from the preceding days.
    """
    lookups = timestamps.select("target_id", "as_of").distinct()
    lookups = lookups.withColumn("stamp", format_utc("as_of", "yyyyMMdd"))
    versions = registry.select("target_id", "model_version").distinct()
    versions = versions.withColumn("stamp", col("model_version"))
    events = lookups.unionByName(versions, allowMissingColumns=True)
    events = events.withColumn("day", substring("stamp", 1, len("yyyyMMdd")))

    daily_versions = events.groupBy("target_id", "day").agg(
        F.max("model_version").alias("closing")
    )
    target_window = Window.partitionBy("target_id").orderBy("day")
    prior_days_window = target_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_versions = daily_versions.select(
        "target_id", "day", F.max("closing").over(prior_days_window).alias("opening")
    )

    day_window = Window.partitionBy("target_id", "day").orderBy("stamp")
    return (
        events.withColumn("latest", F.max("model_version").over(day_window))
        .filter(col("as_of").isNotNull())
        .join(opening_versions, ["target_id", "day"])
        .select(
            "target_id", "as_of", coalesce("latest", "opening").alias("model_version")
        )
    )


def _neighbours_match() -> Column:
    return col("made_for") == col("neighbours")


def _feature_count_matches(lags: Lags) -> Column:
    return model_feature_count() == array_size("neighbours") * lags.count
