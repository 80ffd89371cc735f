"""Model training queries."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.functions.clock import utc
from roadflow.jobs.training import run_bulk_fit, run_training
from roadflow.learning import profiles, shared
from roadflow.learning.per_target import validate_walk_forward
from roadflow.learning.ridge import evaluate_speed_regression
from roadflow.learning.risk import predict_congestion_risk
from roadflow.operators import models
from roadflow.operators.features import build_history_examples, build_history_panels
from roadflow.plans.workspace import Workspace
from roadflow.sources.tables import read_table, read_tables, table_path

_NETWORK = ("minute_cells", "target_neighbours")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 60/40 train/test split that is deterministic across runs and clusters."""
    examples = models.split_examples(read_table(spark, data_dir, "labelled_examples"))
    return examples.select("example_id", "target_id", "anchor_ts", "split_name")


SPLIT_EXAMPLES_SQL = """
SELECT example_id, target_id, anchor_ts,
    if(('0x' || digest[:8])::BIGINT % 10000 < 6000, 'train', 'test') AS split_name
FROM (
    SELECT *, md5('11|' || target_id || '|' || floor(epoch(anchor_ts))::BIGINT) AS digest
    FROM labelled_examples
)
"""


def train_and_publish_models(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:30:00"
) -> DataFrame:
    """Run the training job on the hour before ``as_of``; return a row per target with examples."""
    workspace = Workspace(spark, data_dir, "training")
    report = run_training(
        table_path(data_dir, "minute_cells"),
        workspace.table("target_neighbours"),
        as_of,
        workspace.copy_model_store(),
        workspace.path("report"),
    )
    return report.select(
        "target_id", "n_train", "n_test", "weights", "accuracy", "current_version"
    )


def fit_target_models(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-12 00:30:00"
) -> DataFrame:
    """Fit, save and reload a classifier per target and feature count from the labelled examples."""
    workspace = Workspace(spark, data_dir, "bulk-fit")
    fitted_models = run_bulk_fit(
        workspace.table("labelled_examples"), as_of, workspace.path("fitted")
    )
    return fitted_models.drop("model_version")


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each target hourly and test on the next hour to measure out-of-sample accuracy."""
    return validate_walk_forward(
        build_history_panels(*read_tables(spark, data_dir, *_NETWORK))
    )


def fit_shared_model(
    spark: SparkSession, data_dir: str, train_until: str = "2025-03-09 00:00:00"
) -> DataFrame:
    """Fit and save one model for all five-neighbour targets, and score the later examples."""
    workspace = Workspace(spark, data_dir, "shared-model")
    examples = shared.filter_eligible_examples(workspace.table("labelled_examples"))
    is_train = col("anchor_ts") < lit(utc(train_until))
    if examples.filter(is_train).isEmpty():
        scored = examples.limit(0).withColumn("prediction", lit(None).cast("int"))
    else:
        shared.train_shared_model(examples.filter(is_train)).save(
            workspace.path("model")
        )
        model = LogisticRegressionModel.load(workspace.path("model"))
        scored = shared.predict_shared(examples.filter(~is_train), model)
    return scored.select("example_id", "target_id", "label", "prediction")


def tune_model_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shared model's regularization penalty using time-blocked cross-validation."""
    examples = shared.filter_eligible_examples(
        read_table(spark, data_dir, "labelled_examples")
    )
    return shared.cross_validate_penalties(examples)


def fit_congestion_risk(
    spark: SparkSession, data_dir: str, learn_until: str = "2025-03-11 12:00:00"
) -> DataFrame:
    """Predict each target's congestion probability five minutes ahead, for early warnings."""
    return predict_congestion_risk(
        *read_tables(spark, data_dir, *_NETWORK), learn_until
    )


def fit_speed_regression(
    spark: SparkSession, data_dir: str, train_until: str = "2025-03-11 22:00:00"
) -> DataFrame:
    """Fit and evaluate a ridge regression for each target's next-minute speed in km/h."""
    examples = build_history_examples(*read_tables(spark, data_dir, *_NETWORK))
    return evaluate_speed_regression(examples, train_until)


def cluster_monitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitors by daily profile into four groups that can share models and alerts."""
    daily_profiles = profiles.build_daily_profiles(
        read_table(spark, data_dir, "minute_cells")
    )
    return profiles.cluster_profiles(daily_profiles)
