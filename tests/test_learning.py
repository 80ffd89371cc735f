"""Test model fitting against brute-force references and holdout accuracy, not fixed coefficients."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit, when

from roadflow import schemas
from roadflow.learning.per_target import train_models
from roadflow.learning.profiles import cluster_profiles
from roadflow.learning.ridge import evaluate_speed_regression
from roadflow.learning.risk import predict_congestion_risk
from roadflow.operators.models import evaluate_models
from roadflow.plans import shared_sql
from roadflow.sources.tables import read_table, read_tables
from tests import brute_force as plain
from tests.support import parse_utc, make_df, query, collect_sorted_rows, run_sql


def read_labelled_examples(folder):
    return {
        (row["example_id"], row["target_id"]): plain.Example(
            row["anchor_ts"], row["features"], row["label"]
        )
        for row in plain.table(folder, "labelled_examples")
    }


def filter_last_hour(examples, end):
    return [
        example
        for example in examples
        if end - 57 * plain.MINUTE <= example.minute < end
    ]


@query("train_and_publish_models", "odd", "sample")
def test_training_job_reports_metrics_and_publishes_models(result, folders, folder):
    rows = {row["target_id"]: row for row in result.to_pylist()}
    entries = plain.table(folders[folder], "model_registry")
    registry = plain.group_by(entries, lambda entry: entry["target_id"])
    model_correct = baseline_correct = 0
    for target_id, history in plain.examples_by_target(folders[folder]).items():
        examples = filter_last_hour(history, parse_utc("00:30:00"))
        splits = plain.group_by(
            examples, lambda example: plain.is_training_example(target_id, example)
        )
        train, test = splits[True], splits[False]
        if not train + test:
            continue
        row = rows.pop(target_id)
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert (row["weights"] is None) == (not train)
        accuracy = (
            plain.n_correct(row["weights"], test) / len(test)
            if train and test
            else None
        )
        assert row["accuracy"] == accuracy
        versions = [entry["model_version"] for entry in registry[target_id]]
        versions += ["20250312003000"] if accuracy else []
        assert row["current_version"] == max(versions, default=None)
        if train:
            model_correct += plain.n_correct(row["weights"], train)
            baseline_correct += plain.count_majority_class(train)
    assert not rows
    assert model_correct > baseline_correct


@query("messages_to_forecasts", "odd", "sample")
def test_messages_to_forecasts_end_to_end(result, folders, folder):
    aggregates_sql = "sum(speed)::BIGINT AS speed_sum, count(*) AS car_count"
    cells_sql = (
        f"SELECT monitor_id, bucket_ts, {aggregates_sql} FROM valid GROUP BY ALL"
    )
    sql = f"WITH {shared_sql.MESSAGES_CTE} {cells_sql}"
    history = plain.examples_by_target(
        folders[folder], run_sql(folders[folder], sql).to_pylist()
    )
    assert sorted(result["target_id"].to_pylist()) == sorted(history)
    prediction_in_labels = []
    for row in result.to_pylist():
        labels = [
            e.label
            for e in filter_last_hour(history[row["target_id"]], parse_utc("00:50:00"))
        ]
        assert row["n_examples"] == len(labels)
        assert (
            row["published"]
            is (row["prediction"] is not None)
            is (row["status"] is not None)
        )
        if len(labels) > 30:
            prediction_in_labels.append(row["prediction"] in labels)
    assert len(prediction_in_labels) < 20 or np.mean(prediction_in_labels) >= 0.7


def compute_mean_speeds(cells, step_seconds=60):
    """Return mean speeds keyed by (monitor ID, bucket index since the epoch)."""
    buckets = plain.group_by(
        [cell for cell in cells if cell["car_count"]],
        lambda cell: (
            cell["monitor_id"],
            cell["bucket_ts"].timestamp() // step_seconds,
        ),
    )
    return {
        key: sum(cell["speed_sum"] for cell in group)
        / sum(cell["car_count"] for cell in group)
        for key, group in buckets.items()
    }


def read_target_neighbours(folder):
    return {
        row["target_id"]: row["neighbours"]
        for row in plain.table(folder, "target_neighbours")
    }


def build_example(mean_speeds, neighbours, buckets, speed=0):
    features = [
        mean_speeds.get((monitor, bucket), -1)
        for bucket in buckets
        for monitor in neighbours
    ]
    return plain.Example(None, features, min(10, int(speed // 10)))


@query("sliding_store_to_forecasts", "odd", "sample")
def test_sliding_window_cells_produce_scaled_examples_and_forecasts(
    result, folders, folder
):
    sql = f"""
        WITH monitor_messages AS (SELECT * REPLACE (arrived_at AS ts) FROM main.monitor_messages),
        {shared_sql.MESSAGES_CTE}, {shared_sql.windows_cte("valid")}
        FROM window_cells WHERE monitor_id <> ''
    """
    mean_speeds = compute_mean_speeds(run_sql(folders[folder], sql).to_pylist())
    now = parse_utc("00:50:20").timestamp()
    neighbours_by_target = read_target_neighbours(folders[folder])
    model_correct = baseline_correct = 0
    for row in result.to_pylist():
        neighbours = neighbours_by_target.pop(row["target_id"])
        examples = [
            build_example(
                mean_speeds,
                neighbours,
                [(now - n * lag) // 60 for n in (60, 59, 58)],
                speed,
            )
            for lag in range(60, 2, -1)
            if (
                speed := mean_speeds.get(
                    (row["target_id"], (now - 57 * lag + 60) // 60)
                )
            )
            is not None
        ]
        serving_example = build_example(
            mean_speeds, neighbours, [now // 60 - lag for lag in (3, 2, 1)]
        )
        assert row["labels"] == [example.label for example in examples]
        assert row["features"] == np.float32(serving_example.features).tolist()
        assert (row["weights"] is None) == (row["prediction"] is None)
        if row["weights"]:
            assert plain.n_correct(
                row["weights"], [serving_example._replace(label=row["prediction"])]
            )
            model_correct += plain.n_correct(row["weights"], examples)
            baseline_correct += plain.count_majority_class(examples)
    assert not neighbours_by_target and model_correct >= 0.8 * baseline_correct
    assert baseline_correct or folder == "odd"


@query("train_and_serve_horizons", "odd", "sample")
def test_training_and_serving_buckets_match_each_step_and_horizon(
    result, folders, folder
):
    rows = {
        (r["target_id"], r["step_seconds"], r["horizon"]): r for r in result.to_pylist()
    }
    now = parse_utc("00:30:00")
    neighbours_by_target = read_target_neighbours(folders[folder])
    cells = [
        c for c in plain.table(folders[folder], "minute_cells") if c["bucket_ts"] < now
    ]
    model_correct = baseline_correct = 0
    for step, horizon in ((60, 1), (300, 2), (900, 2)):
        mean_speeds, lags = (
            compute_mean_speeds(cells, step),
            np.arange(2, -1, -1) + horizon,
        )
        for target_id, target_keys in plain.group_by(
            mean_speeds, lambda key: key[0]
        ).items():
            if target_id not in neighbours_by_target:
                continue
            row, neighbours = (
                rows.pop((target_id, step, horizon)),
                neighbours_by_target[target_id],
            )
            examples = [
                build_example(mean_speeds, neighbours, key[1] - lags, mean_speeds[key])
                for key in target_keys
            ]
            assert row["n_train"] == len(examples)
            assert row["bucket_ts"] == now + timedelta(seconds=(horizon - 1) * step)
            serving_example = build_example(
                mean_speeds, neighbours, row["bucket_ts"].timestamp() // step - lags
            )
            assert row["features"] == pytest.approx(serving_example.features)
            assert plain.n_correct(
                row["weights"], [serving_example._replace(label=row["prediction"])]
            )
            model_correct += plain.n_correct(row["weights"], examples)
            baseline_correct += plain.count_majority_class(examples)
    assert not rows and model_correct >= baseline_correct > 0


@query("fit_target_models", "odd", "sample")
def test_fits_one_model_per_group_and_beats_class_prior_baseline(
    result, folders, folder
):
    keyed_examples = read_labelled_examples(folders[folder]).items()
    groups = plain.group_by(
        keyed_examples, lambda pair: (pair[0][1], len(pair[1].features))
    )
    loss = entropy = 0.0
    for row in result.to_pylist():
        examples = [
            example for _, example in groups.pop((row["target_id"], row["n_features"]))
        ]
        assert row["n_train"] == len(examples)
        assert np.shape(row["weights"]) == (11, row["n_features"])
        assert row["log_loss"] == pytest.approx(
            plain.log_loss(row["weights"], examples), abs=1e-9
        )
        assert row["log_loss"] <= math.log(11) + 1e-12
        loss += row["log_loss"] * len(examples)
        counts = Counter(example.label for example in examples).values()
        entropy -= sum(count * math.log(count / len(examples)) for count in counts)
    assert not groups
    assert loss <= 0.85 * entropy


@query("walk_forward_retraining", "odd", "sample")
def test_walk_forward_evaluates_each_hour_with_previous_hour_model(
    result, folders, folder
):
    test_sets = {
        (target_id, hour): examples
        for target_id, history in plain.examples_by_target(folders[folder]).items()
        for hour, examples in plain.group_by(
            history, lambda e: e.minute.replace(minute=0)
        ).items()
    }
    train_sets = {
        (target_id, hour + timedelta(hours=1)): e
        for (target_id, hour), e in test_sets.items()
    }
    assert [row[:2] for row in collect_sorted_rows(result)] == sorted(
        test_sets.keys() & train_sets.keys()
    )
    model_correct = baseline_correct = 0
    for target_id, hour, n_train, n_test, weights, n_correct in collect_sorted_rows(
        result
    ):
        train = train_sets[target_id, hour]
        test = test_sets[target_id, hour]
        assert (n_train, n_test) == (len(train), len(test))
        assert n_correct == plain.n_correct(weights, test)
        model_correct += plain.n_correct(weights, train)
        baseline_correct += plain.count_majority_class(train)
    assert model_correct > baseline_correct


@query("fit_shared_model", "odd", "sample")
def test_shared_model_beats_median_baseline(result, folders, folder):
    examples = {
        key: e
        for key, e in read_labelled_examples(folders[folder]).items()
        if len(e.features) == 15
    }
    holdout = {
        key: e
        for key, e in examples.items()
        if e.minute >= parse_utc("2025-03-09 00:00:00")
    }
    expected = sorted((*key, example.label) for key, example in holdout.items())
    assert [row[:3] for row in collect_sorted_rows(result)] == expected
    median = np.median(
        [example.label for key, example in examples.items() if key not in holdout]
    )
    labels = result["label"].to_numpy()
    predictions = result["prediction"].to_numpy()
    assert set(predictions) <= set(range(11))
    assert np.abs(predictions - labels).mean() <= 0.85 * np.abs(median - labels).mean()


@query("tune_model_penalty", "odd", "small", "sample")
def test_cross_validation_matches_reference_gradient_descent(result, folders, folder):
    examples = [
        example._replace(features=[*np.divide(example.features, 100), 1.0])
        for example in read_labelled_examples(folders[folder]).values()
        if len(example.features) == 15
    ]
    folds = plain.group_by(examples, lambda example: example.minute.hour % 3)
    rows = result.to_pylist()
    assert [(row["candidate"], row["penalty"]) for row in rows] == [
        (1, 0.001),
        (2, 0.01),
        (3, 0.1),
    ]
    for row in rows:
        total_loss = 0.0
        for fold, holdout in folds.items():
            train = [example for example in examples if example.minute.hour % 3 != fold]
            weights = plain.fit_regularised_softmax(train, row["penalty"])
            total_loss += plain.log_loss(weights, holdout) * len(holdout)
        assert row["n_scored"] == len(examples)
        assert row["log_loss"] == pytest.approx(total_loss / len(examples), abs=1e-7)
        assert row["is_best"] == (row["log_loss"] == min(r["log_loss"] for r in rows))


@query("fit_congestion_risk", "sample")
def test_congestion_risk_auc_and_brier_score_on_holdout(result, folders, folder):
    outcomes = [
        (target_id, example.minute, example.speed < 40)
        for target_id, history in plain.examples_by_target(folders[folder]).items()
        for example in history
    ]
    splits = plain.group_by(
        outcomes, lambda outcome: outcome[1] < parse_utc("2025-03-11 12:00:00")
    )
    assert [row[:3] for row in collect_sorted_rows(result)] == sorted(splits[False])
    is_congested = result["congested"].to_numpy()
    risk = result["risk"].to_numpy()
    assert ((0 <= risk) & (risk <= 1)).all()
    n_negatives_below = np.searchsorted(
        np.sort(risk[~is_congested]), risk[is_congested]
    )
    assert n_negatives_below.mean() / (~is_congested).sum() >= 0.8
    base_rate = np.mean([outcome[2] for outcome in splits[True]])
    assert ((risk - is_congested) ** 2).mean() < (
        (base_rate - is_congested) ** 2
    ).mean()


def test_congestion_risk_ignores_last_four_minutes(spark, folders):
    cells, neighbours = read_tables(
        spark, folders["odd"], "minute_cells", "target_neighbours"
    )
    is_recent = col("bucket_ts") >= lit(parse_utc("00:06:00"))
    zeroed_cells = cells.withColumn(
        "speed_sum", when(is_recent, 0).otherwise(col("speed_sum"))
    )

    def predict_risk_by_target(input_cells):
        predictions = predict_congestion_risk(
            input_cells, neighbours, "2025-03-11 22:00:00"
        )
        bucket_predictions = predictions.filter(
            predictions.bucket_ts == parse_utc("00:10:00")
        )
        return dict(collect_sorted_rows(bucket_predictions.select("target_id", "risk")))

    original_risks = predict_risk_by_target(cells)
    assert len(set(original_risks.values())) > 1
    assert predict_risk_by_target(zeroed_cells) == pytest.approx(original_risks)


@query("fit_speed_regression", "odd", "sample")
def test_ridge_rmse_matches_closed_form_solution(result, folders, folder):
    expected = []
    for target_id, history in sorted(plain.examples_by_target(folders[folder]).items()):
        is_train = np.array(
            [e.minute < parse_utc("2025-03-11 22:00:00") for e in history]
        )
        if is_train.all() or not is_train.any():
            continue
        x, y = np.array([e.features for e in history]), np.array(
            [e.speed for e in history]
        )
        x, y = x - x[is_train].mean(axis=0), y - y[is_train].mean()
        normal_matrix = x[is_train].T @ x[is_train] + 100 * np.eye(x.shape[1])
        errors = x @ np.linalg.solve(normal_matrix, x[is_train].T @ y[is_train]) - y
        rmses = [
            pytest.approx(np.sqrt((e[~is_train] ** 2).mean()), abs=1e-8)
            for e in (errors, y)
        ]
        expected.append((target_id, is_train.sum(), (~is_train).sum(), *rmses))
    assert collect_sorted_rows(result) == expected


def test_ridge_factors_accumulate_across_chunks(spark):
    examples = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "if(id < 190000, 'busy', 'quiet') AS target_id",
        "timestamp_seconds(id % 2) AS bucket_ts",
        "array_repeat(double(id % 101), 50) AS features",
        "double(3 * (id % 101) + 7) AS avg_speed",
    )
    busy_row, quiet_row = collect_sorted_rows(
        evaluate_speed_regression(examples, "1970-01-01 00:00:01")
    )
    model_rmse = pytest.approx(0, abs=1e-3)
    baseline_rmse = pytest.approx(3 * np.arange(101).std(), rel=0.01)
    assert busy_row == ("busy", 95_000, 95_000, model_rmse, baseline_rmse)
    assert quiet_row == ("quiet", 5_000, 5_000, model_rmse, baseline_rmse)


@query("cluster_monitor_profiles", "odd", "small", "sample")
def test_monitors_are_assigned_to_nearest_centroid(result, folders, folder):
    def compute_avg_speed(cells):
        return sum(cell["speed_sum"] for cell in cells) / sum(
            cell["car_count"] for cell in cells
        )

    cells = [
        cell
        for cell in plain.table(folders[folder], "minute_cells")
        if cell["car_count"]
    ]
    profiles = {}
    for monitor_id, monitor_cells in plain.group_by(
        cells, lambda cell: cell["monitor_id"]
    ).items():
        by_hour = plain.group_by(monitor_cells, lambda cell: cell["bucket_ts"].hour)
        if overall_avg := compute_avg_speed(monitor_cells):
            profiles[monitor_id] = [
                compute_avg_speed(by_hour[h]) / overall_avg if by_hour[h] else 1
                for h in range(24)
            ]
    assert [row[0] for row in collect_sorted_rows(result)] == sorted(profiles)

    clusters = plain.group_by(collect_sorted_rows(result), lambda row: row[1])
    assert len(clusters) == 4
    assert all(cluster_id == members[0][0] for cluster_id, members in clusters.items())
    centroids = {
        key: np.mean([profiles[row[0]] for row in rows], 0)
        for key, rows in clusters.items()
    }
    for monitor_id, cluster_id, distance in collect_sorted_rows(result):
        distances = {
            key: np.linalg.norm(centroid - profiles[monitor_id])
            for key, centroid in centroids.items()
        }
        assert (
            distance == pytest.approx(distances[cluster_id]) == min(distances.values())
        )


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, n_distinct):
    profile_ids = [0] * 200 + list(range(n_distinct))
    rows = [
        (f"{n:04d}", [1 + profile_id * 1e-13] * 24)
        for n, profile_id in enumerate(profile_ids)
    ]
    profiles = spark.createDataFrame(rows, "monitor_id string, profile array<double>")
    clusters = [
        row[1] for row in collect_sorted_rows(cluster_profiles(profiles, n_starts=1))
    ]
    assert len(set(clusters)) == min(4, n_distinct)
    assert len(set(zip(profile_ids, clusters))) == n_distinct


@pytest.mark.parametrize(
    "max_examples_per_task", [1000, 10], ids=["in a task", "across tasks"]
)
def test_model_fits_linearly_separable_levels(spark, max_examples_per_task):
    rows = [
        (
            n,
            "0005",
            parse_utc("00:00:00"),
            [50.0 * (k == n % 11) for k in range(15)],
            n % 11,
        )
        for n in range(220)
    ]
    examples = spark.createDataFrame(rows, schemas.EXAMPLES)
    models = train_models(examples, max_examples_per_task=max_examples_per_task)
    metrics = evaluate_models(
        models.withColumn("model_version", lit("1")), examples
    ).first()
    assert (metrics.n_test, metrics.accuracy) == (220, 1.0)


def test_single_task_and_distributed_training_match_spark_ml_loss(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(900, 3)) * 20
    labels = (
        features @ rng.normal(size=(3, 11)) / 20 + rng.gumbel(size=(900, 11))
    ).argmax(1)
    rows = [("hot", *row) for row in zip(features.tolist(), labels.tolist())]
    hot_examples = spark.createDataFrame(
        rows, "target_id string, features array<double>, label int"
    )
    estimator = LogisticRegression(family="multinomial", fitIntercept=False)
    reference_model = estimator.fit(
        hot_examples.coalesce(1).withColumn("features", array_to_vector("features"))
    )

    examples = hot_examples.union(
        spark.createDataFrame([("cold", [1.0], 2)], hot_examples.schema)
    )
    for limit in (1000, 100):
        cold_model, hot_model = collect_sorted_rows(
            train_models(examples, max_examples_per_task=limit).drop("weights")
        )
        assert cold_model[:3] == ("cold", 1, 1)
        assert hot_model[:3] == ("hot", 3, 900)
        assert hot_model[3] == pytest.approx(
            reference_model.summary.objectiveHistory[-1], abs=1e-4
        )


def test_single_task_and_distributed_training_agree_on_largest_target(spark, folders):
    examples = read_table(spark, folders["sample"], "labelled_examples")
    examples = examples.filter("target_id = '0104' AND size(features) = 15")
    single_task, distributed = (
        train_models(examples, max_iterations=25, max_examples_per_task=limit).first()
        for limit in (10_000, 50)
    )
    assert single_task.n_train == distributed.n_train > 100
    assert distributed.log_loss == pytest.approx(single_task.log_loss, abs=1e-9)
    vectors = np.array(examples.toArrow()["features"].to_pylist())
    predictions = [
        (vectors @ np.array(model.weights).T).argmax(axis=1)
        for model in (single_task, distributed)
    ]
    assert np.array_equal(*predictions)


def test_weights_are_finite_for_high_dimensional_and_extreme_features(spark):
    rng = np.random.default_rng(8)
    dimensions = {"long": 6000, "absurd": 3}
    vectors = {
        key: rng.uniform(0, 120, (40, n_features))
        for key, n_features in dimensions.items()
    }
    vectors["absurd"][::7, 1] = 1e300
    rows = [
        (key, list(x), n % 3)
        for key, matrix in vectors.items()
        for n, x in enumerate(matrix)
    ]
    examples = make_df(
        spark, rows, "target_id string, features array<double>, label int"
    )
    models = train_models(examples).collect()
    assert len(models) == 2
    assert all(
        np.isfinite(model.weights).all() and model.log_loss < 1.2 for model in models
    )


def test_model_is_independent_of_other_targets(spark, folders):
    examples = read_table(spark, folders["odd"], "labelled_examples")
    isolated_model = train_models(examples.filter("target_id = '0005'").repartition(7))
    assert collect_sorted_rows(isolated_model) == collect_sorted_rows(
        train_models(examples).filter("target_id = '0005'")
    )
