"""Test feature vectors and model scoring against hand-calculated results."""

import pytest
from pyspark.sql.functions import lit

from roadflow import schemas
from roadflow.operators import models
from roadflow.operators.anchors import build_anchored_examples
from roadflow.operators.features import Lags, serving_features, training_examples
from roadflow.sources.tables import read_table, read_tables
from tests.support import parse_utc, make_df, collect_sorted_rows

TOTALS = {
    "10:31:00": (190, 2),
    "10:32:00": (63, 1),
    "10:33:00": (93, 2),
    "10:34:00": (140, 2),
}
CELLS = [
    (monitor_id, parse_utc(ts), *totals)
    for monitor_id in ("0003", "0005")
    for ts, totals in TOTALS.items()
]
CELLS += [
    ("0004", parse_utc("10:33:00"), 0, 1),
    ("0007", parse_utc("10:32:00"), 100, 3),
]
NEIGHBOUR_LISTS = [
    ("0005", ["0003", "0004", "0005", "0006", "0007"]),
    ("0015", ["0013", "0014", "0015", "0016", "0017"]),
]

MISSING_FEATURES = [-1, -1, -1, -1, -1]
FEATURES_AT_MINUTE_31 = [95, -1, 95, -1, -1]
FEATURES_AT_MINUTE_32 = [63, -1, 63, -1, 100 / 3]
FEATURES_AT_MINUTE_33 = [46.5, 0, 46.5, -1, -1]


@pytest.fixture
def network(spark):
    return make_df(spark, CELLS, schemas.CELLS), make_df(
        spark, NEIGHBOUR_LISTS, schemas.NEIGHBOURS
    )


def test_examples_fill_missing_features_and_preserve_zero_speed(network):
    assert collect_sorted_rows(training_examples(*network, parse_utc("10:35:00"))) == [
        (
            "0005",
            parse_utc("10:28:00"),
            parse_utc("10:31:00"),
            MISSING_FEATURES + MISSING_FEATURES + MISSING_FEATURES,
            9,
        ),
        (
            "0005",
            parse_utc("10:29:00"),
            parse_utc("10:32:00"),
            MISSING_FEATURES + MISSING_FEATURES + FEATURES_AT_MINUTE_31,
            6,
        ),
        (
            "0005",
            parse_utc("10:30:00"),
            parse_utc("10:33:00"),
            MISSING_FEATURES + FEATURES_AT_MINUTE_31 + FEATURES_AT_MINUTE_32,
            4,
        ),
        (
            "0005",
            parse_utc("10:31:00"),
            parse_utc("10:34:00"),
            FEATURES_AT_MINUTE_31 + FEATURES_AT_MINUTE_32 + FEATURES_AT_MINUTE_33,
            7,
        ),
    ]


def test_scaled_spacing_uses_same_minute_for_all_lags_of_recent_anchors(network):
    assert collect_sorted_rows(
        build_anchored_examples(*network, parse_utc("10:35:00"), spacing="scaled")
    ) == [
        ("0005", parse_utc("10:30:00"), parse_utc("10:31:00"), MISSING_FEATURES * 3, 9),
        (
            "0005",
            parse_utc("10:31:00"),
            parse_utc("10:32:00"),
            FEATURES_AT_MINUTE_31 * 3,
            6,
        ),
        (
            "0005",
            parse_utc("10:32:00"),
            parse_utc("10:33:00"),
            FEATURES_AT_MINUTE_32 * 3,
            4,
        ),
    ]


def test_serving_features_exclude_request_minute(network):
    requests = network[1].select("target_id", lit(parse_utc("10:34:20")).alias("as_of"))
    assert collect_sorted_rows(serving_features(*network, requests).drop("as_of")) == [
        (
            "0005",
            FEATURES_AT_MINUTE_31 + FEATURES_AT_MINUTE_32 + FEATURES_AT_MINUTE_33,
            7,
        ),
        ("0015", MISSING_FEATURES * 3, 15),
    ]


def test_lag_features_cross_midnight_into_previous_day(spark):
    speeds = {"2025-03-11 23:59:00": 50, "00:00:00": 40, "23:59:00": 7}
    cells = make_df(
        spark,
        [("a", parse_utc(ts), speed, 1) for ts, speed in speeds.items()],
        schemas.CELLS,
    )
    neighbours = make_df(spark, [("a", ["a"])], schemas.NEIGHBOURS)
    requests = make_df(
        spark, [("a", parse_utc("00:01:00"))], "target_id string, as_of timestamp"
    )
    assert serving_features(cells, neighbours, requests).first().features == [
        -1,
        50,
        40,
    ]


@pytest.mark.parametrize(
    "lags", [Lags(), Lags(2, 2, 300), Lags(count=2, horizon=64)], ids=str
)
def test_training_serving_and_anchored_features_match(spark, folders, lags):
    network = read_tables(spark, folders["odd"], "minute_cells", "target_neighbours")
    training_args = parse_utc("00:30:20"), 200, lags
    examples = collect_sorted_rows(training_examples(*network, *training_args))
    assert examples
    assert (
        collect_sorted_rows(
            build_anchored_examples(*network, *training_args, spacing="fixed")
        )
        == examples
    )

    vectors = [(target_id, ts, features) for target_id, _, ts, features, _ in examples]
    requests = make_df(spark, vectors, "target_id string, as_of timestamp")
    assert (
        collect_sorted_rows(
            serving_features(*network, requests, lags).drop("n_missing")
        )
        == vectors
    )


def test_prediction_uses_largest_margin_and_breaks_ties_by_lowest_level(spark):
    weights = [
        [((7 * level + 3 * k) % 11 - 5) / 8 for k in range(15)] for level in range(11)
    ]
    model = make_df(
        spark, [("0005", weights)], "target_id string, weights array<array<double>>"
    )
    vectors = [[0.0] * 15, [1.0] + [0.0] * 14, [0.0] * 14]
    rows = [(example_id, "0005", vector) for example_id, vector in enumerate(vectors)]
    examples = make_df(
        spark, rows, "example_id int, target_id string, features array<double>"
    )
    scored = models.predict_levels(examples, model).select("example_id", "prediction")
    assert collect_sorted_rows(scored) == [(0, 0), (1, 3), (2, None)]


@pytest.mark.parametrize(
    ("bar", "accepted"), [(0.0, ["0005", "0015"]), (0.25, ["0005"])]
)
def test_model_gate_requires_accuracy_strictly_above_threshold(spark, bar, accepted):
    rows = [("0005", 0.3125), ("0015", 0.25), ("0010", 0.0), ("0020", None)]
    gated = models.gate_models(
        make_df(spark, rows, "target_id string, accuracy double"), bar
    )
    assert collect_sorted_rows(gated.drop("accuracy")) == sorted(
        (t, t in accepted) for t, _ in rows
    )


def test_train_test_split_is_about_60_40_and_independent_of_partitioning(
    spark, folders
):
    examples = read_table(spark, folders["sample"], "labelled_examples").drop(
        "features"
    )
    split_rows = collect_sorted_rows(models.split_examples(examples))
    assert split_rows == collect_sorted_rows(
        models.split_examples(examples.repartition(5))
    )
    assert sum(row[-1] == "train" for row in split_rows) / len(
        split_rows
    ) == pytest.approx(0.6, abs=0.03)
