"""Test behaviour required on a large cluster, using small tables with many partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from roadflow import schemas
from roadflow.operators.graph import connected_components, find_nearest_sources
from roadflow.operators.imputation import impute_speeds
from roadflow.operators.skew import salted_join
from roadflow.plans.catalog import all_queries, get_query_sql
from roadflow.session import new_workspace_path, get_shared_root
from tests.brute_force import MINUTE, compute_hop_distances, group_by
from tests.support import (
    assert_same_table,
    parse_utc,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def roads():
    """Return the edges of a long chain, a star and isolated pairs, with randomised node IDs."""
    ids = [f"{number:04d}" for number in random.Random(2).sample(range(10_000), 900)]
    chain = ids[:500]
    star = ids[500:880]
    pairs = ids[880:]
    star_edges = [(star[0], node_id) for node_id in star]
    return [*zip(chain, chain[1:]), *star_edges, *zip(pairs[::2], pairs[1::2])]


def create_bidirectional_links_df(spark, links):
    rows = sorted({*links, *(link[::-1] for link in links)})
    return make_df(spark, rows, "monitor_id string, linked_id string")


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_finds_connected_components_across_partitions(spark, roads, like_a_cluster):
    components_df = connected_components(
        make_df(spark, roads, "one string, other string")
    )
    components = group_by(collect_sorted_rows(components_df), lambda row: row[1])
    assert len(components) == 12
    for component_id, members in components.items():
        assert [member[0] for member in members] == sorted(
            compute_hop_distances(roads, component_id)
        )


def test_finds_nearest_sources_across_partitions_with_random_ids(spark, like_a_cluster):
    ids = [f"{number:04d}" for number in random.Random(6).sample(range(601), 601)]
    links = [
        *zip(ids, ids[1:]),
        (ids[100], ids[590]),
        (ids[250], "0251x"),
        ("far", "away"),
    ]
    sources = ids[::-60]
    distances = {source: compute_hop_distances(links, source) for source in sources}
    sources_df = make_df(spark, [(source,) for source in sources], "monitor_id string")
    assert collect_sorted_rows(
        find_nearest_sources(sources_df, create_bidirectional_links_df(spark, links))
    ) == [
        (
            monitor_id,
            *min((distances[source][monitor_id], source) for source in sources),
        )
        for monitor_id in sorted(distances[ids[0]])
    ]


def test_imputed_speeds_propagate_through_high_degree_node(spark, like_a_cluster):
    noon = parse_utc("12:00:00")
    leaf_ids = [str(number) for number in range(1000)]
    neighbours = make_df(
        spark, [(leaf_id, ["hub"]) for leaf_id in leaf_ids], schemas.NEIGHBOURS
    )
    cells = make_df(spark, [("0", noon, 10, 1), ("1", noon, 60, 2)], schemas.CELLS)
    expected = [(leaf_id, noon, 20.0, 2) for leaf_id in leaf_ids[2:]] + [
        ("hub", noon, 20.0, 1)
    ]
    assert collect_sorted_rows(impute_speeds(cells, neighbours)) == sorted(expected)


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark):
    left_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, -1, nullif(id % 1001, 7)) AS key"
    )
    right_df = spark.range(-1, 900).selectExpr(
        "id AS key", "explode(array(1, 2)) AS partner"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], ["id"], "left", rows_per_task=100
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize(
    "query_name",
    [
        "training_examples",
        "training_examples_scaled",
        "stretch_speed",
        "congestion_clusters",
    ],
)
def test_query_matches_sql_when_all_targets_share_a_neighbour(
    spark, tmp_path, like_a_cluster, query_name
):
    rng = random.Random(4)
    targets = [str(number) for number in range(700)]
    cells = [
        (monitor_id, parse_utc("00:00:00") + minute * MINUTE, rng.randrange(80), 1)
        for monitor_id in ["hub", *targets]
        for minute in range(-3, 3)
    ]
    neighbours = [(target_id, ["hub", target_id]) for target_id in targets]
    folder = write_tables(tmp_path, minute_cells=cells, target_neighbours=neighbours)
    query = all_queries()[query_name]
    assert_same_table(query(spark, folder), run_sql(folder, get_query_sql(query)))


def test_training_window_filter_is_pushed_down(spark, folders, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        all_queries()["training_examples"](spark, folders["sample"]), capsys
    )
    assert plan.count("minute_cells.parquet") == 1
    assert "GreaterThanOrEqual(bucket_ts" in plan and "LessThan(bucket_ts" in plan


def test_request_scans_three_minutes_and_semi_joins_before_aggregation(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    request = (1, "a", "2025-03-12 00:10:30")
    neighbours = [("a", ["a"]), ("b", ["b"])]
    folder = write_tables(
        tmp_path, forecast_requests=[request], target_neighbours=neighbours
    )
    for name in ("serving_features", "replay_requests_point_in_time"):
        plan = get_query_plan(all_queries()[name](spark, folder), capsys)
        assert (
            "(bucket_ts,2025-03-12 00:07:00" in plan
            and "(bucket_ts,2025-03-12 00:10:00" in plan
        )
        assert plan.rindex("partial_collect_list") < plan.index("LeftSemi")
        assert "forecast_requests.parquet" not in plan


def test_scoring_uses_single_scan_and_arrow_udf(spark, folders, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        all_queries()["score_examples"](spark, folders["odd"]), capsys
    )
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "zip_with" not in plan
    )


def test_cells_are_partially_aggregated_before_single_shuffle(spark, folders, capsys):
    plan = get_query_plan(
        all_queries()["minute_congestion_levels"](spark, folders["sample"]), capsys
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_payload_is_parsed_once(spark, folders, capsys):
    plan = get_query_plan(
        all_queries()["arrival_clock_cells"](spark, folders["sample"]), capsys
    )
    assert plan.count("from_json") == 1


def test_hourly_ranking_applies_partial_limit_before_shuffle(spark, folders, capsys):
    plan = get_query_plan(
        all_queries()["most_congested_monitors"](spark, folders["sample"]), capsys
    )
    assert "row_number(), 10, Partial" in plan


def create_session_stub(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_workspace_path_uses_configured_checkpoint_dir():
    session = create_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_workspace_path(session, "job").startswith("hdfs:///shared/roadflow/job-")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(create_session_stub("yarn", {}))
