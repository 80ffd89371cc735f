"""Tests for lookup joins and connected components with skewed keys."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from roadflow.llm.steps import attach, connected_components, save, save_result
from tests.support import collect_sorted_rows


def test_skewed_join_key_is_spread_across_partitions(spark, like_a_cluster):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id % 1001, 7)) AS key"
    )
    lookup_df = spark.range(-1, 900).selectExpr("id AS key", "id * 2 AS value")
    joined_df = attach(df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_lookup_without_skewed_keys_uses_plain_join(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 11, 7) AS key")
    lookup_df = spark.range(9).selectExpr("id AS key", "id * 2 AS value")
    assert attach(df, lookup_df, ["key"], "left").sameSemantics(
        df.join(lookup_df, "key", "left")
    )


def test_components_keep_all_nodes_when_hub_edges_are_split(spark, like_a_cluster):
    edges = spark.range(2, 12_000).selectExpr("id % 2", "id")
    by_component = connected_components(edges).groupBy("component")
    sizes = by_component.agg(F.min("node"), count("*")).drop("component")
    assert collect_sorted_rows(sizes) == [(0, 6_000), (1, 6_000)]


def test_save_result_deletes_only_its_intermediate_tables(spark):
    source = save(spark.range(5))
    intermediate_files = []

    def double_ids(df):
        intermediate_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df.selectExpr("id * 2 AS id")

    result = save_result(
        lambda: double_ids(save_result(lambda: double_ids(save(source))))
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert collect_sorted_rows(result) == [
        (4 * number,) for (number,) in collect_sorted_rows(source)
    ]
