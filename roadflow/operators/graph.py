"""Graph algorithms on edge tables. They run until convergence, with no iteration limit.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roadflow.operators.skew import (
    ROWS_PER_LOOKUP_TASK,
    with_salt,
    find_hot_keys,
    count_rows_by_key,
    hint_sort_merge,
    replicate_per_salt,
    salted_join,
)
from roadflow.session import (
    cached,
    materialize_and_count,
    new_workspace_path,
    get_cpu_partition_count,
)
from roadflow.tasks import rechunk_batches

_HOPS_PER_STEP = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, a member node's id.

    The graph is contracted until no edges remain. Edges are range-partitioned, which co-locates a
    road's edges and splits those of high-degree nodes. Each task computes its local components,
    then each node is mapped to the lowest-ranked node that any task connected it to. Ranks are
    hashes reseeded every iteration, so the graph shrinks geometrically even without data locality.
    """
    edges, n_edges = materialize_and_count(edges.toDF("node", "other"))
    node_type = edges.schema["node"].dataType.simpleString()
    mappings = []
    while n_edges:
        seed = lit(len(mappings))
        ranks = {f"{name}_rank": xxhash64(name, seed) for name in edges.columns}
        ranked = edges.repartitionByRange("node", "other").withColumns(ranks)
        local_roots, _ = materialize_and_count(
            ranked.mapInArrow(
                _contract_local_components, f"node {node_type}, root {node_type}"
            )
        )
        min_rank_root = F.min(struct(xxhash64("root", seed), "root"))["root"]
        mapping = local_roots.groupBy("node").agg(min_rank_root.alias("component"))
        mappings.append(mapping)
        contracted = (
            local_roots.join(mapping, "node")
            .select("component", "root")
            .distinct()
            .join(mapping.toDF("root", "other"), "root")
            .filter(col("component") != col("other"))
            .select(least("component", "other"), greatest("component", "other"))
        )
        edges, n_edges = materialize_and_count(
            contracted.toDF("node", "other").distinct()
        )
    return (
        reduce(_propagate_components, reversed(mappings))
        if mappings
        else edges.toDF("node", "component")
    )


def find_nearest_sources(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Find ``nearest_id`` and ``hops`` for each monitor connected to a source, by multi-source BFS.

    Ties are broken by smallest id, and ``links`` must be bidirectional. Links are partitioned once,
    with hot keys salted. After that, only the frontier and the most recent BFS layers are shuffled,
    since no link leads further back. The cost does not depend on how ids are distributed over roads.
    """
    spark, key = links.sparkSession, ["monitor_id"]
    self_loops = links.selectExpr(
        "monitor_id", "monitor_id AS linked_id", "0 AS length"
    ).distinct()
    edges, _ = materialize_and_count(
        links.selectExpr(*key, "linked_id", "1 AS length").union(self_loops)
    )
    hot_keys, _ = materialize_and_count(
        find_hot_keys(count_rows_by_key(edges, key), ROWS_PER_LOOKUP_TASK)
    )
    edges = with_salt(edges, hot_keys, key, ["linked_id"])

    checkpoint_dir = new_workspace_path(spark, "routes")
    depth = 0
    initial_frontier = sources.selectExpr(
        "monitor_id", "0 AS hops", "monitor_id AS nearest_id"
    ).distinct()
    layers, n_frontier = materialize_and_count(
        initial_frontier, f"{checkpoint_dir}/reach={depth}"
    )
    with cached(
        edges.repartition(get_cpu_partition_count(spark), *key, "salt")
    ) as edges:
        while n_frontier:
            for _ in range(_HOPS_PER_STEP):
                layers = _expand_frontier(
                    replicate_per_salt(layers, hot_keys, key), edges, depth
                )
                depth += 1
            is_frontier = col("hops") == depth
            layers, n_frontier = materialize_and_count(
                layers, f"{checkpoint_dir}/reach={depth}", is_frontier
            )
    reader = spark.read.schema(
        "monitor_id string, hops int, nearest_id string, reach int"
    )
    return (
        reader.parquet(checkpoint_dir)
        .filter(f"hops > reach - {_HOPS_PER_STEP}")
        .drop("reach")
    )


def _expand_frontier(layers: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    return (
        layers.filter(f"hops > {depth - _HOPS_PER_STEP}")
        .join(hint_sort_merge(edges), ["monitor_id", "salt"])
        .filter(f"length = 0 OR hops = {depth}")
        .groupBy(col("linked_id").alias("monitor_id"))
        .agg(expr("min(struct(hops + length AS hops, nearest_id)) AS route"))
        .select("monitor_id", "route.*")
    )


def _propagate_components(later: DataFrame, move: DataFrame) -> DataFrame:
    """Update one contraction's node mapping, ``move``, with the final components from ``later``."""
    joined = salted_join(
        move, later.toDF("component", "final"), ["component"], ["node"], "left"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within a chunk of edges."""
    for edges in rechunk_batches(batches):
        endpoints = pa.concat_arrays(
            [edges["node"], edges["other"]]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([edges["node_rank"], edges["other_rank"]])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)
        roots = rank_order[compute_component_labels(left, right, len(nodes))]
        yield pa.record_batch(
            {"node": nodes.take(rank_order), "root": nodes.take(roots)}
        )


def compute_component_labels(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
