"""Helpers for multi-step jobs: materialization, skew joins, prefix sums, connected components."""

from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    shiftright,
    xxhash64,
)

from roadflow.operators.skew import (
    with_salt,
    find_hot_keys,
    count_rows_by_key,
    replicate_per_salt,
)
from roadflow.session import get_shared_root, get_cpu_partition_count
from roadflow.sources.files import Folder

# Makes Spark delete a write's shuffle files when it finishes, not at a later garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LINKS_PER_TASK = 100_000

# A hot key's lookup row is replicated once per this many rows, so salting adds at most 0.1%.
ROWS_PER_SALT = 1_000

# The intermediate tables saved during the innermost active ``save_result`` call.
_intermediate_tables: ContextVar[list[tuple[Folder, str]]] = ContextVar("interim")


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Set the session config ``name`` to ``value`` for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def save_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write ``rows`` to shared storage and return the materialized table and its row count."""
    spark = rows.sparkSession
    observation = Observation()
    folder = Folder(spark, get_shared_root(spark))
    name = folder.new_subfolder("roadflow/corpus-step-")
    path = f"{folder.path}/{name}"
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        rows.observe(observation, count("*").alias("n")).write.parquet(
            path, compression="zstd"
        )
    _intermediate_tables.get([]).append((folder, name))
    return spark.read.schema(rows.schema).parquet(path), observation.get["n"]


def save(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, where they survive executor loss, and read them back."""
    return save_counted(rows)[0]


def save_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables that it saved."""
    tables = []
    token = _intermediate_tables.set(tables)
    try:
        rows = build()
    finally:
        _intermediate_tables.reset(token)
    result = save(rows)
    for folder, name in tables:
        folder.discard(name)
    return result


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a ``lookup`` table with few rows per key.

    The rows of a hot key are salted by a hash of their values to spread them across tasks. The
    bounded list of hot keys is collected eagerly because, if it is empty, a plain join gives the
    same result in fewer stages. ``rows`` is scanned twice unless the caller passes the row counts
    of the hot keys as ``loads``.
    """
    hot_keys_arrow = find_hot_keys(
        count_rows_by_key(rows, keys) if loads is None else loads, ROWS_PER_SALT
    ).toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(lookup, keys, how)
    hot_keys = rows.sparkSession.createDataFrame(hot_keys_arrow)
    salted = with_salt(rows, hot_keys, keys, rows.columns)
    return salted.join(
        replicate_per_salt(lookup, hot_keys, keys), [*keys, "salt"], how
    ).drop("salt")


def with_prefix_sum(
    rows: DataFrame, group: str, amount: Column, order_cols: list[str]
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows of the same non-null ``group``.

    Rows are ordered by a hash of ``order_cols``, which is pseudorandom but deterministic. Each
    group is range-partitioned by the leading bits of that hash, so that a large group is not summed
    by a single task. The number of ranges does not affect the result.
    """
    sort_key = xxhash64(*order_cols)
    n_bits = (8 * get_cpu_partition_count(rows.sparkSession)).bit_length()
    rows = rows.withColumn("stretch", shiftright(sort_key, 64 - n_bits))
    totals = rows.groupBy(group, "stretch").agg(F.sum(amount).alias("total"))
    offset = _exclusive_prefix_sum(
        col("total"), Window.partitionBy(group).orderBy("stretch")
    )
    local_sum = _exclusive_prefix_sum(
        amount, Window.partitionBy(group, "stretch").orderBy(sort_key, *order_cols)
    )
    joined = rows.join(
        totals.select(group, "stretch", offset.alias("before")), [group, "stretch"]
    )
    return joined.withColumn("before", col("before") + local_sum).drop("stretch")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a numeric edge list with its ``component``, the id of a member node.

    Uses randomised contraction with built-in functions only: every node is mapped to the
    lowest-ranked node within two hops, and edges whose endpoints still differ carry over to the
    next iteration. Ranks change in each iteration, so the graph shrinks geometrically. The edges of
    high-degree nodes are spread across tasks, and self-loops are ignored.
    """
    edges, n_edges = save_counted(edges.toDF("node", "other").filter("node != other"))
    mappings = []
    while n_edges:
        n_tasks = -(-n_edges // _LINKS_PER_TASK)
        mapping, loads = _find_two_hop_minimum(
            edges, seed=len(mappings), n_tasks=n_tasks
        )
        mappings.append((mapping, n_tasks))
        edges, n_edges = save_counted(
            contract_edges(edges, mapping, loads).coalesce(n_tasks)
        )

    components = mappings.pop()[0] if mappings else edges.toDF("node", "component")
    for mapping, n_tasks in reversed(mappings):
        loads = count_rows_by_key(mapping, ["component"]).coalesce(n_tasks)
        components = save(
            relabel_nodes(mapping, "component", components, loads).coalesce(n_tasks)
        )
    return components


def contract_edges(
    edges: DataFrame, components: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Contract a materialized edge list to the distinct edges between different ``components``.

    Pass the degree of each node as ``loads`` to avoid recounting edges to find high-degree nodes.
    """
    edges = relabelled = edges.toDF("node", "other")
    for endpoint in edges.columns:
        degrees = (
            count_rows_by_key(edges, [endpoint])
            if loads is None
            else loads.toDF(endpoint, "load")
        )
        relabelled = relabel_nodes(relabelled, endpoint, components, degrees)
    ordered_endpoints = "least(node, other) AS node", "greatest(node, other) AS other"
    return relabelled.filter("node != other").selectExpr(*ordered_endpoints).distinct()


def relabel_nodes(
    rows: DataFrame, name: str, components: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in column ``name`` with their components. Unmatched nodes are unchanged."""
    joined = attach(rows, components.toDF(name, "new_label"), [name], "left", loads)
    return joined.withColumn(name, coalesce("new_label", name)).select(rows.columns)


def _find_two_hop_minimum(
    edges: DataFrame, seed: int, n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized tables of each node's lowest-ranked node within two hops, and degree."""
    endpoints = "explode(array(node, other))"
    adjacency = edges.selectExpr("*", f"{endpoints} AS here").selectExpr(
        "here", f"{endpoints} AS there"
    )

    def min_by_rank(name: str) -> Column:
        return min_by(name, xxhash64(lit(seed), name))

    one_hop = adjacency.groupBy("here").agg(min_by_rank("there"), count("*"))
    one_hop = save(one_hop.toDF("there", "offer", "load").coalesce(n_tasks))
    candidates = attach(
        adjacency, one_hop.drop("load"), ["there"], loads=one_hop.drop("offer")
    )
    two_hop = (
        candidates.groupBy("here").agg(min_by_rank("offer")).toDF("node", "component")
    )
    return save(two_hop.coalesce(n_tasks)), one_hop.selectExpr("there", "load div 2")


def _exclusive_prefix_sum(amount: Column, window) -> Column:
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount
