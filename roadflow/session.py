"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit


def build_session(
    name: str = "roadflow",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site of every column expression slows down each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A micro-batch can exceed Spark's default codegen cache size of 100 entries.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="roadflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/roadflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(
    rows: DataFrame, path: str | None = None, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Write ``rows`` to shared storage as Parquet and count those matching ``condition``.

    Iterative algorithms use this between steps: the count signals convergence, and the files give
    the optimizer accurate size statistics, so that it picks cheaper joins as the data shrinks.
    """
    spark = rows.sparkSession
    path = path or new_workspace_path(spark, "step")
    observation = Observation()
    rows.observe(observation, count_if(lit(condition)).alias("n_rows")).write.parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path), observation.get["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lineage is preserved for recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_cpu_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_partition_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a partition count that keeps task size bounded when sorting ``n_rows`` rows."""
    return max(get_cpu_partition_count(spark), -(-n_rows // rows_per_task))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core, leaving large scans unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
