"""Salted joins for skewed data, where a few hot keys hold most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, pmod, xxhash64

from roadflow.session import get_cpu_partition_count

# The hot key table is broadcast, so it is limited to the keys with the highest load. Any other
# key holds less than 1/MAX_HOT_KEYS of the rows and is joined without being split.
MAX_HOT_KEYS = 10_000

# Target rows per task for a single key: high for lookup joins, where each row has one match, and
# low for joins where each row fans out to a monitor's series.
ROWS_PER_LOOKUP_TASK = 10_000
ROWS_PER_FAN_OUT_TASK = 200


def count_rows_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row count per key as ``load``."""
    return df.groupBy(keys).agg(expr("count(*) AS load"))


def count_join_rows_by_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the left join's output row count per key as ``load``, covering skew on either side."""
    combined = left.selectExpr(*keys, "true AS is_row").union(
        right.selectExpr(*keys, "false")
    )
    load = "double(count_if(is_row)) * greatest(count_if(NOT is_row), 1) AS load"
    return combined.groupBy(keys).agg(expr(load))


def find_hot_keys(loads: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the keys whose ``load`` exceeds ``rows_per_task``, with the ``n_salts`` each needs."""
    keys = [name for name in loads.columns if name != "load"]
    max_salts = 4 * get_cpu_partition_count(loads.sparkSession)
    n_salts = f"least(ceil(load / {rows_per_task}), {max_salts}) AS n_salts"
    hot_keys = loads.filter(f"load > {rows_per_task}").orderBy(desc("load"), *keys)
    return hot_keys.limit(MAX_HOT_KEYS).selectExpr(*keys, n_salts)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_LOOKUP_TASK,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on ``keys``, salting the hot keys of ``left`` to spread them over tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the rows
    of ``right`` with a hot key are replicated, once per salt. Adaptive query execution does not
    cover this case: it detects skew by input bytes, not by fan-out or per-row cost, and it skips
    joins whose input is an aggregate on the same key.

    Hot keys are found by counting ``left``, unless the caller passes cheaper or more accurate
    ``loads``.
    """
    hot_keys = find_hot_keys(
        count_rows_by_key(left, keys) if loads is None else loads, rows_per_task
    )
    n_partitions = get_cpu_partition_count(left.sparkSession)
    salted_keys = [*keys, "salt"]
    salted = with_salt(left, hot_keys, keys, spread_by).repartition(
        n_partitions, *salted_keys
    )
    replicated = replicate_per_salt(right, hot_keys, keys).repartition(
        n_partitions, *salted_keys
    )
    return salted.join(hint_sort_merge(replicated), salted_keys, how).drop("salt")


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the network.

    Cells compress to a byte or two each, so Spark's file size estimate would otherwise let it
    broadcast millions of them.
    """
    return df.hint("merge")


def with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], spread_by: list[str]
) -> DataFrame:
    """Add a ``salt`` from a hash of ``spread_by`` for hot keys, and 0 for all other keys."""
    salt = pmod(xxhash64(*spread_by), coalesce("n_salts", lit(1)))
    return (
        df.join(broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("n_salts")
    )


def replicate_per_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Replicate each row once per ``salt`` value of its key."""
    salts = expr("explode(sequence(0L, coalesce(n_salts, 1) - 1))")
    return (
        df.join(broadcast(hot_keys), keys, "left")
        .withColumn("salt", salts)
        .drop("n_salts")
    )
