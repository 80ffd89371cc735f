"""Mix sources into a curriculum whose weights change over the course of training.

A source's *schedule* lists its ``weights`` at evenly spaced points from the start of training (0)
to the end (1), linearly interpolated in between. The area under the schedule determines how many
words the source contributes. Its integral is the cumulative demand, and inverting that gives each
document its *position* in training.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from roadflow.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    wrap_with_row_key,
    eval_once,
    coalesce_text,
    unwrap_rows,
)
from roadflow.llm.steps import save, with_prefix_sum


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Compute the zero or more training ``positions`` at which each row of ``docs`` is sampled.

    Rows also have ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and ``ROW_KEY``. ``budget`` times the total word count is allocated by mean weight.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed.

    Each source is cycled through in a fixed random order. A document is included in full if its
    midpoint falls within the target, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources with no schedule or zero weight and texts with no
    words are never sampled. Duplicate rows count as separate documents. Negative, null or
    non-finite weights, or multiple schedules for one source, raise an error.
    """
    size = regexp_count(coalesce_text("row.text"), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("row.source").alias("pool")
    sizes = save(
        wrap_with_row_key(docs).select(
            *ROW_KEY, "row.doc_id", source_key, size.alias("size")
        )
    )
    sources = _with_targets(sizes, schedules, budget, max_repeats)
    with_offsets = with_prefix_sum(sizes, "pool", col("size"), ROW_KEY).join(
        sources, "pool"
    )

    epochs = sequence(lit(0), lit(max_repeats - 1))
    midpoints = transform(
        epochs, lambda n: n * col("source_size") + expr("before + size / 2")
    )
    sampled = F.filter(midpoints, lambda mid: (mid < col("target")) & (col("size") > 0))
    positions = transform(sampled, lambda mid: _invert_schedule(mid / col("target")))
    columns = ["doc_id", "pool.source", "size", "source_size", "target"]
    return with_offsets.select(*columns, positions.alias("positions"), *ROW_KEY)


def mix_documents(
    docs: DataFrame, schedules: DataFrame, budget: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Return each row of ``docs`` as often as ``plan_mix`` samples it, sorted by ``position``."""
    plan = plan_mix(docs, schedules, budget, max_repeats)
    positions = save(plan.select(*ROW_KEY, explode("positions").alias("position")))
    sampled = (
        wrap_with_row_key(docs)
        .repartition(*ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .join(positions, ROW_KEY)
    )
    return unwrap_rows(sampled.orderBy("position", *ROW_KEY), position="position")


def _with_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``weights``, ``target`` and cumulative ``areas``."""
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    is_valid = "forall(given, w -> w >= 0 AND w < double('inf')) AND size(given) > 0"
    valid_schedules = (
        schedules.groupBy(struct("source").alias("pool"))
        .agg(
            expr("cast(max(weights) AS array<double>) AS given"), count("*").alias("n")
        )
        .selectExpr(
            "pool",
            f"""CASE WHEN NOT coalesce({is_valid} AND n = 1, false)
                THEN raise_error('a source needs one schedule of finite, non-negative weights')
                WHEN size(given) = 1 THEN given || given ELSE given END AS weights""",
        )
    )
    areas = """aggregate(sequence(1, size(weights) - 1), array(0D), (areas, at) ->
        areas || array(areas[at - 1] + (weights[at - 1] + weights[at]) / 2))"""
    sources = save(
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_schedules, "pool", "left")
        .withColumn("weights", expr("coalesce(weights, array(0D, 0D))"))
        .withColumn("areas", expr(areas))
        .withColumn("weight", expr("element_at(areas, -1) / (size(areas) - 1)"))
        .withColumn("cap", expr(f"if(weight > 0, source_size * {max_repeats}, 0)"))
    )
    scale = _solve_words_per_weight(sources, budget)
    target = when(_is_capped(scale), col("cap")).otherwise(scale * col("weight"))
    return sources.select(
        "pool", "source_size", "weights", "areas", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that exhaust the budget, subject to per-source caps."""
    scale, prev_n_capped = 0.0, -1
    while True:
        capped = _is_capped(scale)
        remaining = budget * F.sum("source_size") - F.sum(
            when(capped, col("cap")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~capped, col("weight")))
        words, weight, n_capped = sources.select(
            remaining, uncapped_weight, count_if(capped)
        ).first()
        if not weight:
            return math.inf
        if n_capped <= prev_n_capped:
            return scale
        scale, prev_n_capped = words / weight, n_capped


def _is_capped(scale: float) -> Column:
    return (col("cap") == 0) | (col("cap") <= scale * col("weight"))


def _invert_schedule(fraction: Column) -> Column:
    """Evaluate the schedule's inverse CDF at ``fraction`` by solving a quadratic."""
    areas, weights = col("areas"), col("weights")
    demand = fraction * element_at(areas, -1)
    n_segments = F.size(areas) - 1

    def solve_segment(i: Column) -> Column:
        residual = demand - areas[i]
        slope = weights[i + 1] - weights[i]
        end_weight = sqrt(greatest(weights[i] ** 2 + 2 * slope * residual, lit(0.0)))
        return i + coalesce(try_divide(2 * residual, weights[i] + end_weight), lit(0.0))

    segment_index = F.size(
        F.filter(F.slice(areas, 2, n_segments - 1), lambda area: area < demand)
    )
    return eval_once(segment_index, solve_segment) / n_segments
