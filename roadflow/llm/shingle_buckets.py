"""Candidate generation: bucket word sequences by matching their rarest shingles against others.

Both steps take a materialized table of word sequences (forms), each with a numeric ``form`` id and
``n_words`` space-separated ``words``. With both ends padded, a form has one shingle of ``size``
words per word. A form cannot match another if more than ``n_spoilable`` of its shingles are unique
to it. Hash collisions can only add false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from roadflow.llm.steps import ROWS_PER_SALT, attach, save
from roadflow.operators.skew import (
    find_hot_keys,
    count_rows_by_key,
    hint_sort_merge,
    salted_join,
)

# A shard is sorted as one array, and a task may hold a hundred of them before it spills.
SHINGLES_PER_SHARD = 50_000
# A shingle that occurs more than _CROWDED times in a sample of this size would skew its shard.
WORDS_PER_PIECE = 1_000_000
_CROWDED = 8
# Shingles more frequent than this share a bucket if the MinHashes of their sets of forms match.
FREQUENT = 16


def filter_candidate_forms(forms: DataFrame, size: int) -> DataFrame:
    """Return the ``forms`` that have enough repeated shingles to match another form.

    A corpus has one shingle per word, and most occur once. To keep the shuffle small, each is
    packed into a single number in an array: its hash in the high bits and its form's ``label`` in
    the low bits. Sorting a shard of the hashes then makes repeated shingles adjacent. Hot shingles
    are known to be repeated, so they get a hash of zero and are spread across all shards.
    """
    n_forms, n_words = forms.selectExpr("count(*)", "coalesce(sum(n_words), 0)").first()
    label_bits = n_forms.bit_length() + 8
    label = shiftrightunsigned(xxhash64("form"), 64 - label_bits)
    sample = forms.filter(label % (n_words // WORDS_PER_PIECE + 1) == 0)
    hot_keys = find_hot_keys(
        count_rows_by_key(_hash_shingles(sample, size), ["shingle"]), _CROWDED
    )

    is_rare = isnull("n_salts")
    shard_key = when(is_rare, shiftright("shingle", 32)).otherwise(
        xxhash64("form", "place")
    )
    shifted_hash = when(is_rare, shiftleft("shingle", label_bits)).otherwise(0)
    shard = pmod(shard_key, lit(n_words // SHINGLES_PER_SHARD + 1))
    # collect_list sorts whole input rows and evaluates its argument without codegen, so project
    # down to two numeric columns first.
    shards = (
        _hash_shingles(forms, size)
        .join(broadcast(hot_keys), "shingle", "left")
        .select(shard.alias("shard"), shifted_hash.bitwiseOR(label).alias("entry"))
        .groupBy("shard")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    previous, current, following = (
        f"shiftright(get(entries, at + {n}), {label_bits})" for n in (-1, 0, 1)
    )
    repeat_counts = (
        shards.select("entries", posexplode_outer("entries").alias("at", "entry"))
        .filter(f"{current} IN (0, {previous}, {following})")
        .groupBy(col("entry").bitwiseAND(2**label_bits - 1).alias("label"))
        .agg(F.count("*").alias("n_repeated"))
    )
    joined = forms.withColumn("label", label).join(
        hint_sort_merge(save(repeat_counts)), "label"
    )
    return joined.filter("n_words - n_repeated <= n_spoilable").select(forms.columns)


def build_shared_buckets(forms: DataFrame, size: int) -> DataFrame:
    """Return the members of each ``bucket`` that has multiple forms and at least one blocking key.

    A form's blocking keys are ``n_keys`` rare, non-overlapping shingles, and ``times`` counts its
    keys in the bucket. Shingles that occur in the same or nearly the same set of forms share one
    bucket, so forms that quote the same passage are not paired again for each of its words.
    """
    shingles = _hash_shingles(forms, size)
    frequency = F.count("*")
    form_hash = F.hash("form")
    signature = when(frequency > FREQUENT, F.min(form_hash)).otherwise(F.sum(form_hash))
    shared = save(
        shingles.groupBy("shingle")
        .agg(frequency, F.min("form"), F.max("form"), signature)
        .toDF("shingle", "load", "lowest", "highest", "mark")
        .filter("lowest < highest")
        .selectExpr("shingle", "load", "xxhash64(lowest, highest, mark) AS bucket")
    )
    matched = attach(
        shingles, hint_sort_merge(shared), ["shingle"], loads=shared.drop("bucket")
    )
    grid_counts = [count_if(col("place") % size == grid) for grid in range(size)]
    grouped = matched.repartition("form").groupBy("form", "bucket")
    grouped = grouped.agg(F.max("load").alias("load"), array(grid_counts).alias("held"))
    limits = forms.select("form", "n_words", "n_spoilable", "n_edits", "n_keys")
    members = save(
        _with_key_counts(grouped.join(hint_sort_merge(limits), "form"), size)
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("load"), F.max("times").alias("top")
    )
    buckets = save(buckets.filter("load > 1 AND top > 0").drop("top"))
    bucket_ids = buckets.select("bucket")
    return salted_join(
        members, bucket_ids, ["bucket"], ["form"], "inner", ROWS_PER_SALT, buckets
    )


def _hash_shingles(forms: DataFrame, size: int) -> DataFrame:
    """Return the ``shingle`` hash at each position (``place``) of each ``form``."""
    padded = concat(lit(" " * (size // 2)), "words", lit(" " * ((size - 1) // 2)))
    words = [expr(f"padded[place + {offset}]") for offset in range(size)]
    return (
        forms.select("form", split(padded, " ").alias("padded"))
        .withColumn("place", expr(f"explode(sequence(0, size(padded) - {size}))"))
        .select("form", "place", xxhash64(*words).alias("shingle"))
    )


def _with_key_counts(members: DataFrame, size: int) -> DataFrame:
    """Count each bucket member's blocking keys from its per-grid shingle counts in ``held``.

    A *grid* is every ``size``-th shingle of a form, so its shingles do not overlap. A form uses the
    rarest shingles of the grid that yields the fewest candidates. A form with more than ``n_edits``
    unshared shingles in a grid needs no keys.
    """
    rarest_first = Window.partitionBy("form").orderBy("load", "bucket")
    running_window = rarest_first.rowsBetween(Window.unboundedPreceding, 0)
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_grid_keys(grid: int) -> Column:
        count = col("held")[grid]
        length = expr(f"(n_words + {size - 1 - grid}) div {size}")
        n_unshared = length - F.sum(count).over(full_window)
        n_needed = (
            col("n_keys") - n_unshared - (F.sum(count).over(running_window) - count)
        )
        n_selected = greatest(least(n_needed, count), lit(0))
        return when(n_unshared > col("n_edits"), 0).when(
            length >= col("n_keys"), n_selected
        )

    def score_grid(grid: int) -> Column:
        key_count = col("keys")[grid]
        cost = F.sum(key_count * col("load")).over(full_window)
        fields = cost.alias("cost"), lit(grid).alias("grid"), key_count.alias("times")
        return when(key_count.isNotNull(), struct(*fields))

    n_shared = F.sum(sum(col("held")[grid] for grid in range(size))).over(full_window)
    best_grid = array_min(array(*map(score_grid, range(size))))
    return (
        members.withColumns(
            {"keys": array(*map(count_grid_keys, range(size))), "n_shared": n_shared}
        )
        .filter("n_words - n_shared <= n_spoilable")
        .select("bucket", "form", "n_edits", best_grid["times"].alias("times"))
    )
