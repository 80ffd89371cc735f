"""Fuzzy line deduplication across a corpus.

Each line is normalized to a *form*: its lower-cased words, without punctuation or extra whitespace.
Lines are first grouped by form, so boilerplate is compared only once. Candidate pairs come from
pigeonhole bucketing and are verified by edit distance. One line is kept per connected component.

Bucketing has no false negatives. A form has one *shingle* per word: the word and its neighbours.
Its *keys* are non-overlapping shingles, so an edit changes at most one, and there are more keys
than allowed edits. For two similar forms, some keys of the longer are thus shingles of the other.
Keys are chosen from the rarest shingles in the corpus, so common phrases generate few candidates.
Skewed buckets, where many dissimilar lines share a passage, are split further by rarest words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from roadflow.functions.columns import with_pushdown_barrier
from roadflow.llm.documents import ROW_KEY, wrap_with_row_key, eval_once, unwrap_rows
from roadflow.llm.shingle_buckets import (
    FREQUENT,
    filter_candidate_forms,
    build_shared_buckets,
)
from roadflow.llm.steps import (
    ROWS_PER_SALT,
    attach,
    connected_components,
    contract_edges,
    relabel_nodes,
    save,
    save_result,
)
from roadflow.operators.skew import (
    ROWS_PER_FAN_OUT_TASK,
    find_hot_keys,
    count_rows_by_key,
    hint_sort_merge,
    salted_join,
)

LINE_WORD = r"[\p{L}\p{N}\p{M}]+"
# Equivalent to ``LINE_WORD``, with a fast path that skips Unicode lookups for a-z words.
_LOWER_WORD = rf"(?:[a-z]++(?= )|{LINE_WORD}+)"
# Match a run of single-space-separated words at once, so it is copied as one string.
_PHRASE = rf"{_LOWER_WORD}(?: {_LOWER_WORD})*+"
# Long forms saturate their bitmaps, so they get extra keys: unrelated lines rarely share several.
_WORDS_PER_SPARE_KEY = 64
# Up to this bucket size, comparing all pairs is cheaper than clustering around a pivot first.
_SMALL_BUCKET = 4
# Try splitting a bucket once it exceeds this many pairs per row that the split would produce.
_PAIRS_PER_SPLIT_ROW = 4
# A word found in more than 1 in N forms of the skewed buckets is too common to split by.
_FORMS_PER_COMMON_WORD = 8
# Enough sampling strata that a word in a single sampled form is not misclassified as common.
_N_LOTS = 32 * _FORMS_PER_COMMON_WORD
# A sketch bit is heavy if at least 1 in N of the form's words hash to it.
_WORDS_PER_HEAVY_WORD = 16
_PARTS = range(4)
_SKETCH = [
    *(f"{bitmap}{part}" for bitmap in ("bits", "heavy") for part in _PARTS),
    "weight",
]


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold for matching two distinct forms.

    Forms match if ``1 - distance / length`` is at least ``min_similarity``, where ``distance`` is
    the word-level edit distance and ``length`` is the word count of the longer form.
    """

    min_similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def shingle_words(self) -> int:
        """Words per shingle: 3, or fewer if the allowed edits could change every shingle."""
        return next(
            (size for size in (3, 2) if size * (1 - self.min_similarity) < 0.99), 1
        )


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed from ``text``.

    Adds ``n_lines`` (the original count) and ``n_removed``. Text is split on line feeds. Each
    cluster keeps its first line by ``doc_id`` and line number; a row hash breaks ties between equal
    ids, and only one copy of a duplicate row keeps its lines. Lines without a letter or digit are
    always kept. Null text stays null and has no lines; text that loses all its lines becomes empty.
    """
    rows = wrap_with_row_key(docs)
    kept_lines = save_result(
        lambda: _select_lines_to_keep(save(_get_distinct_forms(rows)), matching)
    )
    return _drop_duplicate_lines(
        rows.join(hint_sort_merge(kept_lines), ROW_KEY, "left")
    )


def _get_distinct_forms(rows: DataFrame) -> DataFrame:
    """Return distinct forms with a ``form`` id, space-joined ``words`` and ``first`` occurrence."""
    words = concat_ws(" ", regexp_extract_all(lower("line"), lit(_PHRASE), 0))
    n_words = expr("octet_length(words) - octet_length(replace(words, ' ')) + 1")
    return (
        rows.select(
            *ROW_KEY, posexplode(F.split("row.text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(LINE_WORD))
        .select(struct(*ROW_KEY, "line_no").alias("place"), words.alias("words"))
        .groupBy("words")
        .agg(F.min("place").alias("first"), F.count("*").alias("n_lines"))
        .withColumns({"n_words": n_words, "form": monotonically_increasing_id()})
    )


def _allowed_edits(n_words: Column, matching: LineMatchConfig) -> Column:
    return floor(n_words * (1 - matching.min_similarity) + 1e-9).cast("int")


def _max_missing_shingles(n_words: Column, matching: LineMatchConfig) -> Column:
    """Return the maximum number of a form's shingles that can be missing from a similar form.

    A longer match is allowed more edits, but they change fewer shingles than its extra length adds.
    """
    return _allowed_edits(n_words * matching.shingle_words, matching)


def _n_keys(n_words: Column, matching: LineMatchConfig) -> Column:
    """Return a form's key count: allowed edits plus one, plus any extra keys that fit."""
    n_edits = _allowed_edits(n_words, matching)
    target_keys = n_edits + 1 + floor(n_words / _WORDS_PER_SPARE_KEY)
    max_keys = ceil(n_words / matching.shingle_words)
    return when(n_edits > 0, least(target_keys, max_keys)).otherwise(0)


def _with_limits(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    limits = {
        "n_spoilable": _max_missing_shingles,
        "n_edits": _allowed_edits,
        "n_keys": _n_keys,
    }
    return forms.withColumns(
        {name: fn(col("n_words"), matching) for name, fn in limits.items()}
    )


def _get_bucket_members(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the forms in each shared bucket and how many ``times`` each uses it as a key."""
    return build_shared_buckets(_with_limits(forms, matching), matching.shingle_words)


def _cluster_forms(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the cluster id (``group``) of each ``form`` that matches another form.

    The first pass compares forms only with their bucket's pivot, which clusters large sets of
    variants in linear time. The second compares only pairs that could still merge two clusters,
    so the result is identical to an all-pairs comparison.
    """
    forms = _with_limits(forms.drop("first"), matching)
    forms = save(filter_candidate_forms(forms, matching.shingle_words))
    members = save(_get_bucket_members(forms, matching))
    forms = save(forms.join(members.select("form").distinct(), "form", "semi"))
    sketches = hint_sort_merge(save(_build_sketches(forms)))
    pivot_pairs = _pair_with_pivots(members, sketches)
    clusters = connected_components(_verify(pivot_pairs, forms, matching))

    members = members.withColumn("group", col("form"))
    form_loads = forms.selectExpr("form AS group", "n_words AS load")
    members = save(relabel_nodes(members, "group", clusters, form_loads))
    candidates = _pair_across_groups(members, forms, sketches)
    merged = connected_components(
        contract_edges(save(_verify(candidates, forms, matching)), clusters)
    )
    return (
        relabel_nodes(clusters, "component", merged)
        .union(merged)
        .distinct()
        .toDF("form", "group")
    )


def _pair_with_pivots(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot, skipping small buckets.

    The pivot is the most frequent form; ties go to the largest share of keys in the bucket.
    """
    bucket_sizes = count_rows_by_key(members, ["bucket"])
    members = members.join(sketches, "form")
    share = expr("times / n_words AS share")
    pivot = F.max(struct("n_lines", share, "form", "n_words", "times", *_SKETCH)).alias(
        "other"
    )
    pivots = members.groupBy("bucket").agg(pivot, F.count("*").alias("n"))
    pivots = pivots.filter(col("n") > _SMALL_BUCKET).drop("n")
    return salted_join(
        members, pivots, ["bucket"], ["form"], "inner", ROWS_PER_SALT, bucket_sizes
    )


def _find_multi_group_buckets(members: DataFrame, *keys: str) -> DataFrame:
    """Return statistics for the buckets that contain cross-group candidate pairs.

    ``n_pairs`` counts pairs of a form keyed on the bucket and a member of another group. ``load``
    is the member count, ``n_rare_words`` their total rare words, and ``largest`` the largest group.
    ``mark`` is a signature that buckets with the same or nearly the same members usually share.
    """
    groups = members.groupBy(*keys, "group").agg(
        expr("count(*) AS n"),
        expr("double(count_if(times > 0)) AS n_holders"),
        expr("sum(n_edits + 1) AS n_rare_words"),
        *(
            expr(f"{agg}(hash(group, form)) AS {agg}_hash")
            for agg in ("min", "max", "sum")
        ),
    )
    hashes = f"min(min_hash), max(max_hash), if(sum(n) > {FREQUENT}, 0, sum(sum_hash))"
    buckets = groups.groupBy(*keys).agg(
        expr("sum(n) AS load"),
        expr("sum(n_holders) * sum(n) - sum(n_holders * n) AS n_pairs"),
        expr("sum(n_rare_words) AS n_rare_words"),
        expr("max(struct(n, group)).group AS largest"),
        expr(f"xxhash64({hashes}) AS mark"),
    )
    return buckets.filter("n_pairs > 0")


def _estimate_common_words(forms: DataFrame) -> dict[int, list[int]]:
    """Estimate the common words in ``forms`` and return their hashes, keyed by count per form.

    Forms are hashed into strata, and one is sampled from each, weighted by stratum size. The
    estimate affects only how many words are counted and pairs compared, never which forms match.
    """
    strata = forms.groupBy(pmod(xxhash64("words"), lit(_N_LOTS)))
    sample = strata.agg(
        expr("min_by(form, hash(words)) AS form"), expr("count(*) AS load")
    )
    counts = (
        forms.join(sample, "form")
        .select("form", "load", explode(_word_hashes()).alias("word"))
        .withColumn("repeat", _word_occurrence_number())
        .groupBy("word", "repeat")
        .agg(F.sum("load").alias("load"))
    )
    common = find_hot_keys(
        counts.filter(col("load") * _FORMS_PER_COMMON_WORD > forms.count()), 1
    )
    occurrences = common.groupBy("word").agg(F.max("repeat").alias("times"))
    return dict(occurrences.groupBy("times").agg(collect_list("word")).collect())


def _word_hashes() -> Column:
    return transform(F.split("words", " "), lambda word: xxhash64(word))


def _word_occurrence_number() -> Column:
    return row_number().over(Window.partitionBy("form", "word").orderBy("word"))


def _uncommon_word_hashes(common_words: dict[int, list[int]]) -> Column:
    """Return a form's word hashes, dropping each word up to its count in ``common_words``."""

    def common_count(word: Column) -> Column:
        cases = (when(word.isin(words), count) for count, words in common_words.items())
        return coalesce(*cases, lit(0))

    def drop_common(hashes: Column) -> Column:
        return F.filter(
            hashes, lambda word, i: get(hashes, i - common_count(word)) == word
        )

    return eval_once(sort_array(_word_hashes()), drop_common)


def _select_rarest_words(
    forms: DataFrame, common_words: dict[int, list[int]]
) -> DataFrame:
    """Select each form's ``n_edits + 1`` rarest words, treating repeats as distinct words.

    This is prefix filtering: each of two similar forms has at most ``n_edits`` words the other
    lacks, so their rarest shared word is selected for both. All common words map to the sentinel 0.
    ``common_words`` are dropped up front to avoid exploding a shared passage for every line.
    """
    words = forms.select(
        "form", "n_edits", explode(_uncommon_word_hashes(common_words)).alias("word")
    )
    words = save(words.withColumn("word", xxhash64("word", _word_occurrence_number())))
    counts = save(count_rows_by_key(words, ["word"]))
    is_common = col("load") * _FORMS_PER_COMMON_WORD > max(
        forms.count(), _FORMS_PER_COMMON_WORD
    )
    rare_counts = counts.filter(~is_common)
    words = words.join(
        broadcast(find_hot_keys(counts.filter(is_common), 1)), "word", "anti"
    )
    rare_words = attach(
        words, hint_sort_merge(rare_counts), ["word"], loads=rare_counts
    )
    sentinels = forms.selectExpr("form", "n_edits", "0L AS word", "NULL AS load")
    rank = row_number().over(
        Window.partitionBy("form").orderBy(asc_nulls_last("load"), "word")
    )
    ranked = rare_words.unionByName(sentinels).withColumn("rank", rank)
    return ranked.filter("rank <= n_edits + 1").select("form", "word")


def _split_skewed_buckets(
    members: DataFrame, skewed: DataFrame, forms: DataFrame
) -> DataFrame:
    """Split each ``skewed`` bucket into one sub-bucket per rare word if that yields fewer pairs.

    Its members take their sub-bucket's ``mark`` and ``largest`` group. Other buckets are unchanged.
    """
    skewed_members = members.filter("is_crowded")
    keys = ["bucket", "word"]
    forms = save(forms.join(skewed_members, "form", "semi"))
    words = _select_rarest_words(forms, _estimate_common_words(forms))
    sub_members = save(
        skewed_members.drop("largest", "mark").join(hint_sort_merge(words), "form")
    )
    sub_buckets = save(_find_multi_group_buckets(sub_members, *keys))
    deltas = skewed.select("bucket", "n_pairs").union(
        sub_buckets.selectExpr("bucket", "-n_pairs")
    )
    split_flags = save(
        deltas.groupBy("bucket").agg(expr("sum(n_pairs) > 0 AS is_split"))
    )

    def filter_buckets(df: DataFrame, condition: str) -> DataFrame:
        return attach(
            df,
            hint_sort_merge(split_flags.filter(condition).select("bucket")),
            ["bucket"],
        )

    signatures = filter_buckets(sub_buckets, "is_split").select(
        *keys, "largest", "mark"
    )
    split = attach(
        sub_members,
        hint_sort_merge(signatures),
        keys,
        loads=sub_buckets.select(*keys, "load"),
    )
    unsplit = members.filter("NOT is_crowded").unionByName(
        filter_buckets(skewed_members, "NOT is_split")
    )
    return unsplit.unionByName(split.drop("word"))


def _pair_across_groups(
    members: DataFrame, forms: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Generate each bucket's cross-group pairs whose longer form uses the bucket as a key.

    The ``other`` side excludes the bucket's largest group, so that group's members are neither
    joined to each other nor replicated across the tasks that process a salted bucket.
    """
    buckets = save(_find_multi_group_buckets(members, "bucket"))
    buckets = buckets.selectExpr(
        "*", f"n_pairs > {_PAIRS_PER_SPLIT_ROW} * n_rare_words AS is_crowded"
    )
    signatures = buckets.select("bucket", "largest", "mark", "is_crowded")
    bucket_sizes = count_rows_by_key(members, ["bucket"])
    members = salted_join(
        members, signatures, ["bucket"], ["form"], "inner", ROWS_PER_SALT, bucket_sizes
    )
    skewed = buckets.filter("is_crowded")
    if not skewed.isEmpty():
        members = _split_skewed_buckets(save(members), skewed, forms)
    merged_bucket = expr("xxhash64(mark, largest) bucket")
    in_largest = expr("group = largest AS inside")
    members = save(
        members.groupBy(merged_bucket, in_largest, "form", "group")
        .agg(F.sum("times").alias("times"))
        .join(sketches, "form")
    )
    left_roles = expr(
        "explode(if(inside AND times > 0, array(false, true), array(false)))"
    )
    right_roles = expr(
        "explode(if(times > 0, array(false, true), array(true))) AS is_longer"
    )
    other = struct("form", "n_words", "times", "group", *_SKETCH).alias("other")
    pairs = salted_join(
        members.withColumn("is_longer", left_roles),
        members.filter("NOT inside").select("bucket", right_roles, other),
        ["bucket", "is_longer"],
        ["form"],
        rows_per_task=ROWS_PER_FAN_OUT_TASK,
    )
    return pairs.filter("group != other.group").filter(
        col("is_longer") != _other_is_longer()
    )


def _other_is_longer() -> Column:
    """Check whether ``other`` is the longer form; ties go to the higher form id."""
    return expr(
        "n_words < other.n_words OR n_words = other.n_words AND form < other.form"
    )


def _build_sketches(forms: DataFrame) -> DataFrame:
    """Build two bitmaps per ``form``: one with a bit set for each word, and one of its heavy bits.

    ``weight`` is the minimum number of the form's words that hash to any heavy bit.
    """
    form_cols = ["form", "n_words", "n_lines"]
    counts = (
        forms.repartition("form")
        .select(*form_cols, explode(F.split("words", " ")).alias("word"))
        .groupBy(*form_cols, expr(f"pmod(hash(word), {64 * len(_PARTS)}) AS bit"))
        .count()
    )
    is_heavy = f"count > 1 AND count * {_WORDS_PER_HEAVY_WORD} >= n_words"
    bitmap_exprs = [
        f"bit_or(if({is_set} AND bit div 64 = {i}, shiftleft(1L, bit % 64), 0)) AS {bitmap}{i}"
        for bitmap, is_set in (("bits", "true"), ("heavy", is_heavy))
        for i in _PARTS
    ]
    weight = f"coalesce(min(if({is_heavy}, count, NULL)), 0) AS weight"
    return counts.groupBy(form_cols).agg(*map(expr, [*bitmap_exprs, weight]))


def _passes_sketch_filter(matching: LineMatchConfig) -> Column:
    """Check that the sketches' lower bound on edit distance is within the allowed edits.

    There are no false negatives: each word whose bit is set in only one form requires an edit.
    """
    max_edits = _allowed_edits(greatest("n_words", "other.n_words"), matching)

    def min_edits(this: str, other: str) -> Column:
        missing_bits, missing_heavy_bits = (
            " + ".join(
                f"bit_count({this}{bitmap}{i} & ~{other}bits{i})" for i in _PARTS
            )
            for bitmap in ("bits", "heavy")
        )
        heavy_words = f"({missing_heavy_bits}) * {this}weight"
        n_inserted = f"greatest({other}n_words - {this}n_words, 0)"
        return expr(f"greatest({missing_bits}, {heavy_words}) + {n_inserted}")

    return greatest(min_edits("", "other."), min_edits("other.", "")) <= max_edits


def _verify(met: DataFrame, forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the distinct (``form``, ``other``) candidates that meet the similarity threshold."""
    pairs = save(
        _filter_candidate_pairs(met.filter(_passes_sketch_filter(matching)), matching)
    )
    form_words = forms.select("form", "words")
    candidate_ids = pairs.selectExpr("explode(array(form, other)) AS form").distinct()
    form_words = save(form_words.join(candidate_ids, "form", "semi"))
    compared = attach(
        attach(
            _repartition_pairs(pairs),
            form_words,
            ["form"],
            loads=count_rows_by_key(pairs, ["form"]),
        ),
        form_words.toDF("other", "other_words"),
        ["other"],
        loads=count_rows_by_key(pairs, ["other"]),
    )
    word_arrays = array(F.split("words", " "), F.split("other_words", " "))
    is_similar = eval_once(
        word_arrays,
        lambda pair: _is_within_edit_distance(pair[0], pair[1], col("max_edits")),
    )
    compared = with_pushdown_barrier(compared, "is_similar", is_similar)
    return compared.filter("is_similar").select("form", "other")


def _is_within_edit_distance(words: Column, other: Column, max_edits: Column) -> Column:
    """Check if two word arrays are within ``max_edits``. Cheap bounds decide most pairs."""
    n_inserted = greatest(F.size(other) - F.size(words), lit(0))

    def passes_lower_bound(missing: Column) -> Column:
        occurrences = F.filter(words, lambda word: array_contains(missing, word))
        max_missing = max_edits - n_inserted
        return (F.size(missing) <= max_missing) & (F.size(occurrences) <= max_missing)

    upper_bound = F.size(array_remove(zip_with(words, other, Column.eqNullSafe), True))
    exact_check = eval_once(
        _trim_and_encode_words(words, other),
        lambda encoded: call_function("levenshtein", encoded[0], encoded[1], max_edits)
        >= 0,
    )
    return eval_once(array_except(words, other), passes_lower_bound) & (
        (upper_bound <= max_edits) | exact_check
    )


def _filter_candidate_pairs(met: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Keep the candidate pairs that pass the length filter and share enough keys to match."""
    max_length = col("longer")
    min_shared = greatest(_n_keys(max_length, matching) - col("max_edits"), lit(1))
    return (
        met.withColumn("longer", greatest("n_words", "other.n_words"))
        .withColumn("max_edits", _allowed_edits(max_length, matching))
        .withColumn("times", greatest("times", "other.times"))
        .filter(
            "times > 0 AND form != other.form AND abs(n_words - other.n_words) <= max_edits"
        )
        .selectExpr(
            "least(form, other.form) AS form",
            "greatest(form, other.form) AS other",
            "times",
            "longer",
            "max_edits",
        )
        .groupBy("form", "other", "longer", "max_edits")
        .agg(F.sum("times").alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
        .select("form", "other", "max_edits")
    )


def _repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Increase parallelism: pairs are costly to compare, but their small files yield few tasks."""
    return pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, *pairs.columns
    )


def _trim_and_encode_words(words: Column, other: Column) -> Column:
    """Strip two word arrays' common prefix and suffix, and encode each word as one character.

    The resulting strings have the same edit distance as the arrays but are far cheaper to compare.
    Words are only compared across the arrays, so all those absent from the first share a character.
    """

    def strip_common_prefix(pair: Column) -> Column:
        is_equal = zip_with(pair[0], pair[1], Column.eqNullSafe)
        start = array_position(array_append(is_equal, False), False).cast("int")
        return eval_once(
            start, lambda pos: transform(pair, lambda x: F.slice(x, pos, F.size(x)))
        )

    def encode_words(word_array: Column, vocab: Column) -> Column:
        code_points = transform(
            word_array, lambda word: array_position(vocab, word) + 2**16
        )
        hex_codes = transform(code_points, lambda point: lpad(F.hex(point), 8, "0"))
        return decode(unhex(array_join(hex_codes, "")), "UTF-32")

    def encode_pair(pair: Column) -> Column:
        distinct = array_distinct(pair[0])
        return eval_once(
            distinct, lambda vocab: transform(pair, lambda x: encode_words(x, vocab))
        )

    tails = eval_once(array(words, other), strip_common_prefix)
    trimmed = eval_once(
        transform(tails, lambda tail: reverse(tail)), strip_common_prefix
    )
    return eval_once(trimmed, encode_pair)


def _select_lines_to_keep(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each row's ``kept`` line numbers: those that are the first of their cluster."""
    return (
        forms.join(_cluster_forms(forms, matching), "form", "left")
        .groupBy(coalesce("group", "form"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
        .groupBy(ROW_KEY)
        .agg(collect_list("line_no").alias("kept"))
    )


def _drop_duplicate_lines(rows: DataFrame) -> DataFrame:
    def filter_lines(lines: Column) -> Column:
        indices = sequence(lit(0), array_size(lines) - 1)
        to_keep = coalesce(when(col("repeat") == 1, col("kept")), array())
        to_drop = F.filter(
            array_except(indices, to_keep), lambda i: lines[i].rlike(LINE_WORD)
        )
        remaining = transform(array_except(indices, to_drop), lambda i: lines[i])
        return struct(array_size(lines).alias("n_before"), remaining.alias("left"))

    rows = rows.withColumn("repeat", _row_occurrence_number())
    rows = with_pushdown_barrier(
        rows, "lines", eval_once(F.split("row.text", "\n"), filter_lines)
    )
    return unwrap_rows(
        rows,
        text=array_join("lines.left", "\n"),
        n_lines=expr("bigint(coalesce(lines.n_before, 0))"),
        n_removed=expr("bigint(coalesce(lines.n_before - array_size(lines.left), 0))"),
    )


def _row_occurrence_number() -> Column:
    return row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY[0]))
