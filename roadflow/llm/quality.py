"""Quality filtering: counting rules, and a likelihood ratio against trusted documents.

Words, word pairs and word endings are hashed into buckets. One multinomial over the buckets
describes the trusted documents and one the raw corpus (Xie et al. 2023, "Data Selection for
Language Models via Importance Resampling"). A document's score is its log-likelihood ratio per
n-gram. Only built-in functions are used, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadflow.functions.columns import with_pushdown_barrier
from roadflow.llm.documents import (
    WORD_PATTERN,
    wrap_with_row_key,
    eval_once,
    coalesce_text,
    unwrap_rows,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet, and how the two multinomials are estimated.

    A score of 0 means that a text is as likely in the raw corpus as among trusted documents. Good
    text scatters around it where the corpus is mostly good, so ``min_score`` lies a little below.
    ``smoothing`` n-grams are added to each bucket, so that thin evidence weighs little. The trusted
    multinomial is fitted on at most ``max_trusted`` labelled ids, picked by hash; the raw one
    counts every document.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.3
    n_buckets: int = 2**15
    smoothing: float = 5.0
    max_trusted: int = 250_000


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``COUNTS``, ``base_failed``, ``kept`` and ``score`` to every row of ``docs``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in three-word windows that the text has more than once. ``base_failed`` marks texts
    that are too short or too repetitive, and ``kept`` the others that reach ``min_score``.

    A text without words has zero counts and score. Without trusted documents every score is 0, so
    the counting rules alone decide. A null id is never trusted. Repeated rows all count, and get
    the same verdict.
    """
    log_ratios = fit_log_ratios(docs, trusted_ids, rules)
    text = coalesce_text("row.text")
    measures = eval_once(
        split_words(text), lambda words: _compute_metrics(text, words, log_ratios)
    )
    rows = with_pushdown_barrier(wrap_with_row_key(docs), "measured", measures)

    counts = {name: col("measured")[name].cast("long") for name in COUNT_COLUMNS}
    failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    score = col("measured.score")
    kept = ~failed & (score >= rules.min_score)
    return unwrap_rows(rows, **counts, base_failed=failed, kept=kept, score=score)


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> list[float]:
    """For each bucket, the log of its trusted probability over its raw probability."""
    sample = trusted_ids.select("doc_id").distinct().orderBy(xxhash64("doc_id"))
    sample = sample.limit(rules.max_trusted).withColumn("is_trusted", lit(True))
    texts = docs.select("doc_id", split_words().alias("words"))
    pairs = arrays_zip(
        col("words").alias("word"), _next_words(col("words")).alias("next")
    )
    buckets = array(*_hash_features(col("word"), col("next"), rules.n_buckets))
    counts = (
        texts.join(broadcast(sample), "doc_id", "left")
        .select("is_trusted", inline_outer(pairs))
        .filter("word IS NOT NULL")
        .select("is_trusted", explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(count("is_trusted").alias("trusted"), count("*").alias("raw"))
    )
    all_buckets = Window.partitionBy()
    expected = col("raw") * (
        F.sum("trusted").over(all_buckets) / F.sum("raw").over(all_buckets)
    )
    log_ratio = log((col("trusted") + rules.smoothing) / (expected + rules.smoothing))
    seen = dict(counts.select("bucket", F.round(log_ratio, 4)).collect())
    return [seen.get(bucket, 0.0) for bucket in range(rules.n_buckets)]


def _compute_metrics(text: Column, words: Column, log_ratios: list[float]) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        eval_once(lines, lambda each: size(each) - _count_distinct(each)).alias(
            "n_dup_lines"
        ),
        when(size(words) > 3, _count_repeated_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
        _mean_log_ratio(words, log_ratios).alias("score"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash puts repeats side by side, which stays fast on long texts."""

    def window_at(at: Column) -> Column:
        gram = xxhash64(words[at], words[at + 1], words[at + 2])
        return struct(gram.alias("gram"), at.alias("at"))

    def n_covered(windows: Column) -> Column:
        def is_repeated(window: Column, rank: Column) -> Column:
            below = get(windows, rank - 1)
            above = get(windows, rank + 1)
            return (window["gram"] == below["gram"]) | (window["gram"] == above["gram"])

        starts = F.filter(windows, is_repeated)["at"]
        return _count_distinct(
            flatten(transform(starts, lambda at: sequence(at, at + 2)))
        )

    windows = transform(sequence(lit(0), size(words) - 3), window_at)
    return eval_once(sort_array(windows), n_covered)


def _mean_log_ratio(words: Column, log_ratios: list[float]) -> Column:
    # One string is far quicker to plan than thousands of literals; it is folded to a constant.
    table = split(lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")

    def evidence(word: Column, following: Column) -> Column:
        single, pair, ending = _hash_features(word, following, len(log_ratios))
        return table[single] + table[pair] + table[ending]

    by_word = zip_with(words, _next_words(words), evidence)
    total = aggregate(by_word, lit(0.0), lambda so_far, more: so_far + more)
    return total / greatest(3.0 * size(words), lit(1.0))


def _hash_features(word: Column, following: Column, n_buckets: int) -> list[Column]:
    """The buckets of a word, of its pair with the next one or the text's end, and of its ending.

    Junk such as ``buy***`` makes every word a rare one, which tells little; its ending is common.
    """
    ending = substring(word.cast("binary"), -2, 2)
    grams = xxhash64(word), xxhash64(lit(2), word, following), xxhash64(lit(3), ending)
    return [pmod(gram, lit(n_buckets)).cast("int") for gram in grams]


def _next_words(words: Column) -> Column:
    return F.slice(words, 2, size(words))


def _count_distinct(values: Column) -> Column:
    return size(array_distinct(values))
