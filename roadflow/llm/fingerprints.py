"""Weighted SimHash fingerprints, and the search for all those within a few bits of each other.

After Charikar 2002 and Manku et al. 2007, "Detecting Near-Duplicates for Web Crawling". Only
built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from roadflow.functions.columns import ColumnOrName
from roadflow.llm.documents import ngram_text, word_ngrams, split_words
from roadflow.llm.simhash import (
    N_BITS,
    hamming_distance,
    probe_buckets,
    simhash_agg,
    table_buckets,
)

MAX_TERM_WEIGHT = 16


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), term_words: int = 2
) -> DataFrame:
    """The columns ``keep`` and a 64-bit ``fingerprint`` for every row of ``docs``.

    Terms are ``term_words`` successive lower-cased words. Each occurrence votes with the term's
    length in bytes, up to ``MAX_TERM_WEIGHT``: short terms are the common ones, and unlike corpus
    frequencies, lengths keep fingerprints comparable between corpora.

    A fingerprint depends on the text alone. A text without words has the fingerprint 0, a tied
    vote gives a 0 bit, and repeated rows stay repeated.
    """
    texts = docs.select(
        struct(*keep).alias("kept"),
        xxhash64("text").alias("text_hash"),
        split_words(lower("text")).alias("words"),
    )
    keys = [col("kept")[name].alias(f"key{at}") for at, name in enumerate(keep)]
    term = ngram_text(col("window"), term_words)
    windows = posexplode_outer(word_ngrams(col("words"), term_words)).alias(
        "at", "window"
    )
    votes = texts.select(*keys, "text_hash", windows).withColumns(
        {
            "hash": xxhash64(term),
            "weight": least(octet_length(term), lit(MAX_TERM_WEIGHT)),
        }
    )
    key_names = votes.columns[: len(keep)]
    prints = votes.groupBy(*key_names, "text_hash").agg(
        simhash_agg("hash", "weight").alias("fingerprint"),
        expr("count_if(coalesce(at, 0) = 0) AS n_rows"),
    )
    each_row = prints.withColumn("repeat", expr("explode(sequence(1, n_rows))"))
    return each_row.select(*key_names, "fingerprint").toDF(*keep, "fingerprint")


def hamming_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The share of bits on which two fingerprints agree: about a half for unrelated texts."""
    return 1 - hamming_distance(one, other) / N_BITS


def find_near_fingerprints(
    prints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Each distinct ``fingerprint`` that has others within ``radius`` bits, with all as ``near``.

    Copies are searched for once, so no list outgrows the Hamming ball, and null fingerprints are
    ignored. More blocks make more tables with emptier buckets; the result is the same. ``prints``
    is read several times, so it should be a stored table.
    """
    distinct = prints.select("fingerprint").dropna().distinct()
    buckets = table_buckets("fingerprint", radius, n_blocks)
    tables = distinct.withColumn("bucket", explode(buckets))
    found = probe_buckets(tables, tables, radius, min_entries=2)
    near = sort_array(array_distinct(flatten(collect_list("near"))))
    return found.groupBy("fingerprint").agg(near.alias("near"))
