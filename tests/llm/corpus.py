"""Synthetic documents for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit

from roadflow.sources.tables import table_path
from tests.support import data_dir, make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id variant words window hash weight fingerprint component form group lines repeat surplus "
    "measured score kept block key data found spans size position before length start stowed a.b"
).split()


def generate_text(seed, n_words):
    """Generate synthetic words mixed with stop words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tor sü ba del ñi ost ver an qu é zi pal".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows with nulls, blank and very long texts, duplicates, and texts sharing an ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c\n"),
        (903, "One"),
        (904, "Ünï \U0001f600\u00a0x \x00"),
        (905, generate_text("long", 30_000)),
        *[(906, generate_text("twice", 60))] * 2,
        (907, generate_text("tie a", 60)),
        (907, generate_text("tie b", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def make_documents_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return make_df(spark, rows, schema).repartition(3).select("*", *extra_columns)


def sample(name, scale="sf0.01"):
    return pq.read_table(table_path(data_dir(scale), name)).to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(weighted_terms):
    """Compute the signed 64-bit SimHash fingerprint of (term, weight) pairs."""
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), weight)
        for term, weight in weighted_terms
    ]
    bits = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(items, has_edge):
    """Map each item to its connected component by testing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for left in components:
        for right in components:
            if right not in components[left] and has_edge(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order but counting duplicates."""
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
