"""Near-duplicate document detection with SimHash and multi-index hashing.

Based on Norouzi et al. 2012, "Fast Search in Hamming Space with Multi-Index Hashing": each
fingerprint segment has a hash table, a query probes a small Hamming ball in every table, and the
candidates are verified on all 64 bits. Identical fingerprints are queried only once.
"""

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    posexplode_outer,
    struct,
    translate,
    when,
    xxhash64,
)

from roadflow.llm.documents import (
    ROW_KEY,
    wrap_with_row_key,
    unwrap_rows,
    ngram_text,
    word_ngrams,
    split_words,
)
from roadflow.llm.simhash import bit_blocks, probe_buckets, simhash_agg, mask_of
from roadflow.llm.steps import attach, connected_components, relabel_nodes, save
from roadflow.operators.graph import compute_component_labels


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, n_segments: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    A fingerprint bit is 1 if it is set in the XXH64 hash of over half the text's word shingles,
    after ASCII lower-casing. Documents match if their Hamming distance is at most ``max_bits``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.

    A text shorter than ``shingle_words`` is one shingle. A text with no words has fingerprint 0 and
    is matched normally. Duplicate rows are preserved. ``n_segments`` affects only performance.
    """
    rows = wrap_with_row_key(docs.select("doc_id", "text"))
    members = save(_assign_components(rows, shingle_words, max_bits, n_segments))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = attach(members, component_ids, ["component"])
    expanded = labeled.withColumn("repeat", expr("explode(sequence(1, n_rows))"))
    return expanded.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, n_segments: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` component.

    The row with the smallest id is kept; ties are broken by row hash.
    """
    rows = wrap_with_row_key(docs)
    members = _assign_components(rows, shingle_words, max_bits, n_segments)
    min_keys = members.groupBy("component").agg(F.min(struct(*ROW_KEY)).alias("first"))
    return unwrap_rows(
        rows.join(min_keys.select("first.*"), ROW_KEY, "semi").dropDuplicates(ROW_KEY)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int, n_segments: int
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_bits``."""
    segments = bit_blocks(n_segments)
    # Pigeonhole principle: if every segment exceeded its radius, the total would exceed max_bits.
    radius, remainder = divmod(max_bits, n_segments)
    probe_masks = [
        (mask_of(segment), mask_of(flipped))
        for i, segment in enumerate(segments)
        for n_flips in range(radius + (i <= remainder))
        for flipped in combinations(segment, n_flips)
    ]
    masks_sql = ", ".join(
        f"struct({mask}L AS mask, {flips}L AS flips)" for mask, flips in probe_masks
    )
    # Matches are symmetric, so probe only from the fingerprint with the greater segment value.
    probes = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"inline(array({masks_sql}))")
        .withColumn("probed", expr("(fingerprint ^ flips) & mask"))
        .filter("probed <= fingerprint & mask")
        .selectExpr("xxhash64(mask, probed) AS bucket", "fingerprint", "flips")
    )
    matches = probe_buckets(probes, probes.filter("flips = 0"), max_bits)
    return matches.mapInArrow(_reduce_to_spanning_edges, "node long, other long")


def _assign_components(
    rows: DataFrame, shingle_words: int, max_bits: int, n_segments: int
) -> DataFrame:
    """Compute each distinct row's ``fingerprint``, ``component`` and row count (``n_rows``)."""
    words = split_words(translate("row.text", ascii_uppercase, ascii_lowercase))
    shingles = posexplode_outer(word_ngrams(col("words"), shingle_words)).alias(
        "at", "window"
    )
    shingle_hash = xxhash64(ngram_text(col("window"), shingle_words))
    fingerprints = save(
        rows.select(*ROW_KEY, "row.doc_id", words.alias("words"))
        .select(*ROW_KEY, "doc_id", shingles)
        .withColumn("hash", when(col("at").isNotNull(), shingle_hash))
        .groupBy(*ROW_KEY, "doc_id")
        .agg(
            simhash_agg("hash").alias("fingerprint"),
            expr("count_if(coalesce(at, 0) = 0) AS n_rows"),
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_bits, n_segments)
    )
    return relabel_nodes(
        fingerprints.withColumn("component", col("fingerprint")),
        "component",
        components,
    )


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of verified matches to one edge per fingerprint before the shuffle."""
    for batch in filter(len, batches):
        queries = batch["fingerprint"].take(pc.list_parent_indices(batch["near"]))
        endpoints = np.concatenate([queries, batch["near"].flatten()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = compute_component_labels(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})
