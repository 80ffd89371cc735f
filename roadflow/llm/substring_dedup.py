"""Exact substring deduplication with a suffix array that is sharded across the cluster.

Suffixes are partitioned by the anchor of their first window (see ``text_blocks``), so all suffixes
that start with the same window land in one shard, and no global sort is needed:

1. Documents are hash-partitioned into blocks of bounded size. Anchors are counted per block and
   aggregated to find those that occur more than once in the corpus. Only their windows can repeat.
2. The fragments around those anchors are shuffled by anchor. Hot anchors are split into single
   windows first, so every shard has a bounded amount of distinct text.
3. Each shard sorts its suffixes with the difference-cover algorithm (see the ``suffix_array``
   module) and compares adjacent prefixes to find the first document that contains each window.
4. The duplicate ranges are shuffled back to their blocks and removed from the documents.

Anchor hashes are only used for routing. Windows are compared byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, sha2, unhex, xxhash64

from roadflow.llm.documents import MAX_ID, sort_id, coalesce_text
from roadflow.llm.steps import save
from roadflow.llm.suffix_array import find_min_owners
from roadflow.llm.text_blocks import Runs, TextBlock, max_fragment_windows

BLOCK_BYTES = 2 * 2**20
SHARD_BYTES = 2**17
CROWDED_ANCHOR_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_BUCKET = 4

_ANCHORS = "block long, bucket long, marks array<int>, counts array<int>"
_FRAGMENTS = "anchor long, data binary, id long, block long, fragment long"
_VERDICTS = "block long, fragment long, start long, end long"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of ``min_bytes`` UTF-8 bytes that also occur in a lower-id document.

    Returns each row's ``doc_id``, its ``n_bytes``, the maximal ``removed`` byte ranges (end
    exclusive) and the ``kept`` bytes, which are binary because a removal may split a character.

    Substrings are matched against the original input and never span documents. Repeats within one
    document, or between rows with the same id, are kept, so duplicate rows get identical results.
    Null ids sort last. A task holds one block at a time, which is at least one whole document.
    """
    if not 16 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 16 to 1000")
    data = coalesce_text().cast("binary")
    n_bytes = docs.select(F.sum(length(data) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    n_blocks = max(
        n_bytes // BLOCK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    texts = docs.select(
        pmod(xxhash64(data, sort_id()), lit(n_blocks)).alias("block"),
        xxhash64(sort_id(), data).alias("key"),
        col("doc_id").cast("long"),
        sort_id().alias("id"),
        data.alias("data"),
    )
    worker = _SubstringDedupWorker(
        min_bytes, n_buckets=n_blocks // _BLOCKS_PER_BUCKET + 1
    )

    def apply_per_block(side_input: DataFrame, func, schema: str) -> DataFrame:
        """Apply ``func`` to the texts and ``side_input``, cogrouped by block.

        All three calls reuse the same shuffle of the texts.
        """
        blocks, side_input = (
            df.toDF(*df.columns).groupBy("block") for df in (texts, side_input)
        )
        return blocks.cogroup(side_input).applyInArrow(
            lambda left, right: func(left, right), schema
        )

    exact_duplicates = _find_exact_duplicates(texts.filter(length("data") >= min_bytes))
    anchors = apply_per_block(exact_duplicates, worker.count_anchors, _ANCHORS)
    repeated = anchors.groupBy("bucket").applyInArrow(_find_repeated_anchors, _ANCHORS)
    matches = (
        apply_per_block(repeated, worker.list_fragments, _FRAGMENTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(worker.judge_fragments, _VERDICTS)
    )
    side_input = matches.unionByName(repeated, True).unionByName(exact_duplicates, True)
    return apply_per_block(side_input, worker.cut_documents, _RESULT)


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier texts, which would add nothing to the suffix array."""
    digests = save(
        texts.select("block", "key", "id", unhex(sha2("data", 256)).alias("digest"))
    )
    id_bounds = digests.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicated = save(id_bounds.filter("first < last"))
    return (
        digests.join(duplicated, "digest")
        .filter("id > first")
        .selectExpr("block", "key AS copy")
    )


def _find_repeated_anchors(lists: pa.Table) -> pa.Table:
    """Filter one bucket's per-block anchor lists to the repeated anchors, with total counts."""
    hashes, counts = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("marks", "counts")
    )
    _, codes = np.unique(hashes, return_inverse=True)
    totals = np.bincount(codes, counts).clip(max=2**31 - 1).astype(np.int32)[codes]
    repeated = np.flatnonzero(totals > 1)
    ends = np.searchsorted(repeated, np.cumsum(pc.list_value_length(lists["marks"])))
    hashes = _to_list_array(hashes[repeated], ends)
    counts = _to_list_array(totals[repeated], ends)
    return pa.table(
        [lists["block"], lists["bucket"], hashes, counts], names=lists.column_names
    )


@dataclass(frozen=True)
class _SubstringDedupWorker:
    """Executor-side steps of the deduplication.

    Anchors are shuffled as one of ``n_buckets`` buckets plus a 32-bit hash within it (``marks``).
    """

    window: int
    n_buckets: int

    def count_anchors(self, docs: pa.Table, exact_duplicates: pa.Table) -> pa.Table:
        originals = docs.filter(
            pc.invert(pc.is_in(docs["key"], exact_duplicates["copy"]))
        )
        runs = TextBlock(originals, self.window).runs()
        addresses, counts = np.unique(self._address(runs.anchor), return_counts=True)
        buckets, sizes = np.unique(addresses >> 32, return_counts=True)
        columns = {
            "block": np.full(len(buckets), docs["block"][0].as_py()),
            "bucket": buckets,
            "marks": _to_list_array(addresses.astype(np.int32), np.cumsum(sizes)),
            "counts": _to_list_array(counts.astype(np.int32), np.cumsum(sizes)),
        }
        return pa.table(columns)

    def list_fragments(self, docs: pa.Table, repeated: pa.Table) -> pa.Table:
        """Return a block's distinct fragments, each with its minimum document id in the block."""
        runs, codes, fragments, ids = self._occurrences(
            TextBlock(docs, self.window), repeated
        )
        anchors = np.empty(len(fragments), np.int64)
        anchors[codes] = runs.anchor
        columns = {
            "anchor": anchors,
            "data": fragments.cast(pa.binary()),
            "id": _min_id_by_code(ids, codes, len(fragments)),
            "block": np.full(len(fragments), docs["block"][0].as_py()),
            "fragment": np.arange(len(fragments)),
        }
        return pa.table(columns)

    def judge_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the byte range covered by duplicate windows in each fragment.

        A fragment's windows overlap, so they always form a single range.
        """
        for shard in _rebatch_by_anchor(batches, SHARD_BYTES // self._widest_fragment):
            encoded = shard["data"].dictionary_encode()
            ids = shard["id"].to_numpy()
            codes = encoded.indices.to_numpy()
            texts = encoded.dictionary
            data = np.frombuffer(b"\0".join([*texts.to_pylist(), b""]), np.uint8)
            sizes = pc.binary_length(texts).to_numpy()
            ends = np.cumsum(sizes + 1) - 1
            min_ids = find_min_owners(
                data, ends, _min_id_by_code(ids, codes, len(texts)), self.window
            )

            offsets = np.arange(max_fragment_windows(self.window))
            is_duplicate = min_ids[(ends - sizes)[codes, None] + offsets] < ids[:, None]
            columns = {
                "block": shard["block"],
                "fragment": shard["fragment"],
                "start": is_duplicate.argmax(axis=1),
                "end": (is_duplicate * offsets).max(axis=1) + self.window,
            }
            yield pa.record_batch(columns).filter(is_duplicate.any(axis=1))

    def cut_documents(self, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        block = TextBlock(docs, self.window)
        is_removed = self._removed_bytes(block, side_input)
        start, end = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
        doc_start = block.starts[block.document_at(start)]
        spans = pa.StructArray.from_arrays(
            [start - doc_start, end - doc_start], ["start", "end"]
        )
        doc_slices = map(slice, block.starts, block.ends)
        columns = {
            "doc_id": block.docs["doc_id"],
            "n_bytes": block.ends - block.starts,
            "removed": _to_list_array(spans, np.searchsorted(start, block.ends)),
            "kept": [block.data[doc][~is_removed[doc]].tobytes() for doc in doc_slices],
        }
        return pa.table(columns)

    def _removed_bytes(self, block: TextBlock, side_input: pa.Table) -> np.ndarray:
        repeated = side_input.select(["bucket", "marks", "counts"]).drop_null()
        matches = side_input.select(["fragment", "start", "end"]).drop_null()
        runs, codes, fragments, ids = self._occurrences(block, repeated)
        ranges = np.zeros((2, len(fragments)), np.int64)
        ranges[:, matches["fragment"].to_numpy()] = matches["start"], matches["end"]

        # A matched range applies to the block's first document that contains the fragment. In later
        # documents the whole fragment is removed.
        is_later = ids > _min_id_by_code(ids, codes, len(fragments))[codes]
        start = runs.start + np.where(is_later, 0, ranges[0, codes])
        end = runs.start + np.where(
            is_later, runs.n_windows + self.window - 1, ranges[1, codes]
        )
        is_exact_duplicate = pc.is_in(block.docs["key"], side_input["copy"]).to_numpy()
        coverage = np.zeros(len(block.data), np.int32)
        np.add.at(
            coverage, np.append(start, block.starts[is_exact_duplicate]), np.int32(1)
        )
        np.add.at(
            coverage, np.append(end, block.ends[is_exact_duplicate]), np.int32(-1)
        )
        return np.cumsum(coverage, out=coverage) > 0

    def _occurrences(self, block: TextBlock, repeated: pa.Table):
        """Return repeated-anchor runs, their codes, the fragment dictionary and their doc ids."""
        hashes, counts = (
            pc.list_flatten(repeated[name]).to_numpy() for name in ("marks", "counts")
        )
        buckets = np.repeat(
            repeated["bucket"].to_numpy(), pc.list_value_length(repeated["marks"])
        )
        addresses = pa.array(buckets << 32 | hashes.view(np.uint32))
        runs = block.runs()
        anchor_indices = (
            pc.index_in(self._address(runs.anchor), addresses).fill_null(-1).to_numpy()
        )
        n_occurrences = np.append(counts, 1)[anchor_indices]

        is_hot = n_occurrences > CROWDED_ANCHOR_BYTES // self._widest_fragment
        unsplit_runs = runs.take((n_occurrences > 1) & ~is_hot)
        runs = Runs(
            *map(np.append, unsplit_runs, block.single_windows(runs.take(is_hot)))
        )
        encoded = block.fragments(runs).dictionary_encode()
        ids = block.docs["id"].to_numpy()[block.document_at(runs.start)]
        return runs, encoded.indices.to_numpy(), encoded.dictionary, ids

    def _address(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors >> 32) % self.n_buckets << 32 | anchors & 0xFFFFFFFF

    @property
    def _widest_fragment(self) -> int:
        return self.window + max_fragment_windows(self.window)


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted rows into batches of ``n_rows``, extended so no anchor is split."""
    buffer, n_buffered, last_anchor = [], 0, None
    for batch in batches:
        while len(batch):
            anchors = batch["anchor"].to_numpy()
            if n_buffered < n_rows:
                last_anchor = anchors[min(n_rows - n_buffered, len(batch)) - 1]
            split_index = int(np.searchsorted(anchors, last_anchor, side="right"))
            buffer.append(batch[:split_index])
            batch = batch[split_index:]
            n_buffered = n_buffered + split_index
            if len(batch):
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _min_id_by_code(ids: np.ndarray, codes: np.ndarray, n_codes: int) -> np.ndarray:
    min_ids = np.full(n_codes, MAX_ID)
    np.minimum.at(min_ids, codes, ids)
    return min_ids


def _to_list_array(values, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)
