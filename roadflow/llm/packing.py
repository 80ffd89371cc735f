"""Hierarchical packing of tokenized documents into context windows of several sizes.

Based on Yao et al. 2025, "Hierarchical Balance Packing". Documents are tokenized once and split at
the largest window size. Pieces are assigned to tiers by length and packed using ``window_plan``,
which needs only each piece's rank among pieces of equal length. Token ids are shuffled only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    when,
    xxhash64,
)

from roadflow.llm.documents import coalesce_text
from roadflow.llm.steps import save, setting, with_prefix_sum
from roadflow.llm.tokens import Vocabulary
from roadflow.llm.window_plan import Slot, plan_slots

# Executors buffer Arrow batches off-heap, and tokenizing uses many times the batch size in memory.
TEXT_BYTES_PER_BATCH = 3 * 2**20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_PHASES = 100
_PIECES = "doc_id long, variant long, phase long, doc_tokens long, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingLayout:
    """Context window sizes, end-of-document token id, and number of tokens per training step."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 2**17

    def __post_init__(self):
        if (
            not self.tiers
            or min(self.tiers) < 1
            or any(self.step_tokens % n for n in self.tiers)
        ):
            raise ValueError("every tier must divide step_tokens")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: PackingLayout = PackingLayout(),
    phase: Column | int = 0,
) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning one row per document piece.

    Every token is in exactly one piece. A piece holds ``length`` of its document's ``doc_tokens``
    tokens, beginning at ``start``, and is placed at ``offset`` in ``sequence_id``, a window of
    ``tier`` tokens. All sequences but one are full. ``ids`` are little-endian uint16 if the
    vocabulary fits, otherwise uint32. Sequences in a ``step_id`` share a tier, have similar cost,
    and total ``step_tokens`` except in each tier's last step. Sequence and step ids are unique but
    not consecutive.

    To preserve a curriculum, give each document a training ``phase`` in ``[0, MAX_PHASES)``; null
    is treated as 0 and other values raise an error. Sequences and steps then hold pieces of a
    single phase, except at phase boundaries, and are trained on in ``phase`` order.

    Empty or null text yields only the end token, and duplicate rows are packed separately. Special
    tokens in the text are encoded to their ids. The result is independent of input partitioning.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(
            Vocabulary.parse(file.read())
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _cut_into_pieces(batches, vocabulary.value, layout)
        # Python workers are reused, so release Arrow's pooled memory for later jobs.
        pa.default_memory_pool().release_unused()

    columns = (
        col("doc_id").cast("long"),
        xxhash64("text"),
        _validate_phase(phase),
        coalesce_text(),
    )
    texts = docs.select(*columns).toDF("doc_id", "variant", "phase", "text")
    with setting(docs.sparkSession, _BATCH_BYTES, str(TEXT_BYTES_PER_BATCH)):
        pieces = save(texts.mapInArrow(tokenize_batches, _PIECES))
    slots = plan_slots(_compute_length_histograms(pieces), layout.tiers)
    pieces = pieces.withColumn("pile", col("length") * MAX_PHASES + col("phase"))
    ranked = with_prefix_sum(pieces, "pile", lit(1), ["doc_id", "variant", "start"])
    return _split_into_sequences(
        _assign_positions(ranked.withColumnRenamed("before", "rank"), slots), layout
    )


def decode_ids(ids: bytes, length: int) -> np.ndarray:
    """Decode a piece's ``ids`` into a little-endian uint32 array."""
    return np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4")


def _validate_phase(phase: Column | int) -> Column:
    phase = coalesce(lit(phase).cast("long"), lit(0))
    range_error = raise_error(f"a phase must be from 0 to {MAX_PHASES - 1}")
    return when(phase.between(0, MAX_PHASES - 1), phase).otherwise(range_error)


def _compute_length_histograms(pieces: DataFrame) -> list[dict[int, int]]:
    """Count pieces by length for each phase. Lengths are bounded by the largest window size."""
    histograms = [{} for _ in range(MAX_PHASES)]
    for phase, length, n_pieces in pieces.groupBy("phase", "length").count().collect():
        histograms[phase][length] = n_pieces
    return histograms


def _cut_into_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, layout: PackingLayout
) -> Iterator[pa.RecordBatch]:
    max_length = max(layout.tiers)
    encode = vocabulary.encoder()
    id_type = np.dtype(
        "<u2" if max(vocabulary.n_ids - 1, layout.end_id) < 2**16 else "<u4"
    )
    for batch in filter(len, batches):
        encoded = encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(id_type), offsets[1:], layout.end_id
        )
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // max_length)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        start = max_length * (
            np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
        )
        length = np.minimum(doc_tokens[doc_idx] - start, max_length)
        byte_offsets = (np.append(0, np.cumsum(length)) * id_type.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "variant": batch["variant"].take(doc_idx),
            "phase": batch["phase"].take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
        yield pa.record_batch(columns)


def _assign_positions(pieces: DataFrame, slots: list[Slot]) -> DataFrame:
    """Add each piece's ``tier`` and its ``position`` within that tier.

    The size of the broadcast slot table is bounded by the tiers and phases.
    """
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slot._fields)
    )
    assigned = pieces.join(broadcast(slots_df), ["phase", "length"])
    assigned = assigned.filter("rank >= first_rank AND rank < first_rank + n_pieces")
    return assigned.withColumn(
        "position", expr("position + (rank - first_rank) * stride")
    )


def _split_into_sequences(pieces: DataFrame, layout: PackingLayout) -> DataFrame:
    """Split pieces at window boundaries and assign sequence and step ids."""
    n_tiers = len(layout.tiers)
    tier_idx = f"(array_position(array({', '.join(map(str, layout.tiers))}), tier) - 1)"
    return (
        pieces.selectExpr(
            "*",
            "explode(sequence(position div tier, (position + length - 1) div tier)) AS window",
        )
        .selectExpr(
            "*",
            "greatest(position, window * tier) - position AS skipped",
            "least(position + length, (window + 1) * tier) - position AS reached",
            "octet_length(ids) div length AS width",
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "reached - skipped AS length",
            "substring(ids, int(skipped * width + 1), int((reached - skipped) * width)) AS ids",
            "doc_tokens",
            f"window * {n_tiers} + {tier_idx} AS sequence_id",
            "(position + skipped) % tier AS offset",
            "tier",
            f"(window * tier div {layout.step_tokens}) * {n_tiers} + {tier_idx} AS step_id",
            "phase",
        )
    )
