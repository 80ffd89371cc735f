"""Format conversations for fine-tuning and verify that each one round-trips through the parser."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from roadflow.llm.chat_template import LOSS_ROLE, parse, render, unescape
from roadflow.llm.documents import coalesce_text

_ROWS_PER_BATCH = 256
_SEGMENT_SCHEMA = (
    "conv_id long, segment struct<stretch: long, piece: int>, formatted string,"
    " loss_spans array<struct<start: int, end: int>>, n_escaped int, is_whole boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_escaped long"
)
_SEGMENT_OR_DIGEST_SCHEMA = f"{_SEGMENT_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"


def format_conversations(turns: DataFrame, segment_turns: int = 64) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with ``chat_template``.

    Each output row is a ``segment`` of at most ``segment_turns`` turns, so very long conversations
    are formatted in parallel. Concatenating the ``formatted`` segments in order gives the full
    conversation, and ``is_whole`` flags single-segment conversations. ``loss_spans`` are the code
    point ranges of the assistant's texts in a segment, and ``n_escaped`` counts the turns that
    were escaped because they conflicted with the template.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows become repeated turns, and rows with a null ``conv_id`` form one
    conversation.
    """

    def render_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        marked_chunk = None
        for (conv_id, chunk_id, is_marker), group in groupby(rows, itemgetter(0, 1, 2)):
            if is_marker:
                marked_chunk = conv_id, chunk_id
                continue
            batches = iter(
                lambda: [row[3:] for row in islice(group, segment_turns)], []
            )
            for batch_index, (batch, next_batch) in enumerate(
                pairwise(chain(batches, [None]))
            ):
                formatted, parsed, n_escaped = render(batch)
                loss_spans = [
                    (turn.start, turn.end) for turn in parsed if turn.role == LOSS_ROLE
                ]
                is_whole = (
                    marked_chunk != (conv_id, chunk_id)
                    and batch_index == 0
                    and next_batch is None
                )
                yield conv_id, (
                    chunk_id,
                    batch_index,
                ), formatted, loss_spans, n_escaped, is_whole

    chunk_id = expr(
        f"coalesce(bigint(turn) div {segment_turns}, {2**63 - 1}L) AS stretch"
    )
    # Wrap the join key in a struct, which is never null, so that null conv_ids also match.
    chat_key = struct(col("conv_id").cast("long").alias("conv_id")).alias("chat")
    chunked_turns = turns.select(chat_key, chunk_id, "turn", "role", "text")
    marker_rows = _find_long_chat_chunks(chunked_turns).withColumn("is_mark", lit(True))
    sort_cols = map(
        asc_nulls_last, ["conv_id", "stretch", "is_mark", "turn", "role", "text"]
    )
    content_cols = coalesce_text("role").alias("role"), coalesce_text().alias("text")
    sorted_df = (
        chunked_turns.unionByName(marker_rows, allowMissingColumns=True)
        .select("chat.conv_id", "stretch", "is_mark", "turn", "role", "text")
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(*sort_cols)
        .select("conv_id", "stretch", "is_mark", *content_cols)
    )
    return _map_partitions(sorted_df, render_segments, _SEGMENT_SCHEMA)


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Re-parse formatted conversations and compute a digest of each, to audit a stored dataset.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text under the loss mask. Single-segment conversations are
    digested map-side, so their text is not shuffled. Hashing is sequential, so the segments of a
    longer conversation are streamed through a single task, one at a time.
    """
    segments = segments.select(DataType.fromDDL(_SEGMENT_SCHEMA).names)
    partial_df = _map_partitions(
        segments, _digest_single_segment_chats, _SEGMENT_OR_DIGEST_SCHEMA
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return _map_partitions(sorted_df, _digest_remaining_chats, _DIGEST_SCHEMA)


def _find_long_chat_chunks(chunked_turns: DataFrame) -> DataFrame:
    """Return the chunk keys of multi-chunk conversations, without reading the text column."""
    chat_flags = chunked_turns.groupBy("chat").agg(
        expr("min(stretch) < max(stretch) AS is_long")
    )
    chunks = chunked_turns.select("chat", "stretch").distinct()
    return chunks.join(chat_flags.where("is_long").select("chat"), "chat")


def _digest_single_segment_chats(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, segment, *content, is_whole in rows:
        if is_whole:
            yield conv_id, None, None, None, None, True, _compute_digest(
                conv_id, [content]
            )
        else:
            yield conv_id, segment, *content, False, None


def _digest_remaining_chats(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, digest), group in groupby(rows, itemgetter(0, -1)):
        yield (
            tuple(digest.values())
            if digest
            else _compute_digest(conv_id, (row[2:5] for row in group))
        )


def _compute_digest(conv_id: int | None, segments: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = n_loss_chars = n_chars = n_escaped = 0
    for formatted, loss_spans, segment_n_escaped in segments:
        turns = parse(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        n_loss_chars += len(loss_text)
        n_chars += len(formatted)
        n_escaped += segment_n_escaped
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        n_loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_escaped,
    )


def _map_partitions(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition's rows, as tuples and in order, through the generator ``func``."""
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(map_batches, schema)
