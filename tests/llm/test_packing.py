"""Tests that token ids match the tokenizers library and packed documents can be reassembled."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from roadflow.llm import packing, queries
from roadflow.llm.packing import PackingLayout, decode_ids, pack_documents
from roadflow.llm.steps import save
from roadflow.llm.tables import phase_from_row_position
from roadflow.llm.tokens import Vocabulary
from roadflow.llm.window_plan import plan_slots
from tests.brute_force import group_by
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import data_dir, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.1a\x1c\x85\xa0\u2003\u3000é字",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    vocabulary = Vocabulary.parse(Path(queries.resolve_tokenizer_path()).read_text())
    assert vocabulary.ranks
    return vocabulary.encoder()


def assert_gapless_and_full(pieces):
    n_underfilled = 0
    for sequence in group_by(pieces, lambda piece: piece.sequence_id).values():
        sequence.sort(key=lambda piece: piece.offset)
        ends = np.cumsum([piece.length for piece in sequence])
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]]
        assert ends[-1] <= sequence[0].tier
        n_underfilled += ends[-1] < sequence[0].tier
    assert n_underfilled <= 1


@trials(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_distinct_pretokens_matches_library(encode, library_ids, texts):
    assert encode(pa.array(["before", *texts])[1:]).to_pylist() == list(
        map(library_ids, texts)
    )


def test_tokenization_matches_library_across_unicode_scripts(encode, library_ids):
    characters = [
        chr(codepoint)
        for codepoint in range(0x80, 0x33500, 13)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [f" {char}'s 1{char}'t" for char in characters]
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    encode = Vocabulary.parse(Path(path).read_text()).encoder()
    assert encode(pa.array(["Two  Words", ""])).to_pylist() == [expected, []]


@trials(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 9)))
def test_plan_slots_assigns_each_piece_once_without_gaps(histogram):
    slots = plan_slots([histogram], (8, 16, 32))
    pieces = [(slot, n) for slot in slots for n in range(slot.n_pieces)]
    ranks = sorted((slot.length, slot.first_rank + n) for slot, n in pieces)
    assert ranks == [
        (length, n) for length in sorted(histogram) for n in range(histogram[length])
    ]
    for tier, tier_pieces in group_by(pieces, lambda piece: piece[0].tier).items():
        positions = sorted(
            s.position + n * s.stride + i
            for s, n in tier_pieces
            for i in range(s.length)
        )
        assert positions == list(range(len(positions)))
        assert tier == 32 or len(positions) % tier == 0


def test_long_windows_are_filled_from_shorter_tiers():
    slots = plan_slots([{27: 1, 5: 3, 3: 2}], (8, 32))
    assert [(slot.tier, slot.length, slot.n_pieces) for slot in slots] == [
        (32, 27, 1),
        (32, 5, 1),
        (8, 5, 2),
        (8, 3, 2),
    ]


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(
    spark, library_ids
):
    rows = [
        (n, generate_text(n, 1 + n % 9 * (n % 4))) for n in range(400)
    ] + make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    layout = PackingLayout((16, 32, 64), end_id=1, step_tokens=128)
    pieces = pack_documents(docs, queries.resolve_tokenizer_path(), layout).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            decode_ids(piece.ids, piece.length).tolist(), piece.start
        )
    )
    expected_ids = [(n, [*library_ids(text), 1]) for n, text in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *token) for n, ids in expected_ids for token in enumerate(ids)
    )
    assert_gapless_and_full(pieces)

    steps = group_by(pieces, lambda piece: piece.step_id).values()
    assert {tuple({piece.tier for piece in step}) for step in steps} == {
        (16,),
        (32,),
        (64,),
    }
    assert sum(sum(piece.length for piece in step) != 128 for step in steps) <= len(
        layout.tiers
    )
    repartitioned_pieces = pack_documents(
        docs.repartition(5), queries.resolve_tokenizer_path(), layout
    ).collect()
    assert_same_rows(repartitioned_pieces, pieces)


def test_ordered_input_is_packed_by_phase_without_extra_padding(spark, library_ids):
    rows = [(n, generate_text(n, 1 + n % 9 * (n % 4))) for n in range(900)]
    docs = make_documents_df(spark, rows).withColumns(
        {"_metadata": lit(1), "phase": lit("extra")}
    )
    docs = save(docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id"))
    layout = PackingLayout((16, 32, 64), step_tokens=128)
    pieces = pack_documents(
        docs, queries.resolve_tokenizer_path(), layout, phase_from_row_position(docs, 3)
    ).collect()
    assert {(piece.doc_id, piece.phase) for piece in pieces} == {
        (n, n // 300) for n in range(900)
    }
    assert sum(piece.length for piece in pieces) == sum(
        len(library_ids(t)) + 1 for _, t in rows
    )
    assert_gapless_and_full(pieces)

    def count_mixed_phase_groups(column):
        groups = group_by(pieces, lambda piece: piece[column]).values()
        return sum(len({piece.phase for piece in group}) > 1 for group in groups)

    assert count_mixed_phase_groups("sequence_id") <= 2
    assert count_mixed_phase_groups("step_id") <= 2 * (len(layout.tiers) + 1) + 1


def test_unordered_rows_get_phase_zero_and_negative_phase_is_rejected(spark):
    docs = make_documents_df(spark, [(1, "one"), (-2, "two")])
    assert collect_sorted_rows(docs.select(phase_from_row_position(docs, 3))) == [
        (0,),
        (0,),
    ]
    with pytest.raises(PySparkException, match="a phase must be"):
        pack_documents(docs, queries.resolve_tokenizer_path(), phase=col("doc_id"))


def test_empty_input_returns_empty_result(spark):
    assert pack_documents(
        make_documents_df(spark, []), queries.resolve_tokenizer_path()
    ).isEmpty()


def test_sample_data_checksums_match_library_ids(spark, library_ids):
    ids = {
        row["doc_id"]: [*library_ids(row["text"]), 1]
        for row in sample("documents", "sf0.001")
    }
    pieces = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[piece.doc_id]),
        )
    assert_gapless_and_full(pieces)


def test_large_partition_is_tokenized_in_small_batches(spark, monkeypatch, tmp_path):
    cut_into_pieces = packing._cut_into_pieces

    def record_batch_sizes(batches, *args):
        batches = list(batches)
        (tmp_path / "sizes").write_text(
            " ".join(str(batch.nbytes) for batch in batches)
        )
        return cut_into_pieces(iter(batches), *args)

    monkeypatch.setattr(packing, "_cut_into_pieces", record_batch_sizes)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' the', 25000) AS text"
    )
    pieces = pack_documents(docs, queries.resolve_tokenizer_path())
    assert pieces.agg(F.sum("length")).first()[0] == 100 * 25_001
    sizes = list(map(int, (tmp_path / "sizes").read_text().split()))
    assert sum(sizes) > 10**7 and max(sizes) < 4 * 2**20
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
