"""Tests for suffix array construction and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries, substring_dedup
from roadflow.llm.substring_dedup import remove_repeated_substrings
from roadflow.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import data_dir, collect_sorted_rows


def brute_force_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts.sort(key=lambda row: (row[0] is None, row[0]))
    first_doc_by_window = {}
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                != doc_id
            ):
                mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), min_length
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, min_length))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    rows = [(1, f"<{passage}>{passage}"), (2, f"({passage})"), (3, f"[{passage[1:]}]")]
    rows += [(4, passage[:25]), (5, passage[25:])]
    deduped = remove_repeated_substrings(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert collect_sorted_rows(deduped) == [rows[0], (2, "()"), *rows[2:]]


@pytest.mark.parametrize("length", [16, 50, 51])
def test_overlapping_periodic_and_edge_case_texts_across_blocks_and_shards(
    spark, monkeypatch, length
):
    size_overrides = {
        "BLOCK_BYTES": 20_000,
        "SHARD_BYTES": 900,
        "CROWDED_ANCHOR_BYTES": 800,
    }
    for name, value in size_overrides.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(length)
    source = generate_text(1, 300)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(150)] + generate_text(
            rng.random(), 3
        )

    rows = [
        (rng.randrange(-50, 150), sample_excerpt() + sample_excerpt())
        for _ in range(250)
    ]
    rows += [(200 + n, "ab"[: n % 2 + 1] * (20 + 7 * n)) for n in range(12)]
    rows += [(doc_id, source) for doc_id in (300, 300, 301, None)] + [
        (899, generate_text("long", 20_000))
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), length)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(n, "x" * 60) for n in range(40)]])
def test_empty_null_and_identical_inputs_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_sample_data_report_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.001")]
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, data_dir("sf0.001"))
    ) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 50)
    ]
