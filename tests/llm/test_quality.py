"""Tests for quality metrics against a Python reference and predictions against held-out labels."""

import re
from collections import Counter

import pytest

from roadflow.llm.quality import COUNT_COLUMNS, evaluate_quality
from roadflow.llm.tables import read_documents, read_table, read_trusted_ids
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, make_df


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )
    return *counts, failed, not failed


def test_only_count_based_rules_apply_without_trusted_documents(spark):
    repeated_text = " ".join(f"w{n}" for n in range(25))
    rows = [
        (1, "a a a a"),
        (2, "a b c\n \n \na b c\na b c \n<#> a b"),
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50)),
        (5, f"{repeated_text} {generate_text(5, 50)} {repeated_text}"),
        (6, f"{repeated_text} {generate_text(6, 49)} {repeated_text}"),
        (7, "spam " * 50_000),
        *make_edge_case_rows(),
    ]
    scored = evaluate_quality(
        make_documents_df(spark, rows), make_df(spark, [(None,)], "doc_id bigint")
    )
    actual = scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score", "`a.b`"
    ).collect()
    assert_same_rows(
        actual, [(n, *expected_quality_metrics(text), 0.0, "extra") for n, text in rows]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, scale):
    folder = data_dir(scale)
    trusted_ids = read_trusted_ids(spark, folder).filter("doc_id % 3 > 0")
    scored = evaluate_quality(read_documents(spark, folder), trusted_ids).filter(
        "NOT base_failed"
    )
    labelled = scored.join(read_table(spark, folder, "labels"), "doc_id")
    held_out = labelled.join(trusted_ids, "doc_id", "anti")
    confusion_matrix = Counter(map(tuple, held_out.select("quality", "kept").collect()))
    assert (
        confusion_matrix[1, True]
        >= 0.97 * (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0
    )
    assert (
        confusion_matrix[0, False]
        >= 0.8 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = make_documents_df(spark, [])
    assert evaluate_quality(empty_df, empty_df).isEmpty()
