"""Tests for source mixing: targets against hand-computed values, positions against schedule CDFs."""

import pytest
from pyspark.errors import PySparkException

from roadflow.llm import queries
from roadflow.llm.mixing import mix_documents, plan_mix
from tests.brute_force import group_by
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    sample,
    split_words,
)
from tests.support import data_dir, make_df, collect_sorted_rows

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_schedules_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weights array<double>")


def make_ten_word_documents(**doc_counts):
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    return [(n, "word " * 10, source) for n, source in enumerate(sources)]


def test_excess_budget_of_small_sources_is_redistributed_iteratively(spark):
    rows = make_ten_word_documents(a=10, b=100, c=40) + [
        (n, "word " * 10, None) for n in range(250)
    ]
    docs = make_documents_df(spark, rows, SOURCED_DOCS_SCHEMA)
    plan = plan_mix(docs, queries.assign_rotating_schedules(docs))
    sampled_sizes = plan.selectExpr(
        "source", "target", "size * size(positions) AS taken"
    )
    assert collect_sorted_rows(
        sampled_sizes.groupBy("source", "target").sum("taken")
    ) == [
        (None, 3750.0, 3750),
        ("a", 200.0, 200),
        ("b", 1250.0, 1250),
        ("c", 800.0, 800),
    ]


def test_positions_follow_each_source_schedule(spark):
    rows = make_ten_word_documents(flat=200, rising=200, paused=200, unlisted=5)
    docs = make_documents_df(spark, rows, SOURCED_DOCS_SCHEMA)
    curriculum = make_schedules_df(
        spark, flat=[1.0], rising=[0.0, 2.0], paused=[3.0, 0.0, 0.0, 3.0]
    )
    mixed = mix_documents(docs, curriculum, budget=1.5 * 600 / 605).collect()
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    cdf_by_source = {
        "flat": lambda t: t,
        "rising": lambda t: t * t,
        "paused": lambda t: 0.5
        - 4.5 * max(1 / 3 - t, 0) ** 2
        + 4.5 * max(t - 2 / 3, 0) ** 2,
    }
    rows_by_source = group_by(mixed, lambda row: row.source)
    assert rows_by_source.keys() == cdf_by_source.keys()
    for source, source_rows in rows_by_source.items():
        cdf_values = [cdf_by_source[source](row.position) for row in source_rows]
        assert cdf_values == pytest.approx([(n + 0.5) / 300 for n in range(300)])
        assert len({row.doc_id for row in source_rows[:200]}) == 200


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, settings):
    docs = make_documents_df(
        spark, [(*row, None) for row in make_edge_case_rows()], SOURCED_DOCS_SCHEMA
    )
    plans = []
    for n_partitions in ("8", "19"):
        settings({"spark.sql.shuffle.partitions": n_partitions})
        plans.append(
            plan_mix(docs, queries.assign_rotating_schedules(docs), budget=5).collect()
        )
    assert_same_rows(plans[0], plans[1])
    expected = [
        (n, len(split_words(text)), 2 * bool(split_words(text)))
        for n, text in make_edge_case_rows()
    ]
    assert_same_rows([(r.doc_id, r.size, len(r.positions)) for r in plans[0]], expected)
    mixed = mix_documents(docs, queries.assign_rotating_schedules(docs), budget=5)
    assert mixed.columns == docs.columns and mixed.count() == sum(
        row[2] for row in expected
    )


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(
        make_documents_df(spark, [], SOURCED_DOCS_SCHEMA),
        make_schedules_df(spark, a=[1.0]),
    ).isEmpty()
    with pytest.raises(PySparkException, match="non-negative"):
        plan_mix(
            make_documents_df(spark, make_ten_word_documents(a=1), SOURCED_DOCS_SCHEMA),
            make_schedules_df(spark, a=[-1.0]),
        )


def test_sample_data_meets_targets_within_half_a_document(spark):
    rows = queries.curriculum_mix(spark, data_dir("sf0.01")).collect()
    sizes = {
        row["doc_id"]: len(split_words(row["text"])) for row in sample("documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    source_groups = group_by(rows, lambda row: row.source).values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for group in source_groups:
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(r.size for r in group) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
