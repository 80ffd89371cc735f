"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import regex

from roadflow.llm import line_dedup, shingle_buckets, steps
from roadflow.llm.documents import wrap_with_row_key
from roadflow.llm.line_dedup import LineMatchConfig, dedup_lines
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def brute_force_dedup(rows, words_per_edit=5):
    def normalize(line):
        return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))

    forms = {normalize(line) for _, text in rows for line in text.split("\n")} - {()}

    def is_similar(left, right):
        return words_per_edit * edit_distance(left, right) <= max(len(left), len(right))

    groups = find_connected_components(forms, is_similar)
    seen = set()
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not normalize(line) or groups[normalize(line)] not in seen:
                kept_lines.append(line)
                seen.add(groups.get(normalize(line)))
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def run_line_dedup(docs, *args):
    return collect_sorted_rows(
        dedup_lines(docs, *args).select("doc_id", "text", "n_lines", "n_removed")
    )


@pytest.mark.parametrize("rows_per_salt", [steps.ROWS_PER_SALT, 2])
def test_edited_and_shuffled_lines_match_brute_force(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(steps, "ROWS_PER_SALT", rows_per_salt)
    rng = random.Random(7)
    lines = [generate_text(seed, 10 + 8 * seed).split() for seed in range(5)]
    for _ in range(160):
        line = list(rng.choice(lines))
        pos = rng.randrange(len(line))
        line[pos : pos + rng.randrange(3)] = generate_text(
            rng.random(), rng.randrange(3)
        ).split()
        lines.append(rng.sample(line, len(line)) if rng.random() < 0.1 else line)
    rows = [(n, "\n".join(map(" ".join, rng.sample(lines, 4)))) for n in range(70)]
    expected = list(brute_force_dedup(rows))
    n_distinct = len({line for _, text in rows for line in text.split("\n")})
    assert 10 < sum(row[2] - row[3] for row in expected) < n_distinct - 30
    assert run_line_dedup(make_documents_df(spark, rows)) == expected


def test_evenly_spaced_edits_match_only_within_edit_threshold(spark):
    cases = []
    for n_words in [*range(1, 27), 50, 99, 300]:
        for kind in ("replaced", "dropped", "beyond"):
            line = [f"{kind}{n_words}w{pos}" for pos in range(n_words)]
            edited = list(line)
            for pos in range(2, n_words // 5 * 5, 5):
                edited[pos] = "" if kind == "dropped" else f"longer{line[pos]}"
            if kind == "beyond":
                edited[0] = f"other{line[0]}"
            doc_text = " ".join(line) + "\n" + " ".join(edited)
            cases.append((doc_text, doc_text if kind == "beyond" else " ".join(line)))
    actual = run_line_dedup(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert {row[0]: row[1] for row in actual} == {
        n: expected for n, (_, expected) in enumerate(cases)
    }


@pytest.mark.parametrize(("words_per_edit", "n_known"), [(5, 3), (3, 5), (2, 14)])
def test_small_vocabulary_lines_match_brute_force(spark, words_per_edit, n_known):
    rng = random.Random(3)
    vocabulary = ["x" * size for size in range(1, n_known + 1)]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for n in range(250)
    ]
    config = LineMatchConfig(min_similarity=1 - 1 / words_per_edit)
    expected = brute_force_dedup(rows, words_per_edit)
    assert_same_rows(run_line_dedup(make_documents_df(spark, rows), config), expected)


def test_variants_in_hot_buckets_deduplicate_to_one_line(spark):
    rows = [(n, f"this page was written by writer{n}") for n in range(1_500)]
    assert [
        row[0] for row in run_line_dedup(make_documents_df(spark, rows)) if row[1]
    ] == [0]


def test_handles_first_occurrences_blank_lines_and_edge_cases(spark):
    long_line = generate_text("long", 30_000)
    cases = {
        (1, "Allow it!\n\n---\nfirst\nALLOW  it"): ("Allow it!\n\n---\nfirst", 5, 1),
        (2, "allow, it\r\n\n---\nit allow"): ("\n---\nit allow", 4, 1),
        (950, long_line.replace(" the ", " a ", 3)): ("", 1, 1),
        (None, "First."): ("", 1, 1),
        (5, "café b2b\ncaf é b2b\ncafé b 2b\nCAFÉ-B2B"): (
            "café b2b\ncaf é b2b\ncafé b 2b",
            4,
            1,
        ),
        (3, "© 2023 Example, all rights reserved"): (
            "© 2023 Example, all rights reserved",
            1,
            0,
        ),
        (4, "© 2024 Example, all rights reserved\nTotal 1\nTotal 2"): (
            "Total 1\nTotal 2",
            3,
            1,
        ),
    }
    unchanged = [
        (doc_id, text, 0 if text is None else len(text.split("\n")), 0)
        for doc_id, text in set(make_edge_case_rows())
    ]
    expected = (
        [(row[0], *output) for row, output in cases.items()]
        + unchanged
        + [(906, "", 1, 1)]
    )
    docs = make_documents_df(spark, [*cases, *make_edge_case_rows()])
    assert_same_rows(run_line_dedup(docs), expected)


def test_empty_input_preserves_columns(spark):
    docs = make_documents_df(spark, [])
    result = dedup_lines(docs)
    assert result.isEmpty() and result.columns == [
        *docs.columns,
        "n_lines",
        "n_removed",
    ]


def get_distinct_forms(spark, lines):
    return steps.save(
        line_dedup._get_distinct_forms(
            wrap_with_row_key(make_documents_df(spark, list(enumerate(lines))))
        )
    )


def test_lines_sharing_only_boilerplate_are_not_bucketed(spark):
    phrase = "notwithstanding anything mentioned elsewhere throughout"
    lines = [f"a{n} b{n} c{n} d{n} {phrase} e{n} f{n} g{n}" for n in range(300)]
    assert line_dedup._get_bucket_members(
        get_distinct_forms(spark, lines), LineMatchConfig()
    ).isEmpty()


def test_sketch_filter_rejects_long_runs_of_different_words(spark):
    lines = [
        "the " * 50 + f"a{n} " * 50 + f"b{n} " * 50 + f"c{n} " * 50 for n in range(20)
    ]
    sketches = steps.save(line_dedup._build_sketches(get_distinct_forms(spark, lines)))
    pairs = sketches.crossJoin(sketches.selectExpr("struct(*) AS other"))
    assert pairs.where(
        line_dedup._passes_sketch_filter(LineMatchConfig())
    ).count() == len(lines)


def test_multiple_shards_and_pieces_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_buckets, "SHINGLES_PER_SHARD", 400)
    monkeypatch.setattr(shingle_buckets, "WORDS_PER_PIECE", 400)
    rng = random.Random(5)
    lines = [
        rng.choices("abcdef", [9, 1, 1, 1, 1, 1], k=5 + n % 20) for n in range(150)
    ]
    lines += [
        [word] * size + ["z"] * (90 - size)
        for word in "ab"
        for size in (30, 48, 67, 85)
    ]
    rows = list(enumerate(map(" ".join, lines)))
    assert_same_rows(
        run_line_dedup(make_documents_df(spark, rows)), brute_force_dedup(rows)
    )


def test_query_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    save_counted = steps.save_counted
    monkeypatch.setattr(
        steps, "save_counted", lambda df: df.explain() or save_counted(df)
    )
    rows = [(n, f"this page was written by writer{n}") for n in range(2)]
    dedup_lines(make_documents_df(spark, rows)).explain()
    plans = capsys.readouterr().out
    assert "levenshtein" in plans and not regex.search(
        "InArrow|InPandas|EvalPython", plans
    )


def test_shingles_are_packed_into_longs_before_collect_list(spark, monkeypatch, capsys):
    forms = line_dedup._with_limits(
        get_distinct_forms(spark, ["a b c d e", "a b c d f"]), LineMatchConfig()
    )
    monkeypatch.setattr(
        shingle_buckets, "save", lambda df: df.explain() or steps.save(df)
    )
    assert shingle_buckets.filter_candidate_forms(forms, 3).count() == 2
    assert regex.search(r"partial_collect_list\(\w+#\d+L,", capsys.readouterr().out)


def make_lines_with_shared_suffix(n_lines, n_shared_words, n_unique_words):
    """Return synthetic lines, each with a unique prefix followed by the same suffix."""
    suffix = [f"quoted{pos}" for pos in range(n_shared_words)]
    return [
        " ".join([*(f"own{n}w{pos}" for pos in range(n_unique_words)), *suffix])
        for n in range(n_lines)
    ]


def test_lines_with_long_shared_suffix_map_to_one_bucket(spark):
    members = line_dedup._get_bucket_members(
        get_distinct_forms(spark, make_lines_with_shared_suffix(30, 200, 5)),
        LineMatchConfig(),
    )
    buckets = collect_sorted_rows(members.select("bucket"))
    assert len(buckets) == 30 and len(set(buckets)) == 1


def test_dissimilar_lines_with_shared_suffix_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    verify, candidate_counts = line_dedup._verify, []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    lines = make_lines_with_shared_suffix(300, 30, 9)
    # Share two more words with earlier lines: just enough to match, without adding common shingles.
    for n in range(200, 210):
        for pos in (2, 6):
            lines[n] = lines[n].replace(f"own{n}w{pos}", f"own{n - 200}w{pos}")
    actual = run_line_dedup(make_documents_df(spark, list(enumerate(lines))))
    assert [row[0] for row in actual if not row[1]] == list(range(200, 210))
    assert sum(candidate_counts) < 2 * len(lines)


def test_shared_suffix_is_not_exploded_into_word_rows_per_line(spark, monkeypatch):
    word_row_counts = []

    def save_spy(df):
        saved, n_rows = steps.save_counted(df)
        if df.columns == ["form", "n_edits", "word"]:
            word_row_counts.append(n_rows)
        return saved

    monkeypatch.setattr(line_dedup, "save", save_spy)
    lines = make_lines_with_shared_suffix(300, 30, 9)
    assert [
        row[1]
        for row in run_line_dedup(make_documents_df(spark, list(enumerate(lines))))
    ] == lines
    assert 0 < sum(word_row_counts) <= 9 * len(lines)


def test_similar_forms_share_a_rare_word_for_any_reference_form(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choices("abc", [4, 2, 1], k=5 + n % 7)) for n in range(200)]
    forms = line_dedup._with_limits(get_distinct_forms(spark, lines), LineMatchConfig())
    words_by_form = {
        form: words.split()
        for form, words in collect_sorted_rows(forms.select("form", "words"))
    }
    similar_pairs = [
        (form, other_form)
        for (form, words), (other_form, other_words) in combinations(
            words_by_form.items(), 2
        )
        if 5 * edit_distance(words, other_words) <= max(len(words), len(other_words))
    ]
    assert len(similar_pairs) > 100
    for reference_form in rng.sample(sorted(words_by_form), 3):
        common_words = line_dedup._estimate_common_words(
            forms.where(f"form = {reference_form}")
        )
        actual = collect_sorted_rows(
            line_dedup._select_rarest_words(forms, common_words)
        )
        rare_words = {
            form: {word for form_id, word in actual if form_id == form}
            for form in words_by_form
        }
        assert rare_words[reference_form] == {0} and any(
            0 not in words for words in rare_words.values()
        )
        assert all(
            rare_words[form] & rare_words[other] for form, other in similar_pairs
        )


def test_hot_bucket_does_not_trigger_repeated_lookups_of_other_buckets(
    spark, monkeypatch
):
    # Synthetic lines: the first 100 are dissimilar and share one bucket; the rest are two per bucket.
    rows = [(n, f"a{n} b{n} c{n} d{n} e{n}", 5, 1, 1) for n in range(300)]
    forms = make_df(
        spark, rows, "form bigint, words string, n_words int, n_lines int, n_edits int"
    )
    bucket_expr = "if(form < 100, 0, form div 2) AS bucket"
    members = forms.selectExpr(
        bucket_expr, "form", "n_edits", "1L AS times", "form AS group"
    )
    joined_forms = []

    def make_join_spy(join):
        def join_spy(df, lookup_df, keys, *args, **kwargs):
            if keys == ["bucket"] and "form" in df.columns:
                joined_forms.extend(
                    collect_sorted_rows(df.where("form >= 100").select("form"))
                )
            return join(df, lookup_df, keys, *args, **kwargs)

        return join_spy

    for name in ("attach", "salted_join"):
        monkeypatch.setattr(line_dedup, name, make_join_spy(getattr(line_dedup, name)))
    candidates = line_dedup._pair_across_groups(
        members, forms, line_dedup._build_sketches(forms)
    )
    assert sorted(joined_forms) == [(n,) for n in range(100, 300)]
    pairs = candidates.selectExpr(
        "least(form, other.form)", "greatest(form, other.form)"
    )
    assert collect_sorted_rows(pairs) == [(n, n + 1) for n in range(100, 300, 2)]


def test_normalization_extracts_words_regardless_of_separators(spark):
    rng = random.Random(9)
    fragments = [*"ab  Zé字7,-\t\xa0\u0301\U0001f600\U00020000", " the "]
    lines = ["".join(rng.choices(fragments, k=n % 25)) for n in range(1_000)] + [
        "a é " * 100_000
    ]
    forms = {
        tuple(regex.findall(line_dedup.LINE_WORD, line.lower())) for line in lines
    } - {()}
    actual = collect_sorted_rows(
        get_distinct_forms(spark, lines).select("words", "n_words")
    )
    assert_same_rows(actual, [(" ".join(form), len(form)) for form in forms])
