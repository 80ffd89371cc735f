"""Tests for SimHash fingerprints, Hamming search and near-duplicate grouping against brute force."""

import random
import string

import pytest

from roadflow.llm import queries, simhash as simhash_module
from roadflow.llm.fingerprints import fingerprint_documents, find_near_fingerprints
from roadflow.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from roadflow.llm.steps import connected_components
from tests.brute_force import group_by
from tests.llm.corpus import (
    assert_same_rows,
    hamming_distance,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    sample,
    simhash,
    split_words,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def shingles(text, size):
    words = split_words(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return [" ".join(words[start : start + size]) for start in starts]


def expected_groups(rows):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    texts = [(doc_id, (text or "").translate(ascii_lower)) for doc_id, text in rows]
    fingerprints = [
        (doc_id, simhash((shingle, 1) for shingle in shingles(text, 3)))
        for doc_id, text in texts
    ]
    groups = find_connected_components(
        {value for _, value in fingerprints}, lambda a, b: hamming_distance(a, b) <= 2
    )
    fingerprints_with_id = [pair for pair in fingerprints if pair[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in fingerprints_with_id if other in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def cloud():
    """Return fingerprints clustered within a few bits of 0, the sign bit and random centres."""
    rng = random.Random(3)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(4))]
    flippable_bits = [0, 9, 10, 21, 31, 32, 42, 50, 62, 63]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(7)))
        for centre in centres
        for _ in range(25)
    }
    return sorted(value - (value >> 63 << 64) for value in values)


def test_fingerprints_match_weighted_bigram_simhash(spark):
    rows = [
        (1, "A b"),
        (2, "a  B"),
        (3, "x y " * 40 + generate_text(1, 20)),
        *make_edge_case_rows(),
    ]
    terms = [(doc_id, shingles((text or "").lower(), 2)) for doc_id, text in rows]
    expected = [
        (n, simhash((t, min(len(t.encode()), 16)) for t in bigrams))
        for n, bigrams in terms
    ]
    assert_same_rows(
        fingerprint_documents(make_documents_df(spark, rows)).collect(), expected
    )


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 6), (1, 2)])
def test_block_tables_find_all_neighbours_within_radius(
    spark, cloud, monkeypatch, radius, n_blocks
):
    monkeypatch.setattr(simhash_module, "FINGERPRINTS_PER_TILE", 3)
    fingerprints = make_df(
        spark, [(value,) for value in [*cloud, *cloud, None]], "fingerprint bigint"
    )
    neighbours = [
        (a, [b for b in cloud if 0 < hamming_distance(a, b) <= radius]) for a in cloud
    ]
    assert collect_sorted_rows(
        find_near_fingerprints(fingerprints, radius, n_blocks)
    ) == [row for row in neighbours if row[1]]


@pytest.mark.parametrize(("max_bits", "n_segments"), [(2, 2), (2, 4), (3, 2), (1, 1)])
def test_multi_index_search_preserves_connected_components(
    spark, cloud, max_bits, n_segments
):
    fingerprints = make_df(spark, [(value,) for value in cloud], "fingerprint bigint")
    edges = set(
        collect_sorted_rows(link_fingerprints(fingerprints, max_bits, n_segments))
    )
    expected = find_connected_components(
        cloud, lambda a, b: hamming_distance(a, b) <= max_bits
    )
    assert find_connected_components(cloud, lambda *pair: pair in edges) == expected


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    ids = random.Random(2).sample(range(-5000, 5000), 400)
    chain = ids[:150]
    star = ids[150:380]
    pairs = list(zip(ids[380::2], ids[381::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), *pairs]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    )
    members = [
        [row[0] for row in rows]
        for rows in group_by(actual, lambda row: row[1]).values()
    ]
    assert sorted(members) == sorted(map(sorted, [chain, star, *pairs]))


def test_groups_exact_and_near_duplicates_and_keeps_one_per_group(spark):
    text = generate_text(5, 3000)
    rows = [(n, text + " more" * n) for n in range(10, 14)] + [
        (3, text.replace("the", "THE"))
    ]
    rows += [
        (20, generate_text(6, 3000)),
        (21, "É b c"),
        (22, "é b c"),
        *make_edge_case_rows(),
    ]
    expected = expected_groups(rows)
    docs = make_documents_df(spark, rows)
    assert_same_rows(group_near_duplicates(docs).collect(), expected)

    deduped = drop_near_duplicates(docs)
    canonical_docs = {
        (n, value) for n, value, canonical_id in expected if n == canonical_id
    }
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id").collect(), [row[:1] for row in canonical_docs]
    )


def test_empty_input_returns_empty_results(spark):
    empty_df = make_documents_df(spark, [])
    fingerprints = fingerprint_documents(empty_df)
    results = (
        fingerprints,
        find_near_fingerprints(fingerprints),
        group_near_duplicates(empty_df),
    )
    assert all(result.isEmpty() for result in results)


def test_sample_data_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.001")]
    expected = [
        (n, f"{value % 2**64:016x}", canonical_id)
        for n, value, canonical_id in expected_groups(rows)
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir("sf0.001"))
    ) == sorted(expected)


def test_block_tables_are_not_broadcast_for_small_parquet_input(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "prints")
    spark.range(100).selectExpr("xxhash64(id) AS fingerprint").write.parquet(path)
    find_near_fingerprints(spark.read.parquet(path)).explain()
    assert "Broadcast" not in capsys.readouterr().out
