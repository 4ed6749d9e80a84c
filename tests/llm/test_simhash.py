import random
from itertools import combinations

import pytest
import xxhash

from nightrate.llm import components, simhash
from nightrate.llm.components import connected_components
from nightrate.llm.jobs import simhash_dedup
from nightrate.llm.simhash import find_near_duplicates, find_near_duplicate_edges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_roots(edges):
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def test_simhash_dedup_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: brute_force_fingerprint(row["text"])
        for row in read_table_rows(tiny_dir)
    }
    roots = brute_force_roots(
        [
            pair
            for pair in combinations(fingerprints, 2)
            if near_pairs(map(fingerprints.get, pair), 2)
        ]
    )
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, value in fingerprints.items()
    ]
    assert roots and sorted(
        map(tuple, simhash_dedup(spark, tiny_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("distance, crowded", [(1, 2_000), (2, 2_000), (2, 3), (3, 10)])
def test_edges_yield_same_components_as_all_pairs_with_skewed_buckets(
    spark, monkeypatch, distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED_CELL", crowded)
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(60)]
    fingerprints = {
        (
            rng.choice(centers[: rng.choice([1, 60])])
            ^ sum(1 << bit for bit in flipped_bits)
        )
        - 2**63
        for flipped_bits in (
            rng.sample(range(64), rng.randrange(5)) for _ in range(700)
        )
    }
    edges = find_near_duplicate_edges(
        documents(spark, [(value,) for value in fingerprints], "simhash long"), distance
    ).collect()
    assert brute_force_roots(edges) == brute_force_roots(
        near_pairs(fingerprints, distance)
    )


def test_long_chain_and_large_star_each_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    chain = random.Random(6).sample(range(-60, 60), 120)
    star = [(999, leaf) for leaf in range(100, 200)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (7_000, 7_000),
        (2_000, 2_001),
        (2_001, 2_000),
    ]
    roots_df = connected_components(documents(spark, edges, "one long, other long"))
    assert dict(roots_df.collect()) == brute_force_roots(edges)


def test_keeps_one_row_per_component_for_edge_cases(spark, as_if_large):
    rows = find_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "simhash", "kept")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.simhash % 2**64 == brute_force_fingerprint(row.text) for row in rows)
    assert {row.component_id for row in rows if not split_words(row.text)} == {1}
    assert {row.component_id for row in rows if "four" in split_words(row.text)} == {4}
    assert sorted((row.doc_id for row in rows if row.kept), key=str) == [
        -7,
        1,
        4,
        2**62,
        5,
        None,
    ]
    assert_conflicting_columns_preserved(rows)


def test_keeps_one_copy_of_duplicate_rows(spark):
    rows = find_near_duplicates(documents(spark, [(1, "a")] * 3)).collect()
    assert sorted(row.kept for row in rows) == [False, False, True]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
