import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from nightrate.llm.jobs import shard_placement
from nightrate.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    select_shard,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

NUM_KEYS = 100_000


def count_shard_transitions(spark, old_tree, new_tree) -> Counter:
    assigned = (
        spark.range(NUM_KEYS)
        .select(select_shard(col("id"), old_tree), select_shard(col("id"), new_tree))
        .toDF("old", "new")
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in assigned.groupBy("old", "new").count().collect()
        }
    )


def assert_slots_contiguous(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    moved = {
        pair: count
        for pair, count in count_shard_transitions(
            spark, build_uniform_tree(24), build_uniform_tree(25)
        ).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {24}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 25, rel=0.08)


def test_distribution_matches_weights_and_keys_move_only_into_reweighted_subtree(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        replace(shard, weight=4.0) if shard.number == 9 else shard for shard in tree
    ]
    transitions = count_shard_transitions(spark, tree, reweighted_tree)
    for shard in reweighted_tree:
        key_count = sum(
            count for (_, new), count in transitions.items() if new == shard.number
        )
        assert key_count == pytest.approx(NUM_KEYS * shard.weight / 27, rel=0.08)
    for old, new in transitions:
        divergence_depth = next(
            (
                depth
                for depth in (1, 2, 3)
                if tree[old].path[:depth] != tree[new].path[:depth]
            ),
            0,
        )
        assert tree[new].path[:divergence_depth] == tree[9].path[:divergence_depth]


def test_large_tree_uses_all_shards(spark):
    assigned = spark.range(NUM_KEYS).select(
        select_shard(col("id"), build_uniform_tree(4_096, 16, 16))
    )
    assert {shard for (shard,) in assigned.distinct().collect()} == set(range(4_096))


def test_job_computes_sizes_checksums_and_slots_without_python_udfs(spark, small_dir):
    result = shard_placement(spark, small_dir)
    rows = result.collect()
    texts = {row["doc_id"]: row["text"].encode() for row in read_table_rows(small_dir)}
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert_slots_contiguous(rows)
    assert_no_python_udfs(result)


def test_assigns_and_writes_edge_case_rows(spark, as_if_large, tmp_path):
    assigned = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "shard", "slot"),
        build_uniform_tree(3),
    )
    write_shards(assigned, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and len({row.shard for row in rows if row.doc_id == 5}) == 1
    )
    assert_slots_contiguous(rows)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), build_uniform_tree(24)).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, 0.0)], [Shard(0, 0, 1), Shard(1, 1, 1)]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        select_shard(col("id"), tree)
