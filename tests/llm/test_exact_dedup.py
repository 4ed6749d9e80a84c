import random
from collections import defaultdict

from nightrate.llm.exact_dedup import find_exact_duplicates
from nightrate.llm.jobs import exact_dedup
from nightrate.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    lower,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_grouped_by_identical_text(result, rows):
    assert len(result) == len(rows)
    groups = defaultdict(list)
    for row in result:
        groups[lower(row.text)].append(row)
    assert len({row.identity for row in result}) == len(groups)
    for group in groups.values():
        max_id = max(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        assert len({row.identity for row in group}) == 1
        assert {(row.keep_id, row.group_size) for row in group} == {
            (max_id, len(group))
        }
        assert [row.doc_id for row in group if row.kept] == [max_id]


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_same_rows(
        exact_dedup(spark, tiny_dir), run_sql(EXACT_DUPLICATE_GROUPS_SQL, tiny_dir)
    )


def test_groups_edge_case_rows_by_text(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "identity"
    )
    result = find_exact_duplicates(docs, block_bytes=2**15).collect()
    assert_grouped_by_identical_text(result, EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(result)


def test_groups_across_partitions_with_shared_blocks_and_hot_key(spark, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(8))) for _ in range(400)] + [
        "abABab"
    ] * 200
    rows = list(enumerate(texts))
    result, reversed_result = (
        find_exact_duplicates(documents(spark, ordering), 2).collect()
        for ordering in (rows, rows[::-1])
    )
    assert_grouped_by_identical_text(result, rows)
    assert sorted(result) == sorted(reversed_result)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
