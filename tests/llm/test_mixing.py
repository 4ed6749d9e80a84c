from collections import Counter

import pytest

from nightrate.llm.jobs import round_robin_weights, source_mix
from nightrate.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets | {
        source: budget_per_weight * weight for source, weight in weights.items()
    }


def assert_near_targets(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(split_words(row["text"])) and row["taken"] in {
            epochs * row["size"] for epochs in range(4)
        }
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = brute_force_targets(sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert dict(sampled_words) == pytest.approx(
        targets, abs=1.5 * max(row["size"] for row in rows)
    )


def test_downsamples_large_source_caps_small_sources_and_interleaves_proportionally(
    spark, as_if_large
):
    sources = ["hot"] * 900 + ["Z"] * 300 + ["é"] * 120 + ["a"] * 10 + [None] * 250
    rows = [(i, random_text(i, 5 + i % 9), source) for i, source in enumerate(sources)]
    docs = documents(spark, rows, SCHEMA)
    reordered = documents(spark, rows[::-1], SCHEMA)
    planned = plan_mix(docs, round_robin_weights(docs))
    assert_near_targets(planned.collect())
    assert sorted(plan_mix(reordered, round_robin_weights(docs)).collect()) == sorted(
        planned.collect()
    )

    mixed = apply_mix(planned).collect()
    emitted_words = Counter()
    total_words = sum(row.size for row in mixed)
    for row in mixed:
        assert row.mix_offset == sum(emitted_words.values())
        assert emitted_words[row.source] == pytest.approx(
            row.target * row.mix_offset / total_words, abs=30
        )
        emitted_words[row.source] += row.size


def test_job_meets_targets_within_tolerance(spark, small_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(small_dir)}
    rows = [
        docs_by_id.pop(row.doc_id) | row.asDict()
        for row in source_mix(spark, small_dir).collect()
    ]
    assert not docs_by_id
    assert_near_targets(rows)


def test_handles_edge_case_rows_and_missing_weights(spark):
    rows = [
        (*row, source) for row in EDGE_CASE_ROWS for source in (None, "unweighted")
    ] + [(20, "", "silent")]
    weights = documents(
        spark,
        [(None, 2.0), ("silent", 1.0), ("absent", 5.0)],
        "source string, weight double",
    )
    docs = with_conflicting_columns(documents(spark, rows, SCHEMA), "size", "target")
    result = plan_mix(
        docs, weights, MixConfig(budget_share=10.0, max_epochs=2)
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.taken == len(split_words(row.text)) * 2 * (row.source is None)
        for row in result
    )
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows, SCHEMA)
    planned = plan_mix(docs, round_robin_weights(docs))
    assert [(row.target, row.taken) for row in planned.collect()] == [(0.0, 0)] * len(
        rows
    )
    assert apply_mix(planned).collect() == []
