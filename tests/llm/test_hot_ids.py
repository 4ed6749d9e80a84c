"""Data skew tests where a third of the rows are identical, ID included, as with a faulty export or null IDs."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, length, lit, spark_partition_id

from nightrate.llm import ngram_counts, rows
from nightrate.llm.exact_dedup import find_exact_duplicates
from nightrate.llm.jobs import round_robin_weights
from nightrate.llm.language_model import count_vocabulary, score_baseline
from nightrate.llm.line_dedup import remove_repeated_lines
from nightrate.llm.mixing import plan_mix
from nightrate.llm.sharding import assign_shards, build_uniform_tree
from nightrate.llm.simhash import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    with_conflicting_columns,
)

COPIES = 1_200
HOT_TEXT = "first line\nsecond line\nthird line\nlast line"
OPERATORS = {
    "exact_dedup": find_exact_duplicates,
    "line_dedup": remove_repeated_lines,
    "simhash": find_near_duplicates,
    "mixing": lambda docs: plan_mix(docs, round_robin_weights(docs)),
    "sharding": lambda docs: assign_shards(docs, build_uniform_tree(3)),
    "language_model": lambda docs: score_baseline(docs, count_vocabulary(docs)),
}


def skewed_documents(spark, hot_id):
    unique_rows = [
        (100 + i, random_text(i, 5) + ("\n" + HOT_TEXT) * (i % 500 == 0))
        for i in range(2 * COPIES)
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS[:-1], *unique_rows, *[(hot_id, HOT_TEXT)] * COPIES]
    )
    extra_columns = {
        "source": (length("text") % 2).cast("string"),
        "tags": create_map(lit("made"), lit("up")),
    }
    return with_conflicting_columns(
        docs.withColumns(extra_columns), "serial", "first_serial", "piece", "copies"
    )


def normalize_result(result):
    """Return columns, row counts and slot counts. Slots are separate because their order within an ID is arbitrary."""
    columns = [name for name in result[0].asDict() if name not in ("task", "slot")]
    slots = Counter((row.doc_id, row.asDict().get("slot")) for row in result)
    return (
        columns,
        Counter(repr([row[name] for name in columns]) for row in result),
        slots,
    )


@pytest.mark.parametrize(
    "name, hot_id",
    [*dict.fromkeys(OPERATORS).items(), ("line_dedup", 700), ("sharding", 700)],
)
def test_hot_id_is_spread_across_partitions_without_changing_result(
    spark, as_if_large, monkeypatch, name, hot_id
):
    monkeypatch.setattr(ngram_counts, "MAX_BROADCAST_BYTES", 0)
    docs = skewed_documents(spark, hot_id)
    result = OPERATORS[name](docs).withColumn("task", spark_partition_id()).collect()
    assert (
        max(Counter(row.task for row in result if row.doc_id == hot_id).values())
        < COPIES / 3
    )
    assert_conflicting_columns_preserved(result)

    monkeypatch.setattr(rows, "HOT_ID_ROWS", len(result))
    assert normalize_result(result) == normalize_result(OPERATORS[name](docs).collect())


def test_rows_are_deduplicated_before_text_processing(spark):
    docs = skewed_documents(spark, None)
    deduplicated = rows.keyed_texts(docs).collect()
    assert [row.copies for row in deduplicated if row.text == HOT_TEXT] == [COPIES]
    assert sum(row.copies for row in deduplicated) == docs.count()


@pytest.mark.parametrize("name", ["line_dedup", "sharding"])
def test_skew_handling_uses_no_python_udfs(spark, name):
    assert_no_python_udfs(OPERATORS[name](skewed_documents(spark, None)))
