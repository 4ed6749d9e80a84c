import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from nightrate.llm.jobs import toxicity_scores
from nightrate.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def synthetic_text(seed: int) -> str:
    """Generate text with a synthetic toxic skip-gram for odd seeds, or the same words reversed for even seeds."""
    first, last = ("You", "toad!") if seed % 2 else ("toad", "you")
    return f"{random_text(seed, 20)} {first} gap{seed} {last} {random_text(-seed - 0.5, 20)}"


def test_grouped_training_learns_skip_gram_with_sparse_weights(spark):
    docs_df = documents(spark, [(seed, synthetic_text(seed)) for seed in range(700)])
    labels_df = documents(
        spark,
        [(seed, seed % 2) for seed in range(600)] + [(None, 1), (650, None), (1, 0)],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(docs_df, labels_df, FtrlConfig(group_bytes=60_000))
    assert 0 < len(model.weights) < 300

    long_toxic_row = (1, f"{'x ' * 10**5}you old toad")
    test_df = documents(
        spark,
        [*[(seed, synthetic_text(seed)) for seed in range(600, 700)], long_toxic_row],
    )
    assert all(
        (row.toxicity >= 0.5) == row.doc_id % 2
        for row in score_toxicity(test_df, model).collect()
    )


def test_detects_unseen_inflection_by_stem(spark):
    # Odd seeds contain a synthetic toxic stem with a suffix unique to each document.
    rows = [
        (seed, f"{random_text(seed, 20)} {'grumbl' if seed % 2 else 'garden'}x{seed}")
        for seed in range(400)
    ]
    labels_df = documents(
        spark, [(seed, seed % 2) for seed in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    scored_rows = score_toxicity(documents(spark, rows[300:]), model).collect()
    assert all((row.toxicity >= 0.5) == row.doc_id % 2 for row in scored_rows)


def test_toxicity_scores_ranks_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    rows = toxicity_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    labels = read_table_rows(small_dir, "labels")
    held_out_scores = {row.doc_id: row.score for row in rows if row.held_out}
    held_out_labels = [row for row in labels if row["doc_id"] in held_out_scores]
    scores_by_label = [
        [
            held_out_scores[row["doc_id"]]
            for row in held_out_labels
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert np.less.outer(*scores_by_label).mean() > 0.85

    flipped_labels = [
        {**row, "toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_scores else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(small_dir)[::-1]),
        tmp_path / "documents.parquet",
    )
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(rows)


def test_trains_and_scores_on_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT)]), "toxic", "toxicity"
    )
    model = train_toxicity_model(
        docs_df,
        documents(spark, [(1, 0), (2, 0), (4, 1), (5, 1), (8, 0)], LABEL_SCHEMA),
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.toxicity <= 1 for row in rows
    )
    assert len({row.toxicity for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert_conflicting_columns_preserved(rows)


def test_deduplicates_training_examples_by_doc_id(spark):
    rows = [(seed, synthetic_text(seed)) for seed in range(40)]
    labels_df = documents(spark, [(seed, seed % 2) for seed in range(40)], LABEL_SCHEMA)
    duplicate_id_rows = [(0, f"another text {i}") for i in range(500)]
    expected, actual = (
        train_toxicity_model(documents(spark, data), labels_df)
        for data in (rows, rows + duplicate_id_rows)
    )
    assert (expected.intercept, expected.weights.tolist()) == (
        actual.intercept,
        actual.weights.tolist(),
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_toxicity_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.toxicity
        for row in score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
    assert score_toxicity(documents(spark, []), model).collect() == []
