from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from nightrate.llm.jobs import toxicity_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import brute_force_line_dedup as brute_force_lines
from tests.llm.test_simhash import brute_force_fingerprint, near_pairs
from tests.llm.test_tokenization import REFERENCE_TOKENIZER
from tests.support import read_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = ["toxicity", "removed_lines", "kept", "size", "taken", "mix_offset"]


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir, tmp_path):
    tokenized = run(spark, tiny_dir, str(tmp_path)).collect()
    raw = read_table_rows(tiny_dir)
    non_toxic, line_deduped, doc_deduped, mixed = stage_outputs = [
        read_rows(tmp_path / name) for name, _ in STAGES[:-1]
    ]
    assert all(list(rows[0]) == list(raw[0]) for rows in stage_outputs)

    accepted_ids = {
        row.doc_id
        for row in toxicity_scores(spark, tiny_dir).collect()
        if not row.predicted
    }
    assert {row["doc_id"] for row in non_toxic} == accepted_ids and len(
        non_toxic
    ) < len(raw)

    expected = brute_force_lines((row["doc_id"], row["text"]) for row in non_toxic)
    assert {row["doc_id"]: row["text"] for row in line_deduped} == {
        doc_id: text for doc_id, (text, _) in expected.items()
    }
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)

    assert len(doc_deduped) < len(line_deduped) and not near_pairs(
        [brute_force_fingerprint(row["text"]) for row in doc_deduped], 2
    )

    texts = {row["doc_id"]: row["text"] for row in doc_deduped}
    repeat_counts = Counter(row["doc_id"] for row in mixed)
    assert repeat_counts.keys() < texts.keys() and 1 < max(repeat_counts.values()) <= 3
    assert Counter(row.doc_id for row in tokenized) == repeat_counts
    assert all(
        row.token_ids == REFERENCE_TOKENIZER.encode(texts[row.doc_id])
        for row in tokenized
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tiny_dir, name, stage
):
    edge_case_docs = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    docs = with_conflicting_columns(edge_case_docs, *RESULT_COLUMNS)
    result = stage(spark, docs, tiny_dir)
    rows = result.collect()
    if name == "sentencepiece":
        assert len(rows) == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == docs.dtypes and {
            row[name] for row in rows for name in RESULT_COLUMNS
        } == {"mine"}
        assert_conflicting_columns_preserved(rows)
    assert stage(spark, documents(spark, [], SCHEMA), tiny_dir).collect() == []
