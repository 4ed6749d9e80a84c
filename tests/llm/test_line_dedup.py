import random

from nightrate.llm.jobs import line_dedup
from nightrate.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        removed = set()
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return cleaned


def collect_by_doc_id(result):
    return {row.doc_id: (row.text, row.removed_lines) for row in result.collect()}


def test_keeps_first_occurrence_and_merges_removed_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b\r\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "b\nc\nd"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a\nb\nc\nd", "x\ny", "a\nb\nz\nc\nd", ""]
    assert [list(map(tuple, row.removed_spans)) for row in result] == [
        [],
        [(1, 5), (7, 9)],
        [],
        [(0, 2)],
    ]


def test_matches_brute_force_on_skewed_random_lines(spark, as_if_large):
    rng = random.Random(2)
    choices = [*"abcdefghijklmn", "", " a "]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(25))) for _ in range(300)]
    rows = [
        (i, text + "\nhot\ncommon\npassage" * (i % 3 == 0))
        for i, text in enumerate(texts)
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_job_matches_brute_force_without_python_udfs(spark, tiny_dir):
    result = line_dedup(spark, tiny_dir)
    assert collect_by_doc_id(result) == brute_force_line_dedup(
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir)
    )
    assert_no_python_udfs(result)


def test_preserves_edge_case_rows_and_removes_long_duplicate_passage(spark):
    rows = [*EDGE_CASE_ROWS, (9, "p\nq\nr"), (9, "p\nq\nr")]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (2**62 + 1, f"new\n{LONG_TEXT}")]), "removed_spans"
    )
    result = remove_repeated_lines(docs).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        [*rows, (2**62 + 1, "new")], key=repr
    )
    assert sum(row.removed_lines for row in result) == 5_000
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
