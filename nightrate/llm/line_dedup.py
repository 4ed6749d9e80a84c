"""Removal of passages that the corpus repeats, found as overlapping windows of lines. Built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nightrate.llm.rows import (
    join_results,
    keyed_texts,
    unique_column_name,
    with_group_totals,
)
from nightrate.operators.execution import cut_lineage

_TRIM_CHARS = " \t\x0b\x0c\r"
_SPANS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Keep the first occurrence of every ``window_lines`` consecutive lines, and cut all later ones out of ``text``.

    First means the smallest ``doc_id``, null before all, and then the earliest line, so a text also loses what it
    repeats of itself. Lines end at LF and are compared without the white space around them. Blank lines do not count
    toward a window, and go only if they lie inside one that goes.

    Adds ``removed_spans``, the ``first`` and ``last`` line of each cut counted from 0, and their total
    ``removed_lines``, in place of columns with those names. Every row stays, even if nothing is left of its text.
    Null texts and those with too few lines are unchanged. Rows that repeat both id and text are one document and
    get the same result. The work on a text is linear in its length. An empty table gives no rows.
    """
    windows = cut_lineage(_hash_line_windows(keyed_texts(docs), window_lines))
    counted = with_group_totals(
        windows, "window", "place", earliest=F.min("place"), occurrences=F.count("*")
    )
    later = counted.filter("occurrences > 1 AND place != earliest").select("place.*")

    spans = col("removed_spans")
    lines = unique_column_name(docs, "lines")
    removed = aggregate(
        spans, lit(0), lambda total, span: total + span["last"] - span["first"] + 1
    )
    return (
        join_results(docs, _merge_spans(later))
        .withColumn(lines, when(spans.isNotNull(), split("text", "\n")))
        .withColumn("removed_spans", coalesce(spans, array().cast(_SPANS_TYPE)))
        .withColumns(
            {
                "text": coalesce(_remove_spans(col(lines), spans), "text"),
                "removed_lines": removed,
            }
        )
        .drop(lines)
    )


def _hash_line_windows(texts: DataFrame, length: int) -> DataFrame:
    """A 128-bit hash of every ``window``, and its ``place``: the document's row key and its first and last line."""

    def hashed(line: Column, number: Column) -> Column:
        content = btrim(line, lit(_TRIM_CHARS))
        return when(
            content != "",
            struct(number.alias("number"), xxhash64(content).alias("hash")),
        )

    lines = texts.select(
        "row", array_compact(transform(split("text", "\n"), hashed)).alias("lines")
    )
    count = greatest(size("lines") - length + 1, lit(0))
    names = [f"line_{at}" for at in range(length)]
    shifted = [
        F.slice("lines", at + 1, count).alias(name) for at, name in enumerate(names)
    ]
    hashes = [f"{name}.hash" for name in names]
    ends = [
        col(f"{names[0]}.number").alias("first"),
        col(f"{names[-1]}.number").alias("last"),
    ]
    return lines.select("row", inline(arrays_zip(*shifted))).select(
        struct(xxhash64(*hashes), xxhash64(lit(1), *hashes)).alias("window"),
        struct("row", *ends).alias("place"),
    )


def _merge_spans(places: DataFrame) -> DataFrame:
    """Per ``row``, the lines that its windows cover as ``removed_spans``: sorted, and merged where they touch."""
    in_order = Window.partitionBy("row").orderBy("first")
    opens_span = col("first") > lag("last", default=-2).over(in_order) + 1
    return (
        places.withColumn("opens_span", opens_span)
        .withColumn("span", count_if("opens_span").over(in_order))
        .groupBy("row", "span")
        .agg(
            struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "lines"
            )
        )
        .groupBy("row")
        .agg(sort_array(collect_list("lines")).alias("removed_spans"))
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The text that the lines before, between and after the spans make up."""
    starts = concat(array(lit(0)), transform(spans, lambda span: span["last"] + 1))
    stops = concat(spans["first"], array(array_size(lines)))
    kept = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(kept), "\n")
