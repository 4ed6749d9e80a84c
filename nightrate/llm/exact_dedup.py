"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, and each block is assigned its dense rank among all blocks (its ``name``). Adjacent
ranks are then paired and ranked again until one rank remains per document. Ranks come from byte comparison rather
than hashing, so two documents have the same ``identity`` if and only if their normalized texts are equal.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lit,
    lpad,
    posexplode_outer,
    shiftright,
    size,
    spark_partition_id,
    unhex,
    when,
)

from nightrate.llm.batches import map_texts
from nightrate.llm.rows import (
    join_results,
    constant_array,
    keyed_texts,
    with_group_totals,
)
from nightrate.operators.execution import cut_lineage
from nightrate.session import default_setting

# An identity packs the final rank into the low bits and the level that produced it into the high bits.
_RANK_BITS = 56
# Spark samples whole blocks to choose range partition bounds, so use fewer than its default 100 per partition.
_SAMPLES_PER_RANGE = 20


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are equal after ASCII lowercasing, and mark the largest id in each group as kept.

    Adds ``identity``, ``keep_id``, ``group_size`` and ``kept`` to every row, replacing columns with those names.
    Null text is treated as empty, and null ids sort first. Duplicate rows all count toward ``group_size``, and
    exactly one row per group is ``kept``. The text is shuffled once; doubling the maximum text length adds one
    small sort. Empty input returns no rows.
    """
    groups = with_group_totals(
        _assign_content_ids(docs, block_bytes),
        "identity",
        "row",
        keeper=F.max("row"),
        group_size=F.sum("copies"),
    )
    results = groups.selectExpr(
        "row",
        "identity",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper AS kept",
    )
    return join_results(docs, results, once="kept")


def normalized_text() -> Column:
    """Return the bytes used for comparison: the UTF-8 text with ASCII letters lowercased."""
    return map_texts(
        lambda texts: pa.array([text.lower() for text in texts], pa.binary()), "binary"
    )


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``row`` key with its content id (``identity``) and occurrence count (``copies``)."""
    ranks, max_width = _dense_rank_contents(_split_into_blocks(docs, block_bytes))
    ids_by_level = []
    while max_width > 1 or not ids_by_level:
        ranks, max_width = _dense_rank_contents(_pair_adjacent_ranks(ranks))
        content_id = col("name") + (len(ids_by_level) << _RANK_BITS)
        ids_by_level.append(
            ranks.filter("width = 1").select(
                "row", "copies", content_id.alias("identity")
            )
        )
        ranks = ranks.filter("width > 1")
    return cut_lineage(reduce(DataFrame.union, ids_by_level).hint("rebalance", "row"))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with ``content``, ``position`` and block count (``width``). Empty text is one block."""

    def split_texts(texts: list[bytes]) -> pa.Array:
        lowercased = map(bytes.lower, texts)
        blocks = [
            [text[i : i + block_bytes] for i in range(0, len(text) or 1, block_bytes)]
            for text in lowercased
        ]
        return pa.array(blocks, pa.list_(pa.binary()))

    with_blocks = keyed_texts(docs).select(
        "row", "copies", map_texts(split_texts, "array<binary>").alias("blocks")
    )
    with_width = with_blocks.withColumn("width", size("blocks"))
    return with_width.select(
        "row",
        "copies",
        "width",
        posexplode_outer("blocks").alias("position", "content"),
    )


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Build the next level by packing each text's ranks pairwise into 16 bytes. An unpaired rank is padded with 0."""
    is_left = col("position") % 2 == 0
    halves = [
        lpad(F.hex(F.max(when(side, col("name")).otherwise(0))), 16, "0")
        for side in (is_left, ~is_left)
    ]
    return ranks.groupBy("row", shiftright("position", 1).alias("position")).agg(
        F.sum(when(is_left, col("copies"))).alias("copies"),
        shiftright(F.max("width") + 1, 1).alias("width"),
        unhex(concat(*halves)).alias("content"),
    )


def _dense_rank_contents(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``content`` with ``name``, its global 1-based dense rank. Also return the maximum ``width``.

    The range partitioning key includes the row and position, so frequent values span partitions and avoid skew.
    Each partition is ranked independently, then offset by the number of distinct values that precede it.
    """
    ordered = blocks.repartitionByRange(
        "content", "row", "position"
    ).sortWithinPartitions("content")
    schema = blocks.withColumn("name", lit(0).cast("long")).schema.toNullable()
    sample_size_key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    with default_setting(blocks.sparkSession, sample_size_key, _SAMPLES_PER_RANGE):
        ranked = cut_lineage(
            ordered.mapInArrow(_rank_partition, schema).withColumn(
                "slice", spark_partition_id()
            )
        )

    window = Window.orderBy("slice")
    boundary_overlap = col("first").eqNullSafe(lag("last").over(window)).cast("int")
    partition_stats = (
        ranked.groupBy("slice")
        .agg(
            F.min("content").alias("first"),
            F.max("content").alias("last"),
            F.max("name").alias("names"),
            F.max("width").alias("widest"),
        )
        .withColumn("new_names", col("names") - boundary_overlap)
        .select(
            "slice",
            "widest",
            (F.sum("new_names").over(window) - col("names")).alias("shift"),
        )
        .collect()
    )
    offset_map = {row.slice: row.shift for row in partition_stats}
    offsets = constant_array(
        (offset_map.get(i, 0) for i in range(max(offset_map, default=0) + 1)), "long"
    )
    global_ranks = ranked.withColumn("name", col("name") + offsets[col("slice")]).drop(
        "content", "slice"
    )
    return global_ranks, max((row.widest for row in partition_stats), default=0)


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition by ``content``, which is then nulled except in each batch's first and last row."""
    last_rank, last_content = 0, None
    for batch in filter(len, batches):
        contents = batch["content"]
        changes = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranks = last_rank + np.cumsum(
            np.append(contents[0].as_py() != last_content, changes)
        )
        last_rank = ranks[-1]
        last_content = contents[-1].as_py()

        is_boundary = np.zeros(len(batch), bool)
        is_boundary[[0, -1]] = True
        bounds = contents.take(pa.array(np.arange(len(batch)), mask=~is_boundary))
        yield batch.set_column(
            batch.schema.get_field_index("content"), "content", bounds
        ).append_column("name", ranks)
