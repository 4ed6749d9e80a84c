"""Placement of documents by a weighted hash tree of regions, racks and shards. Built-in functions only.

At each level every child draws an exponential number from the document's id and its own path, at a rate equal to its
weight, and the smallest draw wins (Weil et al., 2006). A draw does not depend on the siblings, so a change of weights
moves documents only into or out of the subtrees whose weights changed.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    col,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from nightrate.llm.rows import (
    constant_array,
    has_hot_id,
    compute_salt,
    unique_column_name,
    with_unique_id,
)

# A shard is numbered in this many runs, each of which any task can take.
_RUNS_PER_SHARD = 1024
_DRAW_BITS = 52
_LEVELS = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack or region weighs as much as its shards together."""

    region: int
    rack: int
    number: int
    weight: float = 1.0

    @property
    def path(self) -> tuple[int, int, int]:
        return self.region, self.rack, self.number


def build_uniform_tree(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Shards of equal weight that fill one rack after another, and racks one region after another.

    When the regions are full, one more shard opens a region of its own and so takes documents only into itself.
    Otherwise documents move only into, and within, the region that it joins.
    """
    racks = [number // shards_per_rack for number in range(shards)]
    return [
        Shard(rack // racks_per_region, rack, number)
        for number, rack in enumerate(racks)
    ]


def select_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that the key's draws lead to. Each shard gets keys in proportion to its weight."""
    if (
        not tree
        or min(shard.weight for shard in tree) <= 0
        or len({shard.number for shard in tree}) < len(tree)
    ):
        raise ValueError(
            "The tree needs shards with distinct numbers and positive weights."
        )
    weights: Counter[tuple[int, ...]] = Counter()
    for shard in tree:
        weights.update(
            {shard.path[:depth]: shard.weight for depth in range(_LEVELS + 1)}
        )

    # Listed level by level, the children of each node lie side by side. The plan's shape is the same for any tree.
    nodes = sorted(weights, key=lambda path: (len(path), path))
    children = Counter(path[:-1] for path in nodes[1:])
    first_child = constant_array(
        accumulate((children[path] for path in nodes), initial=1), "int"
    )
    name = constant_array((path[-1] if path else 0 for path in nodes), "int")
    weight = constant_array((weights[path] for path in nodes), "double")

    def winning_child(parent: Column, _: Column) -> Column:
        def entry(child: Column) -> Column:
            seed = xxhash64(parent["seed"], name[child])
            uniform = (shiftrightunsigned(seed, 64 - _DRAW_BITS) + 0.5) / 2**_DRAW_BITS
            return struct(
                (-ln(uniform) / weight[child]).alias("draw"),
                child.alias("node"),
                seed.alias("seed"),
            )

        node = parent["node"]
        return array_min(
            transform(sequence(first_child[node], first_child[node + 1] - 1), entry)
        )

    root = struct(
        lit(0.0).alias("draw"), lit(0).alias("node"), xxhash64(key).alias("seed")
    )
    return name[aggregate(array_repeat(lit(0), _LEVELS), root, winning_child)["node"]]


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each document's ``shard``, and its ``slot`` there from 0 without gaps, in place of columns so named.

    Only ``doc_id`` and the tree decide, so texts may be null or of any length. Slots follow a hash of the id, which
    shuffles each shard. Rows with the same id, null included, share a shard and take adjacent slots in any order.
    If they are very many, each run is numbered in smaller pieces. An empty table gives no rows.
    """
    run, piece, serial, start = (
        unique_column_name(docs, stem) for stem in ("run", "piece", "serial", "start")
    )
    key = col("doc_id").cast("long")
    placed = docs.withColumns(
        {
            "shard": select_shard(key, tree),
            run: pmod(xxhash64(key), lit(_RUNS_PER_SHARD)),
        }
    )

    part = ["shard", run]
    starts = (
        placed.groupBy(part)
        .count()
        .select(*part, _cumulative_offset(part).alias(start))
    )
    if has_hot_id(docs):
        placed = with_unique_id(placed, serial).withColumn(
            piece, struct(xxhash64(key), key, compute_salt(serial))
        )
        pieces = placed.groupBy(*part, piece).count().join(starts, part)
        part = [*part, piece]
        starts = pieces.select(
            *part, (col(start) + _cumulative_offset(part)).alias(start)
        )

    in_part = (
        row_number().over(Window.partitionBy(part).orderBy(xxhash64(key), key)) - 1
    )
    numbered = placed.join(starts, part).withColumn("slot", col(start) + in_part)
    return numbered.drop(run, piece, serial, start)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet folder per shard, whose files hold runs of slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _cumulative_offset(part: Sequence[str]) -> Column:
    """The summed ``count`` of the parts that differ from this one only by a smaller last column."""
    return F.sum("count").over(Window.partitionBy(*part[:-1]).orderBy(part[-1])) - col(
        "count"
    )
