"""An exact nearest-neighbor join between two large tables of geographic points.

A join on grid cells compares every pair in a cell, which grows quadratically with point density,
and it misses distant neighbors. Instead, the candidates are sorted along a Hilbert curve and packed
into an R-tree of bounding boxes with ``FAN_OUT`` children each. Every query point traverses the
tree top-down, with one equi-join per level, and prunes the boxes outside its search radius.

The radius tightens during traversal. Each box stores two representatives (the witness columns): small nested boxes
guaranteed to contain ``k`` candidates. They bound the neighbor distance, so a point expands only a few boxes per
level regardless of density or skew. Queries are deduplicated by location, group and label.

The lowest levels quickly become too large to broadcast. They are partitioned into regions along the curve, and
queries are shuffled there once. Most nearby boxes share a region, so candidates are pruned before the next shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nightrate.functions.geo import (
    arc_length,
    hilbert_index,
    is_valid_point,
    to_cartesian,
)
from nightrate.operators.execution import (
    cached,
    cut_lineage,
    is_broadcastable,
    estimate_row_bytes,
)
from nightrate.operators.joins import join_salted
from nightrate.operators.ranking import top_per_group, with_running_total

FAN_OUT = 16
# A power of two, so that no box with up to this many leaves spans two regions.
LEAVES_PER_REGION = 2**14
# A region with more box expansions than this is split across multiple tasks.
SEARCHES_PER_TASK = 2**16

_AXES = ("_x", "_y", "_z")
_BOUND_COLUMNS = tuple(f"{axis}_{bound}" for axis in _AXES for bound in ("low", "high"))
_REPRESENTATIVE_COLUMNS = ("_first_witness", "_last_witness")
# Distances that round to the same millimeter tie, so pruning must allow for that tolerance.
_TIE_MARGIN_M = 0.002
# Bytes that a box's bounds and representatives add to the measured size of a leaf.
_BOX_BYTES = 320
# Sample one in this many locations ahead of the search to estimate how many tasks each region needs.
_LOCATIONS_PER_SAMPLE = 64


class _TreeLevel(NamedTuple):
    """The boxes of one tree level and, if partitioned by region, each ``_parent``'s region and the region count."""

    boxes: DataFrame
    region: Column | None = None
    regions: int = 0


def nearest_neighbors(
    points: DataFrame,
    candidates: DataFrame,
    candidate_key: str,
    *,
    k: int | None = 1,
    within_m: float | None = None,
    same: Sequence[str] = (),
    different: str | None = None,
) -> DataFrame:
    """Join each point to its ``k`` nearest candidates, or to all within ``within_m`` meters if ``k`` is None.

    Both tables need ``latitude`` and ``longitude``, and candidates need a unique key. Rows with invalid coordinates
    are dropped. A candidate must match the point on the ``same`` columns and differ on the ``different`` column,
    none of which may be null. Distances are compared to the millimeter, and ties go to the smaller key.

    Returns the point's columns, the candidate's row as the struct ``neighbor``, ``distance_m`` and, if
    ``k`` is set, the neighbor's 1-based rank as ``position``.
    """
    if k is None and within_m is None:
        raise ValueError(
            "Give k or within_m: without either, every point would pair with every candidate."
        )
    if different and k != 1:
        raise ValueError(
            "Only the single nearest neighbor can be asked to differ in a column."
        )

    label = col(different) if different else None
    levels = _build_tree_levels(
        _build_leaves(_filter_valid_points(candidates), candidate_key, k, same, label),
        same,
        k or 1,
    )

    radius = lit(float("inf") if within_m is None else within_m + _TIE_MARGIN_M)
    num_tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_keys = ["latitude", "longitude", *same, *([different] if different else [])]
    # A window cannot reuse a partitioning by floating-point columns, so partition by an integer task ID instead.
    task_id = pmod(xxhash64(*query_keys), lit(num_tasks)).cast("int")
    queries = (
        _filter_valid_points(points)
        .select(*query_keys)
        .distinct()
        .withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
    )
    search = _with_cartesian_coordinates(queries).withColumns(
        {"_parent": lit(0), "_reach": radius}
    )
    join_keys, task_offsets = same, None
    for level in reversed(levels):
        boxes = level.boxes
        is_leaf_level = level is levels[0]
        if level.region is not None:
            if task_offsets is None:
                join_keys = ["_task", *same]
                task_offsets = _region_task_offsets(search, level, query_keys)
                search = _with_cartesian_coordinates(
                    _partition_by_region(search, level.region, task_offsets, query_keys)
                )
            boxes = _replicate_to_region_tasks(boxes, level.region, task_offsets)
        children = _open(
            search,
            _leaves_to_boxes(boxes, k or 1) if is_leaf_level else boxes,
            join_keys,
            label,
        )
        if not is_leaf_level:
            search_columns = [
                "_task",
                *query_keys,
                *_AXES,
                col("_node").alias("_parent"),
                "_near",
            ]
            search = children.select(
                *search_columns,
                (_tightened_search_radius(query_keys, label) if k else radius).alias(
                    "_reach"
                ),
            )
            search = search.filter(col("_near") <= col("_reach"))

    pairs = children.select(
        *query_keys, "neighbor", arc_length(col("_near")).alias("distance_m")
    )
    if within_m is not None:
        pairs = pairs.filter(col("distance_m") <= within_m)
    if k is not None:
        distance_mm = floor(col("distance_m") * 1000 + 0.5)
        pairs = top_per_group(
            pairs, query_keys, [distance_mm, col("neighbor")[candidate_key]], k
        )
    return join_salted(points, pairs, query_keys, "inner")


def count_within(
    locations: DataFrame, candidates: DataFrame, candidate_key: str, within_m: float
) -> DataFrame:
    """Count the candidates within ``within_m`` meters of each distinct location, omitting locations with none.

    A box fully inside the radius contributes its size directly, so only boxes that cross the boundary are expanded.
    """
    levels = _build_tree_levels(
        _build_leaves(_filter_valid_points(candidates), candidate_key, None, (), None),
        (),
        1,
    )
    radius = lit(within_m + _TIE_MARGIN_M)
    search = _with_cartesian_coordinates(_filter_valid_points(locations)).withColumns(
        {"_parent": lit(0), "_reach": radius}
    )
    contained = []
    is_inside = arc_length(_max_distance_to_box(struct(*_BOUND_COLUMNS))) <= within_m
    for level in reversed(levels):
        children = _open(search, level.boxes, (), None).withColumns(
            {"_parent": col("_node"), "_inside": is_inside}
        )
        children = cut_lineage(children.select(*search.columns, "_size", "_inside"))
        contained.append(children.filter("_inside"))
        search = children.filter("NOT _inside").drop("_size", "_inside")
    return (
        reduce(DataFrame.union, contained)
        .groupBy("latitude", "longitude")
        .agg(F.sum("_size").alias("count"))
    )


def _filter_valid_points(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_point(col("latitude"), col("longitude")))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Cartesian coordinates. They compress poorly, so prefer deriving them after a shuffle."""
    return df.withColumns(
        dict(zip(_AXES, to_cartesian(col("latitude"), col("longitude"))))
    )


def _build_leaves(
    candidates: DataFrame,
    key: str,
    k: int | None,
    same: Sequence[str],
    label: Column | None,
) -> DataFrame:
    """Build leaf nodes from the candidates, sorted by group and Hilbert index and numbered from 0."""
    columns = candidates.columns
    cell_keys = [*same, "_curve"]
    coordinates = ["latitude", "longitude"]
    # Candidates at the same location tie on distance, so only the smallest keys can be selected.
    if k is not None:
        candidates = top_per_group(
            candidates,
            [*coordinates, *same, *([] if label is None else [label])],
            [key],
            k,
        )

    hilbert_indexed = candidates.select(
        *columns, hilbert_index(col("latitude"), col("longitude")).alias("_curve")
    )
    with cached(hilbert_indexed):
        partitioned = hilbert_indexed.repartitionByRange(*cell_keys)
        if label is not None:
            # A query's label excludes at most one candidate. Cells never span partitions, so this needs no shuffle.
            partitioned = top_per_group(
                partitioned, [*cell_keys, *coordinates], [key], 2
            )
        leaves = _with_node_index(
            partitioned.sortWithinPartitions(*cell_keys, key).select(*columns)
        )
    return leaves.select(
        *same,
        "_node",
        (lit(0) if label is None else label).alias("_label"),
        struct(*columns).alias("neighbor"),
    )


def _with_node_index(df: DataFrame) -> DataFrame:
    """Add ``_node``, a consecutive 0-based index in the current row order. Only partition sizes are shuffled."""
    rows = cut_lineage(
        df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = rows.groupBy("_part").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    totals = with_running_total(partition_stats, col("_rows"), ["_part"])
    offset_map = dict(
        totals.select("_part", col("running_total") - 1 - col("_last_id")).collect()
    )
    offsets = np.array(
        [
            offset_map.get(partition_id, 0)
            for partition_id in range(max(offset_map, default=0) + 1)
        ]
    )
    return rows.withColumn("_node", col("_id") + lit(offsets)[col("_part")])


def _leaves_to_boxes(leaves: DataFrame, k: int) -> DataFrame:
    """Convert each leaf to a single-point bounding box."""
    coordinates = dict(
        zip(_AXES, to_cartesian(col("neighbor.latitude"), col("neighbor.longitude")))
    )
    boxes = leaves.withColumns(
        {bound: coordinates[bound.rpartition("_")[0]] for bound in _BOUND_COLUMNS}
    )
    representative = when(lit(k == 1), struct("_label", *_BOUND_COLUMNS))
    return boxes.withColumns(
        {"_size": lit(1), **dict.fromkeys(_REPRESENTATIVE_COLUMNS, representative)}
    )


def _build_tree_levels(
    leaves: DataFrame, same: Sequence[str], k: int
) -> list[_TreeLevel]:
    """Build the tree levels bottom-up, starting with the leaves. All boxes in the top level have parent 0.

    A level gets a broadcast hint if its row count and maximum row size show it is small enough. Otherwise it is
    partitioned by region, unless its parent boxes span more than one region.
    """
    num_leaves, num_groups, max_row_bytes = leaves.agg(
        count("*"),
        count_distinct(struct(*same)) if same else lit(1),
        F.max(estimate_row_bytes(leaves.columns)),
    ).first()

    boxes = _leaves_to_boxes(leaves, k)
    levels = []
    leaves_per_box = 1
    while True:
        boxes = boxes.withColumn("_parent", floor(col("_node") / FAN_OUT))
        max_level_bytes = (num_leaves // leaves_per_box + num_groups) * (
            _BOX_BYTES + (max_row_bytes or 0)
        )
        leaves_per_box *= FAN_OUT
        if is_broadcastable(max_level_bytes):
            levels.append(_TreeLevel(broadcast(boxes)))
        elif leaves_per_box <= LEAVES_PER_REGION:
            region = floor(col("_parent") * leaves_per_box / LEAVES_PER_REGION)
            # Use at least two regions, because Spark would reshuffle a single partition for every join.
            levels.append(
                _TreeLevel(boxes, region, max(2, num_leaves // LEAVES_PER_REGION + 1))
            )
        else:
            levels.append(_TreeLevel(boxes))
        if leaves_per_box >= num_leaves:
            return levels
        boxes = cut_lineage(_build_parent_boxes(boxes, same, k))


def _build_parent_boxes(boxes: DataFrame, same: Sequence[str], k: int) -> DataFrame:
    """Aggregate child boxes into parent boxes, keeping the representatives with the lowest and highest labels."""
    first, last = _REPRESENTATIVE_COLUMNS
    parents = boxes.groupBy(col("_parent").alias("_node"), *same).agg(
        *[
            (F.min if bound.endswith("low") else F.max)(bound).alias(bound)
            for bound in _BOUND_COLUMNS
        ],
        F.sum("_size").alias("_size"),
        F.min(first).alias(first),
        F.max(last).alias(last),
    )
    if k == 1:
        return parents
    fallback = when(col("_size") >= k, struct(lit(0).alias("_label"), *_BOUND_COLUMNS))
    return parents.withColumns(
        {name: coalesce(name, fallback) for name in _REPRESENTATIVE_COLUMNS}
    )


def _region_task_offsets(
    search: DataFrame, level: _TreeLevel, query_keys: Sequence[str]
) -> np.ndarray:
    """Return each region's first task ID, followed by the total task count. These only affect performance."""
    sample = search.filter(pmod(F.hash(*query_keys), lit(_LOCATIONS_PER_SAMPLE)) == 0)
    sample_counts = dict(sample.groupBy(level.region).count().collect())
    task_counts = [
        1 + sample_counts.get(region, 0) * _LOCATIONS_PER_SAMPLE // SEARCHES_PER_TASK
        for region in range(level.regions)
    ]
    return np.cumsum([0, *task_counts], dtype=np.int32)


def _partition_by_region(
    search: DataFrame,
    region: Column,
    task_offsets: np.ndarray,
    query_keys: Sequence[str],
) -> DataFrame:
    """Repartition rows across their region's tasks. Within a region, all rows of a query share one ``_task``."""
    offsets = lit(task_offsets)
    task_id = offsets[region] + pmod(
        xxhash64(*query_keys), offsets[region + 1] - offsets[region]
    ).cast("int")
    return search.withColumn("_task", task_id).repartitionById(
        int(task_offsets[-1]), "_task"
    )


def _replicate_to_region_tasks(
    boxes: DataFrame, region: Column, task_offsets: np.ndarray
) -> DataFrame:
    """Replicate each box to every ``_task`` of its region. Region size is fixed, so a hash join can avoid sorting."""
    offsets = lit(task_offsets)
    task_id = explode(sequence(offsets[region], offsets[region + 1] - 1))
    return (
        boxes.withColumn("_task", task_id)
        .repartitionById(int(task_offsets[-1]), "_task")
        .hint("shuffle_hash")
    )


def _open(
    search: DataFrame, boxes: DataFrame, same: Sequence[str], label: Column | None
) -> DataFrame:
    """Expand each query's boxes to the children within its radius that contain a different ``label``, if given."""
    children = search.join(boxes, ["_parent", *same]).withColumn(
        "_near", _min_distance_to_box()
    )
    if label is not None:
        min_label, max_label = (col(name)["_label"] for name in _REPRESENTATIVE_COLUMNS)
        children = children.filter((min_label != label) | (max_label != label))
    return children.filter(col("_near") <= col("_reach"))


def _tightened_search_radius(query_keys: Sequence[str], label: Column | None) -> Column:
    """Tighten the radius to just cover the nearest eligible representative among the query's expanded boxes."""
    upper_bounds = [
        (
            _max_distance_to_box(box)
            if label is None
            else when(box["_label"] != label, _max_distance_to_box(box))
        )
        for box in map(col, _REPRESENTATIVE_COLUMNS)
    ]
    return least(
        "_reach",
        F.min(least(*upper_bounds)).over(Window.partitionBy("_task", *query_keys))
        + _TIE_MARGIN_M,
    )


def _min_distance_to_box() -> Column:
    """Return the Euclidean distance from the query point to the nearest point of the box."""
    return _euclidean_norm(
        [
            greatest(col(f"{a}_low") - col(a), col(a) - col(f"{a}_high"), lit(0.0))
            for a in _AXES
        ]
    )


def _max_distance_to_box(box: Column) -> Column:
    """Return the Euclidean distance from the query point to the farthest corner of the box."""
    return _euclidean_norm(
        [greatest(col(a) - box[f"{a}_low"], box[f"{a}_high"] - col(a)) for a in _AXES]
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
