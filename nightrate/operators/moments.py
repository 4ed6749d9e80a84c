"""Compute the means and centered cross-products of many columns in a single scan.

These are sufficient statistics for every correlation and least-squares fit among the columns, and they can be
merged across disjoint groups of rows. Jobs that compare dozens of linear fits therefore read the data once.

Categorical columns are treated as one-hot encoded, but the indicators are never materialized. Their cross-products
reduce to per-value sums and co-occurrence counts, so the cost per row is independent of cardinality.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, spark_partition_id

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_COLLECTED_ENTRIES = 2**25
_MAX_MERGE_TASKS = 256


class Category(NamedTuple):
    """A categorical column encoded as indices from 0 to ``size - 1``."""

    index: Column
    size: int


class Moments(NamedTuple):
    """The row count, column means and scatter matrix (sums of centered cross-products) of a set of rows.

    The values of all categorical columns share one index space, and ``blocks`` maps each column to its index range.
    ``value_sums`` holds the centered numeric columns summed per value. ``pairs`` holds the sorted flat indices of the
    observed cells in the value co-occurrence matrix. For weighted rows, every count is a sum of weights.
    """

    names: tuple[str, ...]
    count: float
    mean: np.ndarray
    scatter: np.ndarray
    blocks: Mapping[str, range]
    value_counts: np.ndarray
    value_sums: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    @classmethod
    def of(
        cls,
        names: Sequence[str],
        blocks: Mapping[str, range],
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> "Moments":
        """Compute the moments of a possibly empty matrix of named numeric columns followed by category indices."""
        numeric, indices = np.hsplit(rows, [len(names)])
        count = float(weights.sum())
        # Shift by the first row so that a constant column gets its exact mean and exactly zero scatter.
        mean = (
            numeric[0] + weights @ (numeric - numeric[0]) / count
            if count
            else np.zeros(len(names))
        )
        centered = numeric - mean
        weighted = centered * weights[:, None]

        num_values = sum(map(len, blocks.values()))
        value_ids = indices.astype(np.int64) + np.array(
            [block.start for block in blocks.values()], np.int64
        )
        value_counts = np.zeros(num_values)
        value_sums = np.zeros((num_values, len(names)))
        for column in value_ids.T:
            value_counts += np.bincount(column, weights, num_values)
            value_sums += np.column_stack(
                [
                    np.bincount(column, deviations, num_values)
                    for deviations in weighted.T
                ]
            )
        pair_ids = value_ids[:, :, None] * num_values + value_ids[:, None, :]
        cooccurrences = _sum_by_key(
            pair_ids.ravel(), np.repeat(weights, len(blocks) ** 2)
        )
        return cls(
            tuple(names),
            count,
            mean,
            centered.T @ weighted,
            blocks,
            value_counts,
            value_sums,
            *cooccurrences
        )

    def merge(self, other: "Moments") -> "Moments":
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        fraction = other.count / (count or 1)
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + self.count * fraction * np.outer(delta, delta)
        )
        correction = np.outer(
            (1 - fraction) * other.value_counts - fraction * self.value_counts, delta
        )
        per_value = (
            self.value_counts + other.value_counts,
            self.value_sums + other.value_sums + correction,
        )
        per_pair = _sum_by_key(
            np.append(self.pairs, other.pairs),
            np.append(self.pair_counts, other.pair_counts),
        )
        return Moments(
            self.names,
            count,
            self.mean + fraction * delta,
            scatter,
            self.blocks,
            *per_value,
            *per_pair
        )

    def mapped(self, matrix: np.ndarray, offset: np.ndarray) -> "Moments":
        """Return the moments after the affine transform ``matrix @ x + offset`` of the numeric columns ``x``."""
        mean = matrix @ self.mean + offset
        scatter = matrix @ self.scatter @ matrix.T
        return self._replace(
            mean=mean, scatter=scatter, value_sums=self.value_sums @ matrix.T
        )

    def indicator_scatter(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the scatter matrix of the one-hot indicators by a matrix with one row per category value."""
        rows, columns = np.divmod(self.pairs, max(len(vectors), 1))
        row_offsets = np.flatnonzero(np.diff(rows, prepend=-1))
        product = -np.outer(self.value_counts, self.value_counts @ vectors) / (
            self.count or 1
        )
        product[rows[row_offsets]] += np.add.reduceat(
            self.pair_counts[:, None] * vectors[columns], row_offsets
        )
        return product

    def positions(self, names: Iterable[str]) -> list[int]:
        return [self.names.index(name) for name in names]

    def mean_of(self, name: str) -> float:
        return float(self.mean[self.names.index(name)])

    def squares_of(self, name: str) -> float:
        """Return the column's sum of squared deviations from its mean."""
        return float(self.scatter.diagonal()[self.names.index(name)])

    def varies(self, name: str) -> bool:
        return self.squares_of(name) > 0

    def correlation(self, first: str, second: str) -> float | None:
        """Return the Pearson correlation, or None if either column has no variance."""
        if not (self.varies(first) and self.varies(second)):
            return None
        i, j = self.positions([first, second])
        denominator = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        return float(np.clip(self.scatter[i, j] / denominator, -1, 1))


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge the moments of one or more disjoint groups of rows."""
    return reduce(Moments.merge, partials)


def collect_moments(
    df: DataFrame,
    columns: Mapping[str, Column],
    categories: Mapping[str, Category] | None = None,
    weight: Column | None = None,
) -> Moments:
    """Collect the moments of named numeric expressions and optional categories over all rows. Nulls become NaN."""
    return collect_group_moments(df, columns, lit(0), 1, categories, weight)[0]


def collect_group_moments(
    df: DataFrame,
    columns: Mapping[str, Column],
    group_id: Column,
    num_groups: int,
    categories: Mapping[str, Category] | None = None,
    weight: Column | None = None,
) -> list[Moments]:
    """Collect the moments of each group, where ``group_id`` ranges from 0 to ``num_groups - 1``."""
    moments_by_group = collect_nonempty_group_moments(
        df, columns, group_id, num_groups, categories, weight
    )
    blocks = _category_index_ranges(categories or {})
    empty_moments = Moments.of(
        list(columns), blocks, np.empty((0, len(columns) + len(blocks))), np.empty(0)
    )
    return [moments_by_group.get(index, empty_moments) for index in range(num_groups)]


def collect_nonempty_group_moments(
    df: DataFrame,
    columns: Mapping[str, Column],
    group_id: Column,
    num_groups: int,
    categories: Mapping[str, Category] | None = None,
    weight: Column | None = None,
) -> dict[int, Moments]:
    """Collect moments like ``collect_group_moments``, but omit empty groups.

    Each task reduces its rows to one partial aggregate per group, so group skew is not a concern. A second stage
    merges the partials before they are collected: the larger they are, the fewer are sent to the driver.
    """
    categories = categories or {}
    names = list(columns)
    blocks = _category_index_ranges(categories)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(
            _merge_by_group(_compute_batch_moments(batches, names, blocks))
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_merge_by_group(_deserialize_moments(batches)))

    num_entries = (
        num_groups
        * len(names)
        * (len(names) + sum(category.size for category in categories.values()))
    )
    num_merge_tasks = max(
        1, min(_MAX_MERGE_TASKS, _MAX_COLLECTED_ENTRIES // num_entries)
    )
    indices = [category.index for category in categories.values()]
    exprs = [*columns.values(), *indices, lit(1) if weight is None else weight]
    partials = (
        df.select(
            group_id.cast("long").alias("group"),
            array([expr.cast("double") for expr in exprs]).alias("row"),
        )
        .mapInArrow(aggregate_partition, "group long, moments binary")
        .withColumn("merge_task", spark_partition_id() % num_merge_tasks)
        .repartition("group", "merge_task")
        .mapInArrow(merge_partials, "group long, moments binary")
    )
    return _merge_by_group(_deserialize_moments(partials.toArrow().to_batches()))


def _category_index_ranges(categories: Mapping[str, Category]) -> dict[str, range]:
    ends = accumulate(category.size for category in categories.values())
    return {
        name: range(end - category.size, end)
        for (name, category), end in zip(categories.items(), ends)
    }


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse_indices, values, len(unique_keys))


def _compute_batch_moments(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], blocks: Mapping[str, range]
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        rows = (
            batch["row"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(names) + len(blocks) + 1)
        )
        for group_id in np.unique(group_ids):
            group_rows = rows[group_ids == group_id]
            yield int(group_id), Moments.of(
                names, blocks, group_rows[:, :-1], group_rows[:, -1]
            )


def _merge_by_group(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    merged: dict[int, Moments] = {}
    for group_id, partial in partials:
        merged[group_id] = (
            merged[group_id].merge(partial) if group_id in merged else partial
        )
    return merged


def _serialize_moments(
    moments_by_group: Mapping[int, Moments],
) -> Iterator[pa.RecordBatch]:
    for group_id, moments in moments_by_group.items():
        yield pa.record_batch(
            {"group": [group_id], "moments": [pickle.dumps(tuple(moments))]}
        )


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["group"], Moments(*pickle.loads(row["moments"]))
