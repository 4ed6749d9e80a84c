"""Caching, checkpointing, size-limited collection and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, struct

from nightrate.sources.storage import shared_root

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum size of a table that is broadcast or embedded in a query plan.
SMALL_TABLE_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_MAX_PARTIALS = 4_096
_CONCURRENT_ACTIONS = 6


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. An already cached DataFrame is not unpersisted."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size in bytes of a row of these columns, erring on the high side."""
    return _BYTES_PER_FIELD * len(columns) + octet_length(
        struct(*columns).cast("string")
    )


def is_broadcastable(size_in_bytes: int | None) -> bool:
    """Return whether the size is within the broadcast limit. None (a sum over no rows) is treated as zero."""
    return (size_in_bytes or 0) <= SMALL_TABLE_BYTES


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect an Arrow table, or return None if it exceeds the row or size limit so the caller can fall back."""
    table = df.limit(max_rows + 1).toArrow()
    return (
        table if table.num_rows <= max_rows and is_broadcastable(table.nbytes) else None
    )


def with_few_partials(df: DataFrame) -> DataFrame:
    """Cap the partition count so that a single task can merge all the per-partition sketches."""
    return df.coalesce(_MAX_PARTIALS)


def ensure_parallelism(source: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores before expensive per-row work.

    The shuffle is skipped if the input already has more partitions than there are cores.
    """
    num_cores = source.sparkSession.sparkContext.defaultParallelism
    return (
        source
        if source.rdd.getNumPartitions() > num_cores
        else source.repartition(num_cores, key)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, overlapping their short stages to keep executors busy."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
