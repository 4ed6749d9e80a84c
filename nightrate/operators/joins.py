"""Skew-resistant joins between a large table and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from nightrate.operators.execution import (
    cut_lineage,
    is_broadcastable,
    estimate_row_bytes,
)

# A key with more rows than this is salted across multiple tasks.
HOT_KEY_ROWS = 50_000
# Limits how many hot key hashes are broadcast. Any remaining key has too small a share of the rows to need salting.
_MAX_SALTED_KEYS = 500_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a computed lookup table with one row per key, using a broadcast join if it is small, else a salted join.

    ``how`` must be ``left`` or ``inner``. With ``match_nulls``, join keys are compared with null-safe equality.
    """
    lookup_df = cut_lineage(lookup_df)
    if is_broadcastable(
        lookup_df.agg(F.sum(estimate_row_bytes(lookup_df.columns))).first()[0]
    ):
        return _join(df, broadcast(lookup_df), on, how, match_nulls)
    return join_salted(df, lookup_df, on, how, match_nulls)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its lookup row once per salt value.

    Adaptive query execution alone is not enough, since it skips skew handling when an aggregation on the same key
    follows the join. The salt is a hash of the row and its partition ID, so duplicate rows are also spread out and
    task retries are deterministic.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    shard_counts = df.groupBy(key_hash).agg(
        ceil(count("*") / HOT_KEY_ROWS).alias("_shards")
    )
    hot_keys = cut_lineage(
        shard_counts.filter(col("_shards") > 1)
        .orderBy(desc("_shards"))
        .limit(_MAX_SALTED_KEYS)
    )
    if hot_keys.isEmpty():
        return _join(df, lookup_df, on, how, match_nulls)

    def with_shard_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(broadcast(hot_keys), "_key_hash", "left")
            .fillna({"_shards": 1})
        )

    salt = pmod(xxhash64(spark_partition_id(), *df.columns), "_shards")
    all_salts = explode(sequence(lit(0), col("_shards") - 1))
    salted_df = with_shard_count(df).select(*df.columns, salt.alias("_salt"))
    replicated_df = with_shard_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return _join(salted_df, replicated_df, [*on, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def shard_by_key(
    df: DataFrame, on: Sequence[str], size: Column, size_per_task: int
) -> DataFrame:
    """Add a ``shard`` column and repartition by key and shard, scaling the partition count with the total ``size``.

    ``shard`` is null for keys that fit in one task. Larger keys are split into numbered shards, with duplicate rows in
    the same shard. A subsequent grouping by the key, the shard and any other columns needs no shuffle.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    key_loads = cut_lineage(
        df.groupBy(key_hash).agg((F.sum(size) / size_per_task).alias("_load"))
    )
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(key_loads.agg(F.sum("_load")).first()[0] or 0),
    )
    hot_keys = (
        key_loads.filter(col("_load") > 1)
        .orderBy(desc("_load"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(hot_keys), "_key_hash", "left")
        .select(*df.columns, pmod(xxhash64(*df.columns), ceil("_load")).alias("shard"))
        .repartition(num_tasks, *on, "shard")
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) if match_nulls else col(name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
