"""Row numbers and running totals that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from nightrate.operators.execution import cut_lineage

Ordering = Sequence[Column | str]


def with_running_total(
    df: DataFrame, weight: Column, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` (including the current row) and ``group_total`` of ``weight`` within each group.

    The rows are range-partitioned evenly, so a large group spans many partitions.
    Each partition is summed independently and then offset by the totals of the preceding partitions.
    ``order_by`` must uniquely order the rows of a group, and weights must be non-negative.
    """
    # Range bounds are resampled on every run, so materialize the partitions before reading them twice.
    partitioned = cut_lineage(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    window = Window.partitionBy(*by, "_slice")
    running_total = F.sum(weight).over(
        window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    group_total = F.sum(weight).over(window)

    if (num_partitions := partitioned.rdd.getNumPartitions()) > 1:
        partitioned = partitioned.withColumn("_group", struct(*by) if by else lit(0))
        offsets = broadcast(_cross_partition_offsets(partitioned, weight))
        partitioned = partitioned.repartitionById(num_partitions, "_slice").join(
            offsets, ["_group", "_slice"], "left"
        )
        running_total = running_total + coalesce("_before", lit(0))
        group_total = coalesce("_all", group_total)
    return partitioned.select(
        *df.columns,
        running_total.alias("running_total"),
        group_total.alias("group_total"),
    )


def _cross_partition_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    """For groups that span partitions, sum the weight in preceding partitions (``_before``) and overall (``_all``).

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    window = Window.partitionBy("_group")
    preceding_window = window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("_piece"))
        .withColumns(
            {
                "_before": F.sum("_piece").over(preceding_window),
                "_all": F.sum("_piece").over(window),
            }
        )
        .filter(col("_piece") != col("_all"))
    )


def with_position(
    df: DataFrame, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = with_running_total(df, lit(1), order_by, by)
    return numbered.select(
        *df.columns, col("running_total").cast("int").alias("position")
    )


def order_by_frequency(
    counts: DataFrame, value_column: str, count_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank a frequency table by count descending, then by value ascending with nulls first."""
    return with_position(
        counts, [desc(count_column), asc_nulls_first(value_column)], by
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    For ``k`` up to 1,000 Spark applies the limit inside every map task before the shuffle, so a skewed
    group shuffles only ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions rank lowest."""
    newest_first = Window.partitionBy(*key).orderBy(
        *[desc_nulls_last(name) for name in version_columns]
    )
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )
