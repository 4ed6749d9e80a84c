"""Exact nearest-rank quantiles. The ``p`` quantile of ``n`` values is the value at sorted rank ``ceil(p * n)``.

Spark's exact percentile keeps every distinct value of a group in one task's memory. Here the rows
are first aggregated to counts per value, and the counts are ranked across the cluster.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnan, posexplode, when

from nightrate.operators.execution import cached, collect_if_small
from nightrate.operators.ranking import with_running_total

MEDIAN = Fraction(1, 2)

# Scores and room counts have low cardinality at any scale. Collecting so few counts is faster than ranking in Spark.
_MAX_COLLECTED_COUNTS = 10_000


def quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return the probabilities that split a column into ``num_bins`` equal-frequency bins."""
    return [Fraction(index, num_bins) for index in range(1, num_bins)]


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n``, the ``mean`` and one quantile per named probability for each group with non-null values.

    A null key forms its own group. ``weight`` names a count column if the rows are already aggregated.
    """
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(*by, column)
        .agg((F.sum(weight) if weight else count("*")).alias("_count"))
    )
    ranked = with_running_total(counts, col("_count"), [column], by)
    group_size = col("group_total")
    # Use decimals: a probability may identify one exact rank among billions, so the products can exceed 64 bits.
    rank = col("running_total").cast("decimal(19, 0)")
    decimal_size = group_size.cast("decimal(19, 0)")
    quantiles = [
        F.min(
            when(rank * p.denominator >= decimal_size * p.numerator, col(column))
        ).alias(name)
        for name, p in probabilities.items()
    ]
    mean = F.sum(col(column) * col("_count")) / F.max(group_size)
    return ranked.groupBy(*by).agg(
        F.max(group_size).alias("n"), mean.alias("mean"), *quantiles
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute the quantiles of several numeric columns in a single scan, ignoring null and NaN.

    A column with no values maps to an empty list.
    """
    values = array(*[col(name).cast("double") for name in columns]).cast(
        "array<double>"
    )
    counts = (
        df.select(posexplode(values).alias("column", "value"))
        .where(col("value").isNotNull() & ~isnan("value"))
        .groupBy("column", "value")
        .count()
    )
    with cached(counts):
        histogram = collect_if_small(counts, _MAX_COLLECTED_COUNTS)
        if histogram is not None:
            quantiles = _histogram_quantiles(histogram, probabilities)
        else:
            named_probabilities = {
                f"q{index}": p for index, p in enumerate(probabilities)
            }
            quantile_rows = grouped_quantiles(
                counts, ["column"], "value", named_probabilities, weight="count"
            ).collect()
            quantiles = {
                row["column"]: [row[name] for name in named_probabilities]
                for row in quantile_rows
            }
    return {name: quantiles.get(index, []) for index, name in enumerate(columns)}


def _histogram_quantiles(
    histogram: pa.Table, probabilities: Sequence[Fraction]
) -> dict[int, list[float]]:
    quantiles = {}
    for column, value_counts in (
        histogram.sort_by("value").to_pandas().groupby("column")
    ):
        cumulative_counts = value_counts["count"].to_numpy().cumsum()
        ranks = [math.ceil(p * int(cumulative_counts[-1])) for p in probabilities]
        quantiles[column] = (
            value_counts["value"]
            .to_numpy()[np.searchsorted(cumulative_counts, ranks)]
            .tolist()
        )
    return quantiles
