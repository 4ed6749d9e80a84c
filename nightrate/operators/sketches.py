"""Approximate column profiling with fixed-size sketches, in a single scan and without shuffling input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from nightrate.operators.columns import aggregate_as_rows
from nightrate.operators.execution import with_few_partials

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``non_null`` count and a ``distinct_estimate`` capped at that count."""
    aggregates = {}
    for name in columns:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _REGISTER_BITS
        )
        aggregates[name] = {
            "non_null": count(name),
            "distinct_estimate": least(hll_sketch_estimate(sketch), count(name)),
        }
    return aggregate_as_rows(with_few_partials(df), "column_name", aggregates)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the values making up at least ``min_support`` of a column's ``n`` non-null values, with estimated counts.

    Values below half that frequency are never reported, and each count is accurate to within ``min_support * n / 4``.
    """
    # A sketch that tracks m items has a count error below 3.5 n / m.
    max_tracked = math.ceil(3.5 / (min_support / 4)) * 2
    top_k = math.ceil(2 / min_support) + 1
    aggregates = {
        name: {
            "n": count(name),
            "top": call_function(
                "approx_top_k", col(name).cast("string"), lit(top_k), lit(max_tracked)
            ),
        }
        for name in columns
    }
    return (
        aggregate_as_rows(with_few_partials(df), "column_name", aggregates)
        .select("column_name", "n", inline("top").alias("value_text", "count_estimate"))
        .filter(
            col("value_text").isNotNull()
            & (col("count_estimate") >= 0.75 * min_support * col("n"))
        )
        .select("column_name", "value_text", "n", "count_estimate")
    )
