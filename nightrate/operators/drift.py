"""Drift detection using the population stability index (PSI) between a baseline table and later batches."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
)

from nightrate.functions.numeric import bin_index
from nightrate.operators.quantiles import column_quantiles, quantile_probabilities

# Added to every bin count to keep the PSI finite when a bin is empty.
_SMOOTHING = 0.5


def population_stability(
    baseline_df: DataFrame,
    batches_df: DataFrame,
    batch_col: str,
    columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Return the row count (``records``) and ``psi`` against the baseline for each batch and numeric column.

    Bin edges are the baseline's distinct quantiles, with a separate bin for nulls.
    """
    quantiles = column_quantiles(baseline_df, columns, quantile_probabilities(num_bins))
    bin_edges = [sorted(set(quantiles[name])) for name in columns]
    bin_counts = {
        (slot, i): count
        for slot, i, count in _count_bins(baseline_df, columns, bin_edges).collect()
    }
    baseline_counts = [
        lit(np.array([bin_counts.get((slot, i), 0) for i in range(len(edges) + 2)]))
        for slot, edges in enumerate(bin_edges)
    ]
    baseline_rows = sum(bin_counts.values()) // len(columns)

    def smoothed_fraction(count: Column, num_rows: Column | int) -> Column:
        return (count + _SMOOTHING) / (num_rows + _SMOOTHING * size("expected"))

    def psi_term(expected: Column, bin_idx: Column) -> Column:
        observed = coalesce(try_element_at("observed", bin_idx), lit(0))
        observed_frac = smoothed_fraction(observed, col("records"))
        expected_frac = smoothed_fraction(expected, baseline_rows)
        return (observed_frac - expected_frac) * log(observed_frac / expected_frac)

    return (
        _count_bins(batches_df, columns, bin_edges, by=[batch_col])
        .groupBy(batch_col, "slot")
        .agg(
            F.sum("count").alias("records"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("observed"),
        )
        .withColumn("expected", array(*baseline_counts)[col("slot")])
        .select(
            batch_col,
            lit(list(columns))[col("slot")].alias("column_name"),
            "records",
            aggregate(
                transform("expected", psi_term), lit(0.0), lambda acc, x: acc + x
            ).alias("psi"),
        )
    )


def _count_bins(
    df: DataFrame,
    columns: Sequence[str],
    bin_edges: list[list[float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per column index (``slot``) and ``bin``. Bin 0 holds the nulls."""
    max_edges = max(map(len, bin_edges))
    padded_edges = lit(
        np.array(
            [edges + [np.inf] * (max_edges - len(edges)) for edges in bin_edges]
        ).ravel()
    )
    column_edges = [padded_edges[col("slot") * max_edges + i] for i in range(max_edges)]
    return (
        df.select(*by, posexplode(array(*columns)).alias("slot", "value"))
        .groupBy(
            *by,
            "slot",
            coalesce(1 + bin_index(col("value"), column_edges), lit(0)).alias("bin")
        )
        .count()
    )
