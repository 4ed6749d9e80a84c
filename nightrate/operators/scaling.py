"""Z-score standardization of scalar numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_samp, struct, when

from nightrate.functions.numeric import varies

ScalerStats = Mapping[str, Mapping[str, float | None]]


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> ScalerStats:
    """Compute each column's ``mean`` and sample standard ``deviation``. The deviation is None for constant columns."""
    aggregates = [
        struct(
            avg(name).alias("mean"),
            when(varies(col(name)), stddev_samp(name)).alias("deviation"),
        ).alias(name)
        for name in columns
    ]
    return df.agg(*aggregates).first().asDict(recursive=True)


def standardize(df: DataFrame, scaler_stats: ScalerStats) -> DataFrame:
    """Replace each column with its z-score, or with 0.0 if its standard deviation is None or zero."""

    def z_score(name: str, mean: float | None, deviation: float | None) -> Column:
        return (col(name) - mean) / deviation if deviation else lit(0.0)

    return df.withColumns(
        {name: z_score(name, **stats) for name, stats in scaler_stats.items()}
    )
