"""Binning, label transforms and aggregates that handle constant input safely."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    expm1,
    lit,
    log,
    md5,
    signum,
    sqrt,
    substring,
    try_divide,
    when,
)


def bin_index(value: Column, bin_edges: Iterable[float | Column]) -> Column:
    """Return the number of bin edges strictly below the value, or null for null input."""
    return when(
        value.isNotNull(),
        sum(((value > edge).cast("int") for edge in bin_edges), lit(0)),
    )


def hash_bucket(key: Column, seed: int, num_buckets: int) -> Column:
    """Assign the key to a deterministic hash bucket. Uses MD5 so that other engines can reproduce it."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def box_cox(value: Column, exponent: float) -> Column:
    """Apply the Box-Cox transform to a positive value. Exponent 0 gives the natural logarithm."""
    return expm1(exponent * log(value)) / exponent if exponent else log(value)


def varies(value: Column) -> Column:
    """Check whether a group has at least two distinct non-null values. Unlike variance, this has no rounding error."""
    return coalesce(F.max(value) > F.min(value), lit(False))


def skewness(value: Column) -> Column:
    """Compute a group's population skewness, or null if its values are constant."""
    return when(varies(value), F.skewness(value))


def correlation_from_sums(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute Pearson correlation from centered sums, clamped to [-1, 1], or null if either variable is constant."""
    ratio = try_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy))
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)
