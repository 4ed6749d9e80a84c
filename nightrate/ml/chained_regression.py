"""Imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011), without random sampling."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from nightrate.ml.least_squares import fit_least_squares
from nightrate.operators.moments import (
    Moments,
    collect_nonempty_group_moments,
    merge_moments,
)


def impute_by_regression(
    df: DataFrame, initial_values: Mapping[str, float], num_rounds: int
) -> DataFrame:
    """Impute nulls in a small set of numeric columns by regressing each on the others.

    Nulls are first filled with their column's initial value. Each round regresses every column in turn on the others,
    using the rows where it is observed, and replaces its missing values with the predictions.

    Rows with the same missingness pattern are always imputed by the same linear function of their initial values.
    All rounds can therefore run on the per-pattern moments, and the table is scanned only twice.
    """
    columns = list(initial_values)
    if not columns:
        return df

    initial_cols = {
        name: coalesce(name, lit(value)) for name, value in initial_values.items()
    }
    null_mask_col = sum(
        col(name).isNull().cast("long") * 2**bit for bit, name in enumerate(columns)
    )
    transforms = _run_imputation_rounds(
        collect_nonempty_group_moments(
            df, initial_cols, null_mask_col, 2 ** len(columns)
        ),
        columns,
        num_rounds,
    )

    inputs = [*initial_cols.values(), lit(1.0)]
    imputed_cols = {}
    for bit, name in enumerate(columns):
        estimates = [
            when(
                null_mask_col == null_mask,
                sum(weight * x for weight, x in zip(transform[bit].tolist(), inputs)),
            )
            for null_mask, transform in transforms.items()
            if null_mask & 2**bit
        ]
        imputed_cols[name] = coalesce(name, *estimates)
    return df.withColumns(imputed_cols)


def _run_imputation_rounds(
    moments_by_mask: Mapping[int, Moments], columns: list[str], num_rounds: int
) -> dict[int, np.ndarray]:
    """Return a matrix per observed null mask that maps an initialized row, with a 1 appended, to its imputed values."""
    num_cols = len(columns)
    transforms = {
        null_mask: np.eye(num_cols, num_cols + 1)
        for null_mask in sorted(moments_by_mask)
    }
    for _ in range(num_rounds):
        for bit, name in enumerate(columns):
            observed_moments = [
                moments_by_mask[null_mask].mapped(
                    transform[:, :num_cols], transform[:, num_cols]
                )
                for null_mask, transform in transforms.items()
                if not null_mask & 2**bit
            ]
            if not observed_moments:
                continue
            fit = fit_least_squares(
                merge_moments(observed_moments),
                [other for other in columns if other != name],
                name,
            )
            weights = np.array([fit.weights.get(other, 0.0) for other in columns])
            for null_mask, transform in transforms.items():
                if null_mask & 2**bit:
                    transform[bit] = weights @ transform
                    transform[bit, num_cols] += fit.intercept
    return transforms
