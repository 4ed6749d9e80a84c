"""Regression metrics as aggregate expressions, so they can be computed in a single scan, per group or on a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from nightrate.functions.numeric import varies
from nightrate.operators.columns import aggregate_as_rows


def error_metrics(
    label_col: str, prediction_col: str, metric_names: Sequence[str]
) -> dict[str, Column]:
    """Return aggregates for the requested metrics: any of ``scored_rows``, ``bias``, ``mae``, ``rmse`` and ``r2``.

    Error is prediction minus label. ``r2`` is 1 - SSE/SST about the mean label of the evaluated rows: it can be
    negative, and it is null when the label is constant. On empty input, all metrics except the count are null.
    """
    error = col(prediction_col) - col(label_col)
    mse = avg(error * error)
    metrics = {
        "scored_rows": count("*"),
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(mse),
        "r2": when(varies(col(label_col)), 1 - try_divide(mse, var_pop(label_col))),
    }
    return {name: metrics[name].alias(name) for name in metric_names}


def evaluate(
    scored_df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> dict[str, float | None]:
    """Compute ``scored_rows``, ``rmse`` and ``r2`` for one prediction column."""
    return (
        scored_df.agg(
            *error_metrics(
                label_col, prediction_col, ["scored_rows", "rmse", "r2"]
            ).values()
        )
        .first()
        .asDict()
    )


def compare_predictions(
    scored_df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    metric_names: Sequence[str],
) -> DataFrame:
    """Return one row of metrics per prediction column, with the column name in ``model``."""
    return aggregate_as_rows(
        scored_df,
        "model",
        {
            name: error_metrics(label_col, name, metric_names)
            for name in prediction_cols
        },
    )
