"""Hyperparameter tuning for boosted models."""

import itertools
import math
import statistics
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame

from nightrate.ml.trees import Boosting, rmse_by_round
from nightrate.operators.execution import map_concurrently

TARGET_R2 = 0.90


@dataclass(frozen=True)
class Trial:
    """A boosting config with its fitted model and validation metrics."""

    boosting: Boosting
    model: PipelineModel
    scored_rows: int
    r2: float | None


@dataclass(frozen=True)
class CrossValidated:
    """A boosting config with its total scored row count and mean RMSE across folds."""

    boosting: Boosting
    scored_rows: int
    rmse: float


def search_until(
    configs: Iterable[Boosting],
    fit: Callable[[Boosting], PipelineModel],
    validate: Callable[[PipelineModel], dict],
    target_r2: float = TARGET_R2,
) -> list[Trial]:
    """Try the configs in order, stopping early once one reaches ``target_r2``.

    ``validate`` must return ``scored_rows`` and ``r2``, as ``evaluate`` does.
    """
    trials = []
    for config in configs:
        model = fit(config)
        metrics = validate(model)
        trials.append(Trial(config, model, metrics["scored_rows"], metrics["r2"]))
        if metrics["r2"] is not None and metrics["r2"] >= target_r2:
            break
    return trials


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest R2. Ties go to the earliest trial."""
    return max(trials, key=lambda trial: -math.inf if trial.r2 is None else trial.r2)


def cross_validate(
    grid: Sequence[Boosting],
    fit: Callable[[DataFrame, Boosting], PipelineModel],
    df: DataFrame,
    fold_col: Column,
    num_folds: int,
) -> list[CrossValidated]:
    """Run k-fold cross-validation over the grid. Return an empty list if any fold has no scored rows.

    A shorter boosting run is a prefix of a longer one, so configs that differ only in rounds share one fit per fold.
    """
    max_rounds = max(config.rounds for config in grid)
    fit_configs = {config: replace(config, rounds=max_rounds) for config in grid}
    runs = list(
        itertools.product(dict.fromkeys(fit_configs.values()), range(num_folds))
    )

    def validate(run: tuple[Boosting, int]) -> tuple[int, list[float]]:
        config, fold = run
        return rmse_by_round(
            fit(df.filter(fold_col != fold), config), df.filter(fold_col == fold)
        )

    run_results = dict(zip(runs, map_concurrently(df.sparkSession, validate, runs)))
    if not all(scored_rows for scored_rows, _ in run_results.values()):
        return []

    results = []
    for config in grid:
        counts, rmse_curves = zip(
            *(run_results[fit_configs[config], fold] for fold in range(num_folds))
        )
        mean_rmse = statistics.fmean(curve[config.rounds - 1] for curve in rmse_curves)
        results.append(CrossValidated(config, sum(counts), mean_rmse))
    return results
