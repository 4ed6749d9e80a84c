"""Hyperparameter tuning using only the training set."""

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightrate.catalog import job
from nightrate.ml.evaluation import evaluate
from nightrate.ml.least_squares import fit_ridge
from nightrate.ml.pipelines import save_model, score_batch
from nightrate.ml.trees import Boosting
from nightrate.ml.tuning import best_trial, cross_validate, search_until
from nightrate.operators.moments import merge_moments
from nightrate.operators.splitting import holdout_rows, train_rows
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    linear_moments,
    materialize_split,
    load_materialized_modeling_rows,
    with_category_indices,
)
from nightrate.plans.modeling.families import train_boosted, train_ridge
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import create_local_dataframe

RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
RIDGE_FOLDS = 5
BOOSTING_GRID = tuple(
    Boosting(max_depth, rounds) for max_depth in (3, 5) for rounds in (25, 100)
)
BOOSTING_FOLDS = 3
BOOSTING_CONFIGS_BY_COMPLEXITY = (
    Boosting(2, 10),
    Boosting(3, 25),
    Boosting(4, 50),
    Boosting(5, 100),
    Boosting(6, 150),
)
# tune_until_score fits on training rows in buckets below this threshold and validates on the rest.
FITTING_BUCKETS = 64


@job
def ridge_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the ridge penalty by five-fold cross-validation and save the refitted model as ``ridge_model``.

    All 25 fits and their RMSEs are derived from per-fold moments computed in a single scan.
    """
    folder = output_folder(spark, output_dir)
    train_df = train_rows(load_materialized_modeling_rows(data_dir, folder))
    fold_col = col("bucket") % RIDGE_FOLDS
    fold_moments = linear_moments(
        with_category_indices(train_df), {"price": col("price")}, fold_col, RIDGE_FOLDS
    )

    def compute_fold_rmse(penalty: float, fold: int) -> float | None:
        train_moments = merge_moments(fold_moments[:fold] + fold_moments[fold + 1 :])
        return (
            fit_ridge(train_moments, PRICE_FEATURES.columns, "price", penalty).rmse(
                fold_moments[fold]
            )
            if train_moments.count
            else None
        )

    fold_rmses = {
        penalty: [compute_fold_rmse(penalty, fold) for fold in range(RIDGE_FOLDS)]
        for penalty in RIDGE_PENALTIES
    }
    valid_rmses = {
        penalty: [rmse for rmse in fold_rmses[penalty] if rmse is not None]
        for penalty in fold_rmses
    }
    mean_rmses = {
        penalty: statistics.fmean(rmses)
        for penalty, rmses in valid_rmses.items()
        if rmses
    }
    best_penalty = min(
        mean_rmses, key=lambda penalty: (mean_rmses[penalty], -penalty), default=None
    )
    if best_penalty is not None:
        save_model(train_ridge(train_df, best_penalty), folder, "ridge")

    result_rows = [
        (
            penalty,
            fold,
            fold_moments[fold].count,
            rmse,
            mean_rmses.get(penalty),
            penalty == best_penalty,
        )
        for penalty in RIDGE_PENALTIES
        for fold, rmse in enumerate(fold_rmses[penalty])
    ]
    schema = "penalty double, fold int, validation_rows bigint, rmse double, mean_rmse double, chosen boolean"
    return create_local_dataframe(spark, result_rows, schema)


@job
def boosted_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select depth and rounds by three-fold cross-validation, then refit, save and test the best model once."""
    schema = "max_depth int, rounds int, validated_rows bigint, cv_rmse double, chosen boolean, test_rmse double"
    folder = output_folder(spark, output_dir)
    modeling_df = materialize_split(
        load_materialized_modeling_rows(data_dir, folder), folder
    )
    train_df = train_rows(modeling_df)
    cv_results = cross_validate(
        BOOSTING_GRID,
        train_boosted,
        train_df,
        col("bucket") % BOOSTING_FOLDS,
        BOOSTING_FOLDS,
    )
    if not cv_results:
        return create_local_dataframe(spark, [], schema)

    best_result = min(
        cv_results,
        key=lambda result: (
            result.rmse,
            result.boosting.rounds,
            result.boosting.max_depth,
        ),
    )
    model = train_boosted(train_df, best_result.boosting)
    save_model(model, folder, "tuned")
    test_rmse = evaluate(
        score_batch(model, holdout_rows(modeling_df)), "log_price", "log_prediction"
    )["rmse"]
    result_rows = [
        (
            result.boosting.max_depth,
            result.boosting.rounds,
            result.scored_rows,
            result.rmse,
            result is best_result,
            test_rmse if result is best_result else None,
        )
        for result in cv_results
    ]
    return create_local_dataframe(spark, result_rows, schema)


@job
def tune_until_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train increasingly complex boosted models, stopping early if one reaches a validation R2 of 0.90 on log price."""
    train_df = train_rows(
        load_materialized_modeling_rows(data_dir, output_folder(spark, output_dir))
    )
    is_fitting_row = col("bucket") < FITTING_BUCKETS
    trials = search_until(
        BOOSTING_CONFIGS_BY_COMPLEXITY,
        fit=lambda boosting: train_boosted(train_df.filter(is_fitting_row), boosting),
        validate=lambda model: evaluate(
            score_batch(model, train_df.filter(~is_fitting_row)),
            "log_price",
            "log_prediction",
        ),
    )
    selected_trial = best_trial(trials)
    result_rows = [
        (
            trial_number,
            trial.boosting.max_depth,
            trial.boosting.rounds,
            trial.scored_rows,
            trial.r2,
            trial is selected_trial,
        )
        for trial_number, trial in enumerate(trials, start=1)
    ]
    schema = "trial int, max_depth int, rounds int, validation_rows bigint, validation_r2 double, chosen boolean"
    return create_local_dataframe(spark, result_rows, schema)
