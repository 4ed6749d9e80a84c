"""Price model families and shared helpers for the modeling jobs."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from nightrate.ml.evaluation import evaluate
from nightrate.ml.linear import gamma_pipeline, least_squares_pipeline
from nightrate.ml.pipelines import (
    fit_pipeline,
    has_model,
    load_model,
    save_definition,
    save_model,
    score_batch,
)
from nightrate.ml.trees import Boosting, boosted_pipeline, fit_trees, forest_pipeline
from nightrate.operators.execution import map_concurrently
from nightrate.operators.splitting import holdout_rows
from nightrate.plans.features.modeling_rows import PRICE_FEATURES
from nightrate.sources.storage import Folder

ELASTIC_NET_PENALTY = 0.005


def train_linear(train: DataFrame) -> PipelineModel:
    """Fit a least-squares regression on price."""
    return fit_pipeline(least_squares_pipeline(PRICE_FEATURES, "price"), train)


def train_log_linear(train: DataFrame) -> PipelineModel:
    """Fit a least-squares regression on log price."""
    return fit_pipeline(
        least_squares_pipeline(PRICE_FEATURES, "log_price", log_scale=True), train
    )


def train_ridge(train: DataFrame, penalty: float) -> PipelineModel:
    """Fit a ridge regression on price, adding ``penalty`` times the squared weights to the mean loss."""
    return fit_pipeline(
        least_squares_pipeline(PRICE_FEATURES, "price", l2=penalty), train
    )


def train_elastic_net(
    train: DataFrame, penalty: float = ELASTIC_NET_PENALTY
) -> PipelineModel:
    """Fit an elastic net on log price with equal L1 and L2 penalties."""
    pipeline = least_squares_pipeline(
        PRICE_FEATURES, "log_price", log_scale=True, l1=penalty, l2=penalty
    )
    return fit_pipeline(pipeline, train)


def train_gamma(train: DataFrame) -> PipelineModel:
    """Fit a gamma regression on price."""
    return fit_pipeline(gamma_pipeline(PRICE_FEATURES, "price"), train)


def train_forest(train: DataFrame) -> PipelineModel:
    """Fit a random forest on log price."""
    return fit_trees(forest_pipeline(PRICE_FEATURES, "log_price"), train, "listing_id")


def train_boosted(train: DataFrame, boosting: Boosting = Boosting()) -> PipelineModel:
    """Fit boosted trees on log price. The log transform keeps price outliers from dominating the fit."""
    return fit_trees(
        boosted_pipeline(PRICE_FEATURES, "log_price", boosting), train, "listing_id"
    )


FAMILIES: dict[str, Callable[[DataFrame], PipelineModel]] = {
    "linear": train_linear,
    "log_linear": train_log_linear,
    "elastic_net": train_elastic_net,
    "gamma": train_gamma,
    "forest": train_forest,
    "boosted": train_boosted,
}


def train_families(
    train: DataFrame, family_names: Sequence[str], models_dir: str | None = None
) -> dict[str, PipelineModel]:
    """Train the given model families concurrently, reusing any models already saved in ``models_dir``."""
    models_folder = models_dir and Folder(train.sparkSession, models_dir)

    def load_or_train(name: str) -> PipelineModel:
        return (
            load_model(models_folder, name)
            if models_folder and has_model(models_folder, name)
            else FAMILIES[name](train)
        )

    return dict(
        zip(
            family_names,
            map_concurrently(train.sparkSession, load_or_train, family_names),
        )
    )


def save_boosted_definition(
    folder: Folder, boosting: Boosting = Boosting(), name: str = "boosted"
) -> Pipeline:
    """Save the unfitted boosted pipeline as ``<name>_definition`` and return the reloaded pipeline."""
    return save_definition(
        boosted_pipeline(PRICE_FEATURES, "log_price", boosting), folder, name
    )


def save_and_evaluate(
    name: str,
    model: PipelineModel,
    modeling_df: DataFrame,
    folder: Folder,
    lineage: dict[str, Any],
) -> DataFrame:
    """Save ``<name>_model`` with its lineage, then reload it and score the holdout set.

    Write error metrics in price units to ``<name>_metrics`` and return the saved ``<name>_predictions`` table.
    """
    save_model(model, folder, name, lineage)
    scored_df = score_batch(load_model(folder, name), holdout_rows(modeling_df))
    predictions_df = scored_df.select(
        "listing_id", "price", *scored_df.columns[len(modeling_df.columns) :]
    )
    saved_df = folder.write_table(f"{name}_predictions", predictions_df)
    folder.write_json(f"{name}_metrics", evaluate(saved_df, "price"))
    return saved_df
