"""One job per model family. Each trains on the saved cleansed table and scores the holdout set.

Holdout listings with categories not seen during training are skipped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from nightrate.catalog import job
from nightrate.ml.linear import named_weights
from nightrate.ml.pipelines import load_model
from nightrate.ml.trees import Boosting, fit_trees
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import read_cleansed_lineage
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    ensure_cleansed_folder,
    read_cleansed_split,
)
from nightrate.plans.modeling.families import (
    FAMILIES,
    save_and_evaluate,
    save_boosted_definition,
)
from nightrate.sources.storage import Folder, output_folder


def _train_and_evaluate(
    name: str,
    data_dir: str,
    folder: Folder,
    train_fn: Callable[[DataFrame], PipelineModel] | None = None,
) -> DataFrame:
    cleansed_folder = ensure_cleansed_folder(data_dir, folder)
    modeling_df = read_cleansed_split(cleansed_folder)
    return save_and_evaluate(
        name,
        (train_fn or FAMILIES[name])(train_rows(modeling_df)),
        modeling_df,
        folder,
        read_cleansed_lineage(cleansed_folder),
    )


@job
def linear_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a least-squares price model."""
    return _train_and_evaluate(
        "linear", data_dir, output_folder(spark, output_dir)
    ).drop("log_prediction")


@job
def boosted_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train, save and evaluate boosted trees on log price. Also save the unfitted pipeline."""
    folder = output_folder(spark, output_dir)
    train_fn = partial(
        fit_trees, save_boosted_definition(folder, boosting), key="listing_id"
    )
    return _train_and_evaluate("boosted", data_dir, folder, train_fn)


@job
def forest_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a random forest on log price."""
    return _train_and_evaluate("forest", data_dir, output_folder(spark, output_dir))


@job
def gamma_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a gamma regression, which models skewed prices without log retransformation bias."""
    return _train_and_evaluate(
        "gamma", data_dir, output_folder(spark, output_dir)
    ).drop("log_prediction")


@job
def elastic_net_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate an elastic net on log price, and write zero-weight terms to ``unused_features``."""
    folder = output_folder(spark, output_dir)
    predictions_df = _train_and_evaluate("elastic_net", data_dir, folder)
    weights = named_weights(load_model(folder, "elastic_net"), PRICE_FEATURES)
    folder.write_json(
        "unused_features",
        [term for term in weights if term != "intercept" and not weights[term]],
    )
    return predictions_df.drop("log_prediction")
