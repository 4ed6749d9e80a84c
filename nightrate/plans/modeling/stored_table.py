"""Standalone model training from an existing cleansed table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightrate.catalog import job
from nightrate.listings import CLEANSED_COLUMNS
from nightrate.ml.pipelines import load_model, score_side_by_side
from nightrate.ml.trees import Boosting, fit_trees
from nightrate.operators.execution import cached, map_concurrently
from nightrate.operators.splitting import holdout_rows, train_rows
from nightrate.plans.features.modeling_rows import split_for_modeling
from nightrate.plans.modeling.families import (
    save_and_evaluate,
    save_boosted_definition,
    train_linear,
)
from nightrate.plans.scrapes.upserts import (
    CURRENT_CLEANSED,
    read_cleansed,
    refresh_cleansed_table,
)
from nightrate.sources.storage import output_folder


def train_price_models(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    boosting_configs: Mapping[str, Boosting],
) -> DataFrame:
    """Train, save and evaluate the linear model and one boosted model per named config.

    The cleansed table at ``table_path`` is read but never modified. Returns the ``predictions`` table: the holdout
    listings with one ``<name>_prediction`` column per model.
    """
    folder = output_folder(spark, output_dir)
    trainers = {"linear": train_linear}
    for name, boosting in boosting_configs.items():
        # A table cleansed from exports may contain duplicate listings, so listing_id is not a safe partition key.
        trainers[name] = partial(
            fit_trees, save_boosted_definition(folder, boosting, name), key=None
        )

    with cached(
        split_for_modeling(read_cleansed(spark, table_path).select(*CLEANSED_COLUMNS))
    ) as modeling_df:

        def train_model(name: str) -> None:
            save_and_evaluate(
                name,
                trainers[name](train_rows(modeling_df)),
                modeling_df,
                folder,
                {"source": {"table": table_path}},
            )

        map_concurrently(spark, train_model, trainers)
        models = {f"{name}_prediction": load_model(folder, name) for name in trainers}
        scored_df = score_side_by_side(models, holdout_rows(modeling_df))
        return folder.write_table(
            "predictions", scored_df.select("listing_id", "price", *models)
        )


@job
def train_from_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(max_depth=2, rounds=3, learning_rate=0.5),
) -> DataFrame:
    """Refresh the cleansed table, then train both price models and a ``custom`` model configured by ``boosting``.

    The models and their reports are written to the ``from_stored_table`` subfolder.
    """
    folder = output_folder(spark, output_dir)
    refresh_cleansed_table(spark, data_dir, folder.path)
    boosting_configs = {"boosted": Boosting(), "custom": boosting}
    return train_price_models(
        spark,
        folder.path_of(CURRENT_CLEANSED),
        folder.path_of("from_stored_table"),
        boosting_configs,
    )
