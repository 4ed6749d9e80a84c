"""Export the boosted price model as a portable table of decision rules."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from nightrate.catalog import job
from nightrate.ml.pipelines import load_model, save_model
from nightrate.ml.tree_rules import tree_rules
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import read_cleansed_lineage
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    ensure_cleansed_folder,
    read_cleansed_split,
)
from nightrate.plans.modeling.families import train_boosted
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import create_local_dataframe

_SCHEMA = (
    "tree_no int, node_id int, feature string, threshold double, left_values array<string>, left_id int, "
    "right_id int, contribution double, train_rows bigint"
)


@job
def export_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each node of the saved boosted model, with its training row count, to ``boosted_rules``.

    If ``models_dir`` is not given, the model is trained and saved first.
    """
    folder = output_folder(spark, output_dir)
    cleansed_folder = ensure_cleansed_folder(data_dir, folder)
    train_df = train_rows(read_cleansed_split(cleansed_folder))
    if not models_dir:
        save_model(
            train_boosted(train_df),
            folder,
            "boosted",
            read_cleansed_lineage(cleansed_folder),
        )
    nodes = tree_rules(
        load_model(Folder(spark, models_dir or folder.path), "boosted"),
        PRICE_FEATURES,
        train_df,
    )
    return folder.write_table(
        "boosted_rules", create_local_dataframe(spark, map(astuple, nodes), _SCHEMA)
    )
