"""End-to-end price study: cleanse CSV exports, train two models and report their metrics."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from nightrate.catalog import job
from nightrate.ml.evaluation import evaluate
from nightrate.ml.trees import Boosting, fit_trees
from nightrate.operators.execution import map_concurrently
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import (
    CLEANSED_TABLE,
    CLEANSING_REPORT,
    read_cleansed_lineage,
)
from nightrate.plans.features.modeling_rows import split_for_modeling
from nightrate.plans.ingest.exports import (
    cleanse_exports,
    land_exports,
    load_exports,
    load_landed,
)
from nightrate.plans.modeling.families import (
    save_and_evaluate,
    save_boosted_definition,
    train_linear,
)
from nightrate.sources.csv_files import list_files
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

Loader = Callable[[SparkSession, str], DataFrame]

_SUMMARY_SCHEMA = (
    "records_read bigint, cleansed_rows bigint, train_rows bigint, scored_rows bigint, linear_rmse double, "
    "linear_r2 double, boosted_rmse double, boosted_r2 double, boosted_log_rmse double"
)


def run_price_study(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    load: Loader = load_exports,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Cleanse a folder of exports, train and save the linear and boosted models, and return a one-row summary.

    Columns are matched by position, or by name if ``load`` is ``load_exports_by_header``. Every output is read back
    from storage before use. Rerunning after an interruption resumes from the stored cleansed table, unless the exports
    have changed.
    """
    folder = output_folder(spark, output_dir)
    modeling_df = split_for_modeling(
        _get_or_create_cleansed_table(exports_dir, load, folder)
    )
    train_df = train_rows(modeling_df)
    lineage = read_cleansed_lineage(folder)

    # Exports may contain any number of duplicates of a listing, so listing_id is not a safe partition key.
    train_boosted = partial(
        fit_trees, save_boosted_definition(folder, boosting), key=None
    )
    trainers = {"linear": train_linear, "boosted": train_boosted}
    _, boosted_predictions_df = map_concurrently(
        spark,
        lambda name: save_and_evaluate(
            name, trainers[name](train_df), modeling_df, folder, lineage
        ),
        trainers,
    )

    row_counts = folder.read_json(CLEANSING_REPORT)["rows_left"]
    linear_metrics = folder.read_json("linear_metrics")
    boosted_metrics = folder.read_json("boosted_metrics")
    log_scale_metrics = evaluate(
        boosted_predictions_df.withColumn("price", F.log("price")),
        "price",
        "log_prediction",
    )
    summary = {
        "records_read": row_counts["loaded"],
        "cleansed_rows": row_counts["stay_within_year"],
        "train_rows": train_df.count(),
        "scored_rows": linear_metrics["scored_rows"],
        "linear_rmse": linear_metrics["rmse"],
        "linear_r2": linear_metrics["r2"],
        "boosted_rmse": boosted_metrics["rmse"],
        "boosted_r2": boosted_metrics["r2"],
        "boosted_log_rmse": log_scale_metrics["rmse"],
    }
    folder.write_json("study_summary", summary)
    return create_local_dataframe(spark, [list(summary.values())], _SUMMARY_SCHEMA)


def _get_or_create_cleansed_table(
    exports_dir: str, load: Loader, folder: Folder
) -> DataFrame:
    """Reuse the cleansed table if it is complete and came from the same files and loader; otherwise rebuild it."""
    files_df = list_files(folder.spark, exports_dir)
    digest = bit_xor(xxhash64(*files_df.columns))
    fingerprint = (
        files_df.agg(count("*").alias("files"), digest.alias("digest")).first().asDict()
    )
    source = {**fingerprint, "read_by": load.__name__}
    if (
        CLEANSED_TABLE in folder.finished()
        and read_cleansed_lineage(folder).get("source") == source
    ):
        log.info("Going on from the stored cleansed table")
        return folder.read_table(CLEANSED_TABLE)
    return cleanse_exports(load(folder.spark, exports_dir), folder, source)


@job
def price_study_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cleanse the uploaded exports, train and save two price models, and report their holdout metrics."""
    folder = output_folder(spark, output_dir)
    return run_price_study(
        spark, land_exports(data_dir, folder), folder.path, load_landed
    )
