"""Automated feature selection for raw listings: impute nulls, drop constant features and rank by importance."""

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from nightrate.catalog import job
from nightrate.listings import AVAILABILITY_COLUMNS, TYPED_COLUMNS
from nightrate.ml.encoding import Features
from nightrate.ml.evaluation import evaluate
from nightrate.ml.pipelines import score_batch
from nightrate.ml.trees import Boosting, feature_importance, fit_trees, tree_encoding
from nightrate.ml.tuning import best_trial, search_until
from nightrate.operators.columns import explode_entries, widen_integers
from nightrate.operators.imputation import fill_missing, compute_fill_values
from nightrate.operators.profiling import profile_variance
from nightrate.operators.splitting import holdout_rows, split_by_strata, train_rows
from nightrate.plans.cleansing.recipe import cast_listing_columns
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import create_local_dataframe, read_table

FEATURES_TO_SELECT = 1

_EXTRA_CANDIDATE_FEATURES = ("neighborhood", "batch_no", *AVAILABILITY_COLUMNS)
CANDIDATE_FEATURES = tuple(
    name for name in (*TYPED_COLUMNS, *_EXTRA_CANDIDATE_FEATURES) if name != "price"
)

# A rough model is enough for ranking: few rounds at a high learning rate, with enough bins to isolate small groups.
_SCREENING_BASE_PARAMS = Boosting(learning_rate=0.5, bins=256)
_SCREENING_PARAM_GRID = (
    replace(_SCREENING_BASE_PARAMS, max_depth=3, rounds=5),
    replace(_SCREENING_BASE_PARAMS, max_depth=4, rounds=10),
)


def impute_candidate_features(raw_df: DataFrame) -> DataFrame:
    """Keep listings with a parseable price and impute each candidate feature with its median or mode."""
    labeled_df = widen_integers(
        cast_listing_columns(raw_df, _EXTRA_CANDIDATE_FEATURES), ["listing_id"]
    ).filter("price IS NOT NULL")
    return fill_missing(labeled_df, compute_fill_values(labeled_df, CANDIDATE_FEATURES))


def drop_constant_features(
    imputed_df: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Drop constant features and write ``varying_candidates``. Return that table and the variance profile."""
    profile_df = profile_variance(imputed_df, CANDIDATE_FEATURES)
    profile_rows = profile_df.collect()
    filtered_df = imputed_df.drop(
        *[row.feature for row in profile_rows if not row.kept]
    )
    return folder.write_table(
        "varying_candidates", filtered_df
    ), create_local_dataframe(folder.spark, profile_rows, profile_df.schema)


def rank_features_by_importance(df: DataFrame) -> dict[str, float]:
    """Return each candidate feature's importance for predicting price, in descending order."""
    features = Features.by_type(df, exclude=["listing_id", "price"])
    if not features.columns:
        return {}
    split_df = split_by_strata(df, "listing_id", "price")
    train_df = train_rows(split_df)
    validation_df = holdout_rows(split_df)

    def fit_model(boosting: Boosting) -> PipelineModel:
        encoding_stages = tree_encoding(features, "price", unseen="keep")
        return fit_trees(
            Pipeline(stages=[*encoding_stages, boosting.regressor("price")]),
            train_df,
            "listing_id",
        )

    trials = search_until(
        _SCREENING_PARAM_GRID,
        fit_model,
        lambda model: evaluate(score_batch(model, validation_df), "price"),
    )
    return feature_importance(best_trial(trials).model, features, train_df)


def screen_features(
    raw_df: DataFrame, folder: Folder
) -> tuple[DataFrame, dict[str, float]]:
    """Impute, filter and rank features, and write ``importance_ranking``. Return the saved table and the ranking."""
    features_df, _ = drop_constant_features(impute_candidate_features(raw_df), folder)
    ranking = rank_features_by_importance(features_df)
    folder.write_json("importance_ranking", ranking)
    return features_df, ranking


@job
def fill_missing_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each candidate feature based on its data type. The label is never imputed."""
    return impute_candidate_features(read_table(spark, data_dir, "listings"))


@job
def variance_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the variance profile and write the table without constant features to ``varying_candidates``."""
    _, profile_df = drop_constant_features(
        fill_missing_auto(spark, data_dir), output_folder(spark, output_dir)
    )
    return profile_df


@job
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings 80/20, stratified by price decile so both sets have similar price distributions."""
    typed_df = cast_listing_columns(read_table(spark, data_dir, "listings"))
    return split_by_strata(
        typed_df.select("listing_id", "price").filter("price IS NOT NULL"),
        "listing_id",
        "price",
    )


@job
def feature_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank non-constant candidate features by their share of the error reduction in a boosted price model."""
    _, ranking = screen_features(
        read_table(spark, data_dir, "listings"), output_folder(spark, output_dir)
    )
    rows = [
        (feature, importance, rank, rank <= FEATURES_TO_SELECT)
        for rank, (feature, importance) in enumerate(ranking.items(), start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, position int, selected boolean"
    )


@job
def select_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = FEATURES_TO_SELECT,
) -> DataFrame:
    """Select the label and the top ``count`` features in long format, with one row per listing and feature."""
    features_df, ranking = screen_features(
        read_table(spark, data_dir, "listings"), output_folder(spark, output_dir)
    )
    value_exprs = {}
    for name in list(ranking)[:count]:
        is_string = isinstance(features_df.schema[name].dataType, StringType)
        value_exprs[name] = {
            "number_value": lit(None).cast("double") if is_string else col(name),
            "text_value": col(name) if is_string else lit(None).cast("string"),
        }
    if not value_exprs:
        schema = "listing_id bigint, price double, feature string, number_value double, text_value string"
        return create_local_dataframe(spark, [], schema)
    return features_df.select(
        "listing_id", "price", explode_entries("feature", value_exprs)
    )
