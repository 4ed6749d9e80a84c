"""Location features: landmark proximity and neighborhood target encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, try_divide, when

from nightrate.catalog import job
from nightrate.operators.joins import join_lookup
from nightrate.operators.proximity import with_proximity
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import cast_listing_columns
from nightrate.plans.features.modeling_rows import load_modeling_rows
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import read_table

WALKING_RANGE_M = 1_000
ENCODING_FOLDS = 5
# Pseudo-count of listings used to smooth each neighborhood's mean toward the global mean.
ENCODING_PRIOR_WEIGHT = 20


def with_landmarks(typed: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Add the nearest ``landmark_id``, its ``distance_m`` and the count of ``landmarks_within_1km``."""
    proximity_df = with_proximity(typed, landmarks, "landmark_id", WALKING_RANGE_M)
    return proximity_df.withColumnRenamed("nearby", "landmarks_within_1km")


def fit_neighborhood_encoding(train_df: DataFrame, folder: Folder) -> DataFrame:
    """Write and return ``neighborhood_prices``: counts and sums of training log prices per neighborhood.

    Element ``f`` of each array excludes fold ``f``. The last element includes all folds.
    """
    fold_filters = [
        col("bucket") % ENCODING_FOLDS != fold for fold in range(ENCODING_FOLDS + 1)
    ]
    prices = train_df.groupBy("neighborhood").agg(
        array(*map(count_if, fold_filters)).alias("counts"),
        array(
            *[
                F.sum(when(cond, col("log_price")).otherwise(0.0))
                for cond in fold_filters
            ]
        ).alias("sums"),
    )
    return folder.write_table("neighborhood_prices", prices)


def with_neighborhood_encoding(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``encoding``, the neighborhood's smoothed mean log price, and ``support``, its sample size.

    Training rows use out-of-fold statistics to prevent target leakage.
    """
    means = [
        try_divide(F.sum(col("sums")[i]), F.sum(col("counts")[i]))
        for i in range(ENCODING_FOLDS + 1)
    ]
    global_means = lit(list(prices.agg(*means).first())).cast("array<double>")

    fold_index = when(
        col("split") == "train", col("bucket") % ENCODING_FOLDS
    ).otherwise(ENCODING_FOLDS)
    support = coalesce(col("counts")[fold_index], lit(0))
    log_price_sum = coalesce(col("sums")[fold_index], lit(0.0))
    encoding = (log_price_sum + ENCODING_PRIOR_WEIGHT * global_means[fold_index]) / (
        support + ENCODING_PRIOR_WEIGHT
    )
    joined_df = join_lookup(rows, prices, ["neighborhood"])
    return joined_df.select(
        *rows.columns, support.alias("support"), encoding.alias("encoding")
    )


@job
def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's nearest landmark, the distance to it and the landmark count within walking distance."""
    typed_df = cast_listing_columns(read_table(spark, data_dir, "listings")).select(
        "listing_id", "latitude", "longitude"
    )
    return with_landmarks(typed_df, read_table(spark, data_dir, "landmarks")).drop(
        "latitude", "longitude"
    )


@job
def neighborhood_price_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the high-cardinality neighborhood column without leaking each listing's own price."""
    split_df = load_modeling_rows(spark, data_dir, keep=["neighborhood"])
    prices = fit_neighborhood_encoding(
        train_rows(split_df), output_folder(spark, output_dir)
    )
    keys_df = split_df.select("listing_id", "split", "neighborhood", "bucket")
    return with_neighborhood_encoding(keys_df, prices).drop("bucket")
