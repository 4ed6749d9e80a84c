"""The train/test split shared by all price models, and the feature vectors built from it."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log, when

from nightrate.catalog import job
from nightrate.functions.conditions import all_not_null, null_as_false
from nightrate.listings import (
    CATEGORY_COLUMNS,
    CLEANSED_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)
from nightrate.ml.encoding import (
    Features,
    category_counts,
    category_indexer,
    in_vocabulary,
    index_stages,
    indexed_categories,
    fit_vocabulary,
    with_one_hot_vectors,
)
from nightrate.operators.columns import explode_entries
from nightrate.operators.moments import Moments, collect_group_moments
from nightrate.operators.ranking import order_by_frequency
from nightrate.operators.scaling import fit_scaler, standardize
from nightrate.operators.splitting import split_by_key, train_rows
from nightrate.plans.cleansing.recipe import (
    CLEANSED_TABLE,
    LISTINGS,
    cleanse,
    cast_listing_columns,
    write_cleansed,
)
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import read_table

PRICE_FEATURES = Features(CATEGORY_COLUMNS, NUMERIC_FEATURES)


def split_for_modeling(cleansed_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any cleansed column, and add ``bucket``, ``split`` and ``log_price``."""
    complete_df = cleansed_df.filter(all_not_null(CLEANSED_COLUMNS))
    return split_by_key(complete_df, "listing_id").withColumn("log_price", log("price"))


def load_modeling_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cleanse and split the listings without materializing them. Suitable for jobs that make one or two passes."""
    return split_for_modeling(cleanse(read_table(spark, data_dir, "listings"), keep))


def ensure_cleansed_folder(
    data_dir: str, folder: Folder, keep: Sequence[str] = ()
) -> Folder:
    """Return the folder containing the cleansed table and medians used for training, writing them if needed.

    If ``keep`` is empty and ``data_dir`` has a cleansed table instead of raw listings, like the output of
    ``cleanse_listings``, it is reused unchanged. Otherwise the listings are cleansed and written to ``folder``, or to
    a subfolder of it if ``keep`` requests extra columns.
    """
    input_folder = Folder(folder.spark, data_dir)
    if (
        not keep
        and not input_folder.exists(f"{LISTINGS}.parquet")
        and input_folder.exists(CLEANSED_TABLE)
    ):
        return input_folder
    cleansed_folder = folder.child(f"with_{'_'.join(keep)}") if keep else folder
    write_cleansed(
        cast_listing_columns(read_table(folder.spark, data_dir, LISTINGS), keep),
        cleansed_folder,
        LISTINGS,
    )
    return cleansed_folder


def read_cleansed_split(cleansed_folder: Folder) -> DataFrame:
    """Read the folder's cleansed table and apply the train/test split."""
    return split_for_modeling(cleansed_folder.read_table(CLEANSED_TABLE))


def load_materialized_modeling_rows(
    data_dir: str, folder: Folder, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and split the cleansed table that ``ensure_cleansed_folder`` reuses or writes."""
    return read_cleansed_split(ensure_cleansed_folder(data_dir, folder, keep))


def materialize_split(split_df: DataFrame, folder: Folder) -> DataFrame:
    """Write the split as ``split_rows``, so that multi-pass jobs filter and hash each row only once."""
    return folder.write_table("split_rows", split_df)


def with_category_indices(split_df: DataFrame, unseen: str = "skip") -> DataFrame:
    """Index the categorical columns with an indexer fitted on the training set."""
    return (
        category_indexer(CATEGORY_COLUMNS, unseen)
        .fit(train_rows(split_df))
        .transform(split_df)
    )


def linear_moments(
    indexed_df: DataFrame,
    labels: Mapping[str, Column],
    group: Column | None = None,
    num_groups: int = 1,
) -> list[Moments]:
    """Collect per-group moments, the sufficient statistics for linear fits of the labels on ``PRICE_FEATURES``."""
    columns = {**{name: col(name) for name in NUMERIC_FEATURES}, **labels}
    categories = indexed_categories(indexed_df, CATEGORY_COLUMNS)
    return collect_group_moments(
        indexed_df, columns, lit(0) if group is None else group, num_groups, categories
    )


@job
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete cleansed listings into training and test sets, about 80/20, deterministically by listing ID."""
    return load_modeling_rows(spark, data_dir).select("listing_id", "bucket", "split")


@job
def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based indices to the values of each categorical column, ordered by training set frequency."""
    counts_df = category_counts(
        train_rows(load_modeling_rows(spark, data_dir)), CATEGORY_COLUMNS
    )
    return order_by_frequency(
        counts_df, "category_value", "count", by=["column_name"]
    ).select(
        "column_name",
        "category_value",
        col("count").alias("listings"),
        (col("position") - 1).alias("category_index"),
    )


@job
def linear_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors for linear models: one-hot categories (dropping each column's rarest), then numeric features."""
    encoded_df = with_one_hot_vectors(
        with_category_indices(load_modeling_rows(spark, data_dir)), PRICE_FEATURES
    )
    return encoded_df.select(
        "listing_id", "split", "price", vector_to_array("features").alias("features")
    )


@job
def tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors for tree models: category indices, then numeric features, with ln(price) as the label."""
    split_df = load_modeling_rows(spark, data_dir)
    encoded_df = (
        Pipeline(stages=index_stages(PRICE_FEATURES))
        .fit(train_rows(split_df))
        .transform(split_df)
    )
    return encoded_df.select(
        "listing_id",
        "split",
        col("log_price").alias("label"),
        vector_to_array("features").alias("features"),
    )


@job
def unscored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleansed listings that the models skip, with one row per null feature or unseen category."""
    cleansed_df = cleanse(read_table(spark, data_dir, "listings"))
    vocabulary = fit_vocabulary(
        train_rows(split_for_modeling(cleansed_df)), CATEGORY_COLUMNS
    )

    def build_skip_reason(name: str) -> dict[str, Column]:
        value = col(name)
        is_unseen = (
            value.isNotNull() & ~value.isin(vocabulary[name])
            if name in vocabulary
            else lit(False)
        )
        return {
            "reason": when(value.isNull(), "null_feature").when(
                is_unseen, "unseen_category"
            ),
            "category_value": when(is_unseen, value.cast("string")),
        }

    return (
        cleansed_df.filter(
            ~null_as_false(all_not_null(CLEANSED_COLUMNS) & in_vocabulary(vocabulary))
        )
        .select(
            "listing_id",
            explode_entries(
                "column_name",
                {name: build_skip_reason(name) for name in PRICE_FEATURES.columns},
            ),
        )
        .filter("reason IS NOT NULL")
    )


@job
def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize numeric columns using training means and standard deviations, which are saved as ``scales``."""
    split_df = load_modeling_rows(spark, data_dir)
    scales = fit_scaler(train_rows(split_df), NUMERIC_COLUMNS)
    output_folder(spark, output_dir).write_json("scales", scales)
    return standardize(split_df, scales).select("listing_id", "split", *NUMERIC_COLUMNS)
