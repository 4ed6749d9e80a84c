"""Model diagnostics: coefficients, feature importance, feature ablation and learning curves.

A boosted model saved in ``models_dir`` is loaded instead of retrained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, try_divide

from nightrate.catalog import job
from nightrate.functions.numeric import bin_index
from nightrate.listings import MISSING_FLAG_COLUMNS, NUMERIC_COLUMNS
from nightrate.ml.least_squares import fit_least_squares, fit_ridge
from nightrate.ml.linear import effects_over_baseline
from nightrate.ml.pipelines import load_model, save_model, score_batch
from nightrate.ml.trees import feature_importance, rmse_by_round
from nightrate.operators.moments import merge_moments
from nightrate.operators.ranking import top_per_group
from nightrate.operators.splitting import TRAIN_PERCENT, holdout_rows, train_rows
from nightrate.plans.cleansing.recipe import read_cleansed_lineage
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    ensure_cleansed_folder,
    linear_moments,
    read_cleansed_split,
    load_materialized_modeling_rows,
    with_category_indices,
)
from nightrate.plans.modeling.families import (
    train_families,
    train_linear,
    train_log_linear,
)
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import create_local_dataframe

FEATURE_GROUPS = {
    "none": (),
    "host": (
        "host_is_superhost",
        "host_total_listings_count",
        "host_identity_verified",
    ),
    "location": ("latitude", "longitude"),
    "room": ("room_type",),
    "size": ("accommodates", "bedrooms", "beds", "bathrooms"),
    "booking": ("minimum_nights", "instant_bookable"),
    "reviews": tuple(name for name in NUMERIC_COLUMNS if "review" in name),
    "flags": MISSING_FLAG_COLUMNS,
}
LEARNING_CURVE_BUCKETS = (5, 10, 20, 40, TRAIN_PERCENT)
LEARNING_CURVE_PENALTY = 0.01
UNDERPRICED_RATIO = 0.99
BARGAINS_PER_NEIGHBORHOOD = 10


@job
def linear_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the linear model and return its coefficients, with the rarest categories as reference levels."""
    folder = output_folder(spark, output_dir)
    cleansed_folder = ensure_cleansed_folder(data_dir, folder)
    save_model(
        train_linear(train_rows(read_cleansed_split(cleansed_folder))),
        folder,
        "linear",
        read_cleansed_lineage(cleansed_folder),
    )
    coefficients = effects_over_baseline(load_model(folder, "linear"), PRICE_FEATURES)
    return create_local_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )


@job
def boosted_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Rank the boosted model's features by their share of the reduction in log-price error."""
    train_df = train_rows(
        load_materialized_modeling_rows(data_dir, output_folder(spark, output_dir))
    )
    ranking = feature_importance(
        train_families(train_df, ["boosted"], models_dir)["boosted"],
        PRICE_FEATURES,
        train_df,
    )
    rows = [(*entry, rank) for rank, entry in enumerate(ranking.items(), start=1)]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, position int"
    )


@job
def feature_group_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each feature group's effect on RMSE by refitting the linear model without it."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir)
    )
    is_holdout = col("split") == "test"
    train_moments, test_moments = linear_moments(
        with_category_indices(modeling_df), {"price": col("price")}, is_holdout, 2
    )
    results = []
    for group, dropped_features in FEATURE_GROUPS.items():
        model = fit_least_squares(
            train_moments,
            [name for name in PRICE_FEATURES.columns if name not in dropped_features],
            "price",
        )
        results.append((group, model.rmse(train_moments), model.rmse(test_moments)))
    return create_local_dataframe(
        spark, results, "dropped string, train_rmse double, test_rmse double"
    )


@job
def learning_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge model on increasingly large training subsets to show whether more data would help."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir)
    )
    indexed_df = with_category_indices(modeling_df, unseen="keep")
    bin_id = bin_index(col("bucket") + 1, LEARNING_CURVE_BUCKETS)
    *bin_moments, test_moments = linear_moments(
        indexed_df, {"price": col("price")}, bin_id, len(LEARNING_CURVE_BUCKETS) + 1
    )
    results = []
    for num_bins, bucket_limit in enumerate(LEARNING_CURVE_BUCKETS, start=1):
        train_moments = merge_moments(bin_moments[:num_bins])
        model = fit_ridge(
            train_moments, PRICE_FEATURES.columns, "price", LEARNING_CURVE_PENALTY
        )
        results.append(
            (
                bucket_limit,
                int(train_moments.count),
                model.rmse(train_moments),
                model.rmse(test_moments) if train_moments.count else None,
            )
        )
    return create_local_dataframe(
        spark,
        results,
        "bucket_limit int, train_rows bigint, train_rmse double, test_rmse double",
    )


@job
def boosting_round_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute training and holdout RMSE on log price after each boosting round."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir)
    )
    model = train_families(train_rows(modeling_df), ["boosted"], models_dir)["boosted"]
    train_count, train_errors = rmse_by_round(model, train_rows(modeling_df))
    test_count, test_errors = rmse_by_round(model, holdout_rows(modeling_df))
    best_index = min(range(len(test_errors)), key=test_errors.__getitem__, default=None)
    return create_local_dataframe(
        spark,
        [
            (i + 1, train_count, test_count, *errors, i == best_index)
            for i, errors in enumerate(zip(train_errors, test_errors))
        ],
        "round_no int, train_rows bigint, scored_rows bigint, train_rmse double, test_rmse double, best boolean",
    )


@job
def underpriced_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the ten most underpriced listings per neighborhood, relative to the log-linear model's predictions."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir), keep=["neighborhood"]
    )
    scored_df = (
        score_batch(
            train_log_linear(train_rows(modeling_df)),
            modeling_df.filter("neighborhood IS NOT NULL"),
        )
        .select(
            "neighborhood",
            "listing_id",
            "price",
            col("prediction").alias("expected_price"),
        )
        .withColumn("ratio", try_divide("price", "expected_price"))
    )
    # Filter after ranking; otherwise predicate pushdown would cause every row to be scored twice.
    return (
        top_per_group(
            scored_df,
            ["neighborhood"],
            [asc_nulls_last("ratio"), "listing_id"],
            BARGAINS_PER_NEIGHBORHOOD,
        )
        .filter(col("ratio") < UNDERPRICED_RATIO)
        .select(
            "neighborhood", "position", "listing_id", "price", "expected_price", "ratio"
        )
    )
