"""Model comparison on a shared holdout set. Models saved in ``models_dir`` are loaded instead of retrained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from nightrate.catalog import job
from nightrate.ml.evaluation import compare_predictions, error_metrics
from nightrate.ml.pipelines import save_model, score_side_by_side
from nightrate.operators.joins import join_lookup
from nightrate.operators.splitting import holdout_rows, train_rows
from nightrate.plans.features.modeling_rows import (
    materialize_split,
    load_materialized_modeling_rows,
)
from nightrate.plans.modeling.families import train_families
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import create_local_dataframe

PRICE_BANDS = (0, 100, 250, 1000)
CONTENDERS = ("linear", "elastic_net", "gamma", "forest", "boosted")


@job
def holdout_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the linear and log-linear models against overall and per-room-type mean price baselines."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir)
    )
    train_df = train_rows(modeling_df)
    models = train_families(train_df, ["linear", "log_linear"])
    room_means_df = train_df.groupBy("room_type").agg(
        avg("price").alias("room_type_mean")
    )
    overall_mean = lit(train_df.agg(avg("price")).first()[0]).cast("double")
    scored_df = score_side_by_side(models, holdout_rows(modeling_df)).select(
        "price", "room_type", *models
    )
    with_baselines_df = join_lookup(scored_df, room_means_df, ["room_type"]).withColumn(
        "mean", overall_mean
    )
    prediction_columns = ["mean", "room_type_mean", *models]
    return compare_predictions(
        with_baselines_df, "price", prediction_columns, ["scored_rows", "rmse", "r2"]
    )


@job
def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute bias and RMSE for the linear and boosted models by room type and price band."""
    modeling_df = load_materialized_modeling_rows(
        data_dir, output_folder(spark, output_dir)
    )
    models = train_families(train_rows(modeling_df), ["linear", "boosted"], models_dir)
    price_band = greatest(
        *[when(col("price") >= lower_bound, lower_bound) for lower_bound in PRICE_BANDS]
    )
    metric_exprs = [
        expr.alias(f"{name}_{metric}")
        for name in models
        for metric, expr in error_metrics("price", name, ["bias", "rmse"]).items()
    ]
    segments = score_side_by_side(models, holdout_rows(modeling_df)).groupBy(
        "room_type", price_band.alias("price_band")
    )
    return segments.agg(count("*").alias("scored_rows"), *metric_exprs)


@job
def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Rank the candidate model families by holdout RMSE and save the best as ``best_model``."""
    folder = output_folder(spark, output_dir)
    modeling_df = materialize_split(
        load_materialized_modeling_rows(data_dir, folder), folder
    )
    models = train_families(train_rows(modeling_df), CONTENDERS, models_dir)
    scored_df = score_side_by_side(models, holdout_rows(modeling_df))
    results = compare_predictions(
        scored_df, "price", CONTENDERS, ["scored_rows", "rmse", "mae", "r2"]
    ).collect()
    ranked_results = sorted(
        results, key=lambda result: (result.rmse or 0.0, result.model)
    )
    save_model(models[ranked_results[0].model], folder, "best")
    return create_local_dataframe(
        spark,
        [(*result, rank) for rank, result in enumerate(ranked_results, start=1)],
        "model string, scored_rows bigint, rmse double, mae double, r2 double, position int",
    )
