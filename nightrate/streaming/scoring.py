"""Near-real-time scoring of the scrape feed with the saved linear model."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.catalog import job
from nightrate.ml.evaluation import error_metrics
from nightrate.plans.cleansing.recipe import positive_price, cast_listing_columns
from nightrate.plans.scrapes.deployment import deploy
from nightrate.sources.storage import Folder, output_folder
from nightrate.streaming.runner import (
    deduplicate_records,
    upsert_streaming_aggregate,
    read_feed,
    run_stream,
)


def _scored_feed(data_dir: str, folder: Folder) -> DataFrame:
    deployment = deploy(data_dir, folder, ["linear"])
    typed = cast_listing_columns(
        read_feed(folder.spark, data_dir), keep=["record_id", "scraped_at", "batch_no"]
    )
    records = deduplicate_records(typed)
    return deployment.score(deployment.prepare(records)).withColumnRenamed(
        "linear_prediction", "prediction"
    )


@job
def stream_score_scrapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each scraped record once on arrival and append the predicted price to ``streamed_predictions``."""
    folder = output_folder(spark, output_dir)
    path = folder.path_of("streamed_predictions")
    predictions = _scored_feed(data_dir, folder).select(
        "record_id", "listing_id", "scraped_at", "prediction"
    )
    run_stream(
        predictions.writeStream.format("parquet").option("path", path),
        folder,
        "streamed_predictions",
        every,
    )
    return spark.read.schema(predictions.schema).parquet(path)


@job
def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the linear model's price error metrics per scrape batch and room type into ``model_error``."""
    folder = output_folder(spark, output_dir)
    group_keys = ["batch_no", "room_type"]
    metrics = error_metrics(
        "price", "prediction", ["scored_rows", "bias", "rmse", "r2"]
    )
    errors = (
        _scored_feed(data_dir, folder)
        .filter(positive_price())
        .groupBy(*group_keys)
        .agg(*metrics.values())
    )
    return upsert_streaming_aggregate(errors, group_keys, folder, "model_error", every)
