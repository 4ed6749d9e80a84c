"""Streaming ingestion of CSV exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from nightrate.catalog import job
from nightrate.listings import LISTING_SCHEMA, TYPED_COLUMNS
from nightrate.operators.execution import cached
from nightrate.plans.cleansing.recipe import rejection_reason, cast_listing_columns
from nightrate.plans.ingest.exports import land_exports, load_exports, load_landed
from nightrate.sources.csv_files import batched_listing
from nightrate.sources.storage import Folder, output_folder
from nightrate.streaming.runner import file_stream, run_stream

_ACCEPTED_COLUMNS = ("file_id", "listing_id", *TYPED_COLUMNS)


def ingest_exports(
    exports_dir: str,
    folder: Folder,
    every: str | None = None,
    load: Callable[..., DataFrame] = load_exports,
) -> DataFrame:
    """Append valid records from new files to ``accepted_records`` and return that table.

    Invalid records go to ``quarantined_records`` with their rejection reason and raw values. Each micro-batch is
    parsed once and overwrites its own partition in both tables, so replays are idempotent.
    """
    spark = folder.spark
    accepted_folder = folder.child("accepted_records").create()
    quarantine_folder = folder.child("quarantined_records")
    raw_df = load(spark, exports_dir, file_stream(spark)).withColumn(
        "raw", struct(*LISTING_SCHEMA.names)
    )
    is_rejected = col("reason").isNotNull()
    validated_df = (
        cast_listing_columns(raw_df, keep=["file_id", "raw"])
        .withColumn("reason", rejection_reason())
        .withColumn("raw", when(is_rejected, col("raw")))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"micro_batch={batch_id}"
        with cached(batch_df) as records_df:
            accepted_df = records_df.filter(~is_rejected).select(*_ACCEPTED_COLUMNS)
            accepted_df.write.parquet(
                accepted_folder.path_of(partition), mode="overwrite"
            )
            rejected_df = records_df.filter(is_rejected).select(
                "file_id", "reason", "raw.*"
            )
            rejected_df.write.parquet(
                quarantine_folder.path_of(partition), mode="overwrite"
            )

    with batched_listing(spark):
        run_stream(
            validated_df.writeStream.foreachBatch(write_batch), folder, "ingest", every
        )
    schema = validated_df.select(*_ACCEPTED_COLUMNS).schema
    return (
        spark.read.schema(schema)
        .parquet(accepted_folder.path)
        .select(*_ACCEPTED_COLUMNS)
    )


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new upload exactly once, writing valid records to a typed table and quarantining the rest.

    To continuously monitor a folder that other systems write to, call ``ingest_exports`` with a trigger interval.
    """
    folder = output_folder(spark, output_dir)
    return ingest_exports(land_exports(data_dir, folder), folder, load=load_landed)
