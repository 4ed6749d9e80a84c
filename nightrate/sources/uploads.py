"""Consolidate uploads stored as table rows into a few large, well-formed CSV files in the landing folder.

Each landed record carries its upload ID and has exactly the expected fields, so malformed quoting or excess fields
cannot corrupt another upload's records. The file count scales with data volume rather than the number of uploads.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import DataStreamReader

from nightrate.functions.csv_text import split_fields, split_records
from nightrate.operators.execution import ensure_parallelism
from nightrate.sources.csv_files import DIALECT, write_csv
from nightrate.sources.storage import Folder

# Multi-line CSV files are not splittable (Spark reads each in one task), so cap the records per landed file.
RECORDS_PER_FILE = 100_000

_RECORD_METADATA_SCHEMA = (
    "file_id bigint, record_no int, field_count int, misfit_text string"
)


def land_uploads(
    uploads_df: DataFrame, names: Sequence[str], landing_folder: Folder
) -> str:
    """Write the new records in each upload's ``csv_text`` under ``landing_folder`` and return the data path.

    Each call writes a batch of files, then a manifest in ``receipts`` listing its uploads. Records already in a batch
    without a manifest are skipped, so retrying an interrupted call neither loses nor duplicates records.
    """
    spark = landing_folder.spark
    data_folder = landing_folder.child("files").create()
    manifest_folder = landing_folder.child("receipts")
    committed_batches = manifest_folder.finished()
    pending_df = ensure_parallelism(uploads_df.select("file_id", "csv_text"), "file_id")
    if committed_batches:
        pending_df = pending_df.join(
            spark.read.parquet(*map(manifest_folder.path_of, committed_batches)),
            "file_id",
            "left_anti",
        )

    records_df = _parse_upload_records(pending_df, names)
    if uncommitted_batches := sorted(set(data_folder.names()) - set(committed_batches)):
        landed_df = read_landed(
            spark, list(map(data_folder.path_of, uncommitted_batches)), names
        )
        records_df = records_df.join(landed_df, ["file_id", "record_no"], "left_anti")

    batch_name = f"delivery-{uuid.uuid4().hex}"
    write_csv(records_df, data_folder.path_of(batch_name), RECORDS_PER_FILE)
    pending_df.select("file_id").write.parquet(manifest_folder.path_of(batch_name))
    return data_folder.path


def read_landed(
    spark: SparkSession,
    path: str | list[str],
    names: Sequence[str],
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read landed records as strings, in batch mode or with a ``stream`` reader. Empty and missing fields are null.

    Metadata columns come first: ``file_id``, ``record_no`` within the upload, the original ``field_count``, and
    ``misfit_text``, which holds the raw record if it had too few or too many fields.
    """
    schema = ", ".join(
        [_RECORD_METADATA_SCHEMA, *[f"`{name}` string" for name in names]]
    )
    return (
        (stream or spark.read)
        .schema(schema)
        .options(**DIALECT)
        .csv(path, recursiveFileLookup=True)
    )


def _parse_upload_records(uploads_df: DataFrame, names: Sequence[str]) -> DataFrame:
    records_df = uploads_df.select(
        "file_id",
        posexplode(split_records(col("csv_text"))).alias("record_no", "record"),
    )
    parsed_df = records_df.filter("record_no > 0").withColumn(
        "fields", split_fields(col("record"))
    )
    return parsed_df.selectExpr(
        "file_id",
        "record_no",
        "size(fields) AS field_count",
        f"if(size(fields) = {len(names)}, NULL, record) AS misfit_text",
        *[f"get(fields, {i}) AS `{name}`" for i, name in enumerate(names)],
    )
