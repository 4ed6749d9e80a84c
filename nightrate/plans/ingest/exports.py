"""CSV exports of listings: loading, schema inference, validation and cleansing.

The jobs first land the uploads from the ``listing_files`` table as files. For exports that are already in a
directory, call ``load_exports``, or ``load_exports_by_header`` and ``cleanse_by_header`` if their schemas differ.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    sha2,
)
from pyspark.sql.streaming import DataStreamReader

from nightrate.catalog import job
from nightrate.listings import LISTING_SCHEMA
from nightrate.operators.execution import cached, cut_lineage
from nightrate.operators.joins import join_lookup
from nightrate.plans.cleansing.recipe import (
    cast_listing_columns,
    write_cleansed_with_report,
)
from nightrate.sources.csv_files import (
    apply_schema,
    infer_schema,
    infer_types,
    read_by_header,
    read_headers,
    read_records,
)
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import read_table
from nightrate.sources.uploads import land_uploads, read_landed

_FIELDS = LISTING_SCHEMA.names
# Legacy exports have a numeric bathrooms column instead of the text column.
_KNOWN_COLUMNS = [*_FIELDS, "bathrooms"]


def land_exports(data_dir: str, folder: Folder) -> str:
    """Land new uploads from ``listing_files`` in the ``exports`` subfolder and return the path to the files."""
    return land_uploads(
        read_table(folder.spark, data_dir, "listing_files"),
        _FIELDS,
        folder.child("exports"),
    )


def load_landed(
    spark: SparkSession, exports_dir: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Load ``file_id`` and the raw listing columns from landed files, in batch mode or with a ``stream`` reader."""
    return apply_schema(
        read_landed(spark, exports_dir, _FIELDS, stream), LISTING_SCHEMA
    ).select("file_id", *_FIELDS)


def load_exports(
    spark: SparkSession, exports_dir: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Load external files like ``load_landed``, matching columns by position and leaving ``file_id`` null."""
    records_df = apply_schema(
        read_records(spark, exports_dir, _FIELDS, stream), LISTING_SCHEMA
    )
    return records_df.select(lit(None).cast("bigint").alias("file_id"), *_FIELDS)


def load_exports_by_header(
    spark: SparkSession, exports_dir: str, headers: DataFrame | None = None
) -> DataFrame:
    """Load the raw listing columns and the legacy ``bathrooms`` column by exact match on each file's header names."""
    headers = read_headers(spark, exports_dir) if headers is None else headers
    return apply_schema(
        read_by_header(exports_dir, headers, _KNOWN_COLUMNS), LISTING_SCHEMA
    )


def cleanse_exports(
    raw_df: DataFrame, folder: Folder, source: Any = "exports"
) -> DataFrame:
    """Cleanse loaded exports into ``folder`` and return the saved table. Caching avoids reparsing the files."""
    with cached(cast_listing_columns(raw_df)) as typed_df:
        return write_cleansed_with_report(typed_df, folder, source)


def cleanse_by_header(exports_dir: str, folder: Folder) -> DataFrame:
    """Cleanse exports with differing schemas into ``folder`` and return the saved table.

    Also write ``export_layouts``, which lists each distinct ``header`` with its number of ``files`` and its
    ``absent`` and ``unknown`` columns.
    """
    headers_df = read_headers(folder.spark, exports_dir)
    missing_columns = array_except(lit(_FIELDS), "header")
    unknown_columns = array_except("header", lit(_KNOWN_COLUMNS))
    layouts_df = headers_df.groupBy("header").agg(count("*").alias("files"))
    folder.write_table(
        "export_layouts",
        layouts_df.withColumns({"absent": missing_columns, "unknown": unknown_columns}),
    )
    return cleanse_exports(
        load_exports_by_header(folder.spark, exports_dir, headers_df), folder
    )


def _land_and_read_records(data_dir: str, folder: Folder) -> DataFrame:
    return read_landed(folder.spark, land_exports(data_dir, folder), _FIELDS)


@job
def load_listing_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded exports into one raw table. Malformed fields or records never fail the load."""
    return load_landed(spark, land_exports(data_dir, output_folder(spark, output_dir)))


@job
def load_listing_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded exports with a schema inferred from well-formed records, for exploring new data."""
    records_df = _land_and_read_records(data_dir, output_folder(spark, output_dir))
    return apply_schema(records_df, infer_schema(records_df, _FIELDS)).select(*_FIELDS)


@job
def csv_to_cleansed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cleanse the uploaded exports, write them to ``cleansed`` and return the saved table."""
    folder = output_folder(spark, output_dir)
    return cleanse_exports(load_landed(spark, land_exports(data_dir, folder)), folder)


@job
def infer_csv_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer column types from all records and from well-formed ones only, to show the effect of malformed records."""
    return infer_types(
        _land_and_read_records(data_dir, output_folder(spark, output_dir)), _FIELDS
    )


@job
def csv_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total, short, long and multiline records per upload, and detect duplicate uploads.

    Records with too few or too many fields are quarantined in ``misfit_records`` with their full raw text.
    """
    folder = output_folder(spark, output_dir)
    is_multiline = (
        coalesce("misfit_text", concat_ws(",", *_FIELDS))
        .contains("\n")
        .alias("multiline")
    )
    record_stats_df = cut_lineage(
        _land_and_read_records(data_dir, folder).select(
            "file_id", "field_count", "misfit_text", is_multiline
        )
    )
    folder.write_table(
        "misfit_records",
        record_stats_df.filter("misfit_text IS NOT NULL").drop("multiline"),
    )

    count_exprs = {
        "records": count("*"),
        "short_records": count_if(col("field_count") < len(_FIELDS)),
        "long_records": count_if(col("field_count") > len(_FIELDS)),
        "multiline_records": count_if("multiline"),
    }
    file_counts_df = record_stats_df.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    uploads_df = _find_duplicate_uploads(read_table(spark, data_dir, "listing_files"))
    return (
        uploads_df.join(file_counts_df, "file_id", "left")
        .fillna(0, list(count_exprs))
        .select("file_id", *count_exprs, "copy_of")
    )


def _find_duplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Map each upload to ``copy_of``, the lowest ``file_id`` with identical content, or null for the original."""
    hashes_df = cut_lineage(
        uploads_df.select("file_id", sha2("csv_text", 256).alias("digest"))
    )
    originals_df = hashes_df.groupBy("digest").agg(
        F.min("file_id").alias("first_id"), count("*").alias("copies")
    )
    joined_df = join_lookup(
        hashes_df, originals_df.filter(col("copies") > 1), ["digest"]
    )
    return joined_df.select("file_id", nullif("first_id", "file_id").alias("copy_of"))
