"""Read and write UTF-8 CSV files with a header. Quoted fields may contain commas, doubled quotes and line breaks.

Spark's reader splits the records and loads every field as a string. Strict parsers apply the types afterwards,
so an invalid field becomes null without affecting the rest of its record.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from nightrate.functions.conditions import null_as_false
from nightrate.functions.csv_text import split_fields
from nightrate.functions.parsing import parse_as
from nightrate.operators.execution import cut_lineage
from nightrate.operators.joins import join_lookup
from nightrate.session import default_setting
from nightrate.sources.tables import create_local_dataframe

# With line separator auto-detection, Spark misreads files that mix LF and CRLF and rewrites
# line breaks inside quotes. Use LF as the separator instead and strip the trailing CR afterwards.
DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'

# Candidate types for schema inference, narrowest first. Each numeric type is wider than the previous one.
INFERRED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to a few tasks per core. By default, Spark starts one task per subfolder."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


def write_csv(df: DataFrame, path: str, records_per_file: int) -> None:
    """Write CSV files to a new folder. Text is preserved exactly, but nulls and empty strings read back the same."""
    verbatim_options = {
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        **DIALECT, **verbatim_options, maxRecordsPerFile=records_per_file
    ).csv(path)


def read_records(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    stream: DataStreamReader | None = None,
    max_fields: int = 2**20,
) -> DataFrame:
    """Read all records under ``path`` into string columns by position, in batch mode or with a ``stream`` reader.

    Empty and missing fields are null, and extra fields are dropped. Appends ``file_path`` and ``field_count`` columns.
    Spark's reader preallocates space for ``max_fields`` fields and fails on a record with more. This limit does not
    apply to landed uploads.
    """
    # Spark exposes the raw text only for corrupt records, so add an extra field to force a schema mismatch.
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, "_surplus", "_raw"]]
    )
    reader = (
        (stream or spark.read)
        .schema(schema)
        .options(**DIALECT, columnNameOfCorruptRecord="_raw")
    )
    with batched_listing(spark):
        parsed_df = reader.csv(path, maxColumns=max_fields, recursiveFileLookup=True)

    raw_text = col("_raw")
    delimiter_count = regexp_count(
        regexp_replace(raw_text, _QUOTED_FIELD, ""), lit(",")
    )
    field_count = coalesce(delimiter_count, lit(len(names))) + 1
    # Position of the field that may hold the line's trailing CR, or null if that CR is inside quotes.
    trailing_cr_position = when(~null_as_false(raw_text.endswith('\r"')), field_count)
    is_blank_line = null_as_false(
        (parsed_df[names[0]] == "\r") & (trailing_cr_position == 1)
    )
    records_df = parsed_df.filter(~is_blank_line).withColumns(
        {
            "file_path": col("_metadata.file_path"),
            "field_count": field_count,
            "_bare_end": trailing_cr_position,
        }
    )

    stripped_fields = {
        name: when(
            col("_bare_end") == position, _strip_trailing_cr(records_df[name])
        ).otherwise(records_df[name])
        for position, name in enumerate(names, start=1)
    }
    return records_df.withColumns(stripped_fields).drop("_bare_end", "_surplus", "_raw")


def _strip_trailing_cr(field: Column) -> Column:
    return when(field != "\r", regexp_replace(field, r"\r\z", ""))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and ``header`` column names of each file under ``path`` with a non-empty line."""

    def keep_first_line_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_path = pa.array([""])
        for batch in filter(len, batches):
            paths = batch["file_path"]
            yield batch.filter(
                pc.not_equal(
                    paths,
                    pa.concat_arrays([previous_path.cast(paths.type), paths[:-1]]),
                )
            )
            previous_path = paths[-1:]

    with batched_listing(spark):
        text_df = spark.read.text(path, recursiveFileLookup=True)
    scan_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).filter("value != ''")
    first_rows_df = _first_row_per_block(scan_df)
    lines_df = (
        (scan_df if first_rows_df is None else first_rows_df)
        .filter("file_block_start = 0")
        .drop("file_block_start")
    )
    if first_rows_df is None:
        lines_df = cut_lineage(
            lines_df.mapInArrow(keep_first_line_per_file, lines_df.schema)
        )
    return lines_df.select("file_path", split_fields(col("value")).alias("header"))


def _first_row_per_block(scan_df: DataFrame) -> DataFrame | None:
    """Read only the first row of each file block, using one task per block.

    Returns None if the session's ``spark.sql.files.openCostInBytes`` setting packs multiple blocks into one task.
    """
    spark = scan_df.sparkSession
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # limit() is planned as a LocalLimit under a GlobalLimit. The DataFrame API does not expose LocalLimit on its own.
    local_limit_plan = scan_df.limit(1)._jdf.logicalPlan().child()
    first_rows_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, local_limit_plan
    )
    with default_setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes):
        partitions = first_rows_jdf.queryExecution().toRdd().partitions()
    if any(len(partition.files()) > 1 for partition in partitions):
        return None
    return cut_lineage(DataFrame(first_rows_jdf, spark)).coalesce(
        spark.sparkContext.defaultParallelism
    )


def read_by_header(path: str, headers_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read the named columns as strings, resolving their positions from each file's header. Missing ones are null."""
    max_columns = headers_df.agg(F.max(size("header"))).first()[0] or 1
    positional_names = [f"field_{i}" for i in range(max_columns)]
    column_indices = array(
        [array_position("header", name).cast("int") - 1 for name in names]
    ).alias("places")
    records_df = read_records(headers_df.sparkSession, path, positional_names).select(
        "file_path", array(positional_names).alias("all")
    )
    joined_df = join_lookup(
        records_df, headers_df.select("file_path", column_indices), ["file_path"]
    )
    return joined_df.select(
        [get("all", col("places")[i]).alias(name) for i, name in enumerate(names)]
    )


def apply_schema(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types declared in ``schema``."""
    return records_df.withColumns(
        {f.name: parse_as(col(f.name), f.dataType) for f in schema}
    )


def infer_types(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest type, both over all records and over those with the expected field count."""
    type_names = list(INFERRED_TYPES)
    field = col("field")
    candidate_indices = [
        when(parse_as(field, data_type).isNotNull(), i)
        for i, data_type in enumerate(INFERRED_TYPES.values())
    ]

    def find_common_type(type_index: Column) -> Column:
        widest_index = F.max(type_index)
        is_compatible = (widest_index <= type_names.index("double")) | (
            widest_index == F.min(type_index)
        )
        return when(is_compatible, get(lit(type_names), widest_index))

    inferred_df = (
        records_df.select(
            "field_count", posexplode(array(*names)).alias("offset", "field")
        )
        .filter(field.isNotNull())
        .withColumn("type_index", coalesce(*candidate_indices))
        .groupBy((col("offset") + 1).alias("position"))
        .agg(
            count("*").alias("filled"),
            find_common_type(col("type_index")).alias("inferred_type"),
            find_common_type(
                when(col("field_count") == len(names), col("type_index"))
            ).alias("whole_record_type"),
        )
    )
    columns_df = create_local_dataframe(
        records_df.sparkSession,
        enumerate(names, start=1),
        "position int, column_name string",
    )
    return columns_df.join(inferred_df, "position", "left").fillna(
        {"filled": 0, "inferred_type": "string", "whole_record_type": "string"}
    )


def infer_schema(records_df: DataFrame, names: Sequence[str]) -> StructType:
    """Infer a schema for the named columns from records with the expected field count."""
    column_types = sorted(infer_types(records_df, names).collect())
    return StructType(
        [
            StructField(row.column_name, INFERRED_TYPES[row.whole_record_type])
            for row in column_types
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files into a typed DataFrame. If ``schema`` is omitted, inferring it takes an extra scan."""
    names = schema.names if schema else header_names(spark, path)
    records_df = read_records(spark, path, names)
    return apply_schema(records_df, schema or infer_schema(records_df, names)).select(
        *names
    )


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the largest file's header, since the first file may be empty."""
    largest_file_path = (
        list_files(spark, path).agg(max_by("file_path", "length")).first()[0]
    )
    if largest_file_path is None:
        raise ValueError(f"No file to take column names from under {path}")
    return spark.read.csv(largest_file_path, header=True, escape='"').columns


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path``, ``length`` and ``modified_at`` for the data files under ``path`` without reading them."""
    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    return files_df.select(
        col("path").alias("file_path"),
        "length",
        col("modificationTime").alias("modified_at"),
    )
