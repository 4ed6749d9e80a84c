"""Shared sources, sinks and query runner for the streaming jobs.

By default, a job processes all available input and returns. Given a trigger interval such as
``every="10 seconds"``, it polls for new input until its query is stopped. Rerunning a job with the same
output folder resumes from its checkpoint.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from nightrate.listings import SCRAPE_SCHEMA
from nightrate.session import default_setting
from nightrate.sources.storage import Folder
from nightrate.sources.upsert_table import UpsertTable

# Approximate micro-batch input size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size and does not skip old files."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listing_scrapes`` as a stream. A glob is required so that the path can also be a single file."""
    return (
        file_stream(spark)
        .schema(SCRAPE_SCHEMA)
        .parquet(f"{data_dir}/{{listing_scrapes.parquet}}")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, regardless of how late a duplicate arrives.

    On a stream, ``dropDuplicates`` shuffles all copies of a record to one task. To avoid skew from
    heavily duplicated records, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["record_id"].to_numpy(), return_index=True)[1]
            )

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["record_id"]
    )


def run_stream(
    writer: DataStreamWriter, folder: Folder, name: str, every: str | None
) -> None:
    """Run a streaming query until it terminates, resuming from ``<name>_checkpoint`` if it exists.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Unless the
    session configures a state store, RocksDB is enabled for this query only, keeping its state off-heap.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_setting(folder.spark, _STATE_STORE, _ROCKSDB):
        query = writer.start(checkpointLocation=folder.path_of(f"{name}_checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregates: DataFrame, key: list[str], folder: Folder, name: str, every: str | None
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name`` and return the table's contents.

    Each micro-batch upserts the current aggregates of the groups it updated, so replays are idempotent.
    """
    table = UpsertTable(folder.child(name), key, aggregates.schema)
    writer = aggregates.writeStream.foreachBatch(
        lambda batch, batch_id: table.upsert(batch, f"batch-{batch_id}")
    )
    run_stream(writer.outputMode("update"), folder, name, every)
    return table.read()
