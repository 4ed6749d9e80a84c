"""Streaming monitoring jobs for the scrape feed: daily data quality and each listing's latest prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.types import StructType

from nightrate.catalog import job
from nightrate.functions.conditions import null_as_false
from nightrate.operators.execution import cached
from nightrate.operators.ranking import top_per_group
from nightrate.plans.cleansing.recipe import (
    is_valid_listing,
    positive_price,
    cast_listing_columns,
    stay_within_year,
    valid_host,
)
from nightrate.sources.storage import output_folder
from nightrate.sources.upsert_table import UpsertTable
from nightrate.streaming.runner import (
    deduplicate_records,
    upsert_streaming_aggregate,
    read_feed,
    run_stream,
)

LATE_AFTER_HOURS = 24

_OBSERVATION_SCHEMA = (
    "struct<scraped_at: timestamp_ntz, record_id: bigint, price: double>"
)
_HISTORY_SCHEMA = f"listing_id bigint, latest {_OBSERVATION_SCHEMA}, previous {_OBSERVATION_SCHEMA}, lowest_price double, highest_price double"


@job
def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert counts of late records and validation failures per scrape date into ``daily_quality``."""
    metadata_columns = ["record_id", "scraped_at", "received_at"]
    typed = cast_listing_columns(read_feed(spark, data_dir), keep=metadata_columns)
    records = deduplicate_records(
        typed.select(*metadata_columns, "host_is_superhost", "price", "minimum_nights")
    )
    deadline = col("scraped_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    counts = records.groupBy(col("scraped_at").cast("date").alias("scrape_date")).agg(
        count("*").alias("records"),
        count_if(col("received_at") > deadline).alias("late_records"),
        count_if(~null_as_false(valid_host())).alias("bad_host_flag"),
        count_if(~null_as_false(positive_price())).alias("bad_price"),
        count_if(~null_as_false(stay_within_year())).alias("bad_stay"),
        count_if(is_valid_listing()).alias("accepted"),
    )
    return upsert_streaming_aggregate(
        counts,
        ["scrape_date"],
        output_folder(spark, output_dir),
        "daily_quality",
        every,
    )


@job
def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each listing's latest, previous, lowest and highest positive price into ``price_history``.

    Observations are ordered by scrape time, not arrival time. The table holds all state and the merge
    is idempotent, so there is no need to track record IDs for deduplication.
    """
    folder = output_folder(spark, output_dir)
    table = UpsertTable(
        folder.child("price_history"),
        ["listing_id"],
        StructType.fromDDL(_HISTORY_SCHEMA),
    )
    priced = cast_listing_columns(
        read_feed(spark, data_dir), keep=["scraped_at", "record_id"]
    ).filter(positive_price())
    observations = priced.select(
        "listing_id", struct("scraped_at", "record_id", "price").alias("reading")
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            table.upsert(
                merge_price_history(table.read_keys_of(updates), updates),
                f"batch-{batch_id}",
            )

    run_stream(
        observations.writeStream.foreachBatch(upsert_batch),
        folder,
        "price_history",
        every,
    )
    return table.read().select(
        "listing_id",
        "latest.record_id",
        "latest.scraped_at",
        "latest.price",
        col("previous.price").alias("previous_price"),
        "lowest_price",
        "highest_price",
    )


def merge_price_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge new observations into the price history. Hot keys are reduced map-side before the shuffle."""
    price = col("reading.price")
    existing = history.withColumn(
        "reading", explode(array_compact(array("latest", "previous")))
    )
    combined = observations.withColumns(
        {"lowest_price": price, "highest_price": price}
    ).unionByName(existing.drop("latest", "previous"))
    price_ranges = combined.groupBy("listing_id").agg(
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )
    latest_two = (
        top_per_group(
            combined.select("listing_id", "reading").distinct(),
            ["listing_id"],
            [desc("reading")],
            2,
        )
        .groupBy("listing_id")
        .agg(
            F.max("reading").alias("latest"),
            when(count("*") > 1, F.min("reading")).alias("previous"),
        )
    )
    return latest_two.join(price_ranges, "listing_id")
