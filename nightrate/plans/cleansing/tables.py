"""Jobs that produce the typed, cleansed and rejected listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import IntegerType

from nightrate.catalog import job
from nightrate.listings import MODEL_COLUMNS
from nightrate.operators.columns import columns_of_type
from nightrate.plans.cleansing.recipe import (
    LISTINGS,
    rejection_reason,
    cast_listing_columns,
    write_cleansed_with_report,
)
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import read_table


@job
def repair_listing_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert currency strings, bathroom text, numeric strings and integers to doubles, keeping every listing.

    The ``widened_columns`` report lists the columns that were integers.
    """
    listings = read_table(spark, data_dir, "listings")
    integer_columns = columns_of_type(listings.select(*MODEL_COLUMNS), IntegerType)
    output_folder(spark, output_dir).write_json("widened_columns", integer_columns)
    return cast_listing_columns(listings)


@job
def cleanse_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cleanse the listings for modeling, then write and return the ``cleansed`` table."""
    typed_df = cast_listing_columns(read_table(spark, data_dir, "listings"))
    return write_cleansed_with_report(
        typed_df, output_folder(spark, output_dir), LISTINGS
    )


@job
def rejected_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every listing that cleansing drops, with its first failed validation rule and its raw values."""
    raw_values = struct("host_is_superhost", "price", "minimum_nights")
    typed_df = cast_listing_columns(
        read_table(spark, data_dir, "listings").withColumn("raw", raw_values),
        keep=["raw"],
    )
    rejected_df = typed_df.select(
        "listing_id", rejection_reason().alias("reason"), "raw.*"
    ).filter("reason IS NOT NULL")
    return output_folder(spark, output_dir).write_table(
        "rejected_listings", rejected_df
    )
