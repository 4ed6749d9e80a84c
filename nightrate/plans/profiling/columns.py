"""Exact and approximate profiles of the listing columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from nightrate.catalog import job
from nightrate.listings import TYPED_COLUMNS
from nightrate.operators.columns import columns_of_type
from nightrate.operators.profiling import missing_counts, profile_types, summarize
from nightrate.operators.sketches import distinct_estimates, frequent_values
from nightrate.plans.cleansing.recipe import cast_listing_columns
from nightrate.sources.tables import read_table

DOMINANT_SHARE = 0.01


@job
def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were loaded as strings but contain numeric values."""
    return profile_types(read_table(spark, data_dir, "listings"))


@job
def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and empty values in each raw column to assess its completeness for modeling."""
    return missing_counts(read_table(spark, data_dir, "listings"))


@job
def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each typed model column: count, mean, standard deviation, min, max and approximate quartiles."""
    return summarize(
        cast_listing_columns(read_table(spark, data_dir, "listings")), TYPED_COLUMNS
    )


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to distinguish encodable categories from high-cardinality text."""
    listings_df = read_table(spark, data_dir, "listings")
    return distinct_estimates(listings_df, columns_of_type(listings_df, StringType))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts, neighborhoods, prices and minimum stays with a frequency of at least 1% in their column."""
    columns = ["host_id", "neighborhood", "price", "minimum_nights"]
    return frequent_values(
        read_table(spark, data_dir, "listings"), columns, DOMINANT_SHARE
    )
