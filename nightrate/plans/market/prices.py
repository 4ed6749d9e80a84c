"""Reports on listing prices, price outliers and host portfolios."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from nightrate.catalog import job
from nightrate.functions.conditions import first_matching_case, null_as_false
from nightrate.listings import PEER_COLUMNS
from nightrate.operators.joins import join_lookup
from nightrate.operators.quantiles import MEDIAN, grouped_quantiles
from nightrate.operators.ranking import order_by_frequency
from nightrate.plans.cleansing.recipe import (
    positive_price,
    cast_listing_columns,
    valid_listings,
)
from nightrate.sources.tables import read_table

# A price is an outlier if it is more than this many interquartile ranges (IQR) below Q1 or above Q3.
OUTLIER_FENCE = 3


@job
def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median price of valid listings by room type, with the most common type first."""
    valid_df = valid_listings(read_table(spark, data_dir, "listings"))
    price_stats_df = grouped_quantiles(
        valid_df, ["room_type"], "price", {"median_price": MEDIAN}
    ).select(
        "room_type",
        col("n").alias("listings"),
        col("mean").alias("mean_price"),
        "median_price",
    )
    return order_by_frequency(price_stats_df, "room_type", "listings")


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among valid listings, applying the IQR rule to peers of the same type and size."""
    valid_df = valid_listings(read_table(spark, data_dir, "listings")).select(
        "listing_id", *PEER_COLUMNS, "price"
    )
    quartiles_df = grouped_quantiles(
        valid_df, PEER_COLUMNS, "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    margin = OUTLIER_FENCE * (q3 - q1)
    return (
        join_lookup(
            valid_df,
            quartiles_df.select(*PEER_COLUMNS, q1, q3),
            PEER_COLUMNS,
            match_nulls=True,
        )
        .withColumn(
            "side",
            first_matching_case(
                {"high": price > q3 + margin, "low": price < q1 - margin}
            ),
        )
        .filter("side IS NOT NULL")
    )


@job
def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each host's listings to identify commercial operators and inconsistent host data."""
    listings_df = read_table(spark, data_dir, "listings").filter("host_id IS NOT NULL")
    typed_df = cast_listing_columns(listings_df, keep=["host_id", "neighborhood"])
    superhost_flag = col("host_is_superhost")
    portfolios_df = typed_df.groupBy("host_id").agg(
        count("*").alias("listings"),
        count_distinct("neighborhood").alias("neighborhoods"),
        F.max("host_total_listings_count").alias("declared_listings"),
        (count_if(col("instant_bookable") == "t") / count("*")).alias("instant_share"),
        null_as_false(
            bool_or(superhost_flag == "t") & bool_or(superhost_flag == "f")
        ).alias("flag_conflict"),
    )
    medians_df = grouped_quantiles(
        typed_df.filter(positive_price()),
        ["host_id"],
        "price",
        {"median_price": MEDIAN},
    )
    return portfolios_df.join(medians_df, "host_id", "left").select(
        "host_id",
        "listings",
        "neighborhoods",
        "declared_listings",
        "median_price",
        "instant_share",
        "flag_conflict",
    )
