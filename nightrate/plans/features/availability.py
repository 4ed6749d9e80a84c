"""Occupancy features derived from each listing's calendar availability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from nightrate.catalog import job
from nightrate.functions.conditions import all_of, null_as_false
from nightrate.operators.joins import join_lookup
from nightrate.sources.tables import read_table

# Interval for each booked share, in nights ahead: (exclusive start, inclusive end).
BOOKED_SHARES = {
    "booked_1_30": (0, 30),
    "booked_31_60": (30, 60),
    "booked_61_90": (60, 90),
    "booked_91_365": (90, 365),
}


def with_booked_shares(listings: DataFrame) -> DataFrame:
    """Flag whether the four availability counts are ``consistent`` and, if so, add each interval's booked share."""
    shares = {}
    for name, (start, end) in BOOKED_SHARES.items():
        available_nights = col(f"availability_{end}").cast("bigint") - (
            col(f"availability_{start}") if start else 0
        )
        shares[name] = (end - start - available_nights) / (end - start)
    is_consistent = null_as_false(
        all_of(share.between(0, 1) for share in shares.values())
    )
    flagged_df = listings.withColumn("consistent", is_consistent)
    return flagged_df.withColumns(
        {name: when(col("consistent"), share) for name, share in shares.items()}
    )


@job
def availability_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's booked share per interval and its popularity within its neighborhood.

    ``popularity`` is the fraction of the neighborhood's listings with equal or greater 90-night availability.
    """
    join_keys = ["consistent", "neighborhood", "availability_90"]
    shares_df = with_booked_shares(read_table(spark, data_dir, "listings")).select(
        "listing_id", *join_keys, *BOOKED_SHARES
    )

    # A consistent calendar has 0 to 90 available nights, so each window partition has at most 91 aggregated rows.
    neighborhood_window = Window.partitionBy("neighborhood")
    cumulative_count = F.sum("count").over(
        neighborhood_window.orderBy(desc("availability_90"))
    )
    popularity_df = (
        shares_df.filter(col("consistent") & col("neighborhood").isNotNull())
        .groupBy(*join_keys)
        .count()
        .select(
            *join_keys,
            (cumulative_count / F.sum("count").over(neighborhood_window)).alias(
                "popularity"
            ),
        )
    )
    return join_lookup(shares_df, popularity_df, join_keys).select(
        "listing_id", "consistent", *BOOKED_SHARES, "popularity"
    )
