"""Four measures of the effect of neighborhood on price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from nightrate.catalog import job
from nightrate.functions.conditions import all_not_null
from nightrate.functions.geo import is_valid_point
from nightrate.functions.numeric import varies
from nightrate.listings import PEER_COLUMNS
from nightrate.operators.columns import explode_entries
from nightrate.operators.execution import cut_lineage, with_few_partials
from nightrate.operators.joins import join_lookup
from nightrate.operators.nearest import nearest_neighbors
from nightrate.operators.quantiles import MEDIAN, grouped_quantiles
from nightrate.plans.cleansing.recipe import valid_listings
from nightrate.plans.features.location import with_landmarks
from nightrate.sources.tables import read_table

# 900 feet, because each listing's published coordinates are offset by up to 450 feet.
CROSS_BORDER_RADIUS_M = 274.32

_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _read_listings_with_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_listings(
        read_table(spark, data_dir, "listings"), keep=["neighborhood"]
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles at the neighborhood, district and region levels in one scan."""
    prices_df = _read_listings_with_neighborhood(spark, data_dir).select(
        "neighborhood", "price"
    )
    area_levels = {
        "neighborhood": {"area": col("neighborhood")},
        "district": {"area": col("district")},
        "region": {"area": lit("all")},
    }
    quantiles = percentile_approx("price", list(_PRICE_QUANTILES.values()), 2_000)
    return (
        join_lookup(
            prices_df, read_table(spark, data_dir, "neighborhoods"), ["neighborhood"]
        )
        .transform(with_few_partials)
        .select(explode_entries("level", area_levels), "price")
        .groupBy("level", "area")
        .agg(
            F.count("*").alias("listings"),
            *[quantiles[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)],
        )
    )


@job
def neighborhood_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's price premium over comparable listings across the region.

    ``premium`` is the geometric mean of price divided by the peer group's geometric mean price; 1 means no premium.
    """
    price_counts_df = cut_lineage(
        _read_listings_with_neighborhood(spark, data_dir)
        .groupBy("neighborhood", *PEER_COLUMNS, "price")
        .count()
    )
    count, log_price = col("count"), log("price")
    peer_means_df = price_counts_df.groupBy(*PEER_COLUMNS).agg(
        (F.sum(count * log_price) / F.sum(count)).alias("peer_level")
    )
    premiums_df = (
        join_lookup(price_counts_df, peer_means_df, PEER_COLUMNS, match_nulls=True)
        .groupBy("neighborhood")
        .agg(
            exp(F.sum(count * (log_price - col("peer_level"))) / F.sum(count)).alias(
                "premium"
            )
        )
    )
    medians_df = grouped_quantiles(
        price_counts_df,
        ["neighborhood"],
        "price",
        {"median_price": MEDIAN},
        weight="count",
    )
    return (
        read_table(spark, data_dir, "neighborhoods")
        .join(medians_df, "neighborhood", "left")
        .join(premiums_df, "neighborhood", "left")
        .select(
            "neighborhood",
            "district",
            coalesce("n", lit(0)).alias("listings"),
            "median_price",
            "premium",
        )
    )


@job
def neighborhood_premium_net_of_distance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate each neighborhood's price premium, controlling for distance to landmarks.

    Fits the fixed-effects model ln(price) = intercept + slope * km, with an intercept per neighborhood. The shared
    slope is the pooled within-neighborhood slope, so per-neighborhood aggregates replace dummy variables.
    """
    geocoded_df = _read_listings_with_neighborhood(spark, data_dir).filter(
        col("neighborhood").isNotNull()
        & is_valid_point(col("latitude"), col("longitude"))
    )
    distance_km = col("distance_m") / 1000
    log_price = log("price")
    neighborhood_stats_df = cut_lineage(
        with_landmarks(geocoded_df, read_table(spark, data_dir, "landmarks"))
        .groupBy("neighborhood")
        .agg(
            F.count(distance_km).alias("listings"),
            avg(distance_km).alias("mean_distance_km"),
            avg(log_price).alias("mean_log_price"),
            when(varies(distance_km), regr_sxy(log_price, distance_km)).alias("cross"),
            when(varies(distance_km), regr_sxx(log_price, distance_km)).alias(
                "squares"
            ),
        )
        .filter(col("listings") > 0)
    )

    listing_count = col("listings")
    slope, overall_mean_km, overall_mean_log_price = neighborhood_stats_df.agg(
        coalesce(try_divide(F.sum("cross"), F.sum("squares")), lit(0.0)),
        F.sum(listing_count * col("mean_distance_km")) / F.sum(listing_count),
        F.sum(listing_count * col("mean_log_price")) / F.sum(listing_count),
    ).first()
    log_premium = col("mean_log_price") - overall_mean_log_price
    return neighborhood_stats_df.select(
        "neighborhood",
        "listings",
        "mean_distance_km",
        lit(slope).alias("slope"),
        exp(log_premium).alias("raw_premium"),
        exp(log_premium - slope * (col("mean_distance_km") - overall_mean_km)).alias(
            "net_premium"
        ),
    )


@job
def cross_border_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with its nearest neighbor of the same room type just across a neighborhood border."""
    listings_df = cut_lineage(
        _read_listings_with_neighborhood(spark, data_dir)
        .filter(all_not_null(["room_type", "neighborhood"]))
        .select(
            "listing_id", "room_type", "neighborhood", "latitude", "longitude", "price"
        )
    )
    pairs_df = nearest_neighbors(
        listings_df,
        listings_df,
        "listing_id",
        within_m=CROSS_BORDER_RADIUS_M,
        same=["room_type"],
        different="neighborhood",
    )
    return pairs_df.select(
        "listing_id",
        "neighborhood",
        col("neighbor.listing_id").alias("neighbor_id"),
        col("neighbor.neighborhood").alias("neighbor_neighborhood"),
        "distance_m",
        (col("price") / col("neighbor.price")).alias("price_ratio"),
    )
