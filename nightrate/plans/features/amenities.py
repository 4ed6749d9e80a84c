"""Features derived from each listing's JSON array of amenities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from nightrate.catalog import job
from nightrate.functions.text import json_name_set
from nightrate.operators.execution import (
    collect_if_small,
    cut_lineage,
    ensure_parallelism,
)
from nightrate.operators.joins import join_lookup
from nightrate.operators.ranking import order_by_frequency
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import valid_listings
from nightrate.plans.features.modeling_rows import load_modeling_rows
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import read_table

VOCABULARY_PERCENT = 1
# Vocabularies up to this size are inlined as an array literal. Larger ones are joined.
MAX_INLINE_VOCABULARY = 1_000

# Amenity names are never empty, so the empty string can act as a grand total key in the same aggregation.
_ALL_LISTINGS_SENTINEL = ""


def with_amenity_names(listings: DataFrame) -> DataFrame:
    """Replace ``amenities`` with a non-null ``amenity_names`` array and a ``readable`` flag for successful parsing."""
    names = col("amenity_names")
    return (
        ensure_parallelism(listings, "listing_id")
        .withColumn("amenity_names", json_name_set(col("amenities")))
        .withColumns(
            {"readable": names.isNotNull(), "amenity_names": coalesce(names, array())}
        )
        .drop("amenities")
    )


def _explode_amenities(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "amenity", explode(array_append("amenity_names", _ALL_LISTINGS_SENTINEL))
    )


def fit_amenity_vocabulary(train_df: DataFrame, folder: Folder) -> DataFrame:
    """Write and return ``amenity_vocabulary``: the amenities in at least 1% of rows, indexed by frequency."""
    counts_df = cut_lineage(
        _explode_amenities(train_df)
        .groupBy("amenity")
        .agg(count("*").alias("listings"))
    )
    row_count = counts_df.agg(F.max("listings")).first()[0] or 0
    frequent_df = counts_df.filter(
        (col("amenity") != _ALL_LISTINGS_SENTINEL)
        & (100 * col("listings") >= VOCABULARY_PERCENT * row_count)
    )
    ranked_df = order_by_frequency(frequent_df, "amenity", "listings")
    vocabulary = ranked_df.select(
        (col("position") - 1).alias("amenity_index"), "amenity", "listings"
    )
    return folder.write_table("amenity_vocabulary", vocabulary)


def with_amenity_indices(parsed_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``amenity_indices``, the sorted indices of each listing's in-vocabulary amenities."""
    local_vocabulary = collect_if_small(vocabulary, MAX_INLINE_VOCABULARY)
    if local_vocabulary is not None:
        lookup_array = lit(
            local_vocabulary.sort_by("amenity_index")["amenity"].to_pylist()
        ).cast("array<string>")
        indices = transform(
            "amenity_names",
            lambda name: (array_position(lookup_array, name) - 1).cast("int"),
        )
        return parsed_df.withColumn(
            "amenity_indices", sort_array(array_remove(indices, -1))
        )

    exploded_df = parsed_df.select(
        "listing_id", explode("amenity_names").alias("amenity")
    )
    indices_df = (
        join_lookup(
            exploded_df,
            vocabulary.select("amenity", "amenity_index"),
            ["amenity"],
            "inner",
        )
        .groupBy("listing_id")
        .agg(sort_array(collect_list("amenity_index")).alias("amenity_indices"))
    )
    joined_df = parsed_df.join(indices_df, "listing_id", "left")
    return joined_df.withColumn("amenity_indices", coalesce("amenity_indices", array()))


@job
def amenity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each listing's amenities as indices into a vocabulary fitted on the training set."""
    split_df = load_modeling_rows(spark, data_dir, keep=["amenities"]).select(
        "listing_id", "split", "amenities"
    )
    parsed_df = with_amenity_names(split_df)
    vocabulary = fit_amenity_vocabulary(
        train_rows(parsed_df), output_folder(spark, output_dir)
    )
    out_of_vocabulary_count = size("amenity_names") - size("amenity_indices")
    return with_amenity_indices(parsed_df, vocabulary).select(
        "listing_id",
        "split",
        "readable",
        "amenity_indices",
        out_of_vocabulary_count.alias("other_amenities"),
    )


@job
def amenity_price_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price of valid listings with and without each amenity, excluding unparseable amenity lists."""
    valid_df = valid_listings(
        read_table(spark, data_dir, "listings"), keep=["amenities"]
    )
    parsed_df = with_amenity_names(valid_df.select("listing_id", "price", "amenities"))
    price_if_parsed = when(col("readable"), col("price"))
    sums_df = cut_lineage(
        _explode_amenities(parsed_df)
        .groupBy("amenity")
        .agg(
            count(price_if_parsed).alias("listings"),
            F.sum(price_if_parsed).alias("price_sum"),
        )
    )
    is_total = col("amenity") == _ALL_LISTINGS_SENTINEL
    total_listings, total_price = (
        sums_df.filter(is_total).agg(F.sum("listings"), F.sum("price_sum")).first()
    )

    mean_with = col("price_sum") / col("listings")
    mean_without = try_divide(
        lit(total_price) - col("price_sum"), lit(total_listings) - col("listings")
    )
    return sums_df.filter(~is_total).select(
        "amenity",
        "listings",
        mean_with.alias("mean_price_with"),
        mean_without.alias("mean_price_without"),
        try_divide(mean_with, mean_without).alias("lift"),
    )
