"""Price prediction from comparable listings using k-nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    element_at,
    max_by,
    size,
    sort_array,
)

from nightrate.catalog import job
from nightrate.functions.geo import is_valid_point
from nightrate.listings import PEER_COLUMNS
from nightrate.operators.execution import cut_lineage
from nightrate.operators.nearest import nearest_neighbors
from nightrate.operators.splitting import holdout_rows, train_rows
from nightrate.plans.features.modeling_rows import load_modeling_rows

NUM_COMPARABLES = 10


@job
def comparable_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout price as the median of the ten nearest training listings of the same type and size."""
    geocoded_df = cut_lineage(
        load_modeling_rows(spark, data_dir)
        .filter(is_valid_point(col("latitude"), col("longitude")))
        .select("listing_id", *PEER_COLUMNS, "latitude", "longitude", "price", "split")
    )
    holdout_df = holdout_rows(geocoded_df).drop("split")
    train_df = train_rows(geocoded_df).drop("split")
    pairs_df = nearest_neighbors(
        holdout_df, train_df, "listing_id", k=NUM_COMPARABLES, same=PEER_COLUMNS
    )
    sorted_prices = sort_array(collect_list("neighbor.price"))
    predictions_df = pairs_df.groupBy("listing_id").agg(
        size(sorted_prices).alias("comparables"),
        element_at(sorted_prices, ceil(size(sorted_prices) / 2).cast("int")).alias(
            "prediction"
        ),
        max_by("distance_m", "position").alias("farthest_m"),
    )
    return (
        holdout_df.select("listing_id", "price")
        .join(predictions_df, "listing_id", "left")
        .fillna({"comparables": 0})
    )
