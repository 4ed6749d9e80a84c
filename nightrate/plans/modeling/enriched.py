"""The boosted price model with location, availability, amenity and review features added."""

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from nightrate.catalog import job
from nightrate.functions.text import has_letter
from nightrate.listings import AVAILABILITY_COLUMNS
from nightrate.ml.pipelines import load_model
from nightrate.ml.sentiment import score_sentiment
from nightrate.ml.trees import boosted_pipeline, fit_trees
from nightrate.operators.splitting import train_rows
from nightrate.plans.cleansing.recipe import read_cleansed_lineage
from nightrate.plans.features.amenities import (
    fit_amenity_vocabulary,
    with_amenity_names,
)
from nightrate.plans.features.availability import BOOKED_SHARES, with_booked_shares
from nightrate.plans.features.location import (
    fit_neighborhood_encoding,
    with_landmarks,
    with_neighborhood_encoding,
)
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    ensure_cleansed_folder,
    read_cleansed_split,
)
from nightrate.plans.features.reviews import (
    review_summary_columns,
    read_review_texts,
    summarize_reviews,
    train_sentiment,
)
from nightrate.plans.modeling.families import save_and_evaluate
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import read_table

RAW_INPUTS = ("neighborhood", "scraped_at", "amenities", *AVAILABILITY_COLUMNS)
ADDED_NUMERIC_FEATURES = (
    "encoding",
    "distance_m",
    "landmarks_within_1km",
    *BOOKED_SHARES,
    "reviews",
    "reviewers",
    "recent_reviews",
    "mean_stars",
    "mean_sentiment",
)
# Fill value for nulls in the added features. It is below every valid value, so one tree split can isolate it.
MISSING_SENTINEL = -1.0


def add_features(
    listings_df: DataFrame,
    reviews_df: DataFrame,
    landmarks_df: DataFrame,
    artifacts_folder: Folder,
) -> DataFrame:
    """Add ``ADDED_NUMERIC_FEATURES`` and ``amenity_names`` to listings with ``split`` and ``RAW_INPUTS`` columns.

    Nothing is fitted here: the neighborhood prices and sentiment model are loaded from ``artifacts_folder``.
    New listings get the same features as long as their ``split`` is not ``train``.
    """
    scored_reviews_df = (
        score_sentiment(
            load_model(artifacts_folder, "sentiment"),
            reviews_df.fillna({"review_text": ""}),
            "review_text",
        )
        .withColumn("sentiment", when(has_letter(col("review_text")), col("sentiment")))
        .drop("review_text")
    )
    return (
        listings_df.transform(with_amenity_names)
        .transform(with_booked_shares)
        .transform(
            with_neighborhood_encoding,
            artifacts_folder.read_table("neighborhood_prices"),
        )
        .transform(with_landmarks, landmarks_df)
        .transform(
            summarize_reviews, scored_reviews_df, {"mean_sentiment": avg("sentiment")}
        )
        # Round for reproducibility: floating-point sums vary slightly between runs, which can shift split thresholds.
        .withColumns(
            {name: F.round(name, 6) for name in ("encoding", "mean_sentiment")}
        )
        .select(
            "listing_id",
            "split",
            "price",
            "log_price",
            *PRICE_FEATURES.columns,
            *ADDED_NUMERIC_FEATURES,
            "amenity_names",
        )
        .fillna(MISSING_SENTINEL, list(ADDED_NUMERIC_FEATURES))
    )


def enriched_pipeline(vocabulary_df: DataFrame) -> Pipeline:
    """Build the boosted pipeline over all features, with a binary indicator for each amenity in the vocabulary.

    The vocabulary only includes amenities found in at least 1% of listings, so its size is at most 100 times the
    mean number of amenities per listing.
    """
    numeric_features = (*PRICE_FEATURES.numbers, *ADDED_NUMERIC_FEATURES)
    stages = []
    if (
        amenity_names := vocabulary_df.toArrow()
        .sort_by("amenity_index")["amenity"]
        .to_pylist()
    ):
        stages.append(
            CountVectorizerModel.from_vocabulary(
                amenity_names, "amenity_names", "amenity_flags", binary=True
            )
        )
        numeric_features += ("amenity_flags",)
    base_pipeline = boosted_pipeline(
        replace(PRICE_FEATURES, numbers=numeric_features), "log_price"
    )
    return Pipeline(stages=[*stages, *base_pipeline.getStages()])


@job
def enriched_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate the boosted model with location, calendar, amenity and review features.

    All fitted feature artifacts are saved with the model: the medians, the neighborhood prices,
    the sentiment model and the amenity vocabulary.
    """
    folder = output_folder(spark, output_dir)
    cleansed_folder = ensure_cleansed_folder(data_dir, folder, keep=RAW_INPUTS)
    modeling_df = read_cleansed_split(cleansed_folder)
    reviews_df = read_review_texts(spark, data_dir, *review_summary_columns())
    fit_neighborhood_encoding(train_rows(modeling_df), folder)
    train_sentiment(reviews_df, folder)

    landmarks_df = read_table(spark, data_dir, "landmarks")
    enriched_df = folder.write_table(
        "enriched_listings", add_features(modeling_df, reviews_df, landmarks_df, folder)
    )
    train_df = train_rows(enriched_df)
    model = fit_trees(
        enriched_pipeline(fit_amenity_vocabulary(train_df, folder)),
        train_df,
        "listing_id",
    )
    return save_and_evaluate(
        "enriched", model, enriched_df, folder, read_cleansed_lineage(cleansed_folder)
    )
