"""Features derived from review scores and review text.

Reviews can be heavily skewed toward a single listing. They are therefore partitioned by review ID, and combined
per listing only through partial aggregation, size-bounded shards or a salted join.
"""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    log,
    make_dt_interval,
    posexplode,
    rint,
    when,
)

from nightrate.catalog import job
from nightrate.functions.numeric import bin_index
from nightrate.functions.text import has_letter, words
from nightrate.ml.pipelines import save_model
from nightrate.ml.sentiment import fit_sentiment, score_sentiment
from nightrate.ml.topics import fit_topics, score_topics
from nightrate.operators.execution import (
    cut_lineage,
    estimate_row_bytes,
    ensure_parallelism,
)
from nightrate.operators.joins import join_lookup, join_salted, shard_by_key
from nightrate.operators.quantiles import column_quantiles, quantile_probabilities
from nightrate.operators.ranking import top_per_group
from nightrate.operators.splitting import split_by_key, train_rows
from nightrate.plans.cleansing.recipe import valid_listings
from nightrate.sources.storage import Folder, output_folder
from nightrate.sources.tables import create_local_dataframe, read_table

TIERS = ("low", "moderate", "high")
RECENT_DAYS = 365
KEYWORDS_PER_LISTING = 5
POSITIVE_STARS = 4
TOPICS = 8
# Limit the text per task, because word counting uses many times more memory than the text itself.
TEXT_BYTES_PER_TASK = 8 * 2**20


def read_distinct_reviews(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated reviews with both IDs and ``columns``. Rows sharing a ``review_id`` are exact duplicates."""
    return (
        read_table(spark, data_dir, "reviews")
        .select("review_id", "listing_id", *columns)
        .distinct()
    )


def read_review_texts(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated reviews with their text, materialized and partitioned for multi-pass text models."""
    return ensure_parallelism(
        cut_lineage(read_distinct_reviews(spark, data_dir, *columns, "review_text")),
        "review_id",
    )


def review_summary_columns() -> list[Column | str]:
    """Return the review columns required by ``summarize_reviews``."""
    return ["reviewer_id", "posted_at", "stars", length("review_text").alias("length")]


def summarize_reviews(
    listings: DataFrame, reviews: DataFrame, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add counts and means of the distinct reviews posted up to each listing's ``scraped_at``."""
    cutoffs_df = listings.select("listing_id", "scraped_at")
    as_of_df = join_salted(reviews, cutoffs_df, ["listing_id"], "inner").filter(
        "posted_at <= scraped_at"
    )
    is_recent = col("posted_at") > col("scraped_at") - make_dt_interval(
        lit(RECENT_DAYS)
    )
    summary_df = as_of_df.groupBy("listing_id").agg(
        count("*").alias("reviews"),
        count_distinct("reviewer_id").alias("reviewers"),
        count_if(is_recent).alias("recent_reviews"),
        F.max("posted_at").alias("last_posted_at"),
        avg("stars").alias("mean_stars"),
        avg("length").alias("mean_length"),
        *[aggregate.alias(name) for name, aggregate in (extra or {}).items()],
    )
    return listings.join(summary_df, "listing_id", "left").fillna(
        0, ["reviews", "reviewers", "recent_reviews"]
    )


def count_words_per_listing(reviews: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` in each listing's deduplicated reviews.

    Words are counted locally in the task that receives a listing's reviews. Counts are shuffled only for listings
    with too much text for a single task.
    """
    text_df = reviews.select("review_id", "listing_id", "review_text").filter(
        col("review_text") != ""
    )
    counts_df = cut_lineage(
        shard_by_key(
            text_df,
            ["listing_id"],
            estimate_row_bytes(["review_text"]),
            TEXT_BYTES_PER_TASK,
        )
        .distinct()
        .select("listing_id", "shard", explode(words(col("review_text"))).alias("word"))
        .groupBy("listing_id", "shard", "word")
        .agg(count("*").alias("uses"))
    )
    merged_df = (
        counts_df.filter("shard IS NOT NULL")
        .groupBy("listing_id", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        counts_df.filter("shard IS NULL")
        .drop("shard")
        .unionByName(cut_lineage(merged_df))
    )


def split_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews containing a letter and add ``split``: ``train``, ``test``, or ``unlabeled`` if stars is null."""
    split_df = split_by_key(
        reviews.filter(has_letter(col("review_text"))), "review_id"
    ).drop("bucket")
    return split_df.withColumn(
        "split", when(col("stars").isNull(), "unlabeled").otherwise(col("split"))
    )


def train_sentiment(reviews: DataFrame, folder: Folder) -> PipelineModel:
    """Fit a sentiment model on the training reviews, labeled by star rating, and save it as ``sentiment_model``."""
    model = fit_sentiment(
        train_rows(split_reviews(reviews)),
        "review_text",
        col("stars") >= POSITIVE_STARS,
    )
    save_model(model, folder, "sentiment")
    return model


@job
def review_score_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin valid listings into rating tertiles, and write the two thresholds as ``tier_cuts``."""
    valid_df = valid_listings(read_table(spark, data_dir, "listings"))
    ratings_df = valid_df.select(
        "listing_id", col("review_scores_rating").alias("rating")
    )
    thresholds = column_quantiles(
        ratings_df, ["rating"], quantile_probabilities(len(TIERS))
    )["rating"]
    output_folder(spark, output_dir).write_json("tier_cuts", thresholds)
    tier = get(lit(list(TIERS)), bin_index(col("rating"), thresholds))
    return ratings_df.withColumn("tier", coalesce(tier, lit("unrated")))


@job
def listing_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listing's reviews as of its scrape time, to prevent leakage from later reviews."""
    listings = read_table(spark, data_dir, "listings").select(
        "listing_id", "scraped_at"
    )
    reviews = cut_lineage(
        read_distinct_reviews(spark, data_dir, *review_summary_columns())
    )
    return summarize_reviews(listings, reviews).drop("scraped_at")


@job
def listing_review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords from each listing's reviews by TF-IDF."""
    tf_df = count_words_per_listing(read_table(spark, data_dir, "reviews"))
    document_count = tf_df.select("listing_id").distinct().count()
    idf_df = tf_df.groupBy("word").agg(log(document_count / count("*")).alias("rarity"))
    scored_df = join_lookup(tf_df, idf_df, ["word"], "inner").withColumn(
        "score", col("uses") * col("rarity")
    )
    keywords_df = top_per_group(
        scored_df,
        ["listing_id"],
        [rint(col("score") * 1e9).desc(), "word"],
        KEYWORDS_PER_LISTING,
    )
    return keywords_df.select("listing_id", "position", "word", "uses", "score")


@job
def review_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on reviews with star ratings, and score both labeled and unlabeled review text.

    Writes the model, the ``review_sentiment`` table and its per-listing means, ``listing_sentiment``.
    """
    folder = output_folder(spark, output_dir)
    reviews = read_review_texts(spark, data_dir, "stars")
    scored_df = score_sentiment(
        train_sentiment(reviews, folder), split_reviews(reviews), "review_text"
    )
    stored_df = folder.write_table("review_sentiment", scored_df.drop("review_text"))
    means_df = stored_df.groupBy("listing_id").agg(
        count("*").alias("reviews"), avg("sentiment").alias("sentiment")
    )
    folder.write_table("listing_sentiment", means_df)
    return stored_df


@job
def review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a topic model on review text and compute each listing's topic distribution.

    Returns one row per listing and topic, with the topic's top words and its mean share across the listing's reviews,
    excluding those with only stop words. A listing's shares sum to 1. The model is saved as ``topic_model``.
    """
    folder = output_folder(spark, output_dir)
    reviews = read_review_texts(spark, data_dir).filter(has_letter(col("review_text")))
    model = fit_topics(reviews, "review_text", TOPICS)
    if model is None:
        return create_local_dataframe(
            spark,
            [],
            "listing_id bigint, topic int, top_words string, reviews bigint, share double",
        )

    folder.write_table("topic_model", spark.createDataFrame(model.as_table()))
    labels = [" ".join(topic) for topic in model.top_words()]
    folder.write_json("topics", labels)
    topic_mix = col("topic_mix")
    mean_shares = array(*[avg(topic_mix[topic]) for topic in range(TOPICS)])
    return (
        score_topics(model, reviews, "review_text")
        .select(
            "listing_id", when(array_max(topic_mix) > 0, topic_mix).alias("topic_mix")
        )
        .groupBy("listing_id")
        .agg(count(topic_mix).alias("reviews"), mean_shares.alias("shares"))
        .filter(col("reviews") > 0)
        .select("listing_id", "reviews", posexplode("shares").alias("topic", "share"))
        .select(
            "listing_id",
            "topic",
            lit(labels)[col("topic")].alias("top_words"),
            "reviews",
            "share",
        )
    )
