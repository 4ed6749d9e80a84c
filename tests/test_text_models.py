"""Tests for the sentiment and topic models. All inline review text is synthetic."""

import itertools
import random

import pyarrow.parquet as pq
import pytest

from nightrate.ml.pipelines import load_model
from nightrate.ml.sentiment import score_sentiment
from nightrate.ml.topics import TopicModel
from nightrate.plans.features.reviews import review_sentiment_model, review_topics
from nightrate.sources.storage import Folder
from nightrate.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, read_rows, review, write_tables


def test_sentiment_separates_held_out_reviews(spark, small_dir, tmp_path):
    scored_pdf = review_sentiment_model(spark, small_dir, str(tmp_path)).toPandas()
    text_by_id = {
        row["review_id"]: row["review_text"] or ""
        for row in read_rows(f"{small_dir}/reviews.parquet")
    }
    assert sorted(scored_pdf.review_id) == sorted(
        key for key, text in text_by_id.items() if any(map(str.isalpha, text))
    )
    assert scored_pdf.sentiment.between(0, 1).all()
    assert (
        scored_pdf.split == "unlabeled"
    ).tolist() == scored_pdf.stars.isna().tolist()

    test_pdf = scored_pdf[scored_pdf.split == "test"]
    is_positive = test_pdf.stars >= 4
    auc = (
        test_pdf.sentiment.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert auc >= 0.75

    listing_stats = scored_pdf.groupby("listing_id").sentiment.agg(["size", "mean"])
    assert_same_rows(
        read_rows(tmp_path / "listing_sentiment"), listing_stats.itertuples()
    )

    phrases_df = create_local_dataframe(
        spark,
        [("Worth every coin",), ("WORTH EVERY COIN",), ("Not worth the money",)],
        "t string",
    )
    model = load_model(Folder(spark, str(tmp_path)), "sentiment")
    baseline, uppercase, negated = (
        row.sentiment for row in score_sentiment(model, phrases_df, "t").collect()
    )
    assert baseline == uppercase > negated


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    topic_words = [
        ["oven", "kettle", "fridge", "pans"],
        ["tram", "ferry", "station", "bus"],
        ["noise", "loud", "party"],
    ]
    rng = random.Random(4)
    reviews = [
        review(n, n % 30, "The " + " and ".join(rng.choices(topic_words[n % 3], k=12)))
        for n in range(900)
    ]
    tokenless_reviews = [
        review(-1, 77, None),
        review(-2, 77, "the and 42"),
        review(-3, 0, "..."),
    ]
    mixtures = review_topics(
        spark, write_tables(tmp_path, reviews=reviews + reviews[:5] + tokenless_reviews)
    ).toPandas()

    assert set(mixtures.listing_id) == set(range(30)) and set(mixtures.reviews) == {30}
    assert mixtures.groupby("listing_id").share.sum().tolist() == pytest.approx(
        [1.0] * 30
    )
    is_expected_topic = [
        row.top_words.split()[0] in topic_words[row.listing_id % 3]
        for row in mixtures.itertuples()
    ]
    assert (
        mixtures.share.where(is_expected_topic, 0)
        .groupby(mixtures.listing_id)
        .sum()
        .min()
        > 0.8
    )


def test_topics_use_every_word_of_every_review(spark, tmp_path):
    vocabulary = [
        "".join(letters) for letters in itertools.product("bcdfghjklpq", repeat=4)
    ]
    reviews = [review(n, n, " ".join(vocabulary[n::500])) for n in range(500)]
    mixtures = review_topics(
        spark, write_tables(tmp_path, reviews=reviews), str(tmp_path / "out")
    ).toPandas()
    assert len(vocabulary) > 14_000 and set(mixtures.listing_id) == set(range(500))
    model = TopicModel.from_table(pq.read_table(tmp_path / "out" / "topic_model"))
    assert model.uses.sum() == pytest.approx(len(vocabulary))


def test_held_out_labels_do_not_leak_into_sentiment_scores(spark, tiny_dir, tmp_path):
    scored_df = review_sentiment_model(spark, tiny_dir)
    test_ids = {row.review_id for row in scored_df.where("split = 'test'").collect()}
    reviews = read_rows(f"{tiny_dir}/reviews.parquet")
    flipped_reviews = [
        {**row, "stars": 6 - row["stars"]} if row["review_id"] in test_ids else row
        for row in reviews
    ]
    rescored_df = review_sentiment_model(
        spark, write_tables(tmp_path, reviews=flipped_reviews)
    )
    assert test_ids
    assert_same_rows(
        rescored_df.select("review_id", "sentiment"),
        scored_df.select("review_id", "sentiment").collect(),
        1e-6,
    )
