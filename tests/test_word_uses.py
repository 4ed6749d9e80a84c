"""Tests that word counting uses partitions of bounded size. All inline review text is synthetic."""

from pyspark.sql.functions import col, lit, spark_partition_id

from nightrate.plans.features import reviews
from nightrate.sources.tables import read_table
from tests.support import assert_same_rows, review, sql_result, write_tables


def test_partition_count_scales_with_text_size_without_changing_keywords(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reviews, "TEXT_BYTES_PER_TASK", 2_000)
    words = ["oven", "tram", "noise", "ferry", "kettle", "garden", "stairs"]
    rows = [
        review(n, n % 2 * (n % 400), f"The {words[n % 7]} by the {words[n % 5]}")
        for n in range(2_000)
    ]
    data_dir = write_tables(
        tmp_path, reviews=[*rows, *rows[:50], review(-1, 0, None), review(-2, 999, "")]
    )

    word_counts_df = reviews.count_words_per_listing(
        read_table(spark, data_dir, "reviews")
    )
    assert word_counts_df.select(spark_partition_id()).distinct().count() > 30
    assert word_counts_df.filter("listing_id = 0 AND word = 'the'").collect() == [
        (0, "the", 2_000)
    ]
    expected = [
        tuple(row.values())
        for row in sql_result("listing_review_keywords", data_dir).to_pylist()
    ]
    assert_same_rows(reviews.listing_review_keywords(spark, data_dir), expected)


def test_skewed_key_is_spread_across_partitions(spark):
    sharded_df = reviews.shard_by_key(
        spark.range(4_000).withColumn("key", col("id") % 1), ["key"], lit(1), 100
    )
    partition_sizes = [
        row["count"]
        for row in sharded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 600
