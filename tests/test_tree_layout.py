"""Tests that tree training limits the number of feature values per task."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql.functions import array, col, log1p

from nightrate.ml import trees
from nightrate.ml.encoding import Features
from nightrate.operators.execution import cut_lineage


def test_partition_count_scales_with_feature_vector_size(spark, monkeypatch):
    partition_counts = []

    def spy_cut_lineage(vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return cut_lineage(vectors_df)

    monkeypatch.setattr(trees, "cut_lineage", spy_cut_lineage)
    monkeypatch.setattr(trees, "_MOST_VALUES_PER_TASK", 2_000)
    df = spark.range(200).withColumns(
        {"names": array((col("id") % 5).cast("string")), "y": log1p("id")}
    )
    for vocab_size in (10, 120):
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(vocab_size))), "names", "flags", binary=True
        )
        pipeline = trees.boosted_pipeline(
            Features((), ("flags",)), "y", trees.Boosting(1, 1)
        )
        trees.fit_trees(Pipeline(stages=[vectorizer, *pipeline.getStages()]), df, "id")
    assert partition_counts == [1, 12]
