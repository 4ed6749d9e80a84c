"""Test that gradient boosting on binned blocks produces the same model as Spark's GBTRegressor."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import col, expr

from nightrate.ml import binning, boosting
from nightrate.ml.boosting import fit_boosted
from nightrate.ml.encoding import Features
from nightrate.ml.trees import Boosting, boosted_pipeline, fit_trees
from nightrate.ml.tuning import cross_validate
from nightrate.operators.execution import cut_lineage

NUMERIC_FEATURE_EXPRS = {
    "smooth": "randn(1)",
    "positive": "1 + rand(2)",
    "often_zero": "greatest(0, randn(3))",
    "few": "double(floor(5 * rand(4)))",
    "flag": "double(id % 7 = 0)",
    "twin": "double(id % 7 = 0)",
    "same": "3d",
    "zero": "0d",
}
FEATURES = Features((), tuple(NUMERIC_FEATURE_EXPRS))


def generate_training_data(spark, num_rows: int):
    df = spark.range(num_rows, numPartitions=4).withColumns(
        {name: expr(sql) for name, sql in NUMERIC_FEATURE_EXPRS.items()}
    )
    return df.withColumn(
        "y",
        expr(
            "5 + sin(2 * smooth) + positive * few / 4 + often_zero - flag + randn(5) / 4"
        ),
    )


@pytest.mark.parametrize(("count", "depth"), [(50, 7), (30_000, 5)])
def test_binned_fit_matches_gbt_regressor(spark, monkeypatch, tmp_path, count, depth):
    for name in (
        "FEWEST_BINNED_ROWS",
        "_ROUNDS_PER_CHECKPOINT",
        "_FEWEST_BYTES_PER_TASK",
    ):
        monkeypatch.setattr(boosting, name, 2)
    monkeypatch.setattr(binning, "_ROWS_PER_BLOCK", 1_000)
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURE_EXPRS), outputCol="features"
    )
    train_df = cut_lineage(
        assembler.transform(generate_training_data(spark, count)).select(
            "features", "y"
        )
    )
    regressor = Boosting(depth, 5).regressor("y", "fitted")
    fit_boosted(regressor, train_df, count).save(str(tmp_path / "model"))
    actual = GBTRegressionModel.load(str(tmp_path / "model"))
    expected = regressor.fit(train_df)

    assert (actual.getMaxDepth(), actual.getSeed(), actual.treeWeights) == (
        depth,
        42,
        expected.treeWeights,
    )
    assert actual.totalNumNodes == expected.totalNumNodes
    predictions = [
        model.transform(train_df).select("fitted").toPandas().fitted
        for model in (actual, expected)
    ]
    assert np.abs(predictions[0] - predictions[1]).max() < 1e-9
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_cross_validation_uses_binned_fit_on_large_input(spark, monkeypatch):
    def fit(train_df, config):
        return fit_trees(boosted_pipeline(FEATURES, "y", config), train_df, "id")

    monkeypatch.setattr(GBTRegressor, "_fit", None)
    one_round, three_rounds = cross_validate(
        [Boosting(2, 1), Boosting(2, 3)],
        fit,
        generate_training_data(spark, 200_000),
        col("id") % 2,
        2,
    )
    assert (
        one_round.scored_rows == three_rounds.scored_rows == 200_000
        and three_rounds.rmse < one_round.rmse
    )


def test_unsupported_loss_falls_back_to_gbt_regressor(spark, monkeypatch):
    monkeypatch.setattr(boosting, "binned_blocks", None)
    train_df = VectorAssembler(
        inputCols=list(NUMERIC_FEATURE_EXPRS), outputCol="features"
    ).transform(generate_training_data(spark, 50))
    regressor = Boosting(1, 1).regressor("y").setLossType("absolute")
    assert (
        fit_boosted(regressor, train_df, boosting.FEWEST_BINNED_ROWS).getLossType()
        == "absolute"
    )
