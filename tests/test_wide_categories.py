"""Tests that models handle low- and high-cardinality categorical features consistently."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from nightrate.ml.encoding import Features
from nightrate.ml.evaluation import evaluate
from nightrate.ml.linear import gamma_pipeline, least_squares_pipeline
from nightrate.ml.pipelines import score_batch
from nightrate.ml.trees import Boosting, boosted_pipeline, fit_trees
from nightrate.plans.features.screening import rank_features_by_importance
from tests.brute_force import (
    predict_least_squares,
    ridge,
    rmse,
    split_rows,
    load_train_and_test,
)
from tests.support import assert_same_rows, read_rows, write_tables
from tests.test_linear_models import LINEAR_JOBS


def draw(salt: int, num_buckets: int):
    return pmod(xxhash64("id", lit(salt)), lit(num_buckets))


@pytest.mark.parametrize("values", [64, 65, 2_000])
def test_trees_recover_synthetic_signal_on_held_out_rows(spark, values):
    categories_df = spark.range(30_000).withColumn(
        "name", draw(1, values).cast("string")
    )
    df = categories_df.withColumn("y", expr("double(pmod(hash(name), 2))"))
    model = fit_trees(
        boosted_pipeline(Features(("name",), ()), "y", Boosting(5, 3)),
        df.where("id >= 5000"),
        "id",
    )
    assert (
        evaluate(score_batch(model, df.where("id < 5000")), "y", "log_prediction")["r2"]
        > 0.99
    )


def test_screening_ranks_rare_category_signal_above_noise(spark):
    is_rare = col("id") < 2_000
    neighborhood_id = when(is_rare, 255 + col("id") % 200).otherwise(col("id") % 255)
    df = spark.range(10_000).select(
        col("id").alias("listing_id"),
        (
            100.0
            + 400 * (is_rare & (neighborhood_id % 2 == 0)).cast("int")
            + 10 * draw(2, 4)
            + draw(3, 60)
        ).alias("price"),
        neighborhood_id.cast("string").alias("neighborhood"),
        draw(4, 6_000).cast("string").alias("meaningless"),
        draw(2, 4).cast("double").alias("beds"),
    )
    ranking = rank_features_by_importance(df)
    assert (
        list(ranking) == ["neighborhood", "beds", "meaningless"]
        and ranking["neighborhood"] > 0.9
    )


def test_linear_fits_are_exact_with_two_high_cardinality_features(spark):
    rng = np.random.default_rng(7)
    first = rng.integers(5_000, size=40_000)
    second = rng.integers(1_500, size=40_000)
    x = rng.random(40_000)
    y = np.exp(
        rng.normal(size=5_000)[first] / 2
        + rng.normal(size=1_500)[second] / 2
        + x
        + rng.random(40_000)
    )
    pdf = pd.DataFrame(
        {"first": first.astype(str), "second": second.astype(str), "x": x, "y": y}
    )
    df = spark.createDataFrame(pdf)
    features = Features(("first", "second"), ("x",))

    # At the minimum, the loss gradient is zero for every one-hot and numeric feature.
    for build_pipeline, residual_expr in [
        (least_squares_pipeline, "y - prediction"),
        (gamma_pipeline, "y / prediction - 1"),
    ]:
        scored_pdf = (
            score_batch(build_pipeline(features, "y").fit(df), df)
            .withColumn("slope", expr(residual_expr))
            .toPandas()
        )
        gradient = [
            *scored_pdf.groupby("first").slope.sum(),
            *scored_pdf.groupby("second").slope.sum(),
            scored_pdf.slope @ scored_pdf.x,
        ]
        assert len(scored_pdf) == 40_000 and np.abs(gradient).max() < 1e-6


def test_every_linear_job_runs_with_1500_room_types(run_jobs, small_dir, tmp_path):
    listings = read_rows(f"{small_dir}/listings.parquet")
    high_cardinality_listings = [
        {**row, "room_type": f"stray {i % 1_500}"} for i, row in enumerate(listings)
    ]
    data_dir = write_tables(tmp_path, listings=high_cardinality_listings)
    runs = run_jobs(data_dir, LINEAR_JOBS)
    assert all(run.rows for run in runs.values())

    train_pdf, scoring_pdf = load_train_and_test(data_dir)
    expected = zip(
        scoring_pdf.listing_id,
        scoring_pdf.price,
        predict_least_squares(train_pdf, train_pdf.price, scoring_pdf),
    )
    assert_same_rows(runs["linear_price_model"], expected, 1e-6)
    test_pdf = split_rows(data_dir).query("split == 'test'")
    assert runs["learning_curve"].rows[-1].test_rmse == pytest.approx(
        rmse(ridge(train_pdf, test_pdf, 0.01), test_pdf.price)
    )
