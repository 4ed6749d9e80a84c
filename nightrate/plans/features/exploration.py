"""Exploratory analysis of how features relate to price and to each other."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log

from nightrate.catalog import job
from nightrate.functions.numeric import box_cox, skewness
from nightrate.listings import NUMERIC_COLUMNS, NUMERIC_FEATURES
from nightrate.ml.least_squares import fit_least_squares
from nightrate.ml.linear import linear_formula
from nightrate.operators.correlation import pearson_with, spearman_with
from nightrate.operators.moments import (
    collect_group_moments,
    collect_moments,
    merge_moments,
)
from nightrate.operators.splitting import TRAIN_PERCENT, train_rows
from nightrate.plans.cleansing.recipe import cleanse
from nightrate.plans.features.modeling_rows import (
    PRICE_FEATURES,
    linear_moments,
    load_modeling_rows,
    load_materialized_modeling_rows,
    with_category_indices,
)
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import create_local_dataframe, read_table

REDUNDANT_CORRELATION_THRESHOLD = 0.9
LABEL_EXPONENTS = tuple(quarter / 4 for quarter in range(-4, 5))


@job
def feature_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric feature of the cleansed listings with price, log price and price rank."""
    cleansed_df = cleanse(read_table(spark, data_dir, "listings"))
    targets = {"pearson_price": col("price"), "pearson_log_price": log("price")}
    return (
        create_local_dataframe(
            spark, [(name,) for name in NUMERIC_FEATURES], "feature string"
        )
        .join(pearson_with(cleansed_df, NUMERIC_FEATURES, targets), "feature", "left")
        .join(
            spearman_with(cleansed_df, NUMERIC_FEATURES, col("price")),
            "feature",
            "left",
        )
        .fillna({"n": 0})
    )


@job
def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features on the training set and flag redundant pairs."""
    train_df = train_rows(load_modeling_rows(spark, data_dir))
    moments = collect_moments(train_df, {name: col(name) for name in NUMERIC_FEATURES})
    rows = []
    for feature_a, feature_b in itertools.combinations(sorted(NUMERIC_FEATURES), 2):
        correlation = moments.correlation(feature_a, feature_b)
        rows.append(
            (
                feature_a,
                feature_b,
                correlation,
                abs(correlation or 0.0) >= REDUNDANT_CORRELATION_THRESHOLD,
            )
        )
    return create_local_dataframe(
        spark,
        rows,
        "feature_a string, feature_b string, correlation double, redundant boolean",
    )


@job
def label_transform_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare Box-Cox transforms of price by the log-likelihood of a linear fit on each."""
    train_df = train_rows(
        load_materialized_modeling_rows(data_dir, output_folder(spark, output_dir))
    )
    labels = {
        f"label {exponent}": box_cox(col("price"), exponent)
        for exponent in LABEL_EXPONENTS
    }
    (moments,) = linear_moments(with_category_indices(train_df), labels)
    n, log_price_sum, *skews = train_df.agg(
        count("*"), F.sum("log_price"), *map(skewness, labels.values())
    ).first()

    log_likelihoods = {}
    for exponent, label in zip(LABEL_EXPONENTS, labels):
        if squared_error := fit_least_squares(
            moments, PRICE_FEATURES.columns, label
        ).squared_error(moments):
            log_likelihoods[exponent] = (
                -n / 2 * math.log(squared_error / n) + (exponent - 1) * log_price_sum
            )
    best_exponent = max(log_likelihoods, key=log_likelihoods.get, default=None)
    rows = [
        (power, skew, log_likelihoods.get(power), power == best_exponent)
        for power, skew in zip(LABEL_EXPONENTS, skews)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "exponent double, skewness double, log_likelihood double, best boolean",
    )


@job
def interaction_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate pairwise products of centered numeric features with the log-linear model's residuals.

    A real interaction appears in both halves of the training set, which distinguishes it from noise.
    """
    train_df = with_category_indices(
        train_rows(
            load_materialized_modeling_rows(data_dir, output_folder(spark, output_dir))
        )
    )
    (moments,) = linear_moments(train_df, {"log_price": col("log_price")})
    fit = fit_least_squares(moments, PRICE_FEATURES.columns, "log_price")
    predictions_df = linear_formula(fit, moments, PRICE_FEATURES, "fitted").transform(
        train_df
    )
    residual = (
        col("log_price") - col("fitted") if fit.squared_error(moments) else lit(0.0)
    )

    centered = {name: col(name) - moments.mean_of(name) for name in NUMERIC_COLUMNS}
    pairs = {
        f"{a} * {b}": (a, b)
        for a, b in itertools.combinations_with_replacement(sorted(NUMERIC_COLUMNS), 2)
    }
    columns = {
        "residual": residual,
        **{name: centered[a] * centered[b] for name, (a, b) in pairs.items()},
    }
    half_moments = collect_group_moments(
        predictions_df, columns, col("bucket") >= TRAIN_PERCENT / 2, 2
    )
    all_moments = [merge_moments(half_moments), *half_moments]
    rows = [
        (*pair, *[stats.correlation(name, "residual") for stats in all_moments])
        for name, pair in pairs.items()
    ]
    schema = "feature_a string, feature_b string, correlation double, first_half double, second_half double"
    return create_local_dataframe(spark, rows, schema)
