"""Compare the linear model jobs with in-memory reference implementations."""

import itertools

import numpy as np
import pytest

from nightrate.listings import NUMERIC_COLUMNS
from nightrate.ml.encoding import Features
from nightrate.ml.linear import gamma_pipeline, named_weights
from nightrate.ml.pipelines import load_model, score_batch
from nightrate.plans.cleansing.imputation import ROOM_COUNTS
from nightrate.plans.modeling import diagnostics
from nightrate.sources.tables import create_local_dataframe
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    design_matrix,
    predict_least_squares,
    r2,
    ridge,
    rmse,
    split_rows,
    load_train_and_test,
)
from tests.support import assert_same_rows, read_report, read_rows, sql_result

LINEAR_JOBS = [
    "gamma_price_model",
    "elastic_net_price_model",
    "linear_price_model",
    "ridge_cross_validation",
    "holdout_metrics",
    "linear_model_coefficients",
    "underpriced_listings",
    "interaction_screen",
    "label_transform_search",
    "learning_curve",
    "feature_group_ablation",
    "chained_imputation",
    "price_prediction_intervals",
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(run_jobs, data_dir):
    return run_jobs(data_dir, LINEAR_JOBS)


def test_linear_model_matches_least_squares(runs, data_dir):
    train, test = load_train_and_test(data_dir)
    expected = predict_least_squares(train, train.price, test)
    result = runs["linear_price_model"]
    assert_same_rows(result, zip(test.listing_id, test.price, expected))
    metrics = {
        "scored_rows": len(test),
        "rmse": rmse(expected, test.price),
        "r2": r2(expected, test.price),
    }
    assert read_report(result.output, "linear_metrics") == pytest.approx(metrics)


def test_elastic_net_converges_to_reference_solution(runs, data_dir):
    train, test = load_train_and_test(data_dir)
    weights = brute_force.elastic_net_weights(train, 0.005, 0.005)
    result = runs["elastic_net_price_model"]
    assert_same_rows(
        result,
        zip(test.listing_id, test.price, np.exp(design_matrix(train, test) @ weights)),
        1e-6,
    )
    assert (
        len(read_report(result.output, "unused_features")) >= np.sum(weights == 0) > 0
    )


def test_gamma_model_converges_to_reference_solution(runs, data_dir):
    train, test = load_train_and_test(data_dir)
    weights = brute_force.gamma_weights(
        design_matrix(train, train), train.price.to_numpy()
    )
    expected = zip(
        test.listing_id, test.price, np.exp(design_matrix(train, test) @ weights)
    )
    assert_same_rows(runs["gamma_price_model"], expected, 1e-7)


@pytest.mark.parametrize("family", ["elastic_net", "gamma"])
def test_metrics_are_reported_in_price_units(runs, family):
    predictions = runs[f"{family}_price_model"].frame
    metrics = {
        "rmse": rmse(predictions.prediction, predictions.price),
        "r2": r2(predictions.prediction, predictions.price),
    }
    reported = read_report(runs[f"{family}_price_model"].output, f"{family}_metrics")
    assert reported == pytest.approx({"scored_rows": len(predictions), **metrics})


def test_prediction_interval_margin_uses_calibration_set(runs, data_dir):
    df = split_rows(data_dir)
    train = df[df.bucket < 64]
    scored = brute_force.filter_seen_categories(train, df)
    scored = scored.assign(fit=predict_least_squares(train, train.log_price, scored))
    residuals = sorted(
        (scored.fit - scored.log_price).abs()[scored.bucket.between(64, 79)]
    )
    margin = residuals[-(-9 * (len(residuals) + 1) // 10) - 1]
    test = scored[scored.split == "test"]
    covered = ((test.fit - test.log_price).abs() <= margin).tolist()
    prediction_and_bounds = [
        np.exp(test.fit + offset) for offset in (0, -margin, margin)
    ]
    result = runs["price_prediction_intervals"]
    assert_same_rows(
        result, zip(test.listing_id, test.price, *prediction_and_bounds, covered), 1e-7
    )
    expected = {"margin": margin, "covered_share": np.mean(covered)}
    assert read_report(result.output, "interval_coverage") == pytest.approx(expected)


def test_gamma_regression_converges_with_outlier_label(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = np.exp(4 + x @ [0.5, -0.2, 0.0] + rng.normal(scale=0.2, size=200))
    y[np.argmax(x[:, 0])] *= 2_000
    df = create_local_dataframe(
        spark,
        np.column_stack([x, y]).tolist(),
        "a double, b double, c double, y double",
    )
    features = Features.by_type(df, exclude=["y"])
    weights = named_weights(gamma_pipeline(features, "y").fit(df), features)
    expected = brute_force.gamma_weights(np.column_stack([np.ones(200), x]), y)
    assert list(weights.values()) == pytest.approx(expected, abs=1e-7)


def test_coefficients_reproduce_fit_with_rarest_category_as_baseline(runs, data_dir):
    train, _ = load_train_and_test(data_dir)
    coefficients = dict(runs["linear_model_coefficients"])
    categories = sql_result("category_dictionary", data_dir).to_pandas()
    encoded = categories[
        categories.category_index
        < categories.groupby("column_name").category_index.transform("max")
    ]
    terms = {
        f"{name}={value}": train[name] == value
        for name, value in zip(encoded.column_name, encoded.category_value)
    }
    terms |= {"intercept": 1.0, **{name: train[name] for name in FEATURES[4:]}}
    assert coefficients.keys() == terms.keys()
    fitted = sum(coefficients[term] * column for term, column in terms.items())
    assert fitted.to_numpy() == pytest.approx(
        predict_least_squares(train, train.price, train), abs=1e-4
    )


def test_holdout_metrics(runs, data_dir):
    train, test = load_train_and_test(data_dir)
    predictions = {
        "mean": np.full(len(test), train.price.mean()),
        "room_type_mean": test.room_type.map(train.groupby("room_type").price.mean()),
        "linear": predict_least_squares(train, train.price, test),
        "log_linear": np.exp(predict_least_squares(train, train.log_price, test)),
    }
    expected = [
        (name, len(test), rmse(p, test.price), r2(p, test.price))
        for name, p in predictions.items()
    ]
    assert_same_rows(runs["holdout_metrics"], expected, 1e-7)


def test_ablation_refits_without_each_feature_group(runs, data_dir):
    train, test = load_train_and_test(data_dir)
    assert sorted(itertools.chain(*diagnostics.FEATURE_GROUPS.values())) == sorted(
        FEATURES
    )
    expected = []
    for group, dropped_features in diagnostics.FEATURE_GROUPS.items():
        features = [name for name in FEATURES if name not in dropped_features]
        errors = [
            rmse(predict_least_squares(train, train.price, df, features), df.price)
            for df in (train, test)
        ]
        expected.append((group, *errors))
    assert_same_rows(runs["feature_group_ablation"], expected)


def test_learning_curve_scores_every_test_row(runs, data_dir):
    df = split_rows(data_dir)
    test = df[df.split == "test"]
    expected = []
    for limit in (5, 10, 20, 40, 80):
        train = df[df.bucket < limit]
        expected.append(
            (
                limit,
                len(train),
                *[
                    rmse(ridge(train, split, 0.01), split.price)
                    for split in (train, test)
                ],
            )
        )
    assert_same_rows(runs["learning_curve"], expected)


def test_ridge_cross_validation_and_saved_best_model(spark, runs, data_dir):
    train, test = load_train_and_test(data_dir)
    folds = [
        (train[train.bucket % 5 != fold], train[train.bucket % 5 == fold])
        for fold in range(5)
    ]
    errors = {
        penalty: [
            rmse(ridge(fold_train, fold_val, penalty), fold_val.price)
            for fold_train, fold_val in folds
        ]
        for penalty in (0.001, 0.01, 0.1, 1.0, 10.0)
    }
    best_penalty = min(errors, key=lambda penalty: np.mean(errors[penalty]))
    expected = [
        (
            penalty,
            fold,
            len(folds[fold][1]),
            fold_errors[fold],
            np.mean(fold_errors),
            penalty == best_penalty,
        )
        for penalty, fold_errors in errors.items()
        for fold in range(5)
    ]
    assert_same_rows(runs["ridge_cross_validation"], expected)

    scored_df = score_batch(
        load_model(runs["ridge_cross_validation"].folder, "ridge"),
        spark.createDataFrame(test),
    )
    assert_same_rows(
        scored_df.select("listing_id", "prediction"),
        zip(test.listing_id, ridge(train, test, best_penalty)),
        1e-7,
    )


def test_underpriced_listings(runs, data_dir):
    train, _ = load_train_and_test(data_dir)
    neighborhoods = {
        row["listing_id"]: row["neighborhood"]
        for row in read_rows(f"{data_dir}/listings.parquet")
    }
    df = brute_force.filter_seen_categories(train, split_rows(data_dir))
    df = df.assign(
        expected_price=np.exp(predict_least_squares(train, train.log_price, df))
    )
    df = df.assign(
        neighborhood=df.listing_id.map(neighborhoods),
        ratio=(df.price / df.expected_price).round(12),
    )
    df = df[df.neighborhood.notna() & (df.ratio < 0.99)].sort_values(
        ["ratio", "listing_id"]
    )
    df = df.assign(position=df.groupby("neighborhood").cumcount() + 1)
    result = runs["underpriced_listings"]
    assert_same_rows(
        result, df[df.position <= 10][result.columns].itertuples(index=False), 1e-7
    )


def test_label_transform_search(runs, data_dir):
    train, _ = load_train_and_test(data_dir)
    candidates = []
    for exponent in np.arange(-1, 1.25, 0.25):
        label = (train.price**exponent - 1) / exponent if exponent else train.log_price
        centered = label - label.mean()
        error = rmse(predict_least_squares(train, label, train), label)
        log_likelihood = (
            -len(train) * np.log(error) + (exponent - 1) * train.log_price.sum()
        )
        candidates.append(
            (
                exponent,
                np.mean(centered**3) / np.mean(centered**2) ** 1.5,
                log_likelihood,
            )
        )
    expected = [
        (*row, bool(row[2] == max(other[2] for other in candidates)))
        for row in candidates
    ]
    assert_same_rows(runs["label_transform_search"], expected)


def test_interaction_screen(runs, data_dir):
    train, _ = load_train_and_test(data_dir)
    residual = train.log_price - predict_least_squares(train, train.log_price, train)
    masks = [train.bucket >= 0, train.bucket < 40, train.bucket >= 40]
    expected = []
    for a, b in itertools.combinations_with_replacement(sorted(NUMERIC_COLUMNS), 2):
        interaction = (train[a] - train[a].mean()) * (train[b] - train[b].mean())
        expected.append(
            (a, b, *[interaction[mask].corr(residual[mask]) for mask in masks])
        )
    assert_same_rows(runs["interaction_screen"], expected)


def test_chained_imputation_matches_ten_reference_iterations(runs, data_dir):
    df = sql_result("repair_listing_types", data_dir).to_pandas()
    df = df[df.host_is_superhost.isin(["t", "f"])]
    values = df[list(ROOM_COUNTS)].to_numpy()
    nan_mask = np.isnan(values)
    medians = np.nanquantile(values, 0.5, axis=0, method="inverted_cdf")
    values = np.where(nan_mask, medians, values)
    for _, column in itertools.product(range(10), range(4)):
        x = np.column_stack([np.ones(len(values)), np.delete(values, column, axis=1)])
        missing = nan_mask[:, column]
        values[missing, column] = (
            x[missing] @ np.linalg.lstsq(x[~missing], values[~missing, column])[0]
        )
    expected = [
        (df.listing_id.iloc[i], ROOM_COUNTS[j], medians[j], values[i, j])
        for i, j in np.argwhere(nan_mask)
    ]
    assert_same_rows(runs["chained_imputation"], expected)
