"""Test that jobs handle empty tables and tables with constant or all-null columns."""

import math

import pytest

from nightrate.catalog import get_all_jobs
from tests.runs import JobRun
from tests.support import SCHEMAS, as_csv, listing, review, upload, write_tables

JOBS = get_all_jobs()
# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "approx_column_cardinality": 14,
    "approx_median_imputation": 11,
    "cleansing_funnel": 4,
    "column_summary": 22,
    "describe_price_and_stay": 2,
    "feature_correlation_matrix": 378,
    "feature_group_ablation": 8,
    "feature_price_correlation": 28,
    "holdout_metrics": 4,
    "imputation_skew_report": 11,
    "infer_csv_schema": 34,
    "interaction_screen": 153,
    "label_transform_search": 9,
    "learning_curve": 5,
    "missing_counts_by_stage": 66,
    "model_leaderboard": 5,
    "price_study_end_to_end": 1,
    "profile_column_types": 34,
    "raw_missing_counts": 34,
    "ridge_cross_validation": 25,
    "tune_until_score": 5,
    "variance_filter": 27,
}
SENSITIVE_TO_CONSTANTS = [
    "amenity_price_lift",
    "chained_imputation",
    "elastic_net_price_model",
    "feature_correlation_matrix",
    "feature_price_correlation",
    "feature_screening",
    "forest_price_model",
    "gamma_price_model",
    "holdout_metrics",
    "imputation_skew_report",
    "interaction_screen",
    "label_transform_search",
    "linear_feature_vectors",
    "linear_model_coefficients",
    "neighborhood_premium_net_of_distance",
    "review_sentiment_model",
    "review_topics",
    "scale_features",
]


def finite_rows(run: JobRun) -> list:
    assert all(
        math.isfinite(value)
        for row in run.rows
        for value in row
        if isinstance(value, float)
    )
    return run.rows


@pytest.fixture(scope="module")
def on_empty(run_jobs, tmp_path_factory):
    return run_jobs(
        write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])),
        JOBS,
    )


@pytest.fixture(scope="module")
def on_constant(run_jobs, tmp_path_factory):
    listings = [
        listing(listing_id, price="$99.90", bedrooms=None if listing_id == 0 else 1)
        for listing_id in range(40)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("constant"),
        listings=listings,
        listing_files=[upload(1, as_csv(listings))],
        reviews=[review(review_id, 1, "Lovely", stars=5) for review_id in range(3)],
        landmarks=[
            {
                "landmark_id": 1,
                "landmark_name": "Pier",
                "latitude": 36.5,
                "longitude": -41.7,
            }
        ],
    )
    return run_jobs(data_dir, SENSITIVE_TO_CONSTANTS)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, name):
    assert len(finite_rows(on_empty[name])) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", SENSITIVE_TO_CONSTANTS)
def test_constant_tables_produce_finite_values(on_constant, name):
    finite_rows(on_constant[name])


@pytest.mark.parametrize("family", ["elastic_net", "forest", "gamma"])
def test_predicts_constant_price(on_constant, family):
    predictions = [row.prediction for row in on_constant[f"{family}_price_model"].rows]
    assert predictions and predictions == pytest.approx([99.9] * len(predictions))


def test_undefined_statistics_are_null_for_constant_input(on_constant):
    assert {row.r2 for row in on_constant["holdout_metrics"].rows} == {None}
    assert {row[2:] for row in on_constant["feature_price_correlation"].rows} == {
        (None, None, None)
    }
    assert {row[2:] for row in on_constant["interaction_screen"].rows} == {
        (None, None, None)
    }
    assert {row[1:] for row in on_constant["label_transform_search"].rows} == {
        (None, None, False)
    }
    assert [row[3:] for row in on_constant["amenity_price_lift"].rows] == [(None, None)]


def test_constant_features_have_no_effect(on_constant):
    coefficients = dict(on_constant["linear_model_coefficients"].rows)
    assert coefficients.pop("intercept") == pytest.approx(99.9)
    assert coefficients.pop("bedrooms_na") == pytest.approx(0, abs=1e-9)
    assert set(coefficients.values()) == {0.0}
    assert {
        len(row.features) for row in on_constant["linear_feature_vectors"].rows
    } == {28}
    assert {
        value for row in on_constant["scale_features"].rows for value in row[2:]
    } == {0.0}
    assert [
        row.slope for row in on_constant["neighborhood_premium_net_of_distance"].rows
    ] == [0.0]
    assert {row.sentiment for row in on_constant["review_sentiment_model"].rows} == {
        1.0
    }
    assert on_constant["chained_imputation"].rows == [(0, "bedrooms", 1.0, 1.0)]
