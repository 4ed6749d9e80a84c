"""Check that jobs with a SQL equivalent match DuckDB's results on the same tables."""

import re

import pytest

from nightrate.catalog import get_all_jobs, find_sql_files
from tests.support import assert_same_rows, sql_result

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & find_sql_files().keys())
JOBS_WITH_LARGE_DATA_PATH = [
    "amenity_features",
    "availability_popularity",
    "comparable_listing_price",
    "cross_border_neighbors",
    "group_median_imputation",
    "host_portfolios",
    "listing_review_features",
    "listing_review_keywords",
    "nearest_landmark",
    "price_outliers",
]


def selected_job_names(test_func, request) -> list[str]:
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]


def test_csv_load_infers_types_from_complete_records(spark, small_dir):
    result = JOBS["load_listing_csv_inferred"](spark, small_dir)
    expected_types = (
        sql_result("infer_csv_schema", small_dir)
        .sort_by("position")["whole_record_type"]
        .to_pylist()
    )
    assert [dtype.removesuffix("_ntz") for _, dtype in result.dtypes] == expected_types
    comparable_columns = ["listing_id", "scraped_at", "description", "price"]
    expected = sql_result("load_listing_csv", small_dir).select(comparable_columns)
    assert_same_rows(result.select(comparable_columns), expected.to_pylist())
