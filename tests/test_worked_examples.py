"""Tests of job results and saved reports against hand-computed values on small synthetic datasets."""

from math import log

import pytest

from nightrate.catalog import get_all_jobs
from nightrate.operators.splitting import split_by_key
from tests.support import (
    as_csv,
    assert_same_rows,
    listing,
    read_report,
    read_rows,
    review,
    upload,
    write_tables,
)

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def id_in_bucket(spark) -> dict[int, int]:
    return {
        row.bucket: row.id for row in split_by_key(spark.range(2_000), "id").collect()
    }


def test_neighborhood_target_encoding_is_out_of_fold(spark, tmp_path, id_in_bucket):
    rows = {0: ("A", 10), 5: ("A", 20), 1: ("A", 40), 2: (None, 80), 90: ("A", 999)}
    listings = [
        listing(id_in_bucket[bucket], neighborhood=name, price=f"${price}")
        for bucket, (name, price) in rows.items()
    ]
    expected_by_bucket = {
        0: (1, (log(40) + 20 * log(40 * 80) / 2) / 21),
        5: (1, (log(40) + 20 * log(40 * 80) / 2) / 21),
        1: (2, (log(10 * 20) + 20 * log(10 * 20 * 80) / 3) / 22),
        2: (0, log(10 * 20 * 40) / 3),
        90: (3, (log(10 * 20 * 40) + 20 * log(10 * 20 * 40 * 80) / 4) / 23),
    }
    result_df = JOBS["neighborhood_price_encoding"](
        spark, write_tables(tmp_path, listings=listings)
    )
    expected_rows = [
        (id_in_bucket[bucket], *values) for bucket, values in expected_by_bucket.items()
    ]
    assert_same_rows(
        result_df.select("listing_id", "support", "encoding"), expected_rows
    )


def test_outliers_are_strictly_outside_three_iqr_bounds(spark, tmp_path):
    prices = [69, 70, 100, 101, 102, 103, 104, 105, 110, 111, 140, 141]
    listings = [listing(price, price=f"${price}") for price in prices] + [
        listing(1, accommodates="9", price="$900")
    ]
    result_df = JOBS["price_outliers"](spark, write_tables(tmp_path, listings=listings))
    assert_same_rows(
        result_df.select("price", "q1", "q3", "side"),
        [(69, 100, 110, "low"), (141, 100, 110, "high")],
    )


def test_keywords_are_ranked_by_tf_idf(spark, tmp_path):
    reviews = [review(1, 1, "Nice VIEW<br/>view")] * 2 + [
        review(2, 2, "nice, quiet & cosy")
    ]
    result_df = JOBS["listing_review_keywords"](
        spark, write_tables(tmp_path, reviews=[*reviews, review(3, 3, "123")])
    )
    first_listing_rows = [(1, 1, "view", 2, 2 * log(2)), (1, 2, "nice", 1, 0.0)]
    assert_same_rows(
        result_df,
        [
            *first_listing_rows,
            (2, 1, "cosy", 1, log(2)),
            (2, 2, "quiet", 1, log(2)),
            (2, 3, "nice", 1, 0.0),
        ],
    )


def test_csv_audit_counts_and_quarantines_malformed_records(spark, tmp_path):
    long_record = "x," * 34 + '"sur\nplus"'
    csv_text = (
        as_csv([listing(1), listing(2, title="Two\nlines")], "\r\n")
        + f'torn,"a,b"\r\n\r\n{long_record}'
    )
    data_dir = write_tables(
        tmp_path,
        listing_files=[upload(4, csv_text), upload(5, as_csv([])), upload(6, csv_text)],
    )
    expected = [(4, 4, 1, 1, 2, None), (5, 0, 0, 0, 0, None), (6, 4, 1, 1, 2, 4)]
    assert_same_rows(JOBS["csv_file_audit"](spark, data_dir, str(tmp_path)), expected)
    malformed_records = [
        (file_id, *record)
        for file_id in (4, 6)
        for record in [(2, 'torn,"a,b"'), (35, long_record)]
    ]
    assert_same_rows(read_rows(tmp_path / "misfit_records"), malformed_records)


def test_jobs_save_fitted_artifacts(spark, tmp_path, id_in_bucket):
    ratings = [4.0, 4.1, 4.2, 4.3, 4.4, 4.5]
    listings = [
        listing(id_in_bucket[bucket], review_scores_rating=rating)
        for bucket, rating in enumerate(ratings)
    ]
    listings[0] |= {"amenities": '["Oven", " WIFI"]', "beds": None}
    listings.append(
        listing(
            id_in_bucket[90],
            amenities='["Sauna"]',
            review_scores_rating=None,
            minimum_nights=9,
        )
    )
    data_dir = write_tables(tmp_path / "tables", listings=listings)
    jobs = [
        "repair_listing_types",
        "review_score_tiers",
        "scale_features",
        "amenity_features",
        "variance_filter",
    ]
    for name in [*jobs, "group_median_imputation"]:
        JOBS[name](spark, data_dir, str(tmp_path))

    assert read_report(tmp_path, "widened_columns") == [
        "bedrooms",
        "beds",
        "minimum_nights",
    ]
    assert read_report(tmp_path, "tier_cuts") == [4.1, 4.3]
    scaler_stats = read_report(tmp_path, "scales")
    assert scaler_stats["review_scores_rating"] == pytest.approx(
        {"mean": 4.25, "deviation": 0.035**0.5}
    )
    assert scaler_stats["minimum_nights"] == {"mean": 2.0, "deviation": None}
    assert_same_rows(
        read_rows(tmp_path / "amenity_vocabulary"), [(0, "wifi", 6), (1, "oven", 1)]
    )
    feature_rows = read_rows(tmp_path / "varying_candidates")
    assert len(feature_rows) == 7 and list(feature_rows[0]) == [
        "listing_id",
        "price",
        "minimum_nights",
        "review_scores_rating",
    ]
    imputed_by_id = {
        row["listing_id"]: row for row in read_rows(tmp_path / "group_filled_listings")
    }
    assert (
        imputed_by_id[id_in_bucket[0]]["beds"],
        imputed_by_id[id_in_bucket[90]]["review_scores_rating"],
    ) == (1.0, 4.2)
