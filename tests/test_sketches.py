"""Check that approximate jobs stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from nightrate.listings import CATEGORY_COLUMNS
from nightrate.operators.sketches import distinct_estimates, frequent_values
from nightrate.plans.cleansing.imputation import approx_median_imputation
from nightrate.plans.profiling.columns import (
    approx_column_cardinality,
    approx_frequent_values,
    column_summary,
)
from tests.support import rank_error, read_rows, sql_result


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def test_column_summary(spark, awkward_dir):
    typed_rows = sql_result("repair_listing_types", awkward_dir).to_pylist()
    for row in column_summary(spark, awkward_dir).collect():
        values = non_null_values(typed_rows, row.column_name)
        if row.column_name in CATEGORY_COLUMNS:
            assert row[1:] == (len(values), *[None] * 7, min(values), max(values))
            continue
        expected = (
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            min(values),
            max(values),
            None,
        )
        assert (
            row.n,
            row.mean,
            row.stddev,
            row.min_value,
            row.max_value,
            row.min_text,
        ) == pytest.approx(expected)
        assert all(
            rank_error(values, row[f"p{p}"], p / 100) <= 0.001 * row.n + 1
            for p in (25, 50, 75)
        )


def test_approx_median_imputation_fills_all_missing_values(spark, small_dir, tmp_path):
    values_by_column = (
        sql_result("imputed_cells", small_dir).to_pandas().groupby("column_name").value
    )
    for row in approx_median_imputation(spark, small_dir, str(tmp_path)).collect():
        values = values_by_column.get_group(row.column_name)
        assert (row.n, row.gaps, row.gaps_left) == (
            values.count(),
            values.isna().sum(),
            0,
        )
        assert (
            rank_error(values.dropna().tolist(), row.fill_value, 0.5)
            <= 0.001 * row.n + 1
        )
    assert "beds_na" in read_rows(tmp_path / "filled_listings")[0]


def test_approx_cardinality_of_string_columns(spark, small_dir):
    listings = read_rows(f"{small_dir}/listings.parquet")
    for row in approx_column_cardinality(spark, small_dir).collect():
        values = non_null_values(listings, row.column_name)
        assert row.distinct_estimate <= row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)


def test_approx_frequent_values(spark, awkward_dir):
    listings = read_rows(f"{awkward_dir}/listings.parquet")
    result = approx_frequent_values(spark, awkward_dir).collect()
    for column in ("host_id", "neighborhood", "price", "minimum_nights"):
        counts = Counter(map(str, non_null_values(listings, column)))
        n, estimates = counts.total(), {
            row.value_text: row.count_estimate
            for row in result
            if row.column_name == column
        }
        assert {
            value for value in counts if counts[value] >= 0.01 * n
        } <= estimates.keys()
        assert all(
            counts[value] >= 0.005 * n >= abs(counts[value] - estimate)
            for value, estimate in estimates.items()
        )


def test_sketches_stay_accurate_beyond_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 200 == 0, "")
        .when(row_id % 500 == 2, "rare")
        .when(row_id % 2 == 0, row_id.cast("string"))
    )
    df = spark.range(0, 1_000_000, numPartitions=6).select(value.alias("value"))
    (heavy_hitter,) = frequent_values(df, ["value"], 0.01).collect()
    assert (heavy_hitter.value_text, heavy_hitter.n) == ("", 500_000)
    assert heavy_hitter.count_estimate == pytest.approx(5_000, abs=1_250)
    assert distinct_estimates(df, ["value"]).first().distinct_estimate == pytest.approx(
        493_002, rel=0.05
    )
