"""Cleansing rules shared by all batch and streaming jobs.

In order: cast column types, keep rows with a valid superhost flag, flag missing values and impute medians, and
keep positive prices and minimum stays of at most a year. The medians are fitted before the last two filters.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, lit, when

from nightrate.functions.conditions import first_matching_case
from nightrate.functions.parsing import leading_number, parse_currency
from nightrate.listings import (
    IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    MODEL_COLUMNS,
    TYPED_COLUMNS,
)
from nightrate.operators.columns import cast_numeric
from nightrate.operators.filters import above, at_most, compute_filter_funnel, in_domain
from nightrate.operators.imputation import (
    FillValues,
    fill_missing,
    flag_missing,
    compute_medians,
)
from nightrate.sources.storage import Folder

FLAG_VALUES = ("t", "f")
MAX_STAY_NIGHTS = 365

# Names of the artifacts that cleansing writes to its output folder.
CLEANSED_TABLE = "cleansed"
CLEANSING_REPORT = "cleansing_report"
MEDIANS = "medians"
_SOURCE_METADATA = "cleansed_from"

# Table name of the initial scrape, also recorded as the source of anything fitted on that table alone.
LISTINGS = "listings"


def valid_host() -> Column:
    return in_domain("host_is_superhost", FLAG_VALUES)


def positive_price() -> Column:
    return above("price", 0)


def stay_within_year() -> Column:
    return at_most("minimum_nights", MAX_STAY_NIGHTS)


def is_valid_listing() -> Column:
    return valid_host() & positive_price() & stay_within_year()


def rejection_reason() -> Column:
    """Return the first validation rule that a typed listing fails, or null if it passes them all."""
    return first_matching_case(
        {
            "host_flag_null": col("host_is_superhost").isNull(),
            "host_flag_invalid": ~valid_host(),
            "price_missing": col("price").isNull(),
            "price_zero": col("price") == 0,
            "price_negative": ~positive_price(),
            "stay_missing": col("minimum_nights").isNull(),
            "stay_too_long": ~stay_within_year(),
        }
    )


def cast_listing_columns(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the key and model columns with numeric values cast to double, followed by ``keep`` unchanged.

    Older exports have a numeric ``bathrooms`` column. If present, it is the fallback for a null ``bathrooms_text``.
    """
    typed_df = cast_numeric(
        raw_df, [name for name in NUMERIC_COLUMNS if name in MODEL_COLUMNS]
    )
    bathrooms = leading_number(col("bathrooms_text"))
    if "bathrooms" in raw_df.columns:
        typed_df = cast_numeric(typed_df, ["bathrooms"])
        bathrooms = when(isnull("bathrooms_text"), col("bathrooms")).otherwise(
            bathrooms
        )
    parsed_columns = {"price": parse_currency(col("price")), "bathrooms": bathrooms}
    return typed_df.withColumns(parsed_columns).select(
        "listing_id", *TYPED_COLUMNS, *keep
    )


def host_checked(raw_df: DataFrame) -> DataFrame:
    """Return the typed listings with a valid superhost flag, which are the rows used to fit the medians."""
    return cast_listing_columns(raw_df).filter(valid_host())


def valid_listings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid typed listings without imputation, avoiding the scan that computes the medians."""
    return cast_listing_columns(raw_df, keep).filter(is_valid_listing())


def fit_imputation_medians(typed_df: DataFrame) -> FillValues:
    return compute_medians(typed_df.filter(valid_host()), IMPUTED_COLUMNS)


def impute_missing(typed_df: DataFrame, medians: FillValues) -> DataFrame:
    return fill_missing(flag_missing(typed_df, IMPUTED_COLUMNS), medians)


def cleanse(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply all cleansing steps without writing any output."""
    typed_df = cast_listing_columns(raw_df, keep)
    return impute_missing(
        typed_df.filter(is_valid_listing()), fit_imputation_medians(typed_df)
    )


def write_cleansed(typed_df: DataFrame, folder: Folder, source: Any) -> DataFrame:
    """Cleanse typed listings, write them to ``folder`` with their medians and source metadata, and return the table."""
    medians = fit_imputation_medians(typed_df)
    folder.write_json(_SOURCE_METADATA, None)
    folder.write_json(MEDIANS, medians)
    cleansed_df = folder.write_table(
        CLEANSED_TABLE, impute_missing(typed_df.filter(is_valid_listing()), medians)
    )
    folder.write_json(_SOURCE_METADATA, source)
    return cleansed_df


def read_cleansed_lineage(folder: Folder) -> dict[str, Any]:
    """Return the ``source`` and ``medians`` of the folder's cleansed table, or ``{}`` unless cleansing completed."""
    source = (
        folder.read_json(_SOURCE_METADATA)
        if folder.exists(f"{_SOURCE_METADATA}.json")
        else None
    )
    return (
        {}
        if source is None
        else {"source": source, "medians": folder.read_json(MEDIANS)}
    )


def compute_cleansing_funnel(
    typed_df: DataFrame, audit_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the rows, zero prices and missing values in each of ``audit_columns`` remaining after each filter."""
    steps = {
        "loaded": lit(True),
        "valid_host": valid_host(),
        "positive_price": positive_price(),
        "stay_within_year": stay_within_year(),
    }
    missing_flags = {name: isnull(name) | isnan(name) for name in audit_columns}
    return compute_filter_funnel(
        typed_df, steps, watch={"zero_prices": col("price") == 0, **missing_flags}
    )


def write_cleansed_with_report(
    typed_df: DataFrame, folder: Folder, source: Any
) -> DataFrame:
    """Run ``write_cleansed`` and report the row count after each filter and any remaining missing values and zero prices."""
    cleansed_df = write_cleansed(typed_df, folder, source=None)
    # The last funnel step matches the written rows exactly, so a single pass computes the whole report.
    steps = compute_cleansing_funnel(
        impute_missing(typed_df, folder.read_json(MEDIANS)), IMPUTED_COLUMNS
    ).collect()
    last_step = max(steps, key=lambda row: row.step_no)
    report = {
        "rows_left": {row.step: row.rows_left for row in steps},
        "gaps_left": {name: last_step[name] for name in IMPUTED_COLUMNS},
        "zero_prices_left": last_step.zero_prices,
    }
    folder.write_json(CLEANSING_REPORT, report)
    folder.write_json(_SOURCE_METADATA, source)
    return cleansed_df
