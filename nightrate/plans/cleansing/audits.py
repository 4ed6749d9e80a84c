"""Data quality audits of what each cleansing step detects and filters out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from nightrate.catalog import job
from nightrate.functions.conditions import null_as_false, is_missing
from nightrate.listings import TYPED_COLUMNS
from nightrate.operators.columns import aggregate_as_rows, explode_entries
from nightrate.operators.filters import domain_violation
from nightrate.operators.imputation import fill_missing
from nightrate.operators.profiling import describe
from nightrate.operators.ranking import order_by_frequency
from nightrate.plans.cleansing.recipe import (
    FLAG_VALUES,
    compute_cleansing_funnel,
    host_checked,
    fit_imputation_medians,
    positive_price,
    cast_listing_columns,
    stay_within_year,
    valid_host,
)
from nightrate.sources.tables import read_table

_HOST_FLAGS = ("host_is_superhost", "host_identity_verified")


@job
def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and zero-price rows remaining after each cleansing filter."""
    return compute_cleansing_funnel(
        cast_listing_columns(read_table(spark, data_dir, "listings"))
    )


@job
def missing_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per model column after type casting, host validation and imputation."""
    typed_df = cast_listing_columns(read_table(spark, data_dir, "listings"))
    comparison_df = fill_missing(
        typed_df.withColumn("unfilled", struct(*TYPED_COLUMNS)),
        fit_imputation_medians(typed_df),
    )

    def build_stage_metrics(row_filter: Column, prefix: str) -> dict[str, Column]:
        missing_flags = [
            is_missing(col(prefix + name), typed_df.schema[name].dataType)
            for name in TYPED_COLUMNS
        ]
        counts = array(*[count_if(row_filter & flag) for flag in missing_flags])
        return {
            "total_rows": count_if(row_filter),
            "gaps": map_from_arrays(lit([*TYPED_COLUMNS]), counts),
        }

    stages = {
        "typed": build_stage_metrics(lit(True), "unfilled."),
        "host_checked": build_stage_metrics(valid_host(), "unfilled."),
        "imputed": build_stage_metrics(valid_host(), ""),
    }
    return (
        aggregate_as_rows(comparison_df, "stage", stages)
        .select("stage", "total_rows", explode("gaps").alias("column_name", "missing"))
        .select("stage", "column_name", "total_rows", "missing")
    )


@job
def invalid_host_flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the host flags that are null or neither t nor f, and whether each row passes host validation."""
    flags = explode_entries(
        "column_name", {name: {"raw_value": col(name)} for name in _HOST_FLAGS}
    )
    violation = domain_violation("raw_value", FLAG_VALUES)
    return (
        read_table(spark, data_dir, "listings")
        .select(
            "listing_id",
            flags,
            null_as_false(valid_host()).alias("survives_host_check"),
        )
        .select(
            "listing_id",
            "column_name",
            "raw_value",
            violation.alias("problem"),
            "survives_host_check",
        )
        .filter("problem IS NOT NULL")
    )


@job
def describe_price_and_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for price and minimum stay, each just before its own filter is applied."""
    valid_host_df = host_checked(read_table(spark, data_dir, "listings"))
    stay_if_priced = when(positive_price(), col("minimum_nights"))
    return describe(
        valid_host_df.withColumn("minimum_nights", stay_if_priced),
        ["price", "minimum_nights"],
    )


@job
def minimum_nights_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank minimum stays by listing count, before and after filtering out stays longer than a year."""
    priced_df = host_checked(read_table(spark, data_dir, "listings")).filter(
        positive_price()
    )
    stages = when(stay_within_year(), lit(["before", "after"])).otherwise(
        lit(["before"])
    )
    counts_df = (
        priced_df.groupBy("minimum_nights")
        .agg(count("*").alias("listings"))
        .select(explode(stages).alias("stage"), "minimum_nights", "listings")
    )
    return order_by_frequency(counts_df, "minimum_nights", "listings", by=["stage"])
