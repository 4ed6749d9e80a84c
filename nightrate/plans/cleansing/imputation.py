"""Alternatives to exact global median imputation, and a report of its effect on column distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    stddev_samp,
    when,
)

from nightrate.catalog import job
from nightrate.functions.numeric import skewness
from nightrate.listings import IMPUTED_COLUMNS, PEER_COLUMNS
from nightrate.ml.chained_regression import impute_by_regression
from nightrate.operators.columns import aggregate_as_rows, explode_entries
from nightrate.operators.imputation import (
    impute_by_group,
    flag_missing,
    compute_approximate_medians,
    compute_medians,
)
from nightrate.plans.cleansing.recipe import impute_missing, host_checked
from nightrate.sources.storage import output_folder
from nightrate.sources.tables import read_table

MIN_DONORS = 5
ROOM_COUNTS = ("accommodates", "bedrooms", "beds", "bathrooms")
CHAINED_IMPUTATION_ROUNDS = 10


@job
def approx_median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute with approximate medians, write ``filled_listings``, and count missing values before and after."""
    valid_host_df = host_checked(read_table(spark, data_dir, "listings"))
    medians = compute_approximate_medians(valid_host_df, IMPUTED_COLUMNS)
    imputed_df = output_folder(spark, output_dir).write_table(
        "filled_listings", impute_missing(valid_host_df, medians)
    )
    metrics = {
        name: {
            "n": count_if(col(f"{name}_na") == 0),
            "gaps": count_if(col(f"{name}_na") == 1),
            "fill_value": lit(median).cast("double"),
            "gaps_left": count_if(isnull(name)),
        }
        for name, median in medians.items()
    }
    return aggregate_as_rows(imputed_df, "column_name", metrics)


@job
def group_median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute with medians by listing type and size, write ``group_filled_listings``, and list each imputed value."""
    valid_host_df = host_checked(read_table(spark, data_dir, "listings"))
    imputed_df = impute_by_group(
        valid_host_df, IMPUTED_COLUMNS, PEER_COLUMNS, MIN_DONORS
    )
    stored_df = output_folder(spark, output_dir).write_table(
        "group_filled_listings", imputed_df
    )
    entries = {
        name: {
            "filled_value": col(name),
            "origin": col("fill_origin")[name],
            "gap": col(f"{name}_na"),
        }
        for name in IMPUTED_COLUMNS
    }
    return (
        stored_df.select("listing_id", explode_entries("column_name", entries))
        .filter(col("gap") == 1)
        .select(
            "listing_id",
            "column_name",
            "filled_value",
            "origin.source",
            "origin.donors",
        )
    )


@job
def chained_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute room counts by chained regression on each other and on capacity, initialized with the medians."""
    valid_host_df = host_checked(read_table(spark, data_dir, "listings"))
    medians = compute_medians(valid_host_df, ROOM_COUNTS)
    initial_values = {
        name: median for name, median in medians.items() if median is not None
    }
    imputed_df = impute_by_regression(
        flag_missing(valid_host_df, ROOM_COUNTS),
        initial_values,
        CHAINED_IMPUTATION_ROUNDS,
    )
    entries = {
        name: {
            "start_value": when(col(f"{name}_na") == 1, median).cast("double"),
            "filled_value": col(name),
        }
        for name, median in medians.items()
    }
    return imputed_df.select(
        "listing_id", explode_entries("column_name", entries)
    ).filter("start_value IS NOT NULL")


@job
def imputation_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's mean, standard deviation and skewness before and after median imputation."""
    valid_host_df = host_checked(read_table(spark, data_dir, "listings"))
    metrics = {}
    for name, median in compute_medians(valid_host_df, IMPUTED_COLUMNS).items():
        fill_value = lit(median).cast("double")
        original = col(name)
        imputed = coalesce(name, fill_value)
        metrics[name] = {
            "gaps": count_if(original.isNull()),
            "fill_value": fill_value,
            "mean_before": avg(original),
            "mean_after": avg(imputed),
            "stddev_before": stddev_samp(original),
            "stddev_after": stddev_samp(imputed),
            "skewness_before": skewness(original),
            "skewness_after": skewness(imputed),
        }
    return aggregate_as_rows(valid_host_df, "column_name", metrics)
