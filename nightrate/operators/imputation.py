"""Missing value indicators and imputation. Fill values are computed and applied in separate steps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    min_by,
    percentile_approx,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from nightrate.functions.conditions import missing_as_null
from nightrate.operators.execution import cut_lineage, with_few_partials
from nightrate.operators.joins import join_lookup
from nightrate.operators.quantiles import MEDIAN, column_quantiles, grouped_quantiles

FillValues = Mapping[str, float | str | None]


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_na`` indicators (1.0 if missing, otherwise 0.0) so that a model can identify imputed values."""
    return df.withColumns(
        {
            f"{name}_na": _value_or_null(df, name).isNull().cast("double")
            for name in columns
        }
    )


def fill_missing(df: DataFrame, values: FillValues) -> DataFrame:
    """Replace missing values with each column's fill value. A fill value of None sets them to null."""
    return df.withColumns(
        {
            name: coalesce(_value_or_null(df, name), lit(value))
            for name, value in values.items()
        }
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact lower median of each numeric column, or None for a column without values."""
    quantiles = column_quantiles(df, columns, [MEDIAN])
    return {name: quantiles[name][0] if quantiles[name] else None for name in columns}


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 1e-4
) -> dict[str, float | None]:
    """Return each column's approximate median, with a rank error of at most ``relative_error``. No rows are shuffled."""
    medians = [
        percentile_approx(
            _value_or_null(df, name), 0.5, round(1 / relative_error)
        ).alias(name)
        for name in columns
    ]
    return with_few_partials(df).agg(*medians).first().asDict()


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent non-empty value of each string column. Ties go to the smallest value."""
    modes_df = (
        df.unpivot([], list(columns), "column", "value")
        .filter(col("value") != "")
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(min_by("value", struct(-col("count"), "value")))
    )
    return {**dict.fromkeys(columns), **dict(modes_df.collect())}


def compute_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | str | None]:
    """Return a fill value for each column: the mode for string columns and the median for numeric columns."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    numeric_cols = [name for name in columns if name not in string_cols]
    return {
        **(compute_medians(df, numeric_cols) if numeric_cols else {}),
        **(compute_modes(df, string_cols) if string_cols else {}),
    }


def impute_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], min_samples: int
) -> DataFrame:
    """Flag missing values and impute them with the group median. Null is a valid grouping key.

    A group with fewer than ``min_samples`` non-missing values in a column falls back to that column's overall median.
    The ``fill_origin`` struct records, per column, the median's ``source`` and sample size (``donors``).
    """
    long_df = df.unpivot(list(by), list(columns), "column", "value")
    value_counts = cut_lineage(
        long_df.filter(_value_or_null(long_df, "value").isNotNull())
        .groupBy(*by, "column", "value")
        .count()
    )

    def compute_medians_by(keys: Sequence[str]) -> DataFrame:
        return grouped_quantiles(
            value_counts, [*keys, "column"], "value", {"median": MEDIAN}, weight="count"
        )

    overall_stats = {
        row["column"]: (row["median"], row["n"])
        for row in compute_medians_by([]).collect()
    }
    group_stats_df = (
        compute_medians_by(by)
        .filter(col("n") >= min_samples)
        .groupBy(*by)
        .agg(
            map_from_entries(
                collect_list(struct("column", struct("median", "n")))
            ).alias("_local")
        )
    )

    imputed_cols, origins = {}, []
    for name in columns:
        group_stats = try_element_at("_local", lit(name))
        overall_median, overall_count = overall_stats.get(name, (None, 0))
        source = (
            when(group_stats.isNotNull(), "group").otherwise("overall").alias("source")
        )
        origins.append(
            struct(
                source, coalesce(group_stats["n"], lit(overall_count)).alias("donors")
            ).alias(name)
        )
        imputed_cols[name] = coalesce(
            _value_or_null(df, name), group_stats["median"], lit(overall_median)
        )
    joined_df = join_lookup(
        flag_missing(df, columns), group_stats_df, by, match_nulls=True
    )
    return joined_df.withColumns(
        {**imputed_cols, "fill_origin": struct(*origins)}
    ).drop("_local")


def _value_or_null(df: DataFrame, name: str) -> Column:
    return missing_as_null(col(name), df.schema[name].dataType)
