"""Column profiling. Each function profiles its columns in a single scan and returns one row per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    stddev_samp,
    var_samp,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from nightrate.functions.conditions import is_missing
from nightrate.functions.numeric import varies
from nightrate.functions.parsing import as_number
from nightrate.operators.columns import aggregate_as_rows
from nightrate.operators.execution import with_few_partials

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``total_rows`` and the number of ``missing`` values (null, NaN or empty string) per column."""
    aggregates = {
        name: {
            "total_rows": count("*"),
            "missing": count_if(is_missing(col(name), df.schema[name].dataType)),
        }
        for name in columns or df.columns
    }
    return aggregate_as_rows(df, "column_name", aggregates)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of numeric columns as numeric values."""
    return aggregate_as_rows(
        df, "column_name", {name: _summary_aggregates(col(name)) for name in columns}
    )


def summarize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``describe`` statistics and quartiles for numeric columns, and the count, min and max for text.

    The quartiles are approximate: each is a value from the column, with a relative rank error of at most 1/10,000.
    """
    aggregates = {}
    for name in columns or df.columns:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        numeric_value = (col(name) if is_numeric else lit(None)).cast("double")
        text_value = (lit(None) if is_numeric else col(name)).cast("string")
        quartiles = percentile_approx(numeric_value, list(_QUARTILES.values()), 10_000)
        aggregates[name] = {
            **_summary_aggregates(numeric_value),
            "n": count(name),
            **{quartile: quartiles[index] for index, quartile in enumerate(_QUARTILES)},
            "min_text": F.min(text_value),
            "max_text": F.max(text_value),
        }
    return aggregate_as_rows(with_few_partials(df), "column_name", aggregates).select(
        "column_name",
        "n",
        "mean",
        "stddev",
        "min_value",
        *_QUARTILES,
        "max_value",
        "min_text",
        "max_text",
    )


def _summary_aggregates(value: Column) -> dict[str, Column]:
    numeric_value = value.cast("double")
    return {
        "n": count(numeric_value),
        "mean": avg(numeric_value),
        "stddev": stddev_samp(numeric_value),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }


def profile_types(df: DataFrame) -> DataFrame:
    """Count the finite numeric values in each column and flag mostly numeric string columns as ``mistyped``."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        is_string = isinstance(field.dataType, StringType)
        may_be_numeric = is_string or isinstance(field.dataType, NumericType)
        non_null_count = count(field.name)
        numeric_count = count(
            as_number(col(field.name), field.dataType) if may_be_numeric else lit(None)
        )
        return {
            "stored_type": lit(field.dataType.simpleString().removesuffix("_ntz")),
            "non_null": non_null_count,
            "numeric_values": numeric_count,
            "mistyped": lit(is_string) & (2 * numeric_count > non_null_count),
        }

    return aggregate_as_rows(
        df, "column_name", {field.name: build_aggregates(field) for field in df.schema}
    )


def profile_variance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the sample variance of numeric columns and flag any column with multiple distinct values as ``kept``."""

    def build_aggregates(name: str) -> dict[str, Column]:
        is_nonconstant = varies(col(name))
        if isinstance(df.schema[name].dataType, NumericType):
            kind = "number"
            variance = when(is_nonconstant, var_samp(name)).when(count(name) > 1, 0.0)
        else:
            kind = "text"
            variance = lit(None).cast("double")
        return {"kind": lit(kind), "variance": variance, "kept": is_nonconstant}

    return aggregate_as_rows(
        df, "feature", {name: build_aggregates(name) for name in columns}
    )
