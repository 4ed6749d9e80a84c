"""Row filters for validation, and a funnel that counts the rows each filter drops."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnan, isnull, lit

from nightrate.functions.conditions import first_matching_case, null_as_false
from nightrate.operators.columns import aggregate_as_rows


def domain_violation(column: str, allowed: Collection) -> Column:
    """Return the violation type: ``"null"`` for a missing value, ``"invalid"`` for a disallowed one, otherwise null."""
    return first_matching_case(
        {"null": isnull(column), "invalid": ~in_domain(column, allowed)}
    )


def in_domain(column: str, allowed: Collection) -> Column:
    """Check that the value is in ``allowed``."""
    return col(column).isin(*allowed)


def above(column: str, bound: float) -> Column:
    """Check that the value is strictly greater than ``bound``. NaN fails, although Spark orders it above any number."""
    return (col(column) > bound) & ~isnan(column)


def at_most(column: str, bound: float) -> Column:
    """Check that the value is less than or equal to ``bound``."""
    return col(column) <= bound


def compute_filter_funnel(
    df: DataFrame, steps: Mapping[str, Column], watch: Mapping[str, Column]
) -> DataFrame:
    """Count the rows retained and dropped by each successive filter in one scan. A null condition counts as false.

    Each condition in ``watch`` adds a count of the remaining rows that match it.
    """
    entries = {}
    passed_previous = lit(True)
    for step_no, (step, condition) in enumerate(steps.items(), start=1):
        passed = passed_previous & null_as_false(condition)
        entries[step_no] = {
            "step": lit(step),
            "rows_left": count_if(passed),
            "rows_dropped": count_if(passed_previous) - count_if(passed),
            **{
                name: count_if(passed & watch_condition)
                for name, watch_condition in watch.items()
            },
        }
        passed_previous = passed
    return aggregate_as_rows(df, "step_no", entries)
