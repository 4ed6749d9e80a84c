"""Combinators for conditions on nullable columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null.

    Prefer this to ``dropna``, which builds a single predicate over all columns. Constraint propagation
    copies that predicate for every subset of aliased columns, which exhausts the heap on a wide table.
    """
    return all_of(col(name).isNotNull() for name in columns)


def missing_as_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN and empty strings with null."""
    if isinstance(data_type, StringType):
        return when(value != "", value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return nanvl(value, lit(None))
    return value


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return true where the value is null, NaN or an empty string."""
    return missing_as_null(value, data_type).isNull()


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none matches."""
    branches = [when(condition, name) for name, condition in cases.items()]
    return coalesce(*branches, lit(otherwise))
