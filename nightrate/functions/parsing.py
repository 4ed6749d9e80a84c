"""Strict string parsers. Invalid input becomes null, with or without ANSI mode.

A plain cast is too lenient for scraped data: it accepts ``1d``, ``NaN`` and ``Infinity`` as doubles
and ``2025`` as a timestamp. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, replace, substring_index, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo maps infinities to NaN and preserves other values. Unlike a conditional, it evaluates the input only once.
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction and exponent, ignoring surrounding spaces."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp without time zone, formatted like ``2025-03-01 08:30:00``."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_currency(text: Column) -> Column:
    """Parse a dollar amount such as ``$1,250.00``. Other currencies and formats return null."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def leading_number(text: Column) -> Column:
    """The number before the first space, as in ``1.5 shared baths``."""
    return parse_number(substring_index(text, " ", 1))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(data_type)


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert a string or numeric column to a finite double."""
    return (
        parse_number(value)
        if isinstance(data_type, StringType)
        else finite(value.cast("double"))
    )
