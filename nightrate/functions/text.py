"""Expressions for tokenizing free text and parsing JSON arrays of names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_SPACE
)
_JSON_STRING_ARRAY = rf"\A{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_STRING}(?:,{_JSON_SPACE}{_JSON_STRING})*+)?\]{_JSON_SPACE}\z"


def has_letter(text: Column) -> Column:
    """Check whether the text contains any Unicode letter."""
    return text.rlike(r"\p{L}")


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters, treating ``<br/>`` as a space."""
    normalized = replace(lower(text), lit("<br/>"), lit(" "))
    return regexp_extract_all(normalized, lit(r"\p{L}+"), 0)


def json_name_set(text: Column) -> Column:
    """Parse a JSON string array into distinct, trimmed, lowercase, non-empty names. Other input returns null.

    ``from_json`` alone would also accept numbers, nested values and trailing characters.
    """
    names = from_json(when(text.rlike(_JSON_STRING_ARRAY), text), "array<string>")
    return array_remove(
        array_distinct(transform(names, lambda name: lower(trim(name)))), ""
    )
