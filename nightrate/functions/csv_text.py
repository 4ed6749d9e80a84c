"""Split CSV text into records and fields, with no limit on their count or length. Malformed input never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# An optional quoted section (extending to the end of the input if unterminated), then anything up to a delimiter.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_records(text: Column) -> Column:
    """Split CSV text into records, stripping LF or CRLF terminators and skipping empty lines."""
    return regexp_extract_all(text, lit(rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})")), unquote
    )
