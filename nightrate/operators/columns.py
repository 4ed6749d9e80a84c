"""Type casting and reshaping between wide and long format."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DataType, IntegerType

from nightrate.functions.parsing import as_number

Entries = Mapping[str | int | float, Mapping[str, Column]]


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def widen_integers(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast 32-bit integer columns to double. Long columns are left unchanged, since the cast could lose precision."""
    integer_cols = columns_of_type(df, IntegerType, exclude)
    return df.withColumns({name: col(name).cast("double") for name in integer_cols})


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to double. Unparseable and non-finite values become null."""
    return df.withColumns(
        {name: as_number(col(name), df.schema[name].dataType) for name in columns}
    )


def explode_entries(key_col: str, entries: Entries) -> Column:
    """Return a generator column that yields one row per entry: its key in ``key_col``, then its named values."""
    return inline(_to_struct_array(key_col, entries))


def aggregate_as_rows(df: DataFrame, key_col: str, entries: Entries) -> DataFrame:
    """Compute the named aggregates of all entries in one scan, and return one row per entry."""
    return df.agg(_to_struct_array(key_col, entries).alias("entries")).select(
        inline("entries")
    )


def _to_struct_array(key_col: str, entries: Entries) -> Column:
    structs = [
        struct(
            lit(key).alias(key_col),
            *[value.alias(name) for name, value in values.items()]
        )
        for key, values in entries.items()
    ]
    return array(*structs)
