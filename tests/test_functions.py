"""Unit tests for column expressions."""

import itertools
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from nightrate.functions.geo import hilbert_index
from nightrate.functions.numeric import bin_index, box_cox
from nightrate.functions.parsing import (
    finite,
    leading_number,
    parse_currency,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from nightrate.functions.text import json_name_set, words
from nightrate.sources.tables import create_local_dataframe

PARSER_CASES = {
    parse_number: {
        **{
            "1": 1.0,
            " -2.5 ": -2.5,
            "+.5": 0.5,
            "5.": 5.0,
            "1E2": 100.0,
            "1e-999": 0.0,
        },
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "4,8",
                "16+",
                "1d",
                "NaN",
                "Infinity",
                "1e999",
                "0x1p3",
                "1\n",
                "\t1",
                "1 2",
            ]
        ),
    },
    parse_currency: {
        "$1,250.00": 1250.0,
        "-$5": -5.0,
        " $7 ": 7.0,
        "1.234,50": 1.2345,
        "€9": None,
        "$": None,
    },
    leading_number: {
        "1.5 shared baths": 1.5,
        "2": 2.0,
        "Half-bath": None,
        " 2 baths": None,
        "": None,
        None: None,
    },
    parse_integer: {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "007": 7,
        "2147483648": None,
        "1.0": None,
        "1e2": None,
    },
    parse_timestamp: {
        " 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            [
                "2025",
                "2025-03-01",
                "2025-02-30 08:00:00",
                "2025-03-01T08:30:00",
                "2025-03-01 24:00:00",
            ]
        ),
    },
    words: {
        "Très BIEN<BR/>don't 42x": ["très", "bien", "don", "t", "x"],
        "😊 ...": [],
        None: None,
    },
    json_name_set: {
        '["Wifi", " WIFI ", "", "Caf\\u00c9"]': ["wifi", "café"],
        " [ ] ": [],
        **dict.fromkeys(
            [None, "", '["a", 1]', '["a"] x', '["a",]', '["a', "['a']", '["a\nb"]']
        ),
    },
}


def apply_column_function(spark, function, values, data_type: str = "string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.coalesce(1).select(function(col("value"))).collect()]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", PARSER_CASES)
def test_parses_text_strictly(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = PARSER_CASES[function]
    assert dict(zip(cases, apply_column_function(session, function, cases))) == cases


def test_parses_long_text_without_truncation(spark):
    names = ",".join(f'"n\\"{i}"' for i in range(30_000))
    assert len(apply_column_function(spark, json_name_set, [f"[{names}]"])[0]) == 30_000
    assert apply_column_function(spark, parse_number, ["1" * 100_000 + "x"]) == [None]


def test_finite_replaces_only_nan_and_infinity_with_null(spark):
    numbers = [0.0, -1.5, 5e-324, 1.7976931348623157e308]
    assert apply_column_function(
        spark, finite, [*numbers, math.nan, math.inf, -math.inf, None], "double"
    ) == [*numbers, *[None] * 4]


def test_bin_index_assigns_boundary_value_to_lower_bin(spark):
    bins = apply_column_function(
        spark,
        lambda value: bin_index(value, [1.0, 1.0, 3.0]),
        [1.0, 2.0, 3.0, 4.0, None],
        "double",
    )
    assert bins == [0, 2, 2, 3, None]


def test_box_cox_is_continuous_at_zero(spark):
    for exponent in (0, 1e-12):
        assert apply_column_function(
            spark, lambda value: box_cox(value, exponent), [math.e], "double"
        ) == pytest.approx([1.0])


def test_hilbert_curve_moves_between_adjacent_cells(spark):
    cells = itertools.product(range(32), repeat=2)
    grid_df = create_local_dataframe(spark, cells, "x int, y int")
    path = grid_df.orderBy(
        hilbert_index((col("y") + 0.5) * 45 / 32, (col("x") + 0.5) * 45 / 32)
    ).collect()
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in itertools.pairwise(path)} == {1}
