"""Compare the DataFrame operators with plain Python on data with a hot key, nulls and ties."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from nightrate.operators import filters
from nightrate.operators.columns import cast_numeric, widen_integers
from nightrate.operators.execution import cached, collect_if_small
from nightrate.operators.imputation import (
    fill_missing,
    flag_missing,
    compute_fill_values,
)
from nightrate.operators.joins import join_lookup, join_salted
from nightrate.operators.moments import collect_group_moments, merge_moments
from nightrate.operators.quantiles import (
    column_quantiles,
    quantile_probabilities,
    grouped_quantiles,
)
from nightrate.operators.ranking import order_by_frequency, with_running_total
from nightrate.operators.splitting import split_by_key, split_by_strata
from nightrate.sources.tables import create_local_dataframe
from tests.support import assert_same_rows


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(7)
    keys = ["hot"] * 30 + [None] * 10 + [f"k{i}" for i in range(20)]
    return [
        (i, rng.choice(keys), rng.choice([None, 5.0, rng.randint(-99, 99) / 4]))
        for i in range(900)
    ]


@pytest.fixture
def table(spark, skewed):
    return create_local_dataframe(spark, skewed, "id bigint, key string, value double")


def quantile(values: list[float], probability: Fraction) -> float:
    return sorted(values)[math.ceil(probability * len(values)) - 1]


def test_running_totals(table, skewed, either_size):
    groups = defaultdict(list)
    for row_id, key, _ in reversed(skewed):
        groups[key].append(row_id)
    expected = [
        (row_id, total, sum(row_ids))
        for row_ids in groups.values()
        for row_id, total in zip(row_ids, itertools.accumulate(row_ids))
    ]
    result = with_running_total(table, col("id"), [desc("id")], ["key"])
    assert_same_rows(result.select("id", "running_total", "group_total"), expected)


def test_hot_key_is_ranked_across_multiple_partitions(table, as_if_large):
    ranked_df = with_running_total(table, lit(1), ["id"], ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in ranked_df.collect() if row.key == "hot"}) > 1


def test_frequency_ties_sort_ascending_with_nulls_first(spark):
    counts_df = create_local_dataframe(
        spark, [("b", 2), ("a", 2), (None, 2), ("z", 3)], "value string, n bigint"
    )
    ranked_df = order_by_frequency(counts_df, "value", "n").orderBy("position")
    assert [row.value for row in ranked_df.collect()] == ["z", None, "a", "b"]


def test_grouped_quantiles(table, skewed, either_size):
    groups = defaultdict(list)
    for _, key, value in skewed:
        if value is not None:
            groups[key].append(value)
    probabilities = {
        "low": Fraction(3, 10),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *[quantile(values, p) for p in probabilities.values()],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        grouped_quantiles(table, ["key"], "value", probabilities), expected
    )


def test_column_quantiles(table, skewed, either_size):
    values = [value for _, _, value in skewed if value is not None]
    result = column_quantiles(
        table.withColumn("void", lit(math.nan)),
        ["id", "value", "void"],
        quantile_probabilities(10),
    )
    assert result == {
        "id": [90 * decile - 1 for decile in range(1, 10)],
        "value": [quantile(values, p) for p in quantile_probabilities(10)],
        "void": [],
    }


@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", True), ("left", False), ("inner", False)]
)
def test_lookup_join(spark, table, skewed, either_size, how, match_nulls):
    names = {"hot": "H", None: "N", "k1": "K", "absent": "A"}
    lookup_df = create_local_dataframe(spark, names.items(), "key string, name string")
    joined_rows = [
        (*row, names.get(row[1]) if row[1] or match_nulls else None) for row in skewed
    ]
    expected = [row for row in joined_rows if how == "left" or row[-1]]
    assert_same_rows(join_lookup(table, lookup_df, ["key"], how, match_nulls), expected)


def test_salting_distributes_hot_key_across_partitions(spark, table, as_if_large):
    joined_df = join_salted(
        table,
        create_local_dataframe(spark, [("hot", 1)], "key string, n int"),
        ["key"],
        "inner",
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_salting_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 2_000, 1, 20).select((col("id") % 1).alias("key"))
    joined_df = join_salted(
        duplicates_df,
        create_local_dataframe(spark, [(0, 1)], "key long, n int"),
        ["key"],
        "inner",
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 2_000 and max(partition_sizes.values()) < 1_000


def test_moments_are_numerically_stable_with_large_mean(spark):
    data = np.random.default_rng(3).normal(size=(500, 3)) * [1e-3, 5, 0] + [
        1e6,
        -2,
        0.1,
    ]
    df = create_local_dataframe(spark, data.tolist(), "a double, b double, c double")
    low, high, empty = collect_group_moments(
        df, {name: col(name) for name in "abc"}, col("b") > 0, 3
    )
    merged = merge_moments([empty, low, high])
    assert (low.count, empty.count, merged.count) == (np.sum(data[:, 1] <= 0), 0, 500)
    assert merged.scatter[:2, :2] == pytest.approx(
        499 * np.cov(data[:, :2].T), rel=1e-5
    )
    assert (merged.mean_of("c"), merged.varies("c"), merged.correlation("a", "c")) == (
        0.1,
        False,
        None,
    )


@pytest.mark.parametrize("key", ["id", None])
def test_split_by_key_is_independent_of_partitioning(table, key):
    rows = split_by_key(table, key).collect()
    assert sum(row.split == "train" for row in rows) == pytest.approx(
        0.8 * len(rows), rel=0.05
    )
    assert_same_rows(split_by_key(table.repartition(5), key), rows)


def test_stratified_split_preserves_train_fraction_per_stratum(table):
    labeled_df = table.filter("value IS NOT NULL")
    rows = split_by_strata(labeled_df, "id", "value").collect()
    deciles = [
        quantile([row.value for row in rows], p) for p in quantile_probabilities(10)
    ]
    assert all(
        row.stratum == 1 + sum(decile < row.value for decile in deciles) for row in rows
    )
    train_counts = Counter(row.stratum for row in rows if row.split == "train")
    assert all(
        abs(train_counts[stratum] - 0.8 * size) <= 1
        for stratum, size in Counter(r.stratum for r in rows).items()
    )
    assert_same_rows(split_by_strata(labeled_df.repartition(3), "id", "value"), rows)


def test_missing_values_are_flagged_and_imputed_by_type(spark):
    rows = [(1.0, "b"), (2.0, "a"), (3.0, ""), (4.0, ""), (None, None), (math.nan, "")]
    df = create_local_dataframe(spark, rows, "x double, word string")
    fill_values = compute_fill_values(df, ["x", "word"])
    assert fill_values == {"x": 2.0, "word": "a"}
    imputed_rows = fill_missing(flag_missing(df, ["x"]), fill_values).collect()
    assert imputed_rows[3:] == [(4.0, "a", 0.0), (2.0, "a", 1.0), (2.0, "a", 1.0)]


def test_numeric_casts_preserve_key_and_bigint_columns(spark):
    raw_df = create_local_dataframe(
        spark, [(1, 2, 3, "4,8")], "id int, small int, big bigint, text string"
    )
    typed_df = cast_numeric(widen_integers(raw_df, exclude=["id"]), ["text"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "double",
        "bigint",
        "double",
    ]
    assert typed_df.collect() == [(1, 2.0, 3, None)]


def test_domain_check_classifies_rows_as_null_invalid_or_valid(table, skewed):
    allowed = ["hot", "k1"]
    expected = [
        (*row, None if row[1] in allowed else "invalid" if row[1] else "null")
        for row in skewed
    ]
    assert_same_rows(
        table.withColumn("problem", filters.domain_violation("key", allowed)), expected
    )
    assert_same_rows(
        table.filter(filters.in_domain("key", allowed)),
        [row[:-1] for row in expected if not row[-1]],
    )


def test_range_filters_exclude_nan_and_null(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in (0.0, 365.0, 366.0, math.nan, None)], "x double"
    )
    assert df.filter(filters.above("x", 0)).collect() == [(365.0,), (366.0,)]
    assert df.filter(filters.at_most("x", 365)).collect() == [(0.0,), (365.0,)]


def test_only_small_tables_are_collected(table):
    assert collect_if_small(table, 900).num_rows == 900
    assert collect_if_small(table, 899) is None


def test_nested_cache_unpersists_when_outermost_context_exits(table):
    with cached(table):
        with cached(table):
            pass
        assert table.is_cached
    assert not table.is_cached
