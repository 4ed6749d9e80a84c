"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col

from nightrate.catalog import get_all_jobs
from nightrate.operators.joins import join_lookup
from nightrate.operators.ranking import latest_per_key, top_per_group
from tests.support import explain_plan

JOBS = get_all_jobs()


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.fixture
def keyed(spark):
    return spark.range(100).withColumn("key", col("id") % 3)


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_values",
        "cleansing_funnel",
        "column_summary",
        "missing_counts_by_stage",
        "profile_column_types",
    ],
)
def test_profiling_job_scans_once_and_shuffles_only_aggregates(spark, tiny_dir, name):
    plan = explain_plan(JOBS[name](spark, tiny_dir))
    assert count_nodes(plan, "Scan parquet") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["nearest_landmark", "price_outliers", "stratified_split", "tree_feature_vectors"],
)
def test_listings_are_not_shuffled(spark, tiny_dir, name):
    assert count_nodes(explain_plan(JOBS[name](spark, tiny_dir)), "Exchange") == 0


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = explain_plan(JOBS["describe_price_and_stay"](spark, tiny_dir))
    assert "PushedFilters: [In(host_is_superhost, [f,t])]" in plan
    assert (
        "ReadSchema: struct<host_is_superhost:string,price:string,minimum_nights:int>"
        in plan
    )


def test_window_group_limits_apply_before_shuffle(keyed):
    for limited_df in (
        top_per_group(keyed, ["key"], ["id"], 10),
        latest_per_key(keyed, ["key"], ["id"]),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", explain_plan(limited_df))


def test_lookup_above_size_threshold_is_not_broadcast(keyed, as_if_large):
    assert "SortMergeJoin" in explain_plan(
        join_lookup(keyed, keyed.groupBy("key").count(), ["key"])
    )
