"""Correlation of multiple features with a target. Nulls are excluded separately for each feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, covar_pop, lit, posexplode, var_pop, when

from nightrate.functions.numeric import correlation_from_sums, varies
from nightrate.operators.execution import cut_lineage
from nightrate.operators.joins import join_lookup
from nightrate.operators.ranking import with_running_total


def pearson_with(
    df: DataFrame, features: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    """Return each feature's non-null count ``n`` and its Pearson correlation with each named target.

    Targets must be non-null. All-null features are omitted.
    """

    def correlate_with(target: str) -> Column:
        pearson = correlation_from_sums(
            covar_pop("value", target), var_pop("value"), var_pop(target)
        )
        return when(varies(col("value")) & varies(col(target)), pearson).alias(target)

    stats_df = (
        _unpivot_features(df, features, targets)
        .groupBy("slot")
        .agg(F.count("*").alias("n"), *map(correlate_with, targets))
    )
    return stats_df.select(_feature_name(features), "n", *targets)


def spearman_with(df: DataFrame, features: Sequence[str], target: Column) -> DataFrame:
    """Return each feature's exact Spearman correlation with a non-null target, using average ranks for ties.

    Rows are pre-aggregated to counts per (value, target) pair, so only distinct values are ranked.
    All-null features are omitted.
    """
    joint_counts = cut_lineage(
        _unpivot_features(df, features, {"target": target})
        .groupBy("slot", "value", "target")
        .count()
    )
    marginal_counts = (
        joint_counts.unpivot(["slot", "count"], ["value", "target"], "side", "level")
        .groupBy("slot", "side", "level")
        .agg(F.sum("count").alias("ties"))
    )
    # Average rank of the tied values minus the overall mean rank.
    centered_rank = col("running_total") - (col("ties") + col("group_total")) / 2
    ranks = with_running_total(
        marginal_counts, col("ties"), ["level"], ["slot", "side"]
    )

    ranked_df = joint_counts
    for side in ("value", "target"):
        side_ranks = ranks.filter(col("side") == side).select(
            "slot", col("level").alias(side), centered_rank.alias(f"{side}_rank")
        )
        ranked_df = join_lookup(ranked_df, side_ranks, ["slot", side])

    count = col("count")
    x = col("value_rank")
    y = col("target_rank")
    spearman = correlation_from_sums(
        F.sum(count * x * y), F.sum(count * x * x), F.sum(count * y * y)
    )
    return (
        ranked_df.groupBy("slot")
        .agg(spearman.alias("spearman"))
        .select(_feature_name(features), "spearman")
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    values = posexplode(array(*features)).alias("slot", "value")
    return (
        df.withColumns(dict(targets))
        .select(values, *targets)
        .filter("value IS NOT NULL")
    )


def _feature_name(features: Sequence[str]) -> Column:
    return lit(list(features))[col("slot")].alias("feature")
