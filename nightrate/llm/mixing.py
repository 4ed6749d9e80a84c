"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish time is its
queue's cumulative word count, including the document itself, divided by the source's share of the budget. The queues
are merged by finish time and truncated at the budget, so every prefix of the mix follows the target proportions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from nightrate.llm.rows import join_results, row_key, text_or_empty
from nightrate.operators.execution import cut_lineage
from nightrate.operators.joins import join_lookup
from nightrate.operators.ranking import with_running_total


@dataclass(frozen=True)
class MixConfig:
    """The budget is ``budget_share`` times the total word count. A document is sampled at most ``max_epochs`` times."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute where and how often each document appears in the mix, given a ``weight`` per ``source``.

    Adds or replaces ``size`` (the document's word count), its source's ``source_size`` and ``target``, ``mix_offsets``
    (the word offset of each occurrence in the mix) and ``taken`` (the number of words sampled). Documents are never
    split, so a source may miss its target by about the length of its longest document.

    A null source is treated as a regular source, and sources without a positive weight are excluded. Null and empty
    texts have no words and are never sampled. IDs, including nulls, only seed the shuffle and break ties, so results
    are deterministic. Rows with the same ID, text and source are all counted and are sampled together. Empty input
    returns no rows.
    """
    doc_sizes = docs.select(row_key("source"), "source", word_count().alias("size"))
    doc_groups = cut_lineage(
        doc_sizes.groupBy("row", "source", "size").agg(F.sum("size").alias("words"))
    )
    source_targets, budget = _compute_source_targets(doc_groups, weights, config)

    shuffle_order = [xxhash64("row", lit(config.seed)), "row"]
    queued = with_running_total(doc_groups, col("words"), shuffle_order, ["source"])
    queued = cut_lineage(
        join_lookup(queued, source_targets, ["source"], match_nulls=True)
    )

    occurrences = _assign_mix_offsets(queued, budget, config)
    offsets = occurrences.groupBy("row").agg(
        sort_array(collect_list("offset")).alias("mix_offsets")
    )
    mix_plan = (
        queued.select("row", "size", "source_size", "target")
        .join(offsets, "row", "left")
        .withColumn("mix_offsets", coalesce("mix_offsets", array()))
        .withColumn("taken", col("size") * size("mix_offsets"))
    )
    return join_results(docs, mix_plan, key=row_key("source"))


def apply_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per occurrence, ordered by ``mix_offset``."""
    return mix_plan.withColumn("mix_offset", explode("mix_offsets")).orderBy(
        "mix_offset"
    )


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, using ASCII whitespace as the delimiter."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def _compute_source_targets(
    doc_groups: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return the ``source_size`` and ``target`` per ``source``, along with the sum of the targets.

    Targets are allocated by water-filling: each is the source's weight times a common level, capped at the source's
    limit. Sources saturate in order of limit / weight. Each source yields a candidate level from the remaining budget,
    assuming all earlier sources are saturated. The actual level is the maximum of these candidates.
    """
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = cut_lineage(
        join_lookup(source_sizes, valid_weights, ["source"], match_nulls=True)
    )
    limit = col("source_size") * config.max_epochs
    weight = col("weight")
    total_words, max_budget = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, limit))
    ).first()
    budget = min(config.budget_share * (total_words or 0), max_budget or 0)

    order = [limit / weight, "source"]
    capped = with_running_total(sources.filter(weight > 0), limit, order)
    capped = capped.select(
        *sources.columns, (budget - col("running_total") + limit).alias("budget_left")
    )
    remaining_weight = col("group_total") - col("running_total") + weight
    level = (
        with_running_total(capped, weight, order)
        .agg(F.max(col("budget_left") / remaining_weight))
        .first()[0]
    )
    target = least(limit.cast("double"), coalesce(weight * (level or 0.0), lit(0.0)))
    return sources.select("source", "source_size", target.alias("target")), budget


def _assign_mix_offsets(
    queued: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Return the mix ``offset`` of each occurrence of a ``row`` whose midpoint falls within the budget."""
    cumulative_words = col("epoch") * col("source_size") + col("running_total")
    candidates = (
        queued.filter("words > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .select(
            "row",
            "words",
            (cumulative_words / (col("target") / budget)).alias("finish_time"),
        )
    )
    ordered = with_running_total(candidates, col("words"), ["finish_time", "row"])
    within_budget = ordered.filter(col("running_total") - col("words") / 2 <= budget)
    return within_budget.select(
        "row", (col("running_total") - col("words")).alias("offset")
    )
