"""Allowing or blocking URLs by explicit rules first and by a classifier otherwise. Built-in functions only.

The classifier is a logistic regression on hashed character n-grams of the host and of the path. Its weights are a
literal in the plan, so judging a table is one scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

from nightrate.llm.rows import constant_array, text_or_empty
from nightrate.operators.execution import cut_lineage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)
_MOMENTUM = 0.85


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` of allow or block for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A weight per hash slot. Slot 0 is the intercept."""

    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        return _predict_probability(_slots(host, path, len(self.weights)), self.weights)


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty without ``://``."""
    return translate(
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1), _UPPER, _UPPER.lower()
    )


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def train_url_classifier(
    labelled: DataFrame, slots: int = 2**16, steps: int = 25, l2: float = 1.0
) -> UrlClassifier:
    """Fit the classifier to a table of ``url`` and boolean ``blocked``.

    Each step is one aggregation of the gradient and of a bound on the curvature per slot, so at most ``slots`` rows
    are collected. Rows without a label are ignored, and repeated rows count each time. Without labelled rows every
    probability is one half.
    """
    hashed = cut_lineage(
        labelled.filter("blocked IS NOT NULL").select(
            _slots(extract_host("url"), path_of("url"), slots), "blocked"
        )
    ).toDF("slots", "blocked")
    # Every step puts the weights into its plan, so the steps work on only the slots that occur, numbered anew.
    used = sorted(
        slot for (slot,) in hashed.select(explode("slots")).distinct().collect()
    )
    place_of = {slot: place for place, slot in enumerate(used)}
    places = constant_array((place_of.get(slot, 0) for slot in range(slots)), "int")
    examples = cut_lineage(
        hashed.withColumn("slots", transform("slots", lambda slot: places[slot]))
    )

    weights = [0.0] * len(used)
    velocity = [0.0] * len(used)
    for _ in range(steps):
        error = _predict_probability(col("slots"), weights) - col("blocked").cast(
            "double"
        )
        judged = examples.withColumn("gradient", error).withColumn(
            "bound", F.abs("gradient") * size("slots")
        )
        sums = (
            judged.withColumn("slot", explode("slots"))
            .groupBy("slot")
            .sum("gradient", "bound")
        )
        for place, gradient, bound in sums.collect():
            velocity[place] = _MOMENTUM * velocity[place] - (
                gradient + l2 * weights[place]
            ) / (bound + l2)
            weights[place] = round(weights[place] + velocity[place], 6)
    return UrlClassifier(
        tuple(
            weights[place_of[slot]] if slot in place_of else 0.0
            for slot in range(slots)
        )
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``, in place of columns so named.

    The longest rule that fits decides, and of equally long ones the first. Without one, a URL is blocked if its
    probability exceeds the threshold. A null or malformed ``url`` has an empty host and path, and is judged by the
    intercept. URLs are read whole, and each row on its own, so repeats agree and an empty table gives no rows.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    names = [when(rule.fits(host, path), rule.name) for rule in longest_first]
    verdicts = [when(col("rule") == rule.name, rule.verdict) for rule in longest_first]
    learned = when(col("block_probability") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns({"host": extract_host("url"), "path": path_of("url")})
        .withColumn("rule", coalesce(*names, lit(None).cast("string")))
        .withColumn("block_probability", classifier.block_probability(host, path))
        .withColumn("verdict", coalesce(*verdicts, learned))
    )


def _slots(host: Column, path: Column, slots: int) -> Column:
    """The intercept's slot and the distinct slots of all n-grams. The ends of a host and a path are marked."""

    def hashed_grams(field: str, text: Column, length: int) -> Column:
        grams = regexp_extract_all(
            concat(lit("^"), text, lit("$")), lit(f"(?s)(?=(.{{{length}}})).")
        )
        return transform(
            grams, lambda gram: pmod(F.hash(lit(field), gram), lit(slots - 1)) + 1
        )

    fields = {"host": host, "path": path}
    grams = [
        hashed_grams(field, text, length)
        for field, text in fields.items()
        for length in _GRAM_LENGTHS
    ]
    return array_distinct(concat(array(lit(0)), *grams))


def _predict_probability(slots: Column, weights: Sequence[float]) -> Column:
    table = constant_array(weights, "double")
    margin = aggregate(slots, lit(0.0), lambda total, slot: total + table[slot])
    return 1 / (1 + exp(-margin))
