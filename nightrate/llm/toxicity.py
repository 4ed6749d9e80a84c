"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., 2013).

Features are hashed words, stems, bigrams and skip-grams. They are binary rather than frequency-based, so an insult is
not diluted in a long text. L1 regularization keeps the weights sparse, and they are broadcast for scoring.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from nightrate.llm.batches import hash_pairs, hash_words, map_texts, mix64, encode_utf8
from nightrate.operators.execution import cut_lineage

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Distances between the words of a pair feature: 1 gives bigrams, the others give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Byte lengths of the word prefixes used as stems, so that rare inflections share weights with other forms.
_STEM_BYTES = (4, 5, 6)
_INTERCEPT_SLOT = -1
_INTERCEPT_RATE = 0.3


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL training hyperparameters.

    At most ``max_examples`` labelled documents are sampled by id hash. They are partitioned into groups of about
    ``group_bytes`` of text that are trained in parallel, and the resulting weights are averaged. ``alpha`` and ``beta``
    control the per-coordinate learning rate. A feature's L1 threshold is ``l1`` times the square root of the number of
    times it has been seen, matching how its gradient sum grows from noise alone. Toxic examples are the minority
    class, so they are weighted by ``toxic_weight``.
    """

    max_examples: int = 30_000
    group_bytes: int = 16 * 2**20
    epochs: int = 8
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.7
    l2: float = 0.0
    toxic_weight: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero ``weights`` and their hash ``slots``, sorted by slot. Each slot occurs in the bounded training sample."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Documents are
    deduplicated by id, keeping the last text in byte order, so the sample stays within its size limit. With no
    training examples, every score is 0.5.
    """
    deduped = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    labelled = docs.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = cut_lineage(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    num_groups = (
        1 + (examples.agg(F.sum(length("text"))).first()[0] or 0) // config.group_bytes
    )

    def train_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        model = fit_ftrl(
            list(map(features_of, group["text"].to_pylist())),
            group["toxic"].to_pylist(),
            config,
        )
        return pa.table(
            {
                "slot": [_INTERCEPT_SLOT, *model.slots.tolist()],
                "weight": [model.intercept, *model.weights],
            }
        )

    grouped = examples.groupBy(pmod(F.hash("doc_id"), lit(num_groups)))
    trained = grouped.applyInArrow(train_group, "slot long, weight double")
    averaged = (
        trained.groupBy("slot")
        .agg((F.sum("weight") / num_groups).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    slots = averaged["slot"].to_numpy()
    weights = averaged["weight"].to_numpy()
    return ToxicityModel(
        float(weights[:1].sum()), slots[1:].astype(np.uint32), weights[1:]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity``, the probability that the untruncated ``text`` is toxic.

    Null or empty text is scored using only the intercept. Rows are processed independently, so ids may be null,
    duplicate rows get the same result and empty input returns no rows.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((model.slots, model.weights))
    intercept = model.intercept

    def score_batch(texts: list[bytes]) -> pa.Array:
        slots, weights = broadcast.value
        margins = (
            intercept + weights[_find_slot_indices(slots, features_of(text))].sum()
            for text in texts
        )
        return pa.array(map(_sigmoid, margins), pa.float64())

    return docs.withColumn("toxicity", map_texts(score_batch, "double"))


def features_of(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 32-bit hash slots of a text's words, stems, bigrams and skip-grams."""
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    word_hashes = hash_words(words)
    prefixes = np.array(words, "S8").view("<u8")
    stems = [
        mix64(prefixes[prefixes >= 256 ** (size - 1)] & np.uint64(256**size - 1))
        for size in _STEM_BYTES
    ]
    pairs = [
        hash_pairs(word_hashes[:-distance], word_hashes[distance:], distance)
        for distance in _PAIR_DISTANCES
    ]
    slots = np.sort(np.concatenate([word_hashes, *stems, *pairs]).astype(np.uint32))
    return np.append(slots[:1], slots[1:][slots[1:] != slots[:-1]])


def fit_ftrl(
    examples: Sequence[np.ndarray], labels: Sequence[int], config: FtrlConfig
) -> ToxicityModel:
    """Train online on one group in seeded random order, ignoring features that occur in fewer than two examples."""
    all_slots = np.concatenate(examples)
    all_slots.sort()
    slots, repeat_counts = np.unique(
        all_slots[1:][all_slots[1:] == all_slots[:-1]], return_counts=True
    )
    feature_indices = [_find_slot_indices(slots, example) for example in examples]
    linear_terms = np.zeros(len(slots))
    grad_sq_sums = np.zeros(len(slots))
    intercept = math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))
    intercept_grad_sq_sum = 0.0

    def compute_weights(
        linear: np.ndarray, grad_norm: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        return (linear.clip(-threshold, threshold) - linear) / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for epoch in range(1, config.epochs + 1):
        thresholds = config.l1 * np.sqrt(epoch * (repeat_counts + 1))
        for example in rng.permutation(len(feature_indices)):
            indices = feature_indices[example]
            grad_norms = np.sqrt(grad_sq_sums[indices])
            weights = compute_weights(
                linear_terms[indices], grad_norms, thresholds[indices]
            )
            probability = _sigmoid(intercept + weights.sum())
            gradient = (
                config.toxic_weight * (probability - 1)
                if labels[example]
                else probability
            )
            grad_sq_sums[indices] += gradient**2
            linear_terms[indices] += (
                gradient
                - (np.sqrt(grad_sq_sums[indices]) - grad_norms) / config.alpha * weights
            )
            intercept_grad_sq_sum += gradient**2
            intercept -= (
                _INTERCEPT_RATE
                * gradient
                / (config.beta + math.sqrt(intercept_grad_sq_sum))
            )

    weights = compute_weights(linear_terms, np.sqrt(grad_sq_sums), thresholds)
    return ToxicityModel(intercept, slots[weights != 0], weights[weights != 0])


def _find_slot_indices(known_slots: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the indices of ``slots`` in the sorted ``known_slots``, skipping any that are missing."""
    indices = np.searchsorted(known_slots, slots)
    in_bounds = indices < len(known_slots)
    return indices[in_bounds][known_slots[indices[in_bounds]] == slots[in_bounds]]


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
