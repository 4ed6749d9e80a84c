"""Topic modeling for short texts using batch variational latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Each iteration reads every document, whereas Spark's online optimizer samples even at a subsampling rate of 1. Words are
hashed into a fixed number of slots, which bounds the model size without truncating the vocabulary.
"""

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    transform,
)

from nightrate.functions.text import words
from nightrate.operators.execution import cached
from nightrate.operators.splitting import SEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STOP_LANGUAGES = ("english", "french", "german", "italian", "spanish")
_HASH_SLOTS = 2**19
_PASSES = 15
_STEPS_PER_TEXT = 10
# Sized so that a group's topic-word weights stay in the CPU cache across all inference steps.
_WORDS_PER_GROUP = 12_000


@dataclass(frozen=True)
class TopicModel:
    """Observed hash slots, ascending, each with its most frequent word and expected count per topic (``uses``)."""

    slots: np.ndarray
    words: list[str]
    uses: np.ndarray

    def top_words(self, num_words: int = 8) -> list[list[str]]:
        """Return the most likely words of each topic, in topic order."""
        return [
            [self.words[i] for i in np.argsort(-topic, kind="stable")[:num_words]]
            for topic in self.uses.T
        ]

    def as_table(self) -> pa.Table:
        return pa.table(
            {"slot": self.slots, "word": self.words, "uses": list(self.uses)}
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "TopicModel":
        ordered = table.sort_by("slot")
        return cls(
            ordered["slot"].to_numpy(),
            ordered["word"].to_pylist(),
            np.vstack(ordered["uses"].to_numpy()),
        )


def fit_topics(df: DataFrame, text_col: str, num_topics: int) -> TopicModel | None:
    """Fit a topic model after removing stop words. Return None if no words remain."""
    with ExitStack() as stack:
        with cached(_with_content_words(df, text_col).select("_content")) as tokens_df:
            word_counts = (
                tokens_df.select(explode("_content").alias("word"))
                .groupBy("word")
                .count()
            )
            top_word = min_by("word", struct(-col("count"), "word")).alias("word")
            vocab = (
                word_counts.groupBy(_hash_slot(col("word")).alias("slot"))
                .agg(top_word)
                .toArrow()
                .sort_by("slot")
            )
            if not len(vocab):
                return None
            # Training only needs the slots, so hash the tokens once and then unpersist them.
            hashed_df = stack.enter_context(
                cached(
                    tokens_df.select(transform("_content", _hash_slot).alias("_slots"))
                )
            )
            hashed_df.count()

        slots = vocab["slot"].to_numpy()
        expected_counts = np.random.default_rng(SEED).gamma(
            100, 0.01, (len(slots), num_topics)
        )
        for _ in range(_PASSES):
            expected_counts = _compute_expected_counts(
                hashed_df, slots, expected_counts
            )
    return TopicModel(slots, vocab["word"].to_pylist(), expected_counts)


def score_topics(model: TopicModel, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``topic_mix``: topic proportions that sum to 1, or all zeros if the non-null text has no known words."""
    lookups = df.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(model.slots, model.uses)
    )

    @arrow_udf("array<double>")
    def predict_mixtures(docs: pa.Array) -> pa.Array:
        mixtures = np.zeros((len(docs), len(lookups.value[1])))
        for doc_ids, group_mixtures, _, _ in _infer_topic_mixtures(
            docs, *lookups.value
        ):
            mixtures[doc_ids] = group_mixtures
        return pa.FixedSizeListArray.from_arrays(
            mixtures.ravel(), mixtures.shape[1]
        ).cast(pa.list_(pa.float64()))

    return _with_content_words(df, text_col).select(
        *df.columns,
        predict_mixtures(transform("_content", _hash_slot)).alias("topic_mix"),
    )


def _with_content_words(df: DataFrame, text_col: str) -> DataFrame:
    stop_words = sorted(
        {
            word
            for lang in _STOP_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(lang)
        }
    )
    remover = StopWordsRemover(
        inputCol="_words",
        outputCol="_content",
        stopWords=stop_words,
        caseSensitive=True,
    )
    return remover.transform(df.withColumn("_words", words(col(text_col))))


def _hash_slot(word: Column) -> Column:
    return pmod(F.hash(word), lit(_HASH_SLOTS))


def _compute_expected_counts(
    hashed_df: DataFrame, slots: np.ndarray, expected_counts: np.ndarray
) -> np.ndarray:
    """Run one E-step: compute each token's topic responsibilities and sum them per slot."""
    lookups = hashed_df.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(slots, expected_counts)
    )
    topic_cols = [f"topic_{i}" for i in range(expected_counts.shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(lookups.value[1].shape)
        for batch in batches:
            if groups := [
                result[2:] for result in _infer_topic_mixtures(batch[0], *lookups.value)
            ]:
                word_ids, responsibilities = map(np.hstack, zip(*groups))
                for topic_totals, topic_responsibilities in zip(
                    totals, responsibilities
                ):
                    topic_totals += np.bincount(
                        word_ids, topic_responsibilities, len(topic_totals)
                    )
        seen_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([seen_ids, *totals[:, seen_ids]], ["place", *topic_cols])

    schema = ", ".join(["place long", *[f"{name} double" for name in topic_cols]])
    totals = (
        hashed_df.mapInArrow(sum_partition, schema)
        .groupBy("place")
        .sum(*topic_cols)
        .toArrow()
        .sort_by("place")
    )
    lookups.unpersist()
    return np.column_stack(totals.columns[1:])


def _build_lookup_tables(
    slots: np.ndarray, expected_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's vocabulary index (-1 if unseen) and the topic-word weight matrix."""
    slot_to_word_id = np.full(_HASH_SLOTS, -1, np.int32)
    slot_to_word_id[slots] = np.arange(len(slots))
    return slot_to_word_id, np.ascontiguousarray(
        _compute_topic_word_weights(expected_counts).T
    )


def _infer_topic_mixtures(
    docs: pa.ListArray, slot_to_word_id: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Infer topic mixtures for documents with known words, in similar-length groups padded to the longest document.

    For each group, yield the document indices, their topic mixtures, the tokens' vocabulary indices and the tokens'
    topic responsibilities. Padding has zero responsibility.
    """
    word_ids = slot_to_word_id[docs.flatten().to_numpy()]
    token_doc_ids = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())[
        word_ids >= 0
    ]
    word_ids = word_ids[word_ids >= 0].astype(np.intp)
    lengths = np.bincount(token_doc_ids, minlength=len(docs))
    offsets = np.cumsum(lengths) - lengths
    prior = 1 / len(weights)

    pending_ids = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending_ids):
        positions = np.arange(lengths[pending_ids[0]])[:, None]
        doc_ids, pending_ids = np.split(
            pending_ids, [max(1, _WORDS_PER_GROUP // len(positions))]
        )
        token_mask = positions < lengths[doc_ids]
        padded_word_ids = word_ids[offsets[doc_ids] + positions * token_mask]
        token_weights = weights.take(padded_word_ids, axis=1)
        gamma = np.ones((len(weights), len(doc_ids)))
        for _ in range(_STEPS_PER_TEXT):
            doc_topic_weights = _exp_digamma(gamma)
            inverse_norms = token_mask / np.einsum(
                "kwt,kt->wt", token_weights, doc_topic_weights
            )
            gamma = prior + doc_topic_weights * np.einsum(
                "kwt,wt->kt", token_weights, inverse_norms
            )
        token_weights *= doc_topic_weights[:, None]
        token_weights *= inverse_norms
        yield doc_ids, (
            gamma / gamma.sum(axis=0)
        ).T, padded_word_ids.ravel(), token_weights.reshape(len(weights), -1)


def _compute_topic_word_weights(expected_counts: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each word's probability in each topic."""
    smoothed = expected_counts + 1 / expected_counts.shape[1]
    return _exp_digamma(smoothed) / _exp_digamma(smoothed.sum(axis=0))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about four digits using two recurrence steps and a truncated asymptotic series."""
    shifted = x + 1.5
    return (shifted + shifted / (24 * shifted * shifted + 3.7)) * np.exp(
        (-2 * x - 1) / (x * x + x)
    )
