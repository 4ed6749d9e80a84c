"""Text likelihood scoring with an n-gram language model backed by a log-frequency Bloom filter.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. Null text is treated as empty
and yields only that token. Texts are never truncated. Duplicate rows are each counted in training and receive the
same score. Document IDs are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightrate.llm.count_stores import ExactCounts, LogFrequencyBloom
from nightrate.llm.ngram_counts import (
    Grams,
    NgramCounts,
    NgramScorer,
    count_ngrams,
    with_scores,
)

# Additive smoothing constant, applied to every token plus one extra entry for all out-of-vocabulary tokens.
_PSEUDO_COUNT = 0.1
_NOVELTY = 30.0
_BASELINE_TYPE = "struct<tokens: long, known: long, log10_probability: double>"


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bloom_filter: LogFrequencyBloom = LogFrequencyBloom(),
) -> NgramCounts:
    """Count all n-grams up to ``order`` into a Bloom filter sized to fit, at about two bytes per n-gram."""
    return count_ngrams(docs, order, bloom_filter)


def count_vocabulary(docs: DataFrame) -> NgramCounts:
    """Return the exact count of every token."""
    return count_ngrams(docs, 1, ExactCounts())


def score_language(
    docs: DataFrame, model: NgramCounts, vocab_size: int, novelty: float = _NOVELTY
) -> DataFrame:
    """Add or replace the ``log10_probability`` column for each ``text``. Empty input returns no rows."""
    return with_scores(
        docs, log10_probability=_build_interpolated_scorer(model, vocab_size, novelty)
    )


def score_baseline(docs: DataFrame, vocabulary: NgramCounts) -> DataFrame:
    """Add or replace the ``baseline`` column with the unigram score that a model should outperform.

    The struct holds the token count (``tokens``), the in-vocabulary token count (``known``) and the text's
    ``log10_probability`` under a unigram model with add-0.1 smoothing.
    """
    return with_scores(docs, baseline=_build_baseline_scorer(vocabulary))


def score_against_baseline(
    docs: DataFrame,
    model: NgramCounts,
    vocabulary: NgramCounts,
    novelty: float = _NOVELTY,
) -> DataFrame:
    """Add the columns of both ``score_baseline`` and ``score_language`` in one pass over the texts."""
    model_scorer = _build_interpolated_scorer(model, vocabulary.distinct, novelty)
    return with_scores(
        docs,
        baseline=_build_baseline_scorer(vocabulary),
        log10_probability=model_scorer,
    )


def _build_interpolated_scorer(
    model: NgramCounts, vocab_size: int, novelty: float
) -> NgramScorer:
    """Build a scorer for the log10 probability of a text under the model.

    Uses Witten-Bell-style interpolation down to unigrams with add-0.1 smoothing. The lower order is weighted by
    ``novelty`` times the square root of the context count, which approximates the number of distinct words that follow
    the context. Each n-gram count is capped at the counts of its prefix and suffix, which removes most Bloom filter
    false positives. A model trained on an empty corpus has only the unknown token and scores every text 0.
    """
    num_tokens, num_texts = model.tokens, model.texts

    def score(ngrams: Grams, counts: np.ndarray) -> pa.Array:
        capped_counts = counts[0]
        probability = _unigram_probability(capped_counts, num_tokens, vocab_size)
        for raw_counts in counts[1:]:
            context_counts = ngrams.previous(capped_counts, at_start=num_texts)
            capped_counts = np.minimum(
                raw_counts, np.minimum(context_counts, capped_counts)
            )
            backoff_weight = novelty * np.sqrt(np.maximum(context_counts, 1))
            probability = (capped_counts + backoff_weight * probability) / (
                context_counts + backoff_weight
            )
        return pa.array(ngrams.sum_per_text(np.log10(np.minimum(probability, 1))))

    return NgramScorer(model, score, "double")


def _build_baseline_scorer(vocabulary: NgramCounts) -> NgramScorer:
    num_tokens = vocabulary.tokens
    vocab_size = vocabulary.distinct

    def score(ngrams: Grams, counts: np.ndarray) -> pa.Array:
        known = ngrams.sum_per_text((counts[0] > 0).astype(np.int64))
        log_prob = ngrams.sum_per_text(
            np.log10(_unigram_probability(counts[0], num_tokens, vocab_size))
        )
        return pa.StructArray.from_arrays(
            [ngrams.lengths, known, log_prob], ["tokens", "known", "log10_probability"]
        )

    return NgramScorer(vocabulary, score, _BASELINE_TYPE)


def _unigram_probability(
    counts: np.ndarray, num_tokens: int, vocab_size: int
) -> np.ndarray:
    return (counts + _PSEUDO_COUNT) / (num_tokens + _PSEUDO_COUNT * (vocab_size + 1))
