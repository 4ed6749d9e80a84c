"""Tests that batched topic inference matches per-document inference and uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nightrate.ml import topics


def test_batched_inference_matches_per_document_inference():
    rng = np.random.default_rng(3)
    token_ids = np.arange(0, 100, 2)
    word_topic_counts = rng.gamma(1, 5, (50, 8))
    docs = [
        [],
        [1, 3],
        *(rng.integers(100, size=size).tolist() for size in [40_000, *range(5, 300)]),
    ]
    mixture_by_doc = {}
    totals = np.zeros_like(word_topic_counts)
    for doc_ids, mixtures, word_indices, topic_probs in topics._infer_topic_mixtures(
        pa.array(docs), *topics._build_lookup_tables(token_ids, word_topic_counts)
    ):
        mixture_by_doc |= dict(zip(doc_ids, mixtures))
        np.add.at(totals, word_indices, topic_probs.T)

    for doc_id, doc in enumerate(docs):
        if word_indices := [token_id // 2 for token_id in doc if token_id % 2 == 0]:
            doc_topic_counts = np.ones(8)
            for _ in range(10):
                topic_probs = topics._compute_topic_word_weights(word_topic_counts)[
                    word_indices
                ] * topics._exp_digamma(doc_topic_counts)
                topic_probs /= topic_probs.sum(axis=1, keepdims=True)
                doc_topic_counts = 1 / 8 + topic_probs.sum(axis=0)
            assert mixture_by_doc.pop(doc_id) == pytest.approx(
                doc_topic_counts / doc_topic_counts.sum(), abs=1e-12
            )
            np.subtract.at(totals, word_indices, topic_probs)
    assert not mixture_by_doc and np.abs(totals).max() < 1e-8


def test_inference_peak_memory_is_bounded():
    rng = np.random.default_rng(3)
    docs = pa.array(rng.integers(50, size=(10_000, 50)).tolist())
    lookups = topics._build_lookup_tables(np.arange(50), rng.gamma(1, 5, (50, 8)))
    tracemalloc.start()
    try:
        total_mass = sum(
            topic_probs.sum()
            for _, _, _, topic_probs in topics._infer_topic_mixtures(docs, *lookups)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_mass == pytest.approx(500_000) and peak_bytes < 500_000 * 8 * 8
