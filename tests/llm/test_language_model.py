import math
import statistics
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.llm import ngram_counts
from nightrate.llm.count_stores import ExactCounts, LogFrequencyBloom
from nightrate.llm.jobs import language_scores
from nightrate.llm.jobs_sql import UNIGRAM_BASELINE_SQL
from nightrate.llm.language_model import (
    count_vocabulary,
    score_against_baseline,
    score_baseline,
    score_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_trigram_scores(train_texts, texts):
    def extract_trigrams(text):
        tokens = ["\n", "\n", *split_words(text), "\n"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    counts = Counter(
        trigram[-n:]
        for text in train_texts
        for trigram in extract_trigrams(text)
        for n in (1, 2, 3)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = len(train_texts) if ngram[-2] == "\n" else counts[ngram[:-1]]
        backoff = 30 * math.sqrt(max(context_count, 1))
        return (counts[ngram] + backoff * probability(ngram[1:])) / (
            context_count + backoff
        )

    return len(unigram_counts), [
        sum(math.log10(probability(trigram)) for trigram in extract_trigrams(text))
        for text in texts
    ]


WORD_PARTS = st.sampled_from(
    [*"aA\x00\x08\x0e\x1fé \t\n\x0b\x0c\r", "seven77", "eight888"]
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(WORD_PARTS).map("".join)))
def test_keys_match_iff_tokens_are_equal(texts):
    texts = [
        *texts,
        *(
            "x" * length + suffix
            for length in range(20)
            for suffix in ("", "y", "\x00")
        ),
    ]
    ngrams = ngram_counts.Grams.of([text.encode() for text in texts], 2)
    tokens = [token for text in texts for token in [*split_words(text), "\n"]]
    keys = ngrams.keys[0].tolist()
    assert ngrams.lengths.tolist() == [len(split_words(text)) + 1 for text in texts]
    assert (
        len(set(zip(tokens, keys, strict=True))) == len(set(tokens)) == len(set(keys))
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    rng = np.random.default_rng(4)
    bloom = LogFrequencyBloom()
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(2.0, 50_000), np.zeros(50_000, int))
    cells = bloom.pack(keys[:50_000], counts[:50_000])
    estimates = bloom.counts_of(
        bloom.probe(cells, np.zeros_like(keys), np.full_like(keys, len(cells)), keys)
    )
    quantized = np.array(
        [
            1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count else 0
            for count in counts.tolist()
        ]
    )
    assert (estimates >= quantized).all() and (estimates > quantized).mean() < 0.02
    assert cells.nbytes < 3 * 50_000


def test_smoothing_matches_brute_force_and_bloom_filter_is_within_tolerance(spark):
    texts = [random_text(seed, seed % 40, vocabulary=12) for seed in range(200)]
    train_docs = documents(spark, enumerate(texts[:150]))
    docs = documents(spark, enumerate(texts))
    vocab_size, expected = brute_force_trigram_scores(texts[:150], texts)

    def collect_scores(model):
        return [
            row.log10_probability
            for row in sorted(
                score_language(docs, model, vocab_size, novelty=30).collect()
            )
        ]

    assert collect_scores(
        ngram_counts.count_ngrams(train_docs, 3, ExactCounts())
    ) == pytest.approx(expected)
    assert sum(collect_scores(train_language_model(train_docs, 3))) == pytest.approx(
        sum(expected), rel=0.1
    )


def test_job_matches_reference_sql_and_beats_baseline_on_holdout(spark, small_dir):
    rows = language_scores(spark, small_dir).collect()
    held_out = [
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    assert held_out == [row.doc_id for row in rows if row.held_out]
    expected = run_sql(
        UNIGRAM_BASELINE_SQL, small_dir, held_out=pa.table({"doc_id": held_out})
    )
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in rows
    ]
    assert_same_rows(baseline, expected)
    assert (
        statistics.median(row.score - row.base_score for row in rows if row.held_out)
        > 0
    )


def test_broadcast_and_sharded_scoring_match_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 50_000)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "baseline")
    vocabulary = count_vocabulary(docs)
    model = train_language_model(docs.filter("doc_id > 4"), 3)
    assert model.shards > 1

    def collect_scores():
        return sorted(
            score_language(
                score_baseline(docs, vocabulary), model, vocabulary.distinct
            ).collect(),
            key=repr,
        )

    broadcast_rows = collect_scores()
    monkeypatch.setattr(ngram_counts, "MAX_BROADCAST_BYTES", 0)
    assert collect_scores() == broadcast_rows and len(broadcast_rows) == len(
        EDGE_CASE_ROWS
    )
    assert all(
        row.baseline.tokens == row.baseline.known == len(split_words(row.text)) + 1
        for row in broadcast_rows
    )
    assert_conflicting_columns_preserved(broadcast_rows)


def test_single_pass_matches_two_pass_scoring_across_broadcast_thresholds(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 50_000)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "scores", "name")
    vocabulary = count_vocabulary(docs.filter("doc_id < 5"))
    model = train_language_model(docs)
    assert vocabulary.size_in_bytes < model.size_in_bytes
    expected = sorted(
        score_language(
            score_baseline(docs, vocabulary), model, vocabulary.distinct
        ).collect(),
        key=repr,
    )
    for threshold in (model.size_in_bytes, vocabulary.size_in_bytes, 0):
        monkeypatch.setattr(ngram_counts, "MAX_BROADCAST_BYTES", threshold)
        assert (
            sorted(score_against_baseline(docs, model, vocabulary).collect(), key=repr)
            == expected
        )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert {
        row.log10_probability
        for row in score_language(documents(spark, EDGE_CASE_ROWS), model, 0).collect()
    } == {0.0}
    assert (
        score_baseline(
            documents(spark, []), count_vocabulary(documents(spark, []))
        ).collect()
        == []
    )
