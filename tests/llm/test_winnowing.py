import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from nightrate.llm.batches import mix64
from nightrate.llm.winnowing import (
    WinnowingConfig,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    lower,
    random_text,
    with_conflicting_columns,
)


def brute_force_winnowing(text, ngram_size, window_size):
    char_codes = [ord(character) + 1 for character in lower(text)]
    if not char_codes:
        return []
    ngram_size = min(ngram_size, len(char_codes))
    powers = [
        pow(0x9E3779B97F4A7C15, exponent, 2**64) for exponent in range(ngram_size)
    ]
    sums = [
        sum(map(int.__mul__, char_codes[i : i + ngram_size], powers)) % 2**64
        for i in range(len(char_codes) - ngram_size + 1)
    ]
    hashes = (mix64(np.array(sums, np.uint64)) >> np.uint64(16)).tolist()
    window_size = min(window_size, len(hashes))
    min_positions = {
        min(reversed(range(i, i + window_size)), key=hashes.__getitem__)
        for i in range(len(hashes) - window_size + 1)
    }
    return [(hashes[i], i) for i in sorted(min_positions)]


@pytest.mark.parametrize("gram, window", [(5, 7), (1, 1)])
def test_edge_cases_hash_ties_and_long_texts_match_brute_force(spark, gram, window):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a" * 30),
        (11, "ab" * 30),
        (12, "abc"),
        (13, "abcdefg"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    result = with_fingerprints(docs_df, WinnowingConfig(gram, window)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert list(zip(*row.fingerprint)) == brute_force_winnowing(
            row.text, gram, window
        )
    assert_conflicting_columns_preserved(result)


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng, config = random.Random(3), WinnowingConfig()
    passages = [
        random_text(seed, 30)[: config.gram + config.window - 1] for seed in range(100)
    ]
    pairs = [
        [passage.join(random_text(rng.random(), 9) for _ in "ab") for _ in "ab"]
        for passage in passages
    ]
    fingerprints_df = documents(spark, pairs, "one string, other string").select(
        "one", "other", winnow("one"), winnow("other")
    )
    for left, right, left_fingerprint, right_fingerprint in fingerprints_df.collect():
        left_offsets, right_offsets = dict(zip(*left_fingerprint)), dict(
            zip(*right_fingerprint)
        )
        assert left_offsets.keys() & right_offsets.keys()
        assert all(
            left[left_offsets[key] :][:25] == right[right_offsets[key] :][:25]
            for key in left_offsets.keys() & right_offsets.keys()
        )


def test_jaccard_similarity_approximates_text_overlap(spark):
    first, second, third = (random_text(seed, 2_000) for seed in range(3))
    pairs = [
        (1.0, first, first.upper()),
        (1 / 3, first + second, first + third),
        (0.0, first, second),
        (1.0, None, ""),
    ]
    docs_df = documents(
        spark, [*pairs, (0.0, "", first)], "expected double, one string, other string"
    )
    for expected, actual in docs_df.select(
        "expected", jaccard_similarity(winnow("one"), winnow(col("other")))
    ).collect():
        assert actual == pytest.approx(expected, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
