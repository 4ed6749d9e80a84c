"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram`` characters is hashed, and the minimum of each sliding window of ``window`` hashes is recorded
with its position. Two texts with a common substring of ``gram + window - 1`` characters therefore share a hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from nightrate.llm.batches import to_list_array, map_texts, mix64

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"

# A hash is packed into the high 48 bits of a uint64, and its position within the chunk into the low 16.
_POSITION_BITS = np.uint64(16)
_CHUNK_SIZE = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches shorter than ``gram`` characters are ignored. About ``2 / (window + 1)`` of all hashes are selected."""

    gram: int = 25
    window: int = 40

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window < _CHUNK_SIZE:
            raise ValueError(
                f"gram must be positive, and window between 1 and {_CHUNK_SIZE - 1}."
            )


def with_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add or replace ``fingerprint``, the winnowing fingerprint of ``text``.

    Rows are independent, so ids may be null, duplicate rows get the same result and empty input returns no rows.
    """
    return docs.withColumn("fingerprint", winnow("text", config))


def winnow(text: Column | str, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Return the full text's selected ``hashes`` in order, with their n-grams' zero-based code point ``positions``.

    A-Z is lowercased first. Ties within a window select the rightmost hash. A text shorter than an n-gram or a window
    is treated as a single n-gram or window, so only null or empty text has no hashes.
    """

    def winnow_batch(texts: list[bytes]) -> pa.Array:
        length = _CHUNK_SIZE + config.gram
        powers = [
            np.cumprod(np.full(length, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        ]
        fingerprints = [_winnow_text(text, config, *powers) for text in texts]
        hashes = to_list_array([row[0] for row in fingerprints], np.int64)
        positions = to_list_array([row[1] for row in fingerprints], np.int32)
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return map_texts(winnow_batch, FINGERPRINT_TYPE, text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes. Two empty fingerprints have similarity 1."""
    overlap = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(overlap, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def _winnow_text(
    text: bytes, config: WinnowingConfig, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Return selected hashes and positions as two rows. Long texts use overlapping chunks that cover every window."""
    code_points = np.frombuffer(
        text.lower().decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    if not len(code_points):
        return np.empty((2, 0), np.uint64)
    ngram_size = min(config.gram, len(code_points))
    window_size = min(config.window, len(code_points) - ngram_size + 1)

    chunk_results = []
    for start in range(
        0,
        len(code_points) - ngram_size - window_size + 2,
        _CHUNK_SIZE - window_size + 1,
    ):
        hashes = _rolling_hashes(
            code_points[start : start + _CHUNK_SIZE + ngram_size - 1],
            ngram_size,
            powers,
            inverses,
        )
        positions = _rightmost_minima(hashes, window_size)
        chunk_results.append(
            np.stack([hashes[positions], positions + np.uint64(start)])
        )
    selected = np.hstack(chunk_results)
    return selected[:, _run_start_mask(selected[1])]


def _rolling_hashes(
    code_points: np.ndarray, ngram_size: int, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's polynomial hash as a difference of prefix sums, rescaled to be position-independent."""
    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[: len(code_points)], out=sums[1:])
    return (
        mix64(
            (sums[ngram_size:] - sums[:-ngram_size])
            * inverses[: len(sums) - ngram_size]
        )
        >> _POSITION_BITS
    )


def _rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of window minima. Positions are packed in reverse so ties pick the rightmost."""
    max_position = np.uint64(_CHUNK_SIZE - 1)
    minima = hashes << _POSITION_BITS | max_position - np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return max_position - (minima[_run_start_mask(minima)] & max_position)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
