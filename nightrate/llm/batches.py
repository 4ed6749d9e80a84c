"""Helpers for processing Arrow batches of text in chunks to limit Python worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from nightrate.llm.rows import text_or_empty

_CHUNK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
    piece_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` in an Arrow UDF. It receives chunks of whole UTF-8 texts and returns one value per text."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in pieces(texts.to_pylist(), piece_bytes)]
            or [func([])]
        )

    return apply(encode_utf8(text))


def pieces(texts: Iterable[bytes], target_bytes: int) -> Iterator[list[bytes]]:
    """Group the texts into chunks in order, yielding each chunk once it reaches ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text)
        chunk_bytes += len(text) + 1
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def iter_column_values(batches: Iterable[pa.RecordBatch], column: str) -> Iterator:
    """Iterate over one column of the record batches as Python values."""
    return chain.from_iterable(batch[column].to_pylist() for batch in batches)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on every input bit."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_pairs(first: np.ndarray, second: np.ndarray, salt: int = 1) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash. A different ``salt`` gives different hashes."""
    return mix64(first + np.uint64(salt)) ^ second


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"),
    )
