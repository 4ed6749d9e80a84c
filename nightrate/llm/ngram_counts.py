"""Sharded counting and lookup of all word n-grams in a corpus.

Each n-gram is keyed by a 64-bit hash, and the hashes are range-partitioned into shards. The shard count scales with
the corpus to keep shards small. Hashes are pre-aggregated per task and shuffled as packed arrays, so the cost of a
frequent n-gram is bounded by the number of tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from nightrate.llm.batches import (
    hash_pairs,
    hash_words,
    map_texts,
    pieces,
    mix64,
    encode_utf8,
    iter_column_values,
)
from nightrate.llm.rows import join_results, keyed_texts, unique_column_name
from nightrate.operators.execution import cut_lineage

# Count tables up to this size are broadcast. For larger ones, the lookup keys are shuffled to the shards instead.
MAX_BROADCAST_BYTES = 192 * 2**20
# Bytes of input text per shard. Also the batch size for counting and lookups.
TEXT_BYTES_PER_SHARD = 8 * 2**20

# Words never contain whitespace, so the end-of-text token cannot collide with a word.
_END_TOKEN = b"\n"
# Words up to this length use vectorized hashing over two 64-bit integers. Longer words are hashed individually.
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class CountStore(Protocol):
    """Storage format that packs the counts of one shard into an array of 64-bit cells.

    Keys are truncated to ``key_type`` before being shuffled to a shard. Lookups return counts encoded as ``code_type``.
    """

    key_type: DTypeLike
    code_type: DTypeLike

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Pack keys and their counts into cells. Keys must be sorted in ascending order."""

    def probe(
        self, cells: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Look up each key's code. ``starts`` and ``sizes`` locate its shard within the concatenated ``cells``."""

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        """Decode each code into a count."""


@dataclass(frozen=True)
class Grams:
    """Hashed n-grams for a batch of texts, each tokenized into lowercased words plus an end-of-text token.

    ``keys[n - 1]`` holds the hash of the n-gram ending at each token. Texts are left-padded with end-of-text tokens.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], order: int) -> "Grams":
        hashes, offsets = _tokenize_and_hash(b" ".join(texts).lower())
        text_ends = np.searchsorted(
            offsets, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        )
        ngrams = cls(
            np.empty((order, len(hashes) + len(texts)), np.uint64),
            np.diff(text_ends, prepend=0) + 1,
        )
        end_hash = padding_hash = hash_words([_END_TOKEN])
        ngrams.keys[0] = np.insert(hashes, text_ends, end_hash)
        for n in range(1, order):
            ngrams.keys[n] = hash_pairs(
                ngrams.previous(ngrams.keys[n - 1], padding_hash), ngrams.keys[0]
            )
            padding_hash = hash_pairs(padding_hash, end_hash)
        return ngrams

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def previous(self, values: np.ndarray, at_start: np.ndarray | float) -> np.ndarray:
        """Lag ``values`` by one token, using ``at_start`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams up to ``order``. ``table`` holds the ``cells`` of each ``shard``, packed by ``store``."""

    table: DataFrame
    store: CountStore
    order: int
    shards: int
    texts: int
    tokens: int
    distinct: int
    size_in_bytes: int


@dataclass(frozen=True)
class NgramScorer:
    """A scorer whose ``compute`` maps n-grams and their ``counts`` to one ``result_type`` value per text."""

    counts: NgramCounts
    compute: Callable[[Grams, np.ndarray], pa.Array]
    result_type: str


def count_ngrams(docs: DataFrame, order: int, store: CountStore) -> NgramCounts:
    """Count all n-grams up to ``order`` in the ``text`` column, without truncation, sampling or pruning."""
    texts = docs.select(encode_utf8().alias("text"))
    num_texts, num_shards = _count_rows_and_shards(texts)
    chunk_bytes = TEXT_BYTES_PER_SHARD

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(iter_column_values(batches, "text"), chunk_bytes):
            keys, counts = np.unique(Grams.of(chunk, order).keys, return_counts=True)
            # Most n-grams occur only once, so singletons are shuffled without a count.
            yield _group_by_shard(store, num_shards, keys[counts == 1], None)
            yield _group_by_shard(
                store, num_shards, keys[counts > 1], counts[counts > 1]
            )

    def merge_shard(partials: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _unpack_binary_column(partials["keys"], store.key_type), return_counts=True
        )
        repeated = partials.drop_null()
        indices = np.searchsorted(
            keys, _unpack_binary_column(repeated["keys"], store.key_type)
        )
        np.add.at(
            counts,
            indices,
            _unpack_binary_column(repeated["counts"], np.uint32).astype(np.int64) - 1,
        )
        shard = partials["shard"][:1]
        cells = store.pack(keys, counts).tobytes()
        return pa.table(
            {
                "shard": shard,
                "cells": [cells],
                "distinct": [len(keys)],
                "total": [counts.sum()],
            }
        )

    partials = texts.mapInArrow(
        count_partition, "shard int, keys binary, counts binary"
    )
    by_shard = partials.repartitionById(num_shards, "shard").groupBy("shard")
    table = cut_lineage(
        by_shard.applyInArrow(
            merge_shard, "shard int, cells binary, distinct long, total long"
        )
    )
    total, distinct, size = table.agg(
        F.sum("total"), F.sum("distinct"), F.sum(length("cells"))
    ).first()
    return NgramCounts(
        table,
        store,
        order,
        num_shards,
        num_texts,
        (total or 0) // order,
        distinct or 0,
        size or 0,
    )


def with_scores(docs: DataFrame, **scorers: NgramScorer) -> DataFrame:
    """Add or replace one column per scorer, computing all scores in a single pass over the texts.

    Count tables whose measured size is within ``MAX_BROADCAST_BYTES`` are broadcast. If any are larger, the texts are
    hash-partitioned into bundles, and each bundle is scored by looking up its distinct keys in those tables' shards.
    Both strategies produce the same results.
    """
    sharded = {
        name: s.counts
        for name, s in scorers.items()
        if s.counts.size_in_bytes > MAX_BROADCAST_BYTES
    }
    broadcast_lookups = {
        name: _build_broadcast_lookup(s.counts)
        for name, s in scorers.items()
        if name not in sharded
    }
    scorer_specs = {
        name: (s.compute, s.counts.store, s.counts.order) for name, s in scorers.items()
    }
    max_order = max(s.counts.order for s in scorers.values())
    fields = ", ".join(f"{name} {s.result_type}" for name, s in scorers.items())

    def score_texts(texts: list[bytes], responses: pa.Table | None = None) -> pa.Array:
        ngrams, results = Grams.of(texts, max_order), []
        for name, (compute, store, order) in scorer_specs.items():
            keys, inverse = np.unique(ngrams.keys[:order], return_inverse=True)
            if name in broadcast_lookups:
                codes = broadcast_lookups[name](keys)
            else:
                codes = _unpack_binary_column(
                    responses.filter(pc.field("name") == name).sort_by("shard")[
                        "codes"
                    ],
                    store.code_type,
                )
            results.append(
                compute(ngrams, store.counts_of(codes)[inverse].reshape(order, -1))
            )
        return pa.StructArray.from_arrays(results, list(scorer_specs))

    scores_col = unique_column_name(docs, "scores")
    if sharded:
        scored = join_results(
            docs,
            _score_in_bundles(docs, sharded, score_texts, f"struct<{fields}>").toDF(
                "row", scores_col
            ),
        )
    else:
        scored = docs.withColumn(
            scores_col, map_texts(score_texts, f"struct<{fields}>")
        )
    return scored.withColumns({name: col(scores_col)[name] for name in scorers}).drop(
        scores_col
    )


def _build_broadcast_lookup(counts: NgramCounts) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast all shards and return a function that looks up count codes by key on the executors."""
    store, num_shards = counts.store, counts.shards
    broadcast_cells = counts.table.sparkSession.sparkContext.broadcast(
        _collect_cells(counts)
    )

    def lookup_codes(keys: np.ndarray) -> np.ndarray:
        cells, starts, sizes = broadcast_cells.value
        shard_ids = _get_shard_ids(keys, num_shards)
        return store.probe(cells, starts[shard_ids], sizes[shard_ids], keys)

    return lookup_codes


def _collect_cells(counts: NgramCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect all cells to the driver in shard order, along with each shard's start offset and size."""
    sizes = np.zeros(counts.shards, np.uint64)
    for shard, num_bytes in counts.table.select("shard", length("cells")).collect():
        sizes[shard] = num_bytes // 8
    cells = np.empty(counts.size_in_bytes // 8, np.uint64)
    starts = np.cumsum(sizes) - sizes
    for shard, packed in counts.table.select("shard", "cells").toLocalIterator(
        prefetchPartitions=True
    ):
        cells[starts[shard] : starts[shard] + sizes[shard]] = np.frombuffer(
            packed, np.uint64
        )
    return cells, starts, sizes


def _score_in_bundles(
    docs: DataFrame,
    sharded: dict[str, NgramCounts],
    score_texts: Callable[[list[bytes], pa.Table], pa.Array],
    result_type: str,
) -> DataFrame:
    """Compute a ``score`` per ``row`` key by cogrouping each bundle of texts with its shard lookup responses."""
    texts = keyed_texts(docs).select("row", encode_utf8().alias("text"))
    bundled = texts.withColumn(
        "bundle", pmod(xxhash64("row"), lit(_count_rows_and_shards(texts)[1]))
    )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        index_by_key = {
            tuple(row.values()): i for i, row in enumerate(bundle["row"].to_pylist())
        }
        bundle = bundle.take(list(index_by_key.values()))
        return pa.table(
            {
                "row": bundle["row"],
                "score": score_texts(bundle["text"].to_pylist(), responses),
            }
        )

    responses = [
        _lookup_count_codes(bundled, counts).withColumn("name", lit(name))
        for name, counts in sharded.items()
    ]
    cogrouped = bundled.groupBy("bundle").cogroup(
        reduce(DataFrame.union, responses).groupBy("bundle")
    )
    return cogrouped.applyInArrow(
        score_bundle,
        texts.select("row", lit(None).cast(result_type).alias("score")).schema,
    )


def _lookup_count_codes(bundled: DataFrame, counts: NgramCounts) -> DataFrame:
    """Look up the ``codes`` of the distinct keys for each ``bundle`` and ``shard``, in ascending key order."""
    store = counts.store
    order = counts.order
    num_shards = counts.shards

    def build_requests(bundle: pa.Table) -> pa.Table:
        keys, _ = np.unique(
            Grams.of(bundle["text"].to_pylist(), order).keys, return_counts=True
        )
        requests = pa.table(
            _group_by_shard(store, num_shards, keys, None)
        ).drop_columns("counts")
        return requests.append_column(
            "bundle", pa.repeat(bundle["bundle"][0], len(requests))
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        cells = _unpack_binary_column(shard["cells"], np.uint64)
        keys = _unpack_binary_column(requests["keys"], store.key_type)
        codes = store.probe(
            cells,
            np.zeros(len(keys), np.uint64),
            np.full(len(keys), len(cells), np.uint64),
            keys,
        )
        ends = (
            np.cumsum(pc.binary_length(requests["keys"]).to_numpy(), dtype=np.int64)
            // keys.itemsize
        )
        packed_codes = pa.array(
            [part.tobytes() for part in np.split(codes, ends)[:-1]], pa.binary()
        )
        return requests.select(["bundle", "shard"]).append_column("codes", packed_codes)

    requests = bundled.groupBy("bundle").applyInArrow(
        build_requests, "shard int, keys binary, bundle long"
    )
    cogrouped = requests.groupBy("shard").cogroup(counts.table.groupBy("shard"))
    return cogrouped.applyInArrow(probe_shard, "bundle long, shard int, codes binary")


def _tokenize_and_hash(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the 64-bit hash and starting byte offset of each full word."""
    padded = np.frombuffer(text + b" " * _SHORT_WORD_BYTES, np.uint8)
    is_whitespace = (padded == ord(" ")) | (
        (padded >= ord("\t")) & (padded <= ord("\r"))
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    )
    sizes = stops - starts

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    head, tail = (
        uint64_view[starts + offset] & _LOW_BYTE_MASKS[(sizes - offset).clip(0, 8)]
        for offset in (0, 8)
    )
    hashes = mix64(mix64(mix64(head) + tail) + sizes.astype(np.uint64))
    is_long = sizes > _SHORT_WORD_BYTES
    hashes[is_long] = hash_words(
        text[start:stop]
        for start, stop in zip(starts[is_long].tolist(), stops[is_long].tolist())
    )
    return hashes, starts


def _count_rows_and_shards(texts: DataFrame) -> tuple[int, int]:
    num_rows, total_bytes = texts.agg(F.count("*"), F.sum(length("text") + 1)).first()
    return num_rows, 1 + (total_bytes or 0) // TEXT_BYTES_PER_SHARD


def _get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int32
    )


def _group_by_shard(
    store: CountStore, num_shards: int, keys: np.ndarray, counts: np.ndarray | None
) -> pa.RecordBatch:
    """Pack keys and optional counts into one row per non-empty shard. Keys must be sorted in ascending order."""
    shard_ids, starts = np.unique(_get_shard_ids(keys, num_shards), return_index=True)

    def pack_by_shard(values: np.ndarray, dtype: DTypeLike) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values.astype(dtype), starts)[1:]],
            pa.binary(),
        )

    packed_counts = (
        pa.nulls(len(shard_ids), pa.binary())
        if counts is None
        else pack_by_shard(counts, np.uint32)
    )
    return pa.record_batch(
        {
            "shard": shard_ids,
            "keys": pack_by_shard(keys, store.key_type),
            "counts": packed_counts,
        }
    )


def _unpack_binary_column(column: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
