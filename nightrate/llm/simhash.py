"""SimHash near-duplicate detection using an inverted index of positional bytes with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each (position, byte)
key to a posting list of fingerprints. Shared keys are counted per pair, and the exact distance is computed only for
pairs with at least 8 - d matches.

A single index over the whole corpus would have only 2,048 posting lists, making the search quadratic. Fingerprints are
therefore bucketed on several bytes so that every near-duplicate pair shares a bucket, and each bucket is indexed
separately. Oversized buckets are split on additional bytes in the same way. No bucket or posting list is truncated.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    shiftleft,
    size,
    struct,
    transform,
)

from nightrate.llm.batches import map_texts
from nightrate.llm.components import connected_components
from nightrate.llm.rows import join_results, row_key, with_group_totals
from nightrate.operators.execution import cut_lineage
from nightrate.operators.joins import join_lookup

# Buckets with more fingerprints than this are split as long as enough unmasked bytes remain.
CROWDED_CELL = 2_000

_SEED = 42
_SIMHASH_BYTES = 8
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)
_SHINGLES_PER_BATCH = 2**15
_EDGES_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Adds or replaces ``simhash``, ``component_id`` (the component's smallest ``doc_id``) and ``kept`` on every row.
    Exactly one row per component is marked as kept: the one with the smallest id, even if that row is duplicated. Null
    ids sort last. Texts are not truncated. Null texts and texts without words get fingerprint 0 and are matched like
    any other. Empty input returns no rows.
    """
    fingerprints = cut_lineage(
        docs.select(
            row_key(), simhash("text", shingle_words).alias("simhash")
        ).distinct()
    )
    roots = connected_components(
        find_near_duplicate_edges(
            fingerprints.select("simhash").distinct(), max_distance
        )
    )
    joined = join_lookup(fingerprints, roots.toDF("simhash", "root"), ["simhash"])

    min_row = F.min(struct(isnull("row.doc_id"), "row"))["row"]
    groups = with_group_totals(
        joined.withColumn("root", coalesce("root", "simhash")),
        "root",
        "row",
        keeper=min_row,
    )
    results = groups.selectExpr(
        "row", "simhash", "keeper.doc_id AS component_id", "row = keeper AS kept"
    )
    return join_results(docs, results, once="kept")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    A shingle is a space-joined word n-gram with A-Z lowercased, and repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shingles = map(
            b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        counts = np.zeros(64, np.int64)
        for i in range(0, len(hashes), _SHINGLES_PER_BATCH):
            counts += (
                np.unpackbits(hashes[i : i + _SHINGLES_PER_BATCH].view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return np.packbits(2 * counts > len(hashes)).tobytes()

    return map_texts(
        lambda texts: pa.array(
            np.frombuffer(b"".join(map(hash_text, texts)), np.int64)
        ),
        "long",
        text,
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct ``simhash`` values with the same connectivity as all pairs within the distance."""
    if not 0 <= max_distance < _SIMHASH_BYTES:
        raise ValueError(
            f"Shared bytes are guaranteed only for distances from 0 to {_SIMHASH_BYTES - 1}."
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges: list[tuple[int, int]] = []
        for (mask, _), bucket in groupby(rows, itemgetter(0, 1)):
            edges += _search_bucket(
                np.unique(np.array([row[2] for row in bucket], "<i8")),
                mask,
                max_distance,
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    buckets = (
        _build_candidate_buckets(fingerprints, max_distance)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return buckets.select("cell.mask", "cell.bytes", "simhash").mapInArrow(
        search_partition, "one long, other long"
    )


def _build_candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``simhash`` to buckets keyed by ``cell`` (a ``mask`` and the masked ``bytes``), dropping singletons.

    The bytes are grouped into ``max_distance`` + 2 blocks, and a near-duplicate pair matches in at least two. Within a
    bucket, the pair matches in at least one of any ``max_distance`` + 1 additional bytes. A bucket with fewer unmasked
    bytes than that has at most 256 ** ``max_distance`` members.
    """
    byte_masks = array(
        [shiftleft(lit(255).cast("long"), 8 * i) for i in range(_SIMHASH_BYTES)]
    )
    blocks = np.array_split(
        range(_SIMHASH_BYTES), min(max_distance + 2, _SIMHASH_BYTES)
    )
    key_positions = [
        np.concatenate(subset).tolist()
        for subset in combinations(blocks, len(blocks) - max_distance)
    ]
    masks = array(
        [sum(byte_masks[i] for i in positions) for positions in key_positions]
    )

    mask = col("cell.mask")
    unused_bytes = F.filter(byte_masks, lambda byte: byte.bitwiseAND(mask) == 0)
    refined_masks = transform(
        F.slice(unused_bytes, 1, max_distance + 1), lambda byte: byte.bitwiseOR(mask)
    )
    needs_split = (col("members") > CROWDED_CELL) & (size(unused_bytes) > max_distance)
    key = struct("mask", col("simhash").bitwiseAND(col("mask")).alias("bytes"))
    final_buckets = []
    while True:
        buckets = fingerprints.select("simhash", explode(masks).alias("mask")).select(
            key.alias("cell"), "simhash"
        )
        counted = cut_lineage(
            with_group_totals(buckets, "cell", "simhash", members=count("*")).filter(
                "members > 1"
            )
        )
        final_buckets.append(counted.filter(~needs_split))
        fingerprints = counted.filter(needs_split)
        masks = refined_masks
        if not fingerprints.count():
            return reduce(DataFrame.union, final_buckets)


def _search_bucket(
    members: np.ndarray, mask: int, max_distance: int
) -> list[tuple[int, int]]:
    """Probe the bucket's index with each member, then insert it. Return an edge from each non-root to its root."""
    indexed_positions = [
        position for position in range(_SIMHASH_BYTES) if not mask >> 8 * position & 1
    ]
    num_shared_bytes = _SIMHASH_BYTES - len(indexed_positions)
    byte_matrix = members.view(np.uint8).reshape(-1, _SIMHASH_BYTES)
    index: dict[tuple[int, int], np.ndarray] = defaultdict(lambda: np.empty(0, np.intp))
    roots = np.arange(len(members))
    for i, member_bytes in enumerate(byte_matrix.tolist()):
        keys = [(position, member_bytes[position]) for position in indexed_positions]
        match_counts = np.full(i, num_shared_bytes, np.uint8)
        for key in keys:
            match_counts[index[key]] += 1
            index[key] = np.append(index[key], i)
        candidates = np.flatnonzero(match_counts >= _SIMHASH_BYTES - max_distance)
        neighbors = candidates[
            _POPCOUNT_TABLE[byte_matrix[candidates] ^ byte_matrix[i]].sum(axis=1)
            <= max_distance
        ]
        if len(neighbors):
            roots[np.isin(roots, roots[neighbors])] = i
    return [
        edge
        for edge in zip(members.tolist(), members[roots].tolist())
        if edge[0] != edge[1]
    ]


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
    )
