"""Discretization of feature vectors into blocks of bin indices, compact enough to scan hundreds of times.

The bin indices of several features are bit-packed into one 12-bit code, so a single histogram covers all of them.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Location of a feature's bin index: (code index, bit offset, bit width).
BitField = tuple[int, int, int]

CODE_BITS = 12

_SAMPLE_SIZE = 10_000
_ROWS_PER_BLOCK = 100_000


def fit_cut_points(
    vectors: DataFrame, num_rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute ascending cut points for each feature of a DataFrame with a single vector column.

    They are quantiles of the same sample that Spark ML trees draw for this seed, so they match Spark's split candidates.
    """
    spark = vectors.sparkSession
    fraction = min(1.0, max(bins * bins, _SAMPLE_SIZE) / num_rows)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = vectors._jdf.javaRDD().sample(False, fraction, sample_seed)
        vectors = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, vectors._jdf.schema()),
            spark,
        )
    sample = _to_column_arrays(
        vectors.select(vector_to_array(vectors[0])).toArrow()[0].combine_chunks()
    )
    return [_compute_cut_points(values, fraction * num_rows, bins) for values in sample]


def _compute_cut_points(
    sample: np.ndarray, expected_count: float, bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # As in a sparse vector, treat any shortfall from the expected count as implicit zeros.
    if (zero_count := expected_count - counts.sum()) > 1e-9:
        i = np.searchsorted(values, 0)
        values = np.insert(values, i, 0)
        counts = np.insert(counts.astype(float), i, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = expected_count / bins
    cut_indices = []
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            cut_indices.append(i)
            target_count += expected_count / bins
    return midpoints[cut_indices]


def pack_fields(cuts: Sequence[np.ndarray]) -> list[BitField]:
    """Assign each feature a bit field in the first code with enough free bits (first-fit packing)."""
    used_bits, fields = [0] * len(cuts), []
    for bit_width in (len(feature_cuts).bit_length() for feature_cuts in cuts):
        code = next(
            code
            for code, offset in enumerate(used_bits)
            if offset + bit_width <= CODE_BITS
        )
        fields.append((code, used_bits[code], bit_width))
        used_bits[code] += bit_width
    return fields


def code_count(fields: Sequence[BitField]) -> int:
    return 1 + max(code for code, _, _ in fields)


def binned_blocks(
    df: DataFrame,
    features_col: str,
    label_col: str,
    cuts: Sequence[np.ndarray],
    partitions: int,
) -> RDD:
    """Bin all rows into ``(codes, labels)`` blocks across ``partitions``. Each input row is a column of ``codes``."""
    fields = pack_fields(cuts)
    num_codes = code_count(fields)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        columns = _to_column_arrays(batch[0])
        labels = batch[1].to_numpy(zero_copy_only=False, writable=True)
        if batch[0].null_count or not (
            np.isfinite(columns).all() and np.isfinite(labels).all()
        ):
            raise ValueError("Features and labels must not be null, NaN or infinite.")
        codes = np.zeros((num_codes, len(labels)), np.uint16)
        for values, feature_cuts, (code, shift, _) in zip(
            columns, cuts, fields, strict=True
        ):
            codes[code] |= (
                np.searchsorted(feature_cuts, values).astype(np.uint16) << shift
            )
        return codes, labels

    def serialize_block(
        block_id: int, chunks: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        codes, labels = (np.hstack(arrays).tobytes() for arrays in zip(*chunks))
        return pa.record_batch(
            {
                "number": pa.array([block_id], pa.int32()),
                "codes": [codes],
                "labels": [labels],
            }
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_rows, num_blocks = [], 0, 0
        for batch in filter(len, batches):
            chunks.append(encode_batch(batch))
            buffered_rows = buffered_rows + len(batch)
            block_id = batch[2][0].as_py() + num_blocks
            if buffered_rows >= _ROWS_PER_BLOCK:
                yield serialize_block(block_id, chunks)
                chunks = []
                buffered_rows = 0
                num_blocks = num_blocks + 1
        if chunks:
            yield serialize_block(block_id, chunks)

    return (
        df.select(
            vector_to_array(col(features_col)),
            col(label_col).cast("double"),
            spark_partition_id(),
        )
        .toDF("features", "label", "task")
        .mapInArrow(build_blocks, "number int, codes binary, labels binary")
        .repartitionById(partitions, "number")
        .rdd.map(
            lambda row: (
                np.frombuffer(row.codes, np.uint16).reshape(num_codes, -1),
                np.frombuffer(row.labels),
            )
        )
    )


def _to_column_arrays(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T
