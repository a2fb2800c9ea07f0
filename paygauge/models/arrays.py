"""Utilities for transferring numeric arrays between Spark and NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paygauge.cluster import ship_package
from paygauge.functions.categories import get_feature_offsets

_MAX_COLLECTED_BYTES = 32 << 20
_MIN_SLICE_LENGTH = 4096
_MIN_PARTITIONS_PER_BUCKET = 64
_VECTORS_PER_BATCH = 256
_VECTOR_SCHEMA = "lane BIGINT, key BIGINT, values BINARY"


def to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a float32 matrix to a binary value, which Spark copies in bulk instead of per element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].nbytes
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def unpack(packed: pa.BinaryArray | pa.LargeBinaryArray) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack`` into a float32 matrix."""
    row_bytes = packed[0].as_buffer().size
    values = np.frombuffer(
        packed.buffers()[2],
        np.float32,
        len(packed) * row_bytes // 4,
        packed.offset * row_bytes,
    )
    return values.reshape(len(packed), -1)


def to_one_hot_indices(
    codes: Sequence[pa.Array | pa.ChunkedArray], widths: Sequence[int]
) -> np.ndarray:
    """Return the indices of the three active entries in each row's one-hot feature vector."""
    return np.column_stack(
        [column.to_numpy() for column in codes]
    ) + get_feature_offsets(widths)


def indicators(slots: np.ndarray, width: int) -> np.ndarray:
    """Build dense one-hot feature vectors from the output of ``to_one_hot_indices``."""
    features = np.zeros((len(slots), width), np.float32)
    features[np.arange(len(slots))[:, None], slots] = 1
    return features


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    num_partitions: int | None = None,
) -> np.ndarray:
    """Sum the ``length``-element vectors that ``aggregate_partition`` returns per partition, reducing by slice."""
    slice_length = max(
        _MIN_SLICE_LENGTH,
        math.ceil(length / df.sparkSession.sparkContext.defaultParallelism),
    )

    def emit_nonzero_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        vector = aggregate_partition(batches).ravel()
        slices = (
            (start, vector[start : start + slice_length])
            for start in range(0, length, slice_length)
        )
        return ((start, values) for start, values in slices if values.any())

    total = np.zeros(length)
    for start, values in sum_by_key(
        df, emit_nonzero_slices, length, num_partitions
    ).items():
        total[start : start + slice_length] = values
    return total


def sum_by_key(
    df: DataFrame,
    aggregate_partition: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]
    ],
    length: int,
    num_partitions: int | None = None,
) -> dict[int, np.ndarray]:
    """Sum the vectors from ``aggregate_partition`` by key. ``length`` roughly bounds the result's total element count.

    Partitions are grouped into buckets (the ``lane`` column), and one task sums each key within a bucket. Only the
    per-bucket sums are collected to the driver, and the bucket count is chosen to fit a fixed byte budget. The shuffle
    is skipped if ``num_partitions`` is given and does not exceed the bucket count.
    """
    ship_package(df.sparkSession)
    num_buckets = max(1, _MAX_COLLECTED_BYTES // (8 * length))

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            TaskContext.get().partitionId() // _MIN_PARTITIONS_PER_BUCKET % num_buckets,
            aggregate_partition(batches),
        )

    partial_sums_df = df.mapInArrow(emit_partial_sums, _VECTOR_SCHEMA)
    if num_partitions is None or num_partitions > num_buckets:
        partial_sums_df = partial_sums_df.repartition("lane", "key").mapInArrow(
            lambda batches: _to_batches(0, _sum_vector_batches(batches).items()),
            _VECTOR_SCHEMA,
        )
    return _sum_vector_batches(partial_sums_df.toArrow().to_batches())


def _to_batches(
    bucket_id: int, vectors: Iterable[tuple[int, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(vectors, _VECTORS_PER_BATCH):
        values = [
            vector.astype(np.float64, copy=False).tobytes() for _, vector in chunk
        ]
        yield pa.record_batch(
            {
                "lane": [bucket_id] * len(chunk),
                "key": [key for key, _ in chunk],
                "values": values,
            }
        )


def _sum_vector_batches(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, values in zip(batch["key"].to_pylist(), batch["values"]):
            sums[key] = sums.get(key, 0.0) + np.frombuffer(values.as_buffer())
    return sums
