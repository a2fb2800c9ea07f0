"""Utilities for processing Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paygauge.cluster import configure_executors

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take about 20 times the size of the input text.
SLICE_BYTES = 4 << 20


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this package available on the executors first."""
    configure_executors(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def stretches(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each; an oversized text gets its own slice."""
    return RaggedArray.from_binary(texts).stretches(max_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split each batch by the byte size of ``column``, using ``stretches``."""
    for batch in batches:
        for row_slice in stretches(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch input sorted by the integer ``keys`` so that no group spans two batches. Groups must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(
            flag_run_starts(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in one flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.from_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View a string or binary array as lists of ``dtype``. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def code_points(cls, texts: pa.Array) -> RaggedArray:
        utf32_bytes = (
            cls.from_binary(texts).values.tobytes().decode().encode("utf-32-le")
        )
        return cls.from_lengths(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def stretches(self, max_values: int) -> Iterator[slice]:
        """Yield consecutive slices with at most ``max_values`` values each; an oversized list gets its own slice."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, side="right"
                    )
                )
                - 1,
            )
            yield slice(start, stop)
            start = stop

    def parts(self, max_values: int) -> Iterator[RaggedArray]:
        for row_slice in self.stretches(max_values):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Pack each list into one binary value, which Spark copies in bulk rather than element by element."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )
