"""Packing documents into training sequences by best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split, into full windows and a remainder. Chunks are packed longest first,
each into the open sequence with the least remaining capacity that fits. Chunks are hash-partitioned into pools of a
few thousand documents, which are packed in parallel; each pool is large enough to need almost no padding.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    ranges,
    slice_batches,
)
from paygauge.llm.byte_bpe import load_byte_bpe, broadcast_tokenizer_file
from paygauge.llm.frames import DOCUMENT_KEY, select_keyed_texts

CONTEXT_LENGTH = 2048
DOCUMENTS_PER_POOL = 8192

_CHUNK_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    context_length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into chunks of at most ``context_length`` tokens.

    Each chunk has ``doc_id``, ``text_hash``, its ``start`` token offset, its ``length``, the document's total
    ``doc_tokens``, and its ``ids`` as little-endian uint32 values. A null or empty text yields one chunk containing
    only ``eos_id``. Every row is chunked, including those with null or duplicate ids. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        tokenizer = load_byte_bpe(tokenizer_bc.value)
        for batch in slice_batches(batches, "text"):
            encoded = tokenizer.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype("<u4")
            doc_tokens = encoded.lengths + 1
            chunk_counts = -(-doc_tokens // context_length)
            doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * context_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, context_length)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY},
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": RaggedArray.from_lengths(ids, lengths).to_binary(),
                }
            )

    return map_batches(select_keyed_texts(docs), tokenize_and_chunk, _CHUNK_SCHEMA)


def compute_pool_count(docs: DataFrame) -> int:
    """Return the number of packing pools. Each document leaves at most one sequence open, bounding memory per pool."""
    return max(1, -(-docs.count() // DOCUMENTS_PER_POOL))


def pack_chunks(
    chunks: DataFrame, n_pools: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Offsets start at 0 and leave no gaps.

    Only the document key, ``start`` and ``length`` are read, so ``ids`` may be dropped or replaced beforehand. Chunks
    of equal length are packed in document key order, so the layout does not depend on partitioning.
    Sequence ids are unique but not consecutive. Empty input returns no rows.
    """

    def pack_partition(batches: Batches) -> Batches:
        current_pool, packer = None, None
        for batch in batches:
            assignments = []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = BestFitPacker(context_length)
                sequence, offset = packer.place(length)
                assignments.append((sequence * n_pools + pool, offset))
            sequences, offsets = (
                pa.array(column, pa.int64()) for column in zip(*assignments)
            )
            yield batch.drop_columns("pool").append_column(
                "sequence_id", sequences
            ).append_column("offset", offsets)

    sorted_chunks = (
        chunks.withColumn(
            "pool", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), F.lit(n_pools))
        )
        .repartition("pool")
        .sortWithinPartitions("pool", F.desc("length"), *DOCUMENT_KEY, "start")
    )
    return map_batches(
        sorted_chunks,
        pack_partition,
        chunks.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema,
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Aggregate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the chunks' ``doc_ids`` and ``offsets``, and the concatenated ``ids``.
    The ids are padded to ``context_length`` unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        context_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


class BestFitPacker:
    """Best-fit bin packer for one pool, indexing open sequences by remaining capacity in a segment tree.

    Each leaf represents one capacity. Each node stores the largest available capacity in its subtree, or 0 if none.
    """

    def __init__(self, context_length: int) -> None:
        self._window = context_length
        self._leaves = 1 << context_length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_capacity: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting open sequence, or a new one if none fits. Return (sequence, offset)."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} ids does not fit a window of {self._window}"
            )
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            sequence = self._by_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, sequence = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._by_capacity[capacity - length].append(sequence)
            self._refresh(capacity - length)
        return sequence, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._by_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
