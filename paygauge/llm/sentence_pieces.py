"""Encoding and decoding with a SentencePiece BPE model, vectorised over all the words of a batch.

The ``sentencepiece`` library is only used to load the model. Token ids and decoded texts match the library's output.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paygauge.cluster import ship_package
from paygauge.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    ranges,
    slice_batches,
)
from paygauge.llm.byte_bpe import broadcast_tokenizer_file
from paygauge.llm.frames import select_keyed_texts
from paygauge.llm.merge_rounds import MergeTable
from paygauge.llm.words import WordCache

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# Detects models that normalize text, drop spaces or lack byte fallback.
_PROBE_TEXT = "  A Ａﬁx\t12,345 \U000e0041 naïve\n "


def encode_documents(
    docs: DataFrame,
    model_file: str,
    add_start: bool = False,
    add_end: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document in full, returning its ``doc_id``, token ``ids`` and, optionally, the ``decoded`` text.

    Null or empty text yields only the requested BOS and EOS ids. Out-of-vocabulary characters use byte fallback,
    and ties in merge rank go to the leftmost pair. Null and duplicate document ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    model_broadcast = broadcast_tokenizer_file(docs.sparkSession, model_file)

    def encode(batches: Batches) -> Batches:
        model = load_piece_model(model_broadcast.value)
        for batch in slice_batches(batches, "text"):
            ids = model.encode(batch["text"], add_start, add_end)
            decoded = {"decoded": model.decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists(), **decoded}
            )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if with_decoded else ""
    )
    return map_batches(select_keyed_texts(docs).drop("text_hash"), encode, schema)


def decode_ids(df: DataFrame, model_file: str, column: str = "ids") -> Column:
    """Decode a column of token ids to text.

    Null arrays decode to empty strings, null and control ids are skipped, and out-of-range ids raise an error.
    """
    ship_package(df.sparkSession)
    model_broadcast = broadcast_tokenizer_file(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        return load_piece_model(model_broadcast.value).decode(
            RaggedArray.from_lists(ids)
        )

    return decode_pieces(
        F.array_compact(F.coalesce(df[column].cast("array<int>"), F.array()))
    )


class SentencePieceBpe:
    """A tokenizer for BPE models with byte fallback, a dummy prefix and no normalization. Other models are rejected.

    During merging, an out-of-vocabulary character is represented by the symbol ``size + code point``.
    """

    def __init__(self, content: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=content)
        self.size = processor.get_piece_size()
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab):
            raise ValueError("expected a model whose pieces do not span words")

        ranks = np.unique(
            [-processor.get_score(i) for i in range(self.size)], return_inverse=True
        )[1].tolist()
        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in vocab.items()
            for pos in range(1, len(piece))
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (ranks[i], i)
                for a, b, i in splits
                if a in vocab and b in vocab
            }
        )
        self._symbols = self.size + np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece, i in vocab.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARKER)]
        adjacent_pairs = {
            (vocab.get(a, 0), vocab.get(b, 0))
            for piece in vocab
            for a, b in pairwise(piece)
        }
        self._neighbours = pd.Index(
            [a << 32 | b for a, b in adjacent_pairs], dtype=np.int64
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._cache = WordCache(self._encode_words, self.size)

        surfaces = [_piece_to_bytes(processor, i) for i in range(self.size)]
        unprefixed = [
            text if processor.id_to_piece(i)[0] != _SPACE_MARKER else text[1:]
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + unprefixed, pa.binary())
        self._is_visible = np.array([bool(text) for text in surfaces])
        if self.encode(pa.array([_PROBE_TEXT])).values.tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "expected a BPE model with byte fallback, a dummy prefix and no normalization"
            )

    def encode(
        self, texts: pa.Array, add_start: bool = False, add_end: bool = False
    ) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        non_empty = utf8.lengths > 0
        prefixed = np.insert(utf8.values, utf8.offsets[:-1][non_empty], ord(" "))
        ids = self._cache.encode(
            RaggedArray.from_lengths(prefixed, utf8.lengths + non_empty),
            _flag_word_starts(prefixed),
        )
        if add_start:
            ids = RaggedArray.from_lengths(
                np.insert(ids.values, ids.offsets[:-1], self.start_id), ids.lengths + 1
            )
        if add_end:
            ids = RaggedArray.from_lengths(
                np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
            )
        return ids

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to text, stripping the dummy prefix. Each invalid UTF-8 byte becomes U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"expected ids from 0 to {self.size - 1}")
        is_visible = self._is_visible[ids.values]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids.values))
        first_visible = visible_indices[
            np.searchsorted(visible_indices, ids.offsets[:-1])
        ]
        surface_indices = ids.values.copy()
        surface_indices[first_visible[first_visible < ids.offsets[1:]]] += self.size
        pieces = RaggedArray.from_binary(self._surfaces.take(surface_indices))
        # Split at control ids, since a byte-fallback character cannot span one.
        splits = np.union1d(ids.offsets, np.flatnonzero(~is_visible))
        parts = RaggedArray.from_binary(
            _decode_utf8(RaggedArray(pieces.values, pieces.offsets[splits]).to_binary())
        )
        return (
            RaggedArray(
                parts.values, parts.offsets[np.searchsorted(splits, ids.offsets)]
            )
            .to_binary()
            .view(pa.string())
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words, first splitting between characters never adjacent in a piece to keep most segments short."""
        code_points = RaggedArray.code_points(words)
        symbols = self._symbols[code_points.values]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            )
            < 0
        )
        is_boundary[code_points.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        merged = self._merges.merge(RaggedArray(symbols, offsets))
        return self._spell_unknown(
            RaggedArray(
                merged.values,
                merged.offsets[np.searchsorted(offsets, code_points.offsets)],
            )
        )

    def _spell_unknown(self, words: RaggedArray) -> RaggedArray:
        """Apply byte fallback: replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        oov_indices = np.flatnonzero(words.values >= self.size)
        code_points = (words.values[oov_indices] - self.size).astype("<u4")
        lengths = np.ones(len(words.values), np.int64)
        lengths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        expanded = RaggedArray.from_lengths(np.repeat(words.values, lengths), lengths)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded.values[ranges(expanded.offsets[oov_indices], lengths[oov_indices])] = (
            self._byte_ids[utf8]
        )
        return RaggedArray(expanded.values, expanded.offsets[words.offsets])


@lru_cache(maxsize=1)
def load_piece_model(content: bytes) -> SentencePieceBpe:
    """Load the model once per worker process, so its word cache is reused across tasks."""
    return SentencePieceBpe(content)


def _flag_word_starts(content: np.ndarray) -> np.ndarray:
    """Conservatively flag the spaces in UTF-8 bytes that follow neither another space nor the space marker."""
    is_start = content == ord(" ")
    is_start[1:] &= content[:-1] != ord(" ")
    is_start[3:] &= content[:-3] != _SPACE_MARKER.encode()[0]
    return is_start


def _decode_utf8(content: pa.BinaryArray) -> pa.StringArray:
    try:
        return content.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            part.decode(errors="surrogateescape") for part in content.to_pylist()
        )
        return pa.array([part.translate(_ESCAPED_BYTES) for part in escaped])


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(_SPACE_MARKER, " ").encode()
