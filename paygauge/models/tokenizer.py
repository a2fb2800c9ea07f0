"""Subword tokenization with a WordPiece vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import WordPiece

from paygauge.cluster import collect_bounded, configure_executors
from paygauge.functions.text import concat_text

PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
MAX_WORD_LENGTH = 100
MAX_VOCAB_SIZE = 300_000
_WORD_CACHE_SIZE = 100_000
# Tokenize in chunks to bound memory: the words and tokens take about ten times the size of the text.
_CHUNK_BYTES = 512 << 10


@dataclass(frozen=True)
class Tokenizer:
    """WordPiece tokenizer that splits each space-separated word by greedy longest-prefix matching.

    Within tasks, a token is identified by its index in ``pieces``; ``ids`` maps that index to its ``piece_id``.
    """

    pieces: list[str]
    ids: np.ndarray

    @classmethod
    def from_table(cls, word_pieces: DataFrame) -> Tokenizer:
        return cls.from_arrow(
            collect_bounded(
                word_pieces.select("piece_id", "piece"), MAX_VOCAB_SIZE, "pieces"
            )
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Tokenizer:
        return cls(table["piece"].to_pylist(), table["piece_id"].to_numpy())

    def columns(self) -> dict[str, object]:
        """Return the vocabulary as the columns expected by ``from_arrow``."""
        return {"piece_id": self.ids, "piece": self.pieces}

    def id_of(self, piece: str) -> int:
        return int(self.ids[self.pieces.index(piece)])

    def cutter(self, max_length: int | None) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that maps texts to token indices, for use within a task.

        If ``max_length`` is set, each sequence is truncated to fit and wrapped in [CLS] and [SEP]. Words repeat,
        so only distinct words are tokenized and Arrow assembles the sequences from the results.
        """
        vocab = {piece: index for index, piece in enumerate(self.pieces)}
        model = WordPiece(
            vocab, unk_token=UNKNOWN, max_input_chars_per_word=MAX_WORD_LENGTH
        )

        @lru_cache(_WORD_CACHE_SIZE)
        def tokenize_word(word: str) -> list[int]:
            return [token.id for token in model.tokenize(word)]

        def tokenize_chunk(texts: pa.Array) -> pa.ListArray:
            words = pc.split_pattern(texts, " ")
            encoded = words.values.dictionary_encode()
            token_lookup = pa.array(
                map(tokenize_word, encoded.dictionary.to_numpy(False)),
                pa.list_(pa.int32()),
            )
            word_tokens = token_lookup.take(encoded.indices)
            tokens = pa.ListArray.from_arrays(
                word_tokens.offsets.take(words.offsets), word_tokens.values
            )
            return (
                tokens
                if max_length is None
                else _frame(tokens, max_length, vocab[START], vocab[END])
            )

        def tokenize_in_chunks(texts: pa.Array) -> pa.ListArray:
            bounds = (
                np.flatnonzero(
                    np.diff(
                        np.cumsum(pc.binary_length(texts).fill_null(0)) // _CHUNK_BYTES
                    )
                )
                + 1
            )
            return pa.concat_arrays(
                [
                    tokenize_chunk(texts[start:stop])
                    for start, stop in pairwise([0, *bounds, len(texts)])
                ]
            )

        return tokenize_in_chunks

    def with_pieces(
        self, df: DataFrame, max_length: int | None = None, as_ids: bool = True
    ) -> DataFrame:
        """Add ``pieces``, the title and description tokenized by ``cutter``, as token ids or vocabulary indices."""
        configure_executors(df.sparkSession)
        broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("ARRAY<BIGINT>" if as_ids else "ARRAY<INT>")
        def tokenize_wordpiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens in map(broadcast_tokenizer.value.cutter(max_length), batches):
                values = (
                    broadcast_tokenizer.value.ids[tokens.values.to_numpy()]
                    if as_ids
                    else tokens.values
                )
                yield pa.ListArray.from_arrays(tokens.offsets, values)

        return df.withColumn(
            "pieces",
            tokenize_wordpiece(concat_text(F.col("title"), F.col("description"))),
        )

    def tokenize(self, df: DataFrame, max_length: int) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask``, both padded to ``max_length``."""
        num_tokens = F.array_size("pieces")
        padding = F.array_repeat(
            F.lit(self.id_of(PAD)).cast("bigint"), max_length - num_tokens
        )
        mask = F.concat(
            F.array_repeat(F.lit(1), num_tokens),
            F.array_repeat(F.lit(0), max_length - num_tokens),
        )
        padded_columns = {
            "input_ids": F.concat("pieces", padding),
            "attention_mask": mask,
        }
        return (
            self.with_pieces(df, max_length).withColumns(padded_columns).drop("pieces")
        )


def _frame(pieces: pa.ListArray, max_length: int, start: int, end: int) -> pa.ListArray:
    src_offsets = pieces.offsets.to_numpy()
    lengths = np.minimum(np.diff(src_offsets) + 2, max_length)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    # Copy each sequence with one extra element on either side, then overwrite those with the start and end tokens.
    tokens = np.pad(pieces.values.to_numpy(), 1)[
        np.arange(offsets[-1]) + np.repeat((src_offsets - offsets)[:-1], lengths)
    ]
    tokens[offsets[:-1]] = start
    tokens[offsets[1:] - 1] = end
    return pa.ListArray.from_arrays(offsets, tokens)
