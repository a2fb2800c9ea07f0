"""Byte-level BPE tokenizer that loads a ranks file and produces the same token ids as ``tiktoken``.

A regex splits each text into pre-tokens, which are encoded in two stages. A minimal perfect hash resolves those that
are already in the vocabulary. The bytes of any other pre-token form a linked list, whose pairs are merged using a heap.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import configure_executors
from paygauge.llm.batches import Batches, RaggedArray, map_batches, slice_batches
from paygauge.llm.byte_bpe import broadcast_tokenizer_file
from paygauge.llm.frames import select_keyed_texts
from paygauge.llm.perfect_hash import PerfectHash
from paygauge.llm.words import WordCache

# The split pattern used to train the common byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

_ID_DTYPE = np.dtype("<u4")
_PRE_TOKENS_AT_ONCE = 1 << 18
_NONCHARACTER = "\uffff"


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, the token ``ids`` and optionally the ``decoded`` bytes.

    ``ids`` is binary, with one little-endian uint32 per token, the format training data loaders read. There are no
    special tokens, and rank ties are broken by merging the leftmost pair first. Null or empty text produces no ids,
    and very long text is processed in chunks. Null and duplicate ``doc_id`` values pass through, other columns are
    ignored, and empty input produces no rows.
    """
    ranks_broadcast = broadcast_tokenizer_file(docs.sparkSession, ranks_file)
    unassigned = unassigned_in_tiktoken()

    def encode(batches: Batches) -> Batches:
        tokenizer = load_ranks(ranks_broadcast.value)
        pre_tokenizer = PreTokenizer(pattern, unassigned)
        for batch in slice_batches(batches, "text"):
            ids = tokenizer.encode(batch["text"], pre_tokenizer)
            decoded = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_binary(), **decoded}
            )

    schema = "doc_id BIGINT, ids BINARY" + (", decoded BINARY" if with_decoded else "")
    return map_batches(select_keyed_texts(docs).drop("text_hash"), encode, schema)


def decode_ids(df: DataFrame, ranks_file: str, column: str = "ids") -> Column:
    """Decode a binary column of token ids to bytes, which may not be valid UTF-8 for a truncated sequence.

    Null is treated as empty, and unknown ids raise an error.
    """
    configure_executors(df.sparkSession)
    ranks_broadcast = broadcast_tokenizer_file(df.sparkSession, ranks_file)

    @F.arrow_udf("binary")
    def decode_tokens(ids: pa.Array) -> pa.Array:
        if (pc.binary_length(ids).to_numpy() % ID_BYTES).any():
            raise ValueError(f"expected {ID_BYTES} bytes for each id")
        return load_ranks(ranks_broadcast.value).decode(
            RaggedArray.from_binary(ids, _ID_DTYPE)
        )

    return decode_tokens(F.coalesce(df[column], F.lit(b"")))


class PreTokenizer:
    """Splits text into regex matches. Characters in the ``unassigned`` class count as neither letters nor numbers."""

    def __init__(self, pattern: str, unassigned: str) -> None:
        self._pattern = regex.compile(pattern)
        self._unassigned = unassigned

    def split(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the pre-tokens in order, in bounded batches, with the index of each one's source text."""
        has_unassigned = pc.match_substring_regex(texts, self._unassigned).to_pylist()
        text_indices, chunk_sizes, pre_tokens = [], [], []
        for text_index, text in enumerate(texts.to_pylist()):
            for chunk in self._parts(text, has_unassigned[text_index]):
                text_indices.append(text_index)
                chunk_sizes.append(len(chunk))
                pre_tokens += chunk
                if len(pre_tokens) >= _PRE_TOKENS_AT_ONCE:
                    yield np.repeat(text_indices, chunk_sizes), pa.array(
                        pre_tokens, pa.binary()
                    )
                    text_indices, chunk_sizes, pre_tokens = [], [], []
        if pre_tokens:
            yield np.repeat(text_indices, chunk_sizes), pa.array(
                pre_tokens, pa.binary()
            )

    def _parts(self, text: str, has_unassigned: bool) -> Iterable[Sequence[str]]:
        if (
            len(text) <= _PRE_TOKENS_AT_ONCE
            and not has_unassigned
            and not self._pattern.groups
        ):
            return [self._pattern.findall(text)]
        matches = self._pattern.finditer(
            re.sub(self._unassigned, _NONCHARACTER, text) if has_unassigned else text
        )
        return batched(
            (text[match.start() : match.end()] for match in matches),
            _PRE_TOKENS_AT_ONCE,
        )


class RankedBpe:
    """BPE tokenizer for a ranks file with one line per token: its Base64 bytes and its rank, which is also its id."""

    def __init__(self, content: bytes) -> None:
        lines = filter(None, map(bytes.split, content.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("expected a token for every single byte")
        tokens = sorted(self._ranks, key=self._ranks.get)
        self._tokens, self._ids = pa.array(tokens), np.array(
            [self._ranks[token] for token in tokens], _ID_DTYPE
        )
        self._whole = PerfectHash(self._tokens)
        self._merged = WordCache(self._merge_each, int(self._ids[-1]) + 1)

    def encode(self, texts: pa.Array, pre_tokenizer: PreTokenizer) -> RaggedArray:
        id_chunks = [np.zeros(0, _ID_DTYPE)]
        token_counts = np.zeros(len(texts), np.int64)
        for text_indices, pre_tokens in pre_tokenizer.split(texts):
            dict_encoded = pre_tokens.dictionary_encode()
            ids = RaggedArray.from_binary(
                self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
                _ID_DTYPE,
            )
            id_chunks.append(ids.values)
            token_counts += np.bincount(text_indices, ids.lengths, len(texts)).astype(
                np.int64
            )
        return RaggedArray.from_lengths(np.concatenate(id_chunks), token_counts)

    def decode(self, ids: RaggedArray) -> pa.BinaryArray:
        vocab_indices = pc.index_in(ids.values, pa.array(self._ids))
        if vocab_indices.null_count:
            raise ValueError(
                f"no token has the id {np.setdiff1d(ids.values, self._ids)[0]}"
            )
        tokens = RaggedArray.from_binary(self._tokens.take(vocab_indices))
        return RaggedArray(tokens.values, tokens.offsets[ids.offsets]).to_binary()

    def _look_up(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each pre-token. Merging is the expensive stage, so its results are cached."""
        vocab_indices = self._whole.find(pre_tokens)
        is_miss = pa.array(vocab_indices < 0)
        misses = RaggedArray.from_binary(pre_tokens.filter(is_miss))
        merged_ids = self._merged.encode(misses, np.zeros(len(misses.values), bool))
        direct_ids = RaggedArray(
            self._ids[vocab_indices], np.arange(len(vocab_indices) + 1)
        )
        return pc.replace_with_mask(
            direct_ids.to_binary(), is_miss, merged_ids.to_binary()
        )

    def _merge_each(self, pre_tokens: pa.Array) -> RaggedArray:
        merged_ids = [
            self._merge(pre_token)
            for pre_token in pre_tokens.view(pa.binary()).to_pylist()
        ]
        return RaggedArray.from_lists(pa.array(merged_ids, pa.list_(pa.int32())))

    def _merge(self, content: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids.

        Tokens are indexed by start offset. A heap entry is stale unless exactly two tokens still span its range.
        """
        get_rank, size = self._ranks.get, len(content)
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(content[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != stop:
                continue
            next_start[start], next_start[middle], prev_start[stop] = stop, size, start
            if (
                start
                and (rank := get_rank(content[prev_start[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(content[start : next_start[stop]])) is not None
            ):
                heappush(heap, (rank, start, next_start[stop]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(content[start : next_start[start]]))
            start = next_start[start]
        return ids


@lru_cache(maxsize=1)
def load_ranks(content: bytes) -> RankedBpe:
    """Load the tokenizer once per worker process, so its merge cache is reused across tasks."""
    return RankedBpe(content)


@cache
def unassigned_in_tiktoken() -> str:
    """Return a character class of code points assigned in ``regex`` but not in ``tiktoken``'s older Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unassigned_chars = bytes(
        encoding.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars) + _NONCHARACTER)
    ).decode()
    code_points = np.sort(np.frombuffer(unassigned_chars.encode("utf-32-le"), "<u4"))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
