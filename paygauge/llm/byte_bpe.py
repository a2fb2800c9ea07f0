"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paygauge.llm.batches import RaggedArray
from paygauge.llm.merge_rounds import MergeTable
from paygauge.llm.words import WordCache
from paygauge.sources.files import Location

MAX_TOKENIZER_BYTES = 64 << 20

_WORDS_PER_CALL = 64
_PUNCTUATION = b".,;:!?"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ſА-я]+\z"


def broadcast_tokenizer_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a tokenizer file so that executors do not need access to the path."""
    location = Location(
        spark, f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    )
    if location.size() > MAX_TOKENIZER_BYTES:
        raise ValueError(f"expected at most {MAX_TOKENIZER_BYTES:,} bytes in {path}")
    return spark.sparkContext.broadcast(location.read_bytes())


class ByteBpe:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, encoding each distinct word once.

    Byte-level pre-tokenization always splits where whitespace begins and where punctuation follows a letter, so the
    resulting segments can be encoded independently. Tokenizers that break this assumption are rejected.
    """

    def __init__(self, content: bytes) -> None:
        definition = json.loads(content)
        _validate_tokenizer_definition(definition)
        vocab = definition["model"]["vocab"]
        pairs = enumerate(
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in pairs
            }
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _bytes_to_unicode()], np.int32
        )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.tokens = [
            self._tokenizer.id_to_token(i)
            for i in range(self._tokenizer.get_vocab_size())
        ]
        # Regular (non-added) tokens have one character per byte.
        self._token_bytes = np.array([len(token) for token in self.tokens])
        self._marks = set(_PUNCTUATION)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._marks -= set(added_token.content.encode())
        self._cache = WordCache(self._encode_words, len(self.tokens))

    def encode(self, texts: pa.Array) -> RaggedArray:
        content = RaggedArray.from_binary(texts)
        split_mask = _flag_whitespace_starts(content.values)
        after_letter = (content.values[:-1] | 0x20) - np.uint8(ord("a")) < 26
        for punctuation_byte in self._marks:
            split_mask[1:] |= after_letter & (content.values[1:] == punctuation_byte)
        return self._cache.encode(content, split_mask)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word. Letter-only words need no further pre-tokenization, so BPE merges are applied directly."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain_words = RaggedArray.from_binary(words.filter(is_plain))
        needs_fallback = pc.invert(is_plain)
        merged = self._merges.merge(
            RaggedArray(self._byte_ids[plain_words.values], plain_words.offsets)
        )
        ids = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_plain, merged.to_binary()
        )
        ids = pc.replace_with_mask(
            ids,
            needs_fallback,
            self._ask_library(words.filter(needs_fallback)).to_binary(),
        )
        return RaggedArray.from_binary(ids, np.int32)

    def _ask_library(self, words: pa.Array) -> RaggedArray:
        """Encode with ``tokenizers``, concatenating words it would split anyway, then regroup the ids by byte length."""
        content = RaggedArray.from_binary(words)
        is_text_start = np.append(
            ~_flag_whitespace_starts(content.values)[content.offsets[:-1]], True
        )
        is_text_start[::_WORDS_PER_CALL] = True
        texts = (
            RaggedArray(content.values, content.offsets[is_text_start])
            .to_binary()
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), content.offsets, side="right"
            ),
        )


@lru_cache(maxsize=1)
def load_byte_bpe(content: bytes) -> ByteBpe:
    """Load one tokenizer per worker process so that its word cache is reused across tasks."""
    return ByteBpe(content)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: printable bytes to themselves, the rest to successive code points above 255."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 0xFF)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _flag_whitespace_starts(content: np.ndarray) -> np.ndarray:
    """Flag the ASCII whitespace bytes in UTF-8 text that are guaranteed not to follow other whitespace."""
    is_space = (content == 0x20) | (content - np.uint8(0x09) <= 4)
    # All non-ASCII whitespace is encoded with the lead byte C2, E1, E2 or E3.
    may_follow_space = np.ones(len(content), bool)
    may_follow_space[1:] = content[:-1] <= 0x20
    may_follow_space[2:] |= content[:-2] == 0xC2
    may_follow_space[3:] |= content[:-3] - np.uint8(0xE1) <= 2
    return is_space & ~may_follow_space


def _validate_tokenizer_definition(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    tokens_span_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in definition.get("added_tokens", [])
    )
    unsupported_options = map(definition["model"].get, _UNSUPPORTED_OPTIONS)
    if (
        not is_plain
        or tokens_span_whitespace
        or definition.get("normalizer")
        or any(unsupported_options)
    ):
        raise ValueError(
            "expected a plain byte-level BPE tokenizer without normalizer, prefix space or dropout"
        )
