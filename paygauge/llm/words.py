"""Word splitting and caching utilities that run expensive work once per distinct word instead of per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paygauge.llm.batches import RaggedArray, ranges

_SLOT_BITS = 20
_KEY_BYTES = 32
_MAX_CACHED_IDS = 12
_LOOKUP_CHUNK_BYTES = 64 << 10
_HASH_FACTORS = (
    np.random.default_rng(0).integers(2**64, size=_KEY_BYTES // 8, dtype=np.uint64) | 1
)
_PADDING_BY_LENGTH = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return a dictionary of distinct words, plus each text as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    word_indices = RaggedArray.from_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(word_lists).to_numpy()
    )
    empty_positions = np.flatnonzero(
        word_indices.values == encoded.dictionary.index("").as_py()
    )
    offsets = word_indices.offsets - np.searchsorted(
        empty_positions, word_indices.offsets
    )
    return encoded.dictionary, RaggedArray(
        np.delete(word_indices.values, empty_positions), offsets
    )


def count_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct word indices and their term frequencies for each text encoded by ``split_words``."""
    pairs, counts = np.unique(texts.owners() << 32 | texts.values, return_counts=True)
    return (
        RaggedArray(
            pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        ),
        counts,
    )


class WordCache:
    """Encodes texts word by word, storing the token ids of short words in a fixed-size, direct-mapped cache.

    Each word hashes to one slot and evicts any existing entry. Slots store the word's bytes as the key, so a
    collision causes a cache miss but never returns incorrect ids.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], RaggedArray], vocabulary_size: int
    ) -> None:
        self._encode_words = encode_words
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (len(self._keys), _MAX_CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )
        self._counts = np.zeros(len(self._keys), np.uint8)

    def encode(self, texts: RaggedArray, cuts: np.ndarray) -> RaggedArray:
        """Encode UTF-8 ``texts`` as int32 token ids. ``cuts`` is a mask of the bytes that must start a new token."""
        boundaries = np.append(cuts, True)
        boundaries[texts.offsets] = True
        words = RaggedArray(texts.values, np.flatnonzero(boundaries))
        if not len(words):
            return RaggedArray(np.zeros(0, np.int32), texts.offsets)
        cached_ids, counts = map(
            np.concatenate, zip(*map(self._recall, words.parts(_LOOKUP_CHUNK_BYTES)))
        )

        miss_indices = np.flatnonzero(counts == 0)
        new_words = words.to_binary().take(miss_indices).dictionary_encode()
        new_ids = self._encode_words(new_words.dictionary.view(pa.string()))
        self._remember(RaggedArray.from_binary(new_words.dictionary), new_ids)
        miss_ids = RaggedArray.from_binary(
            new_ids.to_binary().take(new_words.indices), np.int32
        )

        cached_offsets = RaggedArray.from_lengths(cached_ids, counts).offsets
        first_word_indices = np.searchsorted(words.offsets, texts.offsets)
        ids = np.insert(
            cached_ids.astype(np.int32),
            cached_offsets[miss_indices].repeat(miss_ids.lengths),
            miss_ids.values,
        )
        return RaggedArray(
            ids,
            cached_offsets[first_word_indices]
            + miss_ids.offsets[np.searchsorted(miss_indices, first_word_indices)],
        )

    def _recall(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached token ids and the number of ids per word, which is 0 on a cache miss."""
        keys, slots = _compute_keys_and_slots(words)
        key_mismatches = (
            (self._keys.take(slots, axis=0) != keys).view(np.uint32).ravel()
        )
        counts = self._counts.take(slots) * (key_mismatches == 0)
        return (
            self._ids.take(ranges(slots * _MAX_CACHED_IDS, counts.astype(np.intp))),
            counts,
        )

    def _remember(self, words: RaggedArray, ids: RaggedArray) -> None:
        keys, slots = _compute_keys_and_slots(words)
        cacheable = np.flatnonzero(
            (words.lengths < _KEY_BYTES) & (ids.lengths <= _MAX_CACHED_IDS)
        )
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[selected],
            ids.lengths[selected],
        )
        self._ids[target_slots] = ids.values.take(
            ids.offsets[selected, None] + np.arange(_MAX_CACHED_IDS), mode="clip"
        )


def _compute_keys_and_slots(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and hash slot.

    Keys are the word's bytes padded with 0xFF, which never occurs in UTF-8. Only words with room for at least one
    padding byte are cached.
    """
    padded = np.append(words.values, np.zeros(_KEY_BYTES, np.uint8))
    sliding_windows = np.ndarray(len(words.values), f"V{_KEY_BYTES}", padded, strides=1)
    keys = (
        sliding_windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    )
    keys |= _PADDING_BY_LENGTH.take(words.lengths, axis=0, mode="clip")
    return keys, ((keys ^ keys >> 32) @ _HASH_FACTORS >> 64 - _SLOT_BITS).view(np.intp)
