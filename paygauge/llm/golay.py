"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords and decodes to it. A word one bit
away decodes to a codeword within 4 bits of the first word, and there are only one or six such codewords. A fingerprint
is split into three segments of two halves each. If two fingerprints differ in at most 3 bits, some segment differs in
at most one bit while two halves of the other segments match exactly. A key concatenates those halves with a nearby
codeword of the segment. This gives about 32 bits, so few unrelated fingerprints collide even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np

MAX_DISTANCE = 5

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_INDEX_MASK = (1 << _INDEX_BITS) - 1
_MAX_NEARBY_CODEWORDS = 6
# The (bit offset, width) of each half, and the halves that make up each segment.
_HALVES = ((0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10))
_SEGMENTS = ((0, 1), (2, 3), (4, 5))
# Key layout, from the least significant bit: codeword index, at most two segments, table index.
_TABLE_SHIFT = _INDEX_BITS + 2 * _WORD_BITS


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within 4 bits of each word, nearest first and padded with -1.

    The code is cyclic, so any 12 adjacent bits identify a codeword; the lowest 12 are used as its index.
    """
    errors = _errors_by_syndrome()[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) & _INDEX_MASK)


class FuzzyKeys:
    """Keys that put any two fingerprints within ``max_distance`` bits together in a primary bucket of one of them.

    Every pattern of differing bits is covered by at least one hash table. In each table, a fingerprint's primary
    bucket is that of its nearest codeword, and it also probes the buckets of its other nearby codewords. Two similar
    fingerprints would probe each other's buckets, so only larger keys are probed. Beyond 3 bits no half is
    guaranteed to match exactly, and a key is just a codeword.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"expected a distance of 0 to {MAX_DISTANCE} bits, not {max_distance}"
            )
        self.max_distance = max_distance
        self._tables = _select_covering_layouts(max_distance)

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each table's entries as arrays of bucket keys, fingerprints and primary-bucket flags."""
        codewords_by_segment = {
            segment: nearby_codewords(_extract_bits(fingerprints, segment))
            for segment in _SEGMENTS
        }
        for table_index, layout in enumerate(self._tables):
            indices = codewords_by_segment[layout.decoded]
            rows, cols = np.nonzero(indices >= indices[:, :1])
            prefixes = (
                table_index << _TABLE_SHIFT
                | _extract_bits(fingerprints, layout.exact) << _INDEX_BITS
            )
            yield prefixes[rows] | indices[rows, cols], fingerprints[rows], cols == 0

    def is_first_meeting(self, keys: np.ndarray, diff_masks: np.ndarray) -> np.ndarray:
        """Check whether each candidate pair's key belongs to the first table that covers its differing bits."""
        error_counts = np.array(
            [
                np.bitwise_count(_extract_bits(diff_masks, (half,)))
                for half in range(len(_HALVES))
            ]
        )
        return (
            np.argmax(
                [layout.tolerates(error_counts) for layout in self._tables], axis=0
            )
            == keys >> _TABLE_SHIFT
        )


class _KeyLayout(NamedTuple):
    """Key layout of one hash table: the segment decoded to a codeword, and the halves that must match exactly."""

    decoded: tuple[int, ...]
    exact: tuple[int, ...]

    def tolerates(self, error_counts: np.ndarray) -> np.ndarray:
        """Check whether a collision is guaranteed. Each column of ``error_counts`` counts differing bits per half."""
        return (error_counts[list(self.decoded)].sum(axis=0) <= 1) & ~error_counts[
            list(self.exact)
        ].any(axis=0)


def _select_covering_layouts(distance: int) -> list[_KeyLayout]:
    """Select a few layouts, with the longest possible keys, that cover every pattern of ``distance`` differing bits."""
    halves = range(len(_HALVES))
    patterns = list(combinations_with_replacement(halves, distance))
    error_counts = np.array(
        [[pattern.count(half) for pattern in patterns] for half in halves]
    )
    for num_exact_halves in reversed(range(len(_HALVES) - 1)):
        layouts = [
            _KeyLayout(segment, exact)
            for segment in _SEGMENTS
            for exact in combinations(
                (half for half in halves if half not in segment), num_exact_halves
            )
        ]
        coverage = np.array([layout.tolerates(error_counts) for layout in layouts])
        if coverage.any(axis=0).all():
            break
    is_required = np.ones(len(layouts), bool)
    for index in range(len(layouts)):
        # Keep a layout only if it covers a pattern that no other remaining layout covers.
        is_required[index] = (
            coverage[is_required].sum(axis=0) == coverage[index]
        ).any()
    return [layouts[index] for index in np.flatnonzero(is_required)]


def _extract_bits(fingerprints: np.ndarray, halves: tuple[int, ...]) -> np.ndarray:
    """Extract and concatenate the given halves of each fingerprint."""
    bits = np.zeros_like(fingerprints)
    for offset, width in (_HALVES[half] for half in halves):
        bits = bits << width | (fingerprints >> offset) & ((1 << width) - 1)
    return bits


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of at most 4 bits, lowest Hamming weight first."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = [sum(1 << bit for bit in bits) for bits in bit_positions]
    errors = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    pattern_counts = [0] * len(errors)
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns)).tolist()):
        errors[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return errors
