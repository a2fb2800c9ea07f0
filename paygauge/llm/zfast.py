"""A z-fast trie (Belazzougui, Boldi and Vigna, "Dynamic Z-Fast Tries", SPIRE 2010).

A sequence is represented by its concatenated *prefix hashes*, one per prefix. The trie is compacted, and each edge is
indexed by its *handle*: the prefix hash at the depth along that edge with the most trailing zeros. A fat binary search
over these depths finds where a sequence exits the trie in a number of probes logarithmic in its length.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

PREFIX_HASH_BYTES = 16


@dataclass(slots=True, eq=False)
class Edge:
    """A trie edge covering prefix lengths in ``(top, bottom]`` of the sequence whose prefix hashes are ``marks``."""

    marks: bytes
    top: int
    bottom: int
    parent: Edge | None


class ZFastTrie:
    def __init__(self) -> None:
        self.root = Edge(b"", 0, 0, None)
        self._by_handle: dict[bytes, Edge] = {}
        self._by_first_mark: dict[bytes, Edge] = {}

    def locate(self, prefix_hashes: bytes) -> tuple[Edge, int]:
        """Return the edge where a sequence exits the trie or ends, and the length of its longest matching prefix."""
        edge, length = self.root, len(prefix_hashes) // PREFIX_HASH_BYTES
        max_depth = length
        while edge.bottom < max_depth:
            depth = two_fattest(edge.bottom, max_depth)
            if matched_edge := self._by_handle.get(
                get_prefix_hash(prefix_hashes, depth)
            ):
                edge = matched_edge
            else:
                max_depth = depth - 1
        # The search ends on the exit edge, or on its parent if the sequence diverges above the handle.
        edge = self._by_first_mark.get(
            get_prefix_hash(prefix_hashes, edge.bottom + 1), edge
        )
        depths = range(edge.top + 1, min(edge.bottom, length) + 1)
        return edge, edge.top + bisect_left(
            depths,
            True,
            key=lambda d: get_prefix_hash(prefix_hashes, d)
            != get_prefix_hash(edge.marks, d),
        )

    def insert(self, prefix_hashes: bytes) -> Edge:
        """Insert a sequence and return the edge at whose ``bottom`` it ends, which stays valid after later inserts."""
        edge, match_length = self.locate(prefix_hashes)
        if match_length < edge.bottom:
            child = edge
            edge = self._register(Edge(edge.marks, edge.top, match_length, edge.parent))
            child.top, child.parent = match_length, edge
            self._register(child)
        length = len(prefix_hashes) // PREFIX_HASH_BYTES
        return (
            edge
            if match_length == length
            else self._register(Edge(prefix_hashes, match_length, length, edge))
        )

    def edges_upwards(self) -> list[Edge]:
        """Return all edges in bottom-up order, with children before their parents."""
        return sorted(self._by_handle.values(), key=lambda edge: -edge.bottom)

    def _register(self, edge: Edge) -> Edge:
        """Index an edge. The halves of a split edge overwrite its existing entries, so no deletion is needed."""
        self._by_handle[
            get_prefix_hash(edge.marks, two_fattest(edge.top, edge.bottom))
        ] = edge
        self._by_first_mark[get_prefix_hash(edge.marks, edge.top + 1)] = edge
        return edge


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


def get_prefix_hash(prefix_hashes: bytes, length: int) -> bytes:
    """Return the hash of the prefix of a positive ``length``, or empty bytes if the sequence is shorter."""
    return prefix_hashes[(length - 1) * PREFIX_HASH_BYTES : length * PREFIX_HASH_BYTES]
