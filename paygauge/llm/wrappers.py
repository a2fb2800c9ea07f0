"""Wrapper induction: infer union-free regular expressions over the token streams of a host's pages.

Each page starts as a wrapper that matches only itself. Two wrappers are aligned, and each mismatch generalizes the
result (Crescenzi, Mecca and Merialdo, VLDB 2001): differing text becomes a slot, a span missing from one side
becomes optional, and an optional span that repeats its neighbour becomes a repeated group. All traversals are
iterative, so pages may be nested to any depth.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

from paygauge.llm.html_tokens import Element, ElementKind, LabelledNode, combine_digests

# A host can have unboundedly many structures. Its wrapper keeps the nodes found on most pages plus the most frequent
# rare ones, capped in total and by terms per parent. Unmatched elements are classified from their own page, not dropped.
MAX_RARE_NODES = 1000
_MAX_TERMS = 64
# Within one page, a sequence of siblings longer than this is treated as a list.
_LIST_LENGTH = 32
_MAX_TANDEM_REPEAT_LENGTH = 6
_ALWAYS_REPEATABLE = (ElementKind.PROSE + "p", ElementKind.PROSE + "li")
_STORED_FIELDS = (
    "label",
    "anchor",
    "hinted",
    "count",
    "chars",
    "link_chars",
    "digest",
    "context",
)


@dataclass(slots=True, eq=False)
class Node(LabelledNode):
    """A wrapper element, with statistics summed over the ``count`` instances it has matched.

    ``digest`` becomes None when its text differs between pages, which makes a text node a slot. ``context`` becomes
    None when pages differ in the content of the nearest ancestor that has additional content or is an ``article``;
    this distinguishes distinct articles from duplicates. ``anchor`` becomes empty when element ids differ.
    """

    count: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    context: int | None = None
    terms: list[Term] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label[1:].partition(".")[0].partition(">")[0]

    @property
    def is_fixed(self) -> bool:
        """Whether this node's text is constant across different articles."""
        return self.digest is not None and self.context is None

    @property
    def is_landmark(self) -> bool:
        """Whether this node's id is part of the template, meaning it stayed constant while the text varied."""
        return bool(self.anchor) and self.digest is None

    @classmethod
    def of(cls, root_element: Element) -> Node:
        """Build a wrapper from one element, grouping runs of paragraphs or list items and long lists as repeats.

        All elements with the same label path share the context of the first.
        """
        root = cls._leaf(root_element, root_element.content_digest)
        visited: list[tuple[Element, Node, dict]] = [(root_element, root, {})]
        for element, node, contexts_by_label in visited:
            for child in element.children:
                inherits_context = (
                    child.content_digest == element.content_digest
                    and element.tag != "article"
                )
                parent_context = (
                    node.context if inherits_context else element.content_digest
                )
                context, child_contexts = contexts_by_label.setdefault(
                    child.label, (parent_context, {})
                )
                node.terms.append(
                    Term({child.label: (child_node := cls._leaf(child, context))})
                )
                visited.append((child, child_node, child_contexts))
        aligner = _TreeAligner(within_page=True)
        for _, node, _ in reversed(visited):
            if len(node.terms) > 1:
                node.terms = aligner.group_lists(node.terms)
        return root

    @classmethod
    def _leaf(cls, element: Element, context: int) -> Node:
        return cls(
            element.label,
            element.anchor,
            element.hinted,
            1,
            element.chars,
            element.link_chars,
            element.digest,
            context,
        )

    def absorb(self, other: Node) -> Node:
        """Generalize this node in place to also match whatever ``other`` matches. ``other`` must not be reused."""
        aligner = _TreeAligner(within_page=False)
        aligner.merge(self, other)
        aligner.finish()
        return self

    def children(self) -> list[Node]:
        return [node for term in self.terms for node in term.members.values()]

    def walk(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children()
        return nodes

    def match(self, elements: Sequence[Element]) -> Iterator[Node | None]:
        """Yield each child element's matching node, or None. An id or text match takes precedence over position."""
        position = 0
        for element in elements:
            candidates = [
                (
                    not _has_same_anchor(node, element),
                    node.digest != element.digest,
                    index < position,
                    index,
                )
                for index, term in enumerate(self.terms)
                if (node := term.members.get(element.label))
                if term.repeated or node.digest in (None, element.digest)
            ]
            if candidates:
                term = self.terms[index := min(candidates)[-1]]
                position = index + (not term.repeated)
            yield term.members[element.label] if candidates else None

    def pattern(self) -> str:
        """Render the wrapper as a human-readable expression, such as ``<ul>(<li>#slot</>)+</>``."""
        rendered: dict[Node, str] = {}
        for node in reversed(self.walk()):
            inner = "".join(
                term.pattern([rendered.pop(member) for member in term.members.values()])
                for term in node.terms
            )
            text = "#slot" if node.digest is None else "#fixed"
            rendered[node] = (
                text
                if node.kind == ElementKind.TEXT
                else f"<{node.label[1:].partition('>')[0]}>{inner}</>"
            )
        return rendered[self]

    def dumps(self) -> str:
        """Serialize the wrapper to JSON as a flat list of nodes whose terms reference their members by index."""
        node_indices = {node: index for index, node in enumerate(self._kept_nodes())}

        def serialize_terms(node: Node) -> Iterator[list[int]]:
            for term in node.terms:
                if member_indices := [
                    node_indices[member]
                    for member in term.members.values()
                    if member in node_indices
                ]:
                    yield [int(term.optional), int(term.repeated), *member_indices]

        rows = [
            [*[getattr(node, name) for name in _STORED_FIELDS], *serialize_terms(node)]
            for node in node_indices
        ]
        return json.dumps(rows, separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Node:
        rows = json.loads(text)
        nodes = [cls(*row[: len(_STORED_FIELDS)]) for row in rows]
        for node, row in zip(nodes, rows):
            for optional, repeated, *member_indices in row[len(_STORED_FIELDS) :]:
                members = {nodes[index].label: nodes[index] for index in member_indices}
                node.terms.append(Term(members, bool(optional), bool(repeated)))
        return nodes[0]

    def _kept_nodes(self) -> list[Node]:
        if len(nodes := self.walk()) <= MAX_RARE_NODES:
            return nodes
        tiebreaker = count()
        retained = []
        rare_budget = MAX_RARE_NODES
        frontier = [(0, next(tiebreaker), self)]
        while frontier and rare_budget:
            retained.append(node := heapq.heappop(frontier)[-1])
            rare_budget -= 2 * node.count <= self.count
            for child in node.children():
                heapq.heappush(frontier, (-child.count, next(tiebreaker), child))
        return retained


@dataclass(slots=True, eq=False)
class Term:
    """A single element, or a repeated group ``(a? b? ...)+`` of elements keyed by label."""

    members: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    def affinity(self, other: Term) -> int:
        """Return the alignment score: 0 for incompatible terms, 1 if compatible, 3 if they share an id or text."""
        score = 0
        for label in self.members.keys() & other.members.keys():
            node = self.members[label]
            other_node = other.members[label]
            if (
                _has_same_anchor(node, other_node)
                or node.digest == other_node.digest is not None
            ):
                return 3
            score |= not (node.is_landmark or other_node.is_landmark)
        return score

    def pattern(self, parts: Sequence[str]) -> str:
        body = parts[0] if len(parts) == 1 else "".join(f"({part})?" for part in parts)
        if self.repeated:
            return f"({body})*" if self.optional else f"({body})+"
        return f"({body})?" if self.optional else body


class _TreeAligner:
    """Merges nodes immediately and defers their children to a work queue. Within a page, text digests are combined."""

    def __init__(self, within_page: bool) -> None:
        self._within_page = within_page
        self._waiting: list[tuple[Node, list[Term]]] = []

    def merge(self, node: Node, other: Node) -> None:
        node.count += other.count
        node.chars += other.chars
        node.link_chars += other.link_chars
        node.hinted &= other.hinted
        if self._within_page:
            node.digest = combine_digests(node.digest, other.digest)
        elif node.digest != other.digest:
            node.digest = None
        if node.context != other.context:
            node.context = None
        if node.anchor != other.anchor:
            node.anchor = ""
        if node.terms or other.terms:
            self._waiting.append((node, other.terms))

    def finish(self) -> None:
        for node, other_terms in self._waiting:
            if len(other_terms) == len(node.terms) and all(
                map(_is_same_shape, node.terms, other_terms)
            ):
                for term, other_term in zip(node.terms, other_terms):
                    self._merge_terms(term, other_term)
            else:
                node.terms = _keep_most_frequent_terms(
                    self._resolve_repeats(self._align(node.terms, other_terms))
                )
        self._waiting = []

    def group_lists(self, siblings: list[Term]) -> list[Term]:
        """Collapse runs of paragraphs or list items and long lists among one page's siblings into repeated groups."""
        terms: list[Term] = []
        for term in siblings:
            (label,) = term.members
            if terms and label in _ALWAYS_REPEATABLE and label in terms[-1].members:
                self._fuse([terms[-1], term])
            else:
                terms.append(term)
        if len(terms) > _LIST_LENGTH:
            ((most_common_label, _),) = Counter(
                label for term in terms for label in term.members
            ).most_common(1)
            first, *_, last = [
                index
                for index, term in enumerate(terms)
                if most_common_label in term.members
            ] * 2
            terms[first : last + 1] = [self._fuse(terms[first : last + 1])]
        if len(terms) > _LIST_LENGTH:
            terms = [self._fuse(terms)]
        self.finish()
        return terms

    def _align(self, left: list[Term], right: list[Term]) -> list[Term]:
        """Merge the common subsequence with the highest total affinity and mark unmatched terms as optional."""
        affinities = [
            [left_term.affinity(right_term) for right_term in right]
            for left_term in left
        ]
        scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in reversed(range(len(left))):
            for j in reversed(range(len(right))):
                scores[i][j] = max(
                    scores[i + 1][j + 1] + affinities[i][j],
                    scores[i + 1][j],
                    scores[i][j + 1],
                )
        merged, i, j = [], 0, 0
        while i < len(left) or j < len(right):
            if (
                i < len(left)
                and j < len(right)
                and 0 < affinities[i][j] == scores[i][j] - scores[i + 1][j + 1]
            ):
                merged.append(self._merge_terms(left[i], right[j]))
                i, j = i + 1, j + 1
                continue
            from_left = j == len(right) or (
                i < len(left) and scores[i + 1][j] >= scores[i][j + 1]
            )
            merged.append(left[i] if from_left else right[j])
            merged[-1].optional = True
            i, j = i + from_left, j + (not from_left)
        return merged

    def _resolve_repeats(self, terms: list[Term]) -> list[Term]:
        while span := next(_find_repeat_spans(terms), None):
            terms[span] = [self._fuse(terms[span])]
        return terms

    def _fuse(self, terms: list[Term]) -> Term:
        group = terms[0]
        optional = all(term.optional for term in terms)
        for term in terms[1:]:
            self._merge_terms(group, term)
        group.optional, group.repeated = optional, True
        return group

    def _merge_terms(self, term: Term, other: Term) -> Term:
        for label, node in other.members.items():
            if (existing := term.members.setdefault(label, node)) is not node:
                self.merge(existing, node)
        term.optional |= other.optional
        term.repeated |= other.repeated
        return term


def _has_same_anchor(one: LabelledNode, other: LabelledNode) -> bool:
    return bool(one.anchor) and one.anchor == other.anchor


def _is_same_shape(one: Term, other: Term) -> bool:
    return one.members.keys() == other.members.keys() and one.affinity(other) > 0


def _find_repeat_spans(terms: list[Term]) -> Iterator[slice]:
    """Yield spans in which a mismatch is better explained as another iteration of a repeated group."""
    for start, first in enumerate(terms):
        for size in range(
            1, min(_MAX_TANDEM_REPEAT_LENGTH, (len(terms) - start) // 2) + 1
        ):
            halves = terms[start : start + size], terms[start + size : start + 2 * size]
            if all(map(Term.affinity, *halves)) and any(
                all(term.optional for term in half) for half in halves
            ):
                yield slice(start, start + 2 * size)
        for stop, last in enumerate(terms[start + 1 :], start + 2):
            if (first.repeated or last.repeated) and first.affinity(last):
                labels = first.members.keys() | last.members.keys()
                if all(
                    term.optional or term.members.keys() <= labels
                    for term in terms[start:stop]
                ):
                    yield slice(start, stop)


def _keep_most_frequent_terms(terms: list[Term]) -> list[Term]:
    if len(terms) <= _MAX_TERMS:
        return terms
    top_terms = set(
        heapq.nlargest(
            _MAX_TERMS,
            terms,
            key=lambda term: sum(node.count for node in term.members.values()),
        )
    )
    return [term for term in terms if term in top_terms]
