"""Per-node features of a wrapper: the amount of variable text in each node and how it is structured."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from paygauge.llm.html_tokens import HEADINGS, ElementKind
from paygauge.llm.wrappers import Node

_BYLINE_CHARS = 40
_RECORD_TAGS = ("article", "div", "li")
_EMBEDDED_CONTENT_TAGS = ("blockquote", "figure", "pre", "table")


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node with features aggregated over all its instances.

    ``share`` is the number of instances per parent instance, and ``turns`` is that ratio for all siblings with its label.
    ``text`` counts candidate article characters, excluding template, boilerplate and link text.
    ``body`` is ``text`` without headlines, counting a list of records as one record. ``comments`` is the portion of
    ``text`` in records that look like user comments, and ``headings`` is the portion in headings.
    ``is_apart`` is true if neither the node nor its enclosing list is a sibling of a paragraph or the headline.
    """

    node: Node
    tag: str
    share: float = 1.0
    repeats: bool = False
    turns: float = 1.0
    may_lack: bool = False
    is_template: bool = False
    in_hinted: bool = False
    is_apart: bool = False
    text: int = 0
    body: float = 0.0
    comments: int = 0
    headings: int = 0
    has_headline: bool = False
    has_heading: bool = False
    has_article: bool = False
    has_prose: bool = False
    has_byline: bool = False
    is_exhibit: bool = False
    children: dict[Node, Slot] = field(default_factory=dict)

    @classmethod
    def of(cls, root: Node) -> Slot:
        slots = [cls(root, root.tag)]
        for parent in slots:
            slots += parent._add_children()
        for slot in reversed(slots):
            slot._sum_up()
        return slots[0]

    @property
    def typical_text(self) -> float:
        return self.text / self.node.count

    @property
    def is_peculiar(self) -> bool:
        """Whether the node occurs in only one of the host's articles, e.g. when each block has a unique class."""
        return self.share < 1 and self.node.digest is not None

    @property
    def is_paragraph_run(self) -> bool:
        return self.tag == "p" and self.turns > 1 and self.text > 0

    @property
    def is_comment_list(self) -> bool:
        return 0 < self.comments >= self.text - self.headings

    @property
    def recurs(self) -> bool:
        return self.repeats or self.turns > 1

    @property
    def is_record(self) -> bool:
        return (
            self.repeats and len(self.children) > 1 or self.recurs and self.has_byline
        )

    def _add_children(self) -> list[Slot]:
        """Create and return the child slots. An article identical on every page is a duplicate, not template text."""
        label_counts: Counter[str] = Counter()
        for node in self.node.children():
            label_counts[node.label] += node.count
        is_text_flow = self.node.kind == ElementKind.PROSE or any(
            node.tag in ("h1", "p") for node in self.node.children()
        )
        for term in self.node.terms:
            for label, node in term.members.items():
                share = node.count / self.node.count
                repeats = term.repeated and node.kind != ElementKind.HEADLINE
                child = Slot(
                    node,
                    node.tag,
                    share,
                    repeats,
                    label_counts[label] / self.node.count,
                )
                child.may_lack = term.optional or self.share < 1
                child.is_template = (
                    self.is_template or node.is_fixed
                ) and node.kind != ElementKind.ARTICLE
                child.in_hinted = (
                    self.node.hinted and self.node.kind != ElementKind.ARTICLE
                )
                child.is_apart = (
                    self.is_apart
                    if self.node.kind == ElementKind.LIST
                    else not is_text_flow
                )
                self.children[node] = child
        return list(self.children.values())

    def _sum_up(self) -> None:
        """Aggregate child features into this slot. Text under nodes the wrapper did not retain counts as variable."""
        node, children = self.node, self.children.values()
        if node.kind == ElementKind.FURNITURE:
            variable_headlines = (
                child.has_headline and child.node.digest is None for child in children
            )
            self.has_headline = self.tag == "header" and any(variable_headlines)
            return
        if not self.is_template:
            child_non_link_chars = sum(
                child.node.chars - child.node.link_chars for child in children
            )
            self.body = self.text = node.chars - node.link_chars - child_non_link_chars
        for child in children:
            self.text += child.text
            self.comments += child.comments
            self.headings += child.headings
            self.body += child.body / max(1, child.turns if child.is_record else 1)
            self.has_headline |= child.has_headline and child.share <= 1
            self.has_article |= child.has_article and not child.repeats
            self.has_heading |= child.has_heading
            self.has_prose |= child.has_prose
        self.has_article |= node.kind == ElementKind.ARTICLE and self.text > 0
        self.has_prose |= node.kind == ElementKind.PROSE
        self.is_exhibit = (
            self.tag in _EMBEDDED_CONTENT_TAGS
            or len(children) > 0
            and all(child.is_exhibit for child in children)
        )
        if self.tag in HEADINGS:
            self.has_heading, self.headings = True, self.text
        if node.kind == ElementKind.HEADLINE:
            self.has_headline, self.body = not self.is_template, 0
        if len(fields := list(children)) > 1 and not self.has_heading:
            self.has_byline = self._is_short(fields[0].node) or self._is_short(
                fields[-1].node
            )
        if self._looks_like_comment() or self._awaits_comments():
            self.comments, self.headings = self.text, 0

    def _looks_like_comment(self) -> bool:
        """Whether this looks like a user comment. Requires two signals, including repetition or a byline.

        Unhinted records among paragraphs are article content, such as list items, questions or listings.
        """
        if self.tag not in _RECORD_TAGS or self.has_headline:
            return False
        if (
            self.tag == "article"
            or self.node.hinted
            or self.in_hinted
            and len(self.children) > 1
        ):
            return self.recurs or self.has_byline
        has_caption = self.has_byline and list(self.children.values())[1].is_exhibit
        return (
            self.has_byline
            and not has_caption
            and self.repeats
            and self.may_lack
            and self.is_apart
        )

    def _awaits_comments(self) -> bool:
        """Whether this is a hinted container with a fixed heading, followed by paragraphs on only some pages."""
        if (
            not self.node.hinted
            or self.node.kind != ElementKind.BOX
            or len(self.children) != 2
            or self.has_headline
        ):
            return False
        (heading, entries), last_term = self.children.values(), self.node.terms[-1]
        has_fixed_heading = (
            heading.has_heading and heading.is_template and heading.share == 1
        )
        return (
            has_fixed_heading
            and entries.tag == "p"
            and last_term.optional
            and last_term.repeated
        )

    def _is_short(self, child: Node) -> bool:
        return child.chars <= min(_BYLINE_CHARS * child.count, self.node.chars / 2)
