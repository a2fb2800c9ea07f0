"""Extract a page's article text using the wrapper induced for its host.

The page supplies the blocks and their order. Each block is classified using the wrapper's statistics over all pages of
the host: text variability, typical length, link density and repetition. Class names and ids only act as tie-breakers
when those statistics already suggest that a block is boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from paygauge.llm.html_tokens import HEADINGS, Element, ElementKind
from paygauge.llm.slots import Slot
from paygauge.llm.wrappers import Node

_MENU_LINK_SHARE = 0.7
_MIN_SIGNIFICANT_SHARE = 0.1
# Bare text shorter than this is not a paragraph, however short the article's own paragraphs are.
_FRAGMENT_CHARS = 80
_CONTAINER_KINDS = (ElementKind.BOX, ElementKind.ARTICLE)
_TEXT_FLOW_KINDS = (ElementKind.PROSE, ElementKind.LIST, ElementKind.TEXT)
_NOTICE_TAGS = ("div", "p", "section")
_TABLE_PARTS = ("tbody", "td", "tfoot", "thead", "tr")


class ArticleExtractor:
    """Extracts the region with the most non-template, non-link text.

    Within the region, only the following are dropped: page furniture, link lists, notices shared by most articles,
    hinted fragments much shorter than a paragraph, and comment records after the last paragraph. A notice in a bare
    paragraph adjacent to the article's paragraphs is treated as article text.
    """

    def __init__(self, wrapper: Node) -> None:
        self._root = Slot.of(wrapper)

    def read(self, page: Element) -> list[str]:
        """Return the article's text blocks in page order.

        If the varying text is comparatively short and has no heading, the pages are duplicates of one article with
        different surroundings. Shared text then does not indicate a template, so fall back to a single-page wrapper.
        """
        lines = _extract_article_lines(_Block(page, self._root))
        if (
            self._root.node.count > 1
            and not any(line.heading for line in lines)
            and (page.holds_headline or not lines)
        ):
            fallback = _extract_article_lines(_Block(page, Slot.of(Node.of(page))))
            if (
                not lines
                or any(line.heading == "h1" for line in fallback)
                and _count_chars(fallback) > 2 * _count_chars(lines)
            ):
                lines = fallback
        return [line.text for line in lines]


@dataclass(slots=True, eq=False)
class _Block:
    element: Element
    slot: Slot

    def children(self) -> list[_Block]:
        """Return the child blocks. An element with no match in the wrapper gets a wrapper built from itself."""
        elements = self.element.children
        slots = self.slot.children
        matched = zip(elements, self.slot.node.match(elements))
        return [
            _Block(
                child,
                slots[node] if node else replace(Slot.of(Node.of(child)), share=0),
            )
            for child, node in matched
        ]


class _Line(NamedTuple):
    text: str
    heading: str
    in_comments: bool
    is_template: bool


def _extract_article_lines(page: _Block) -> list[_Line]:
    region = _find_content_region(page)
    return _remove_comments(
        list(_iter_content_lines(region, _avg_paragraph_chars(region)))
    )


def _find_content_region(block: _Block) -> list[_Block]:
    """Descend into the body while it is a single container, collecting the title blocks that precede it."""
    intro: list[_Block] = []
    while True:
        children = _remove_teasers(block.children())
        candidates = [child for child in children if child.slot.text]
        if block.element.tag == "article" or not candidates:
            return intro + children * bool(block.slot.text)
        body, titles = _select_body_candidate(candidates), [
            child for child in children if _is_title(child.slot)
        ]
        if intro and not titles and body.element.kind in _TEXT_FLOW_KINDS:
            return intro + children
        separate_title = body not in titles and bool(intro or titles)
        siblings = [
            child
            for child in candidates
            if child is not body
            and _is_body_continuation(child.slot, body.slot, separate_title)
        ]
        if not _contains_all_text(body, siblings, separate_title):
            included = {body, *siblings, *(titles if separate_title else ())}
            indices = [i for i, child in enumerate(children) if child in included]
            return intro + children[indices[0] : indices[-1] + 1]
        if body not in titles:
            intro += _find_title_and_lead(children[: children.index(body)])
        block = body


def _remove_teasers(siblings: list[_Block]) -> list[_Block]:
    """If one article contains the headline, drop sibling articles that start with a link: they are teasers."""

    def is_teaser(element: Element) -> bool:
        if element.tag != "article" or element.holds_headline:
            return False
        return (
            element.children[0].link_chars
            > _MENU_LINK_SHARE * element.children[0].chars
        )

    if any(
        block.element.tag == "article" and block.element.holds_headline
        for block in siblings
    ):
        return [block for block in siblings if not is_teaser(block.element)]
    return siblings


def _find_title_and_lead(before_body: Sequence[_Block]) -> Iterator[_Block]:
    """Yield the title and lead. Prose between title and body may also be a sidebar, so its class or id breaks the tie."""
    follows_title = False
    for block in before_body:
        slot = block.slot
        if _is_title(slot) or slot.headings == slot.text > 0:
            follows_title = True
            yield block
        elif (
            follows_title
            and slot.text
            and slot.has_prose
            and not (slot.node.hinted or slot.node.is_landmark)
        ):
            yield block


def _contains_all_text(
    body: _Block, siblings: Sequence[_Block], separate_title: bool
) -> bool:
    """Return whether the body is a single container whose siblings hold at most a few lines of boilerplate."""
    if body.element.kind not in _CONTAINER_KINDS or any(
        child.slot is body.slot for child in siblings
    ):
        return False
    if separate_title and any(
        child.element.label == body.element.label for child in siblings
    ):
        return False
    tolerance = (
        0
        if separate_title or body.element.tag == "section"
        else _MIN_SIGNIFICANT_SHARE * body.slot.typical_text
    )
    return (
        body.slot.has_article
        or sum(child.slot.body / child.slot.node.count for child in siblings)
        <= tolerance
    )


def _select_body_candidate(candidates: Sequence[_Block]) -> _Block:
    """Prefer a block marked as an article, then the highest text weight; a headline doubles it and a hint halves it."""
    slot_counts = Counter(block.slot for block in candidates)
    weights = {
        slot: slot.body / slot.node.count * (1 if slot.is_record else count)
        for slot, count in slot_counts.items()
    }
    min_weight = _MIN_SIGNIFICANT_SHARE * max(weights.values())
    headline_weight = max(weights[slot] * slot.has_headline for slot in slot_counts)

    def rank_key(block: _Block) -> tuple[bool, bool, float]:
        slot, weight = block.slot, weights[block.slot]
        is_article = slot.has_article and (
            slot.has_headline
            or weight > max(min_weight, headline_weight)
            and not slot.recurs
        )
        is_comments = slot.is_comment_list and headline_weight > min_weight
        return (
            not is_comments,
            is_article,
            weight * (1 + slot.has_headline) / (1 + slot.node.hinted),
        )

    return max(candidates, key=rank_key)


def _is_title(slot: Slot) -> bool:
    """Return whether the slot holds the title. A hinted block may hold the site name, so it must vary or be an ``h1``."""
    return slot.has_headline and (
        slot.node.digest is None or not slot.node.hinted or slot.tag == "h1"
    )


def _is_body_continuation(sibling: Slot, body: Slot, separate_title: bool) -> bool:
    """Return whether a sibling continues the body: prose, a section or exhibit next to prose, or a similar container."""
    if sibling.node.kind in _TEXT_FLOW_KINDS or sibling is body:
        return True
    if sibling.is_comment_list:
        return (
            separate_title
            and body.is_comment_list
            and sibling.node.label == body.node.label
        )
    if (sibling.tag == "section" or sibling.is_exhibit) and (
        body.node.kind in _TEXT_FLOW_KINDS or body.tag == "section"
    ):
        return True
    if separate_title and any(
        child.is_paragraph_run for child in sibling.children.values()
    ):
        return True
    if sibling.is_peculiar and body.is_peculiar and not body.has_headline:
        return sibling.tag == body.tag
    return sibling.node.label == body.node.label and not body.node.is_landmark


def _iter_content_lines(
    region: Sequence[_Block], paragraph_chars: float
) -> Iterator[_Line]:
    """Yield non-boilerplate lines. Filtering stops at the first non-container: paragraphs, lists and quotes stay whole."""
    stack = [(block, False, "", False) for block in reversed(region)]
    while stack:
        block, keep_whole, heading, in_comments = stack.pop()
        element, slot = block.element, block.slot
        if element.kind == ElementKind.TEXT:
            yield _Line(element.text, heading, in_comments, slot.is_template)
        elif element.kind == ElementKind.FURNITURE:
            children = block.children() if slot.has_headline else []
            stack += [
                (child, keep_whole, heading, in_comments)
                for child in reversed(children)
                if child.slot.has_headline
            ]
        elif (
            keep_whole
            or slot.has_headline
            or not _is_boilerplate(block, paragraph_chars)
        ):
            state = keep_whole or element.kind not in _CONTAINER_KINDS, (
                element.tag if element.tag in HEADINGS else heading
            )
            in_comments |= slot.is_comment_list
            for child in reversed(block.children()):
                stack.append(
                    (
                        child,
                        *state,
                        in_comments
                        or slot.comments > 0
                        and child.element.tag in HEADINGS,
                    )
                )


def _is_boilerplate(block: _Block, paragraph_chars: float) -> bool:
    return (
        _is_menu(block)
        or _is_notice(block.slot)
        or _is_short_fragment(block, paragraph_chars)
    )


def _is_menu(block: _Block) -> bool:
    """Detect menus by link density. Members of a repeated group can differ, so each is measured separately. A table is
    measured as a whole, and an article header by its children, since a title often links to its own page.
    """
    if (
        block.slot.tag in _TABLE_PARTS
        or block.slot.tag == "header"
        and block.slot.has_heading
    ):
        return False
    stats = block.element if block.slot.repeats else block.slot.node
    max_link_share = _MENU_LINK_SHARE / (1 + block.element.hinted)
    return (
        stats.kind in (ElementKind.BOX, ElementKind.LIST)
        and stats.link_chars > max_link_share * stats.chars
    )


def _is_notice(slot: Slot) -> bool:
    return (
        slot.is_template
        and not slot.text
        and slot.tag in _NOTICE_TAGS
        and (slot.share > 0.5 or slot.node.hinted)
    )


def _is_short_fragment(block: _Block, paragraph_chars: float) -> bool:
    slot = block.slot
    if (
        not block.element.hinted
        or slot.tag not in ("div", "ol", "ul")
        or slot.has_heading
        or slot.is_comment_list
    ):
        return False
    return slot.typical_text < max(
        paragraph_chars / 2,
        0 if slot.has_prose else _FRAGMENT_CHARS * bool(paragraph_chars),
    )


def _avg_paragraph_chars(region: Sequence[_Block]) -> float:
    """Return the region's average paragraph length across all pages of the host."""
    slots = list({block.slot: None for block in region})
    for slot in slots:
        slots += (child for child in slot.children.values() if child.text)
    paragraphs = [slot for slot in slots if slot.tag == "p" and slot.text]
    return sum(slot.text for slot in paragraphs) / max(
        1, sum(slot.node.count for slot in paragraphs)
    )


def _remove_comments(lines: list[_Line]) -> list[_Line]:
    """Drop trailing comment records and their headings, but only if the body is long enough to be an article."""
    body_indices = [
        i for i, line in enumerate(lines) if not line.heading and not line.in_comments
    ]
    if not body_indices:
        return lines
    article = lines[: body_indices[-1] + 1]
    tail = lines[body_indices[-1] + 1 :]
    if not any(line.in_comments for line in tail):
        return article + [line for line in tail if not line.is_template]
    is_long_enough = 2 * _count_chars([lines[i] for i in body_indices]) >= min(
        _FRAGMENT_CHARS, _count_chars(tail) / len(tail)
    )
    return article if is_long_enough else lines


def _count_chars(lines: Sequence[_Line]) -> int:
    return sum(len(line.text) for line in lines)
