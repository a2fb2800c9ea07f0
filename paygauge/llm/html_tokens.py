"""Parse HTML into a well-formed tree of block elements and text runs. Inline markup is flattened into the runs."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from enum import StrEnum
from functools import lru_cache
from html import unescape


class ElementKind(StrEnum):
    """Element category, based on its own tag. ``BOX`` is a generic container and ``FURNITURE`` is boilerplate."""

    TEXT = "t"
    PROSE = "p"
    LIST = "l"
    HEADLINE = "h"
    ARTICLE = "a"
    BOX = "b"
    FURNITURE = "f"


# Tags grouped by content type.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TAGS_BY_KIND = {
    ElementKind.HEADLINE: "h1",
    ElementKind.PROSE: "blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 li p pre summary th",
    ElementKind.LIST: "ol ul",
    ElementKind.ARTICLE: "article main",
    ElementKind.BOX: "address center details div fieldset hgroup section table tbody td tfoot thead tr",
    ElementKind.FURNITURE: "aside dialog footer form header menu nav",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# ARIA roles equivalent to the article and boilerplate tags.
_KIND_BY_ROLE = dict.fromkeys(["article", "main"], ElementKind.ARTICLE) | dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split(),
    ElementKind.FURNITURE,
)
# Words in a class or id that suggest boilerplate. A hint alone never removes a block.
_BOILERPLATE_HINT_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words in a class or id that mark a header as part of the article.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Every alternative consumes unterminated markup to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|[!?][^>]*+>?"
    r"|(?i:(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*+>|\Z))"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_LONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*+")
_DIGITS = b"0123456789"
_MAX_NAME_LENGTH = 40


@dataclass(slots=True, eq=False)
class LabelledNode:
    """A node labelled by kind, tag and ``.class``. A container without a class uses ``>`` and its first child's tag.

    ``anchor`` is the id attribute, which is excluded from the label because it may vary between pages. ``hinted`` is
    true if a class or the id contains a boilerplate hint such as "advert".
    """

    label: str
    anchor: str = ""
    hinted: bool = False

    @property
    def kind(self) -> str:
        return self.label[0]


@dataclass(slots=True, eq=False)
class Element(LabelledNode):
    """A block element or text run. ``digest`` and the character counts cover all text in its subtree.

    ``content_digest`` excludes content that may vary between duplicate pages: boilerplate, digits and link-only runs.
    """

    tag: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    content_digest: int = 0
    holds_headline: bool = False
    children: list[Element] = field(default_factory=list)


def combine_digests(first: int, second: int) -> int:
    return (first * 31 + second) & 0xFFFFFFFF


def parse_page(html: str) -> Element:
    """Parse a page into a tree of the elements that contain text. Malformed markup is repaired without raising."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, raw_attributes = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), raw_attributes)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element(ElementKind.BOX.value)]
        # Stack depths of the open elements by tag, and of the open article elements.
        self._levels: defaultdict[str, list[int]] = defaultdict(lambda: [0])
        self._article_levels: list[int] = []
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The open link's parent element, and its child count when the link started.
        self._link_start: tuple[Element, int] | None = None
        self._unread_tag = ""
        self._unread_depth = 0
        self._unread_level = 0

    def add_text(self, raw_text: str) -> None:
        if not self._unread_depth:
            self._run.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += len(self._run[-1]) * self._in_link

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._open_block(tag, raw_attributes)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_run()
        elif self._unread_depth:
            self._unread_depth += tag == self._unread_tag
        elif (
            tag in _IGNORED_TAGS or tag not in _VOID_TAGS and _is_hidden(raw_attributes)
        ) and not raw_attributes.endswith("/"):
            self._unread_tag, self._unread_depth, self._unread_level = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a":
            self._in_link = _is_navigation_link(
                raw_attributes, self._open[-1].tag in HEADINGS
            )
            self._link_start = (
                (self._open[-1], len(self._open[-1].children))
                if self._in_link
                else None
            )

    def close(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_run()
            self._close_nearest(HEADINGS if tag in HEADINGS else {tag}, set())
        elif self._unread_depth:
            self._unread_depth -= tag == self._unread_tag
        elif tag == "a":
            self._close_link()

    def finish(self) -> Element:
        self._end_run()
        self._close_from(1)
        root = element = self._open[0]
        path = [root]
        # A form or unclosed tag may wrap the whole page; an element with the headline and most text is not boilerplate.
        while element := next(
            (child for child in element.children if 2 * child.chars > root.chars), None
        ):
            if (
                element.kind == ElementKind.FURNITURE
                and element.holds_headline
                and element.tag != "header"
            ):
                element.label = (
                    ElementKind.ARTICLE
                    if _KIND_BY_TAG[element.tag] == ElementKind.ARTICLE
                    else ElementKind.BOX
                ) + element.label[1:]
            path.append(element)
        for element in reversed(path):
            element.content_digest = 0
            for child in element.children:
                _update_content_digest(element, child)
        return root

    def _open_block(self, tag: str, raw_attributes: str) -> None:
        self._end_run()
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        element = Element(
            *_classify_start_tag(tag, raw_attributes, bool(self._article_levels)), tag
        )
        if element.kind == ElementKind.ARTICLE:
            self._article_levels.append(len(self._open))
        self._levels[tag].append(len(self._open))
        self._open.append(element)

    def _close_link(self) -> None:
        """Count enclosed blocks as link text only at the end tag, so an unclosed link cannot mark the whole article."""
        if self._link_start and (parent := self._open[-1]) is self._link_start[0]:
            new_children = parent.children[self._link_start[1] :]
            linked_elements = [
                block
                for block in new_children
                if block.children and not block.holds_headline
            ]
            parent.link_chars += sum(
                block.chars - block.link_chars for block in linked_elements
            )
            for element in linked_elements:
                element.link_chars = element.chars
                linked_elements += element.children
        self._in_link, self._link_start = False, None

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        level = max([self._levels[tag][-1] for tag in tags])
        if level and not any(self._levels[tag][-1] > level for tag in boundary_tags):
            self._close_from(level)

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            element = self._open.pop()
            self._levels[element.tag].pop()
            if element.kind == ElementKind.ARTICLE:
                self._article_levels.pop()
            if element.children:
                # Distinguish containers without a class by their first child's tag.
                if element.label == ElementKind.BOX + element.tag:
                    element.label += f">{element.children[0].tag}"
                element.holds_headline |= element.tag in ("h1", "main")
                self._attach(element)
        if level < self._unread_level:
            self._unread_depth = 0

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                run = Element(ElementKind.TEXT.value, text=text, chars=len(text))
                text_bytes = text.encode()
                run.link_chars, run.digest = min(
                    self._link_chars, len(text)
                ), zlib.crc32(text_bytes)
                if run.link_chars < len(text):
                    run.content_digest = zlib.crc32(text_bytes.translate(None, _DIGITS))
                self._attach(run)
                self._in_link = False
            self._run, self._link_chars = [], 0

    def _attach(self, element: Element) -> None:
        parent = self._open[-1]
        parent.children.append(element)
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.digest = combine_digests(parent.digest, element.digest)
        _update_content_digest(parent, element)
        parent.holds_headline |= element.holds_headline


def _update_content_digest(parent: Element, child: Element) -> None:
    if child.content_digest and child.kind != ElementKind.FURNITURE:
        parent.content_digest = combine_digests(
            parent.content_digest, child.content_digest
        )


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def _is_hidden(source: str) -> bool:
    if "hidden" not in source and "none" not in source:
        return False
    attributes = _parse_attributes(source)
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _is_navigation_link(source: str, in_heading: bool) -> bool:
    """Check whether an ``<a>`` tag is a navigation link. Named anchors and same-page links in headings do not count."""
    if "href" in source and not (in_heading and "#" in source):
        return True
    attributes = _parse_attributes(source)
    if "href" in attributes:
        return not (
            in_heading
            and attributes["href"].startswith("#")
            and attributes["href"] != "#"
        )
    return not attributes.keys() & {"id", "name"}


def _normalize_name(name: str) -> str:
    """Strip serial numbers from a class or id, and replace it with its checksum if it is still too long."""
    name = _SERIAL_NUMBER.sub("", name)
    return name if len(name) <= _MAX_NAME_LENGTH else f"{zlib.crc32(name.encode()):x}"


@lru_cache(maxsize=4096)
def _classify_start_tag(
    tag: str, source: str, in_article: bool
) -> tuple[str, str, bool]:
    """Return the ``LabelledNode`` fields for a start tag. An article's own header is not treated as boilerplate."""
    attributes = _parse_attributes(source)
    classes = attributes.get("class", "").split()
    element_id = attributes.get("id", "")
    words = {word.lower() for word in _WORD.findall(" ".join([*classes, element_id]))}
    kind = _KIND_BY_ROLE.get(attributes.get("role"), _KIND_BY_TAG[tag])
    if in_article or words & _ARTICLE_WORDS:
        words.discard("header")
        kind = ElementKind.BOX if tag == "header" else kind
    if _is_hidden(source):
        kind = ElementKind.FURNITURE
    label = kind + tag + (f".{_normalize_name(classes[0])}" if classes else "")
    return label, _normalize_name(element_id), bool(words & _BOILERPLATE_HINT_WORDS)
