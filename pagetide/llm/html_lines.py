"""Parse a page into lines, one per block of text, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that can contain a whole article, and the block elements that make up its body.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

# Tags, ARIA roles and class or id tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
# These prefixes indicate a state or topic ("has-sidebar", "tag-social"), not the element's purpose.
_STATE_NAMES = frozenset("category has no tag with".split())
# Combined with one of these tokens, "header" refers to the article's own header.
_ARTICLE_NAMES = frozenset("article entry post story".split())

_BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("address br details fieldset hr summary table th tr".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Inline formatting is part of normal prose, so these tags are excluded from the tag count.
_EMPHASIS_TAGS = frozenset("abbr b cite code em i mark q s strong sub sup u".split())
# Maps a start tag to the open elements that it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    tag: group
    for group in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    is_furniture: bool
    is_unread: bool
    start: int
    end: int = 0


@dataclass(slots=True)
class Line:
    """A block's text, its link character count, and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


def parse_page_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its block elements in document order, starting with the root element."""
    parser = _LineParser()
    # The parser fails on character references with thousands of digits. Truncate them to eight digits,
    # which is still outside the Unicode range and decodes the same way.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", None, is_furniture=False, is_unread=False, start=0)
        self.lines: list[Line] = []
        self.blocks = [root]
        self._block = root
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        attributes = dict(attrs)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _is_boilerplate_element(tag, attributes)
        )
        is_skipped = (
            self._open[-1].is_unread
            or tag in _SKIPPED_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
            or (bool(attributes) and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS and not is_skipped:
            self._end_line()
        self._tags += tag not in _EMPHASIS_TAGS
        if tag in _VOID_TAGS:
            return
        self._open.append(
            Element(tag, self._block, is_boilerplate, is_skipped, len(self.lines))
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._block = self._open[-1]
            self.blocks.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += tag not in _EMPHASIS_TAGS
        if self._open_tags[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` as a comment, as browsers do. The inherited method fails on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_through("")

    def _end_implied(self, tag: str) -> None:
        if self._block.tag == "p":
            self._close_through("p")
        if tag == "tr":
            self._end_implied("td")
        if self._block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close_through(self._block.tag)

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._block:
                if not element.is_unread:
                    self._end_line()
                element.end, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._tags, self._block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_boilerplate_element(tag: str, attributes: dict[str, str | None]) -> bool:
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    # On these tags, class and id describe the topic, page layout or styling, not the element's purpose.
    if tag in HEADING_TAGS or tag in ("html", "body", "main", "a", "span", "code"):
        return False
    return any(
        map(
            _is_boilerplate_name,
            f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split(),
        )
    )


def _is_boilerplate_name(name: str) -> bool:
    tokens = [token.lower() for token in _NAME_PART.findall(name)]
    boilerplate_tokens = _BOILERPLATE_NAMES.intersection(tokens)
    if boilerplate_tokens == {"header"} and _ARTICLE_NAMES.intersection(tokens):
        return False
    return bool(boilerplate_tokens) and tokens[0] not in _STATE_NAMES


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
