"""Parse an HTML page into text fragments, recording the fragment range and hash of each element's subtree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# HTML element categories: void, inline, non-rendered and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_NON_RENDERED_TAGS = frozenset("script style noscript template svg".split())
_BOILERPLATE_TAGS = (
    frozenset(
        "head title nav aside footer menu dialog iframe button select textarea".split()
    )
    | _NON_RENDERED_TAGS
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
# Class or id keywords that indicate menus, headers, footers, sidebars, notices, adverts and reader comments.
_BOILERPLATE_HINTS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar widget related share social "
    "cookie cookies consent notice banner popup modal newsletter subscribe ad ads advert advertisement sponsor "
    "sponsored promo comment comments replies".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_RATIO = 0.8


@dataclass(slots=True)
class Element:
    """An HTML element whose subtree spans the page's text fragments from `start` to `stop` (exclusive).

    `digest` hashes the subtree's tags and text but not its attributes, so a menu still matches across pages when it
    highlights the current page or its links contain session ids.
    """

    tag: str
    attributes: dict[str, str | None]
    start: int
    block_depth: int
    stop: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_title: bool = False
    content: list[str] = field(default_factory=list)


class Page(HTMLParser):
    """A leniently parsed HTML page: unmatched end tags are ignored, and unclosed elements close with their parent."""

    def __init__(self, html: str):
        super().__init__()
        self._pieces: list[str] = []
        self._elements: list[Element] = []
        self._root = Element("", {}, start=0, block_depth=0)
        self._open = [self._root]
        self._open_tags = Counter()
        self.feed(html)
        self.close()
        self._end_from(1)

    def subtrees(self) -> set[int]:
        """Return the subtree hashes of all block elements that contain text."""
        return {element.digest for element in self._blocks()}

    def main_text(
        self,
        template_hashes: Collection[int] = (),
        site_wide_hashes: Collection[int] = (),
    ) -> str:
        """Return the article text without boilerplate, falling back to the main element and then the whole page.

        Subtrees in `template_hashes` are removed only outside a marked-up article; those in `site_wide_hashes` are
        also removed inside it.
        """
        site_wide_blocks = [
            element for element in self._blocks() if element.digest in site_wide_hashes
        ]
        drop_mask = self._covered(
            [*site_wide_blocks, *filter(self._is_furniture, self._elements)]
        )
        candidates = [
            element
            for element in self._elements
            if element.chars and not drop_mask[element.start]
        ]
        articles = [
            element for element in candidates if element.tag == "article"
        ] or list(filter(_is_main_content, candidates))
        if articles:
            keep_mask = self._covered(articles)
        else:
            boilerplate = [
                element
                for element in self._blocks()
                if element.digest in template_hashes or _is_header_or_link_list(element)
            ]
            keep_mask = [not depth for depth in self._covered(boilerplate)]
        fragments = (
            fragment
            for fragment, keep, drop in zip(self._pieces, keep_mask, drop_mask)
            if keep and not drop
        )
        return " ".join("".join(fragments).split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_TAGS:
            self.handle_endtag("head")
        is_block = tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag == "p" or block.tag in tags_to_close:
                self._end_from(block.block_depth)
            self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            block_depth = len(self._open) if is_block else self._open[-1].block_depth
            self._open.append(Element(tag, dict(attrs), len(self._pieces), block_depth))
            self._open_tags[tag] += 1
            self._pieces.append(" " if is_block else "")

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = next(
                depth
                for depth in reversed(range(len(self._open)))
                if self._open[depth].tag == tag
            )
            if tag in _INLINE_TAGS and depth < self._open[-1].block_depth:
                # An inline end tag must not close a nested block, so keep the element open under a placeholder tag.
                self._open_tags[tag] -= 1
                self._open[depth].tag = "wbr"
                self._open_tags["wbr"] += 1
            else:
                self._end_from(depth)
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.tag not in _NON_RENDERED_TAGS:
            self._pieces.append(data)
            if text := " ".join(data.split()):
                parent.content.append(text)
                parent.chars += len(text)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            parent = self._open[-1]
            self._open_tags[element.tag] -= 1
            element.stop = len(self._pieces)
            element.digest = (
                xxh3_64_intdigest("\0".join([element.tag, *element.content]).encode())
                >> 1
            )
            element.content.clear()
            if element.tag == "a":
                element.links, element.link_chars = 1, element.chars
            if element.chars:
                parent.content.append(str(element.digest))
                parent.chars += element.chars
                parent.links += element.links
                parent.link_chars += element.link_chars
                parent.holds_title |= element.holds_title or element.tag in (
                    "h1",
                    "main",
                )
            if element.block_depth == len(self._open):
                self._pieces.append(" ")
            self._elements.append(element)

    def _blocks(self) -> Iterable[Element]:
        return (
            element
            for element in self._elements
            if element.chars and element.tag not in _INLINE_TAGS
        )

    def _covered(self, elements: Iterable[Element]) -> list[int]:
        """For each text fragment, count how many of the given subtrees contain it."""
        deltas = [0] * (len(self._pieces) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        return list(accumulate(deltas))

    def _is_furniture(self, element: Element) -> bool:
        """Return whether the element's markup identifies it as boilerplate.

        A form or a class hint such as `has-sidebar` may wrap the whole content, so neither counts for page-level
        elements or those that contain the title.
        """
        attributes = element.attributes
        if (
            element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
        ):
            return True
        if element.tag in ("html", "body", "main") or element.holds_title:
            return False
        return element.tag == "form" or not _BOILERPLATE_HINTS.isdisjoint(
            _extract_hint_words(element)
        )


def _extract_hint_words(element: Element) -> list[str]:
    if not element.attributes:
        return []
    class_and_id = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    return [word.lower() for word in _HINT_WORD_PATTERN.findall(class_and_id)]


def _is_main_content(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_header_or_link_list(element: Element) -> bool:
    """Return whether the element is a header or a list of links. Inside a marked-up article, both count as content."""
    is_menu = (
        element.links >= _MIN_MENU_LINKS
        and element.link_chars >= _MIN_MENU_LINK_RATIO * element.chars
    )
    return (
        element.tag == "header"
        or "header" in _extract_hint_words(element)
        or (is_menu and not element.holds_title)
    )
