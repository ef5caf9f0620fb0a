"""Parse a web page into text blocks and the element subtrees that contain them.

The parser runs in linear time and tolerates any malformed markup: it closes unclosed elements, ignores unmatched
end tags, and handles arbitrarily deep nesting without recursion.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

from tablewright.llm.markup_names import AD_WORDS, has_matching_class_or_id

# Element categories from the HTML standard that determine nesting.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Form controls and embedded media. They can appear inside a paragraph, but their text is not prose.
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{64,};?")


class Block(NamedTuple):
    """The whitespace-normalized text between two block-level tags, and the number of its characters inside links."""

    text: str
    link_chars: int


class Subtree(NamedTuple):
    """A block-level element and the ``blocks`` it contains. ``hash`` covers its tags and text, but not attributes."""

    tag: str
    attributes: dict[str, str]
    blocks: slice
    hash: int


class Page(NamedTuple):
    """A parsed page: its blocks in document order and its non-empty subtrees in post-order."""

    blocks: list[Block]
    subtrees: list[Subtree]


def parse_page(markup: str) -> Page:
    """Parse an HTML page, skipping comments, scripts, styles, form controls, inline ads and hidden elements."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
    builder.add_text(markup[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    attributes: dict[str, str]
    is_block: bool
    is_hidden: bool
    first_block: int


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page([], [])
        self._stack = [_OpenElement("", {}, True, False, 0)]
        self._open_tags: Counter[str] = Counter()
        # One list per open block-level element: its tag, followed by the texts and child subtree hashes seen so far.
        self._contents: list[list[str]] = [[""]]
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1].is_hidden:
            return
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attribute_text.endswith("/")):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        is_block = (
            tag not in INLINE_TAGS
            and tag not in SKIPPED_TAGS
            and not self._in_hidden_inline()
        )
        if is_block:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._contents[-1][0] in tags_to_close:
                self.close(self._contents[-1][0])
            self._end_block()
            self._contents.append([tag])
        attributes = _parse_attributes(attribute_text) if attribute_text else {}
        is_inline_ad = (
            not is_block
            and bool(attributes)
            and has_matching_class_or_id(attributes, AD_WORDS)
        )
        is_hidden = (
            self._stack[-1].is_hidden
            or tag in SKIPPED_TAGS
            or _is_hidden(attributes)
            or is_inline_ad
        )
        self._stack.append(
            _OpenElement(tag, attributes, is_block, is_hidden, len(self._page.blocks))
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue
        elif tag in ("p", "br"):
            self.add_text(" ")

    def finish(self) -> Page:
        while len(self._stack) > 1:
            self._close_innermost()
        self._end_block()
        return self._page

    def _in_hidden_inline(self) -> bool:
        return self._stack[-1].is_hidden and not self._stack[-1].is_block

    def _close_innermost(self) -> str:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if element.is_block:
            self._end_block()
            content = self._contents.pop()
            if len(content) > 1:
                digest = xxhash.xxh3_64_intdigest("\n".join(content)) >> 1
                blocks = slice(element.first_block, len(self._page.blocks))
                self._page.subtrees.append(
                    Subtree(element.tag, element.attributes, blocks, digest)
                )
                self._contents[-1].append(f"\t{digest}")
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._page.blocks.append(Block(text, self._link_chars))
            self._contents[-1].append(text)
        self._pieces, self._link_chars = [], 0


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
