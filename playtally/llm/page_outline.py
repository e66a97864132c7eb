"""Parse a web page into a tree of block elements with their text, and a sequence of tokens.

A token is an opening tag, a closing tag or a block of text. It is hashed with its path from the root, so identical
tags at different paths in a layout are different tokens. Malformed markup is tolerated; parsing takes linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

# Token types, stored in the two lowest bits of a token.
OPENS, CLOSES, TEXT = range(3)

PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate rather than article text.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe widget".split()
)
_OTHER_BLOCK_TAGS = "address caption dd details dl dt fieldset figcaption figure header li ol summary th ul".split()
_BLOCK_TAGS = PROSE_TAGS.union(CONTAINER_TAGS, BOILERPLATE_TAGS, _OTHER_BLOCK_TAGS)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Maps an opening tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)""",
    re.DOTALL,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_ATTR_PATTERN = re.compile(r"\shidden\b", re.IGNORECASE)
_HIDDEN_VALUE_PATTERN = re.compile(
    r"display\s*:\s*none|aria-hidden\s*=\s*.?true", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    parent: int
    tag: str
    token: int
    named_furniture: bool


@dataclass(slots=True)
class Block:
    element: int
    text: str
    token: int
    linked_characters: int


@dataclass
class Outline:
    """A parsed page. `elements` are in document order, so each follows its parent; the first is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element(0, "html", 0, False)]
    )
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)

    def volumes(self, sizes: Iterable[int]) -> list[int]:
        """Return the sum of the block `sizes` in each element's subtree."""
        subtree_sizes = [0] * len(self.elements)
        for block, size in zip(self.blocks, sizes):
            subtree_sizes[block.element] += size
        for index in range(len(subtree_sizes) - 1, 0, -1):
            subtree_sizes[self.elements[index].parent] += subtree_sizes[index]
        return subtree_sizes

    def marked_article(self) -> set[int]:
        """Return the indices of elements that are or contain a `main`, or an `article` with an `h1`."""
        return self._around("main") | self._around("article", among=self._around("h1"))

    def furniture(self) -> list[bool]:
        """Flag each element that is boilerplate or nested in it. Article wrappers are exempt, regardless of name."""
        subtree_sizes = self.volumes(len(block.text) for block in self.blocks)
        wrappers = self.marked_article() | {
            index
            for index in self._around("h1")
            if 2 * subtree_sizes[index] > subtree_sizes[0]
        }
        is_boilerplate = [False]
        for index, element in enumerate(self.elements[1:], 1):
            is_boilerplate.append(
                is_boilerplate[element.parent]
                or element.named_furniture
                and index not in wrappers
            )
        return is_boilerplate

    def prose_sizes(self, is_boilerplate: list[bool]) -> list[int]:
        """Return each block's character count, excluding links and boilerplate."""
        return [
            (
                0
                if is_boilerplate[block.element]
                else len(block.text) - block.linked_characters
            )
            for block in self.blocks
        ]

    def _around(self, tag: str, among: Iterable[int] | None = None) -> set[int]:
        indices = set()
        for index in range(len(self.elements)) if among is None else among:
            if self.elements[index].tag == tag:
                while index not in indices:
                    indices.add(index)
                    index = self.elements[index].parent
        return indices


def parse_outline(page: str) -> Outline:
    parser, position = _OutlineParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        (closing, tag, attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if tag == "a":
            parser.in_link = not closing
        elif tag in _BLOCK_TAGS:
            parser.close(tag) if closing else parser.open(tag, attributes)
        elif tag in ("br", "hr"):
            parser.end_block()
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(page, position).end()
    parser.add_text(page[position:])
    return parser.finish()


class _OutlineParser:
    def __init__(self):
        self.in_link = False
        self._outline = Outline()
        self._current = 0
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        self._linked += len(self._pieces[-1]) if self.in_link else 0

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            token = self._add_token(text, TEXT)
            self._outline.blocks.append(
                Block(self._current, text, token, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (
            current_tag := self._outline.elements[self._current].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        names = [
            name.lower()
            for value in _NAME_ATTR_PATTERN.findall(attributes)
            for name in _NAME_PART_PATTERN.findall(value)
        ]
        token = self._add_token(" ".join([tag, *names]), OPENS)
        self._outline.elements.append(
            Element(
                self._current, tag, token, self._is_furniture(tag, names, attributes)
            )
        )
        self._current = len(self._outline.elements) - 1
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        self.in_link = False
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def finish(self) -> Outline:
        self.end_block()
        while self._current:
            self._leave()
        return self._outline

    def _is_furniture(self, tag: str, names: list[str], attributes: str) -> bool:
        if tag in ("html", "body"):
            return False
        if "header" in (tag, *names) and not (
            self._open_tags["article"] or self._open_tags["main"]
        ):
            return True
        hidden = attributes and (
            _HIDDEN_VALUE_PATTERN.search(attributes)
            or _HIDDEN_ATTR_PATTERN.search(_QUOTED_VALUE_PATTERN.sub("", attributes))
        )
        return (
            bool(hidden)
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(names)
        )

    def _add_token(self, value: str, token_type: int) -> int:
        path_hash = self._outline.elements[self._current].token
        self._outline.tokens.append(
            xxh64_intdigest(value.encode(), path_hash) >> 3 << 2 | token_type
        )
        return self._outline.tokens[-1]

    def _leave(self) -> str:
        element = self._outline.elements[self._current]
        self._outline.tokens.append(element.token | CLOSES)
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        return element.tag
