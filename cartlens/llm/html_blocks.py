"""Segment an HTML page into text blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Inline elements, void elements (no content), and elements whose content is not rendered as page text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark math mi mn mo mrow msub msup
    nobr picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript object script style svg template title video".split()
)
# Start tags and the open elements they implicitly close.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
    "option": ("option",),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_QUALIFIERS = frozenset({"has", "with", "without", "no", "tag", "category"})
# Elements nested deeper than this add no attribute tokens to the path, which keeps parsing linear on deep trees.
_MAX_PATH_DEPTH = 64


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``path`` holds the tags and attribute tokens (as ``.word``) of it and all its ancestors."""

    tag: str
    parent: Element | None
    own: frozenset[str]
    path: frozenset[str]
    depth: int
    is_hidden: bool
    # The element itself if it is block-level, otherwise its nearest block-level ancestor.
    block: Element | None = None
    # Number of non-link text characters in the subtree.
    prose_chars: int = 0


@dataclass(slots=True)
class Block:
    """A run of ``text`` enclosed by ``element``.

    ``fork`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_share: float
    element: Element
    fork: int


@lru_cache(maxsize=4096)
def _path_words(tag: str, names: str) -> frozenset[str]:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return frozenset(
        [
            tag,
            *(
                f".{word}"
                for words in tokenized
                if words and words[0] not in _QUALIFIERS
                for word in words
            ),
        ]
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self._top = Element("", None, frozenset(), frozenset(), 0, False)
        self.root.block = self.root
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._fork = 0
        # _holder is the deepest element enclosing all text in the current block.
        # _highest is the shallowest element that has been on top of the stack since that text.
        self._holder: Element | None = None
        self._highest = self.root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._is_in_unseen()
        ):
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while self._top.block.tag == "p" or self._top.block.tag in implied_end_tags:
                self._close(self._top.block.tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent = self._top
        names = ""
        is_hidden = self._top.is_hidden or tag in _INVISIBLE_TAGS
        for attr, value in attrs:
            if attr in _NAMING_ATTRIBUTES and value and tag not in ("html", "body"):
                names += f" {value}"
            elif attr == "hidden" or (
                attr == "style" and value and _HIDDEN_STYLE.search(value)
            ):
                is_hidden = True
        tokens = _path_words(tag, names if parent.depth < _MAX_PATH_DEPTH else "")
        path = parent.path if tokens <= parent.path else parent.path | tokens
        self._top = Element(
            tag,
            parent,
            tokens,
            path,
            parent.depth + (tag not in _INLINE_TAGS),
            is_hidden,
        )
        self._top.block = parent.block if tag in _INLINE_TAGS else self._top
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._is_in_unseen()
        ):
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._top.is_hidden:
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            if self._holder is None:
                self._holder, self._fork, self._highest = (
                    self._top,
                    self._highest.depth,
                    self._top,
                )
            self._holder = self._highest
            if "a" in self._top.path:
                self._link_chars += num_chars
            else:
                self._top.prose_chars += num_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard unparsed input that starts like markup: it is a truncated tag or comment.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._top is not self.root:
            self._close(self._top.tag)

    def _is_in_unseen(self) -> bool:
        return self._top.is_hidden and not self._top.path.isdisjoint(_INVISIBLE_TAGS)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a block element."""
        while True:
            element = self._top
            if tag in _INLINE_TAGS and element.block is element:
                return
            self._top = element.parent
            self._top.prose_chars += element.prose_chars
            self._open[element.tag] -= 1
            if element is self._highest:
                self._highest = self._top
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(
                    text, min(self._link_chars / len(text), 1), self._holder, self._fork
                )
            )
        self._pieces, self._link_chars, self._holder = [], 0, None


@dataclass(frozen=True)
class Page:
    blocks: list[Block]
    prose_chars: int

    @classmethod
    def parse(cls, html: str | None) -> Page:
        """Parse ``html`` into its visible, non-blank blocks in document order.

        Character references are decoded and whitespace is collapsed. Missing and unmatched end tags are
        tolerated as in a browser, so any input can be parsed.
        """
        parser = _BlockParser()
        parser.feed(html or "")
        parser.close()
        return cls(parser.blocks, parser.root.prose_chars)
