"""Parse possibly malformed HTML into text blocks, each with its enclosing block elements.

A text block ends at a block element boundary, at ``<hr>``, or at a blank line produced by ``<br>``.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in a page. All other tags are treated as inline.
FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td "
    "th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Boilerplate markers: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer footer header masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup "
    "social sponsor sponsored subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-social" are ignored: they describe a property of the element, not its role.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class and id words, which distinguish it from others with the same tag."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    is_furniture: bool
    in_article: bool


class TextBlock(NamedTuple):
    element: Element
    text: str
    linked_chars: int

    @property
    def link_share(self) -> float:
        return self.linked_chars / len(self.text)


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, so the root is first and parents precede their children."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_page(html: str) -> Page:
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page


class _OpenElement(NamedTuple):
    """An element that is not yet closed, with its nearest block element and that block's index in the stack."""

    tag: str
    block: Element
    block_depth: int
    is_hidden: bool


class _AttributeFlags:
    """Detects hidden and boilerplate elements from their attributes."""

    def __init__(self, attributes: list[tuple[str, str | None]]):
        self._values = {name: value or "" for name, value in attributes}

    @cached_property
    def names(self) -> tuple[str, ...]:
        identifiers = (
            f"{self._values.get('class', '')} {self._values.get('id', '')}".split()
        )
        tokenized = (
            [word.lower() for word in _NAME_WORD_PATTERN.findall(identifier)]
            for identifier in identifiers
        )
        return tuple(
            word
            for words in tokenized
            if _QUALIFIERS.isdisjoint(words)
            for word in words
        )

    def hide(self) -> bool:
        return "hidden" in self._values or bool(
            _HIDDEN_STYLE_PATTERN.search(self._values.get("style", ""))
        )

    def make_furniture(self, tag: str, in_article: bool) -> bool:
        markers = BOILERPLATE_WORDS.intersection(
            self.names
        ) | BOILERPLATE_TAGS.intersection([tag])
        # A header inside an article contains the headline, so it is not boilerplate.
        return (
            bool(markers - {"header"} if in_article else markers)
            or self._values.get("role") in BOILERPLATE_ROLES
        )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("body", (), None, False, False)
        self.page = Page([root], [])
        self._stack = [_OpenElement("body", root, 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._line_is_blank = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and not self._line_is_blank:
            self._pieces.append(" ")
            self._line_is_blank = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in FLOW_TAGS or tag in CONTAINER_TAGS:
            self._open_block(tag, _AttributeFlags(attrs))
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            top = self._stack[-1]
            flags = _AttributeFlags(attrs)
            is_flagged = bool(attrs) and (
                flags.hide() or flags.make_furniture(tag, top.block.in_article)
            )
            # Ignore the flags inside <pre>, since syntax-highlighted code has spans with the class "comment".
            is_hidden = (
                top.is_hidden
                or tag in HIDDEN_TAGS
                or is_flagged
                and top.block.tag != "pre"
            )
            self._push(_OpenElement(tag, top.block, top.block_depth, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        if not self._open_tags[tag]:
            return
        # An inline end tag only closes elements inside the current block.
        while (
            is_block
            or tag in HIDDEN_TAGS
            or len(self._stack) - 1 > self._stack[-1].block_depth
        ):
            if self._pop() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            self._line_is_blank &= data.isspace()
            if self._open_tags["a"]:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat an unknown ``<![...]>`` as a comment rather than an error, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _open_block(self, tag: str, flags: _AttributeFlags) -> None:
        while (
            top := self._stack[-1]
        ).block.tag == "p" or top.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            while len(self._stack) > top.block_depth:
                self._pop()
        self._end_block()
        is_boilerplate = tag != "main" and flags.make_furniture(
            tag, top.block.in_article
        )
        element = Element(
            tag,
            flags.names,
            top.block,
            is_boilerplate,
            top.block.in_article or tag == "article",
        )
        self.page.elements.append(element)
        self._push(
            _OpenElement(tag, element, len(self._stack), top.is_hidden or flags.hide())
        )

    def _push(self, open_element: _OpenElement) -> None:
        self._stack.append(open_element)
        self._open_tags[open_element.tag] += 1

    def _pop(self) -> str:
        if self._stack[-1].block_depth == len(self._stack) - 1:
            self._end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                TextBlock(
                    self._stack[-1].block, text, min(self._linked_chars, len(text))
                )
            )
        self._pieces, self._linked_chars = [], 0
