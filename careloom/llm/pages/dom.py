"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from careloom.llm.pages.names import ADVERT_TOKENS, tokenize_names

# Block-level elements, void elements, and elements that render no readable content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Inline elements whose misnested end tag must not close a block element.
FORMATTING_TAGS = frozenset("b big code em font i s small span strong tt u".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that a start tag closes implicitly. Any block tag closes a paragraph or heading.
AUTO_CLOSED_TAGS = HEADING_TAGS | {"p"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Longer aria-label values are descriptions rather than names, so they are ignored.
MAX_LABEL_WORDS = 2
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element or a text block. Text blocks inherit the tag of their parent element."""

    tag: str
    parent: int
    tokens: frozenset[str] = frozenset()
    """Name tokens (class, id, etc.) of this node and of inline elements that fully enclose it."""
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first node is the root and is its own parent."""
    builder = _TreeBuilder()
    # HTMLParser fails on "<![" with an unknown keyword and on oversized character references.
    builder.feed(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html).replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.nodes


def _tokens(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Tokenize an element's naming attributes and custom tag name, if any.

    Heading ids are skipped because they only repeat the heading text.
    """
    names = [tag] if "-" in tag else []
    for name, value in attributes.items():
        if (
            value
            and name in NAMING_ATTRIBUTES
            and not (name == "id" and tag in HEADING_TAGS)
        ):
            names.append(value)
        elif value and name == "aria-label" and len(value.split()) <= MAX_LABEL_WORDS:
            names.append(value)
    return tokenize_names(" ".join(names)) if names else frozenset()


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state that applies to text directly inside it."""

    tag: str
    block: int
    unseen: bool = False
    in_link: bool = False
    inline_tokens: frozenset[str] = frozenset()
    in_advert: bool = False
    """Inline ads do not get their own node, so their text is dropped during parsing."""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("", 0)]
        self._open = [_OpenElement("", 0)]
        self._n_open = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._line_is_empty = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        if tag in VOID_TAGS:
            if tag == "br":
                self._break_line()
            return
        parent, attributes = self._open[-1], dict(attrs)
        tokens = _tokens(tag, attributes)
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if parent.unseen or hidden or tag in NON_CONTENT_TAGS:
            element = _OpenElement(tag, parent.block, unseen=True)
        elif tag in BLOCK_TAGS:
            element = _OpenElement(tag, len(self.nodes), in_link=parent.in_link)
            self.nodes.append(Node(tag, parent.block, tokens | parent.inline_tokens))
        else:
            in_link = parent.in_link or tag == "a" and "href" in attributes
            element = _OpenElement(
                tag, parent.block, False, in_link, tokens or parent.inline_tokens
            )
            element.in_advert = parent.in_advert or not ADVERT_TOKENS.isdisjoint(tokens)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "p" and not self._n_open[tag] and not self._open[-1].unseen:
            self.end_block()
        target_count = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > target_count:
            if tag in FORMATTING_TAGS and self._open[-1].tag in BLOCK_TAGS:
                return
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].unseen or self._open[-1].in_advert):
            self._pieces.append((data, self._open[-1]))
            self._line_is_empty &= data.isspace()

    def end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a leaf node."""
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            enclosing = [element for data, element in fragments if data.strip()]
            tokens = frozenset.intersection(
                *(element.inline_tokens for element in enclosing)
            )
            link_chars = sum(
                len(data) for data, element in fragments if element.in_link
            )
            block_idx = enclosing[0].block
            leaf = Node(
                self.nodes[block_idx].tag,
                block_idx,
                tokens,
                text,
                min(link_chars, len(text)),
            )
            self.nodes.append(leaf)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and consecutive ones as a block boundary."""
        if not self._open[-1].unseen:
            if self._line_is_empty:
                self.end_block()
            self.handle_data(" ")
            self._line_is_empty = True

    def _close_implied(self, tag: str) -> None:
        """Close open elements that cannot contain the new block, and flush the buffered text."""
        while True:
            innermost = self._open[-1]
            parent_tag = (
                innermost.tag if innermost.unseen else self.nodes[innermost.block].tag
            )
            if (
                parent_tag not in AUTO_CLOSED_TAGS
                and parent_tag not in IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self.handle_endtag(parent_tag)
        if not innermost.unseen:
            self.end_block()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.tag in BLOCK_TAGS and not element.unseen:
            self.end_block()
