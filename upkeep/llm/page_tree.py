"""Parse HTML into a flattened tree of elements and text runs, tolerating malformed markup.

Elements are listed in document order, so parents precede their children and the tree can be
traversed top-down or bottom-up with a plain loop. Deep nesting cannot overflow the stack.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements break the text flow; void elements never have content.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A misnested formatting end tag must not close blocks that were opened inside the element.
_FORMATTING_TAGS = frozenset("b big code em font i s small span strong u".split())
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], ["table"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the nearest block-level element: itself or an ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    block: "Element | None" = None
    in_link: bool = False


class Run(NamedTuple):
    """Decoded text directly inside an element. Runs with the same ``line`` form one block."""

    element: Element
    line: int
    text: str


def parse_page(html: str) -> tuple[list[Element], list[Run]]:
    """Return a page's elements and text runs. The first element is the document root."""
    builder = _TreeBuilder()
    # HTMLParser can raise on oversized character references and on "<![". Treat them as browsers
    # do: as a replacement character and a comment, respectively.
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<! ["))
    builder.close()
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("body", {})
        root.block = root
        self.elements, self.runs = [root], []
        self._open = [root]
        self._depths = defaultdict(list)
        self._line, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end(["p"], ["table", "button"])
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        # A single <br> is whitespace within a block, but two in a row start a new paragraph.
        self._line += tag in BLOCK_TAGS or (tag == "br" and self._after_break)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(tag, dict(attrs), parent)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.in_link = parent.in_link or (
            tag == "a" and "href" in element.attributes
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        is_inline = tag in _FORMATTING_TAGS and depths
        if is_inline and self._open[depths[-1]].block is not self._open[-1].block:
            return
        self._end(HEADINGS if tag in HEADINGS else [tag], [])

    def handle_data(self, data: str) -> None:
        self.runs.append(Run(self._open[-1], self._line, data))
        self._after_break &= data.isspace()

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants.

        Does nothing if one of ``boundary_tags`` is open inside that element.
        """
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                closed = self._open.pop()
                self._depths[closed.tag].pop()
                self._line += closed.tag in BLOCK_TAGS

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )
