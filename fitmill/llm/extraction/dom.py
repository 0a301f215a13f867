"""Parse HTML into a tree of block elements and visible text nodes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open block elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Names such as has-sidebar or tag-social do not describe the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Node:
    """An element, or a text node belonging to the block with index ``block``. Parents precede their children."""

    parent: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    text: str = ""
    block: int = 0
    n_chars: int = 0
    n_link_chars: int = 0


class Page(NamedTuple):
    """A page's title and its nodes in document order. The root node has parent -1."""

    nodes: list[Node]
    title: str


def parse_page(html: str | None) -> Page:
    """Parse HTML into a tree, decoding character references and omitting scripts, controls and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(_sanitize_html(html or ""))
    builder.close()
    return Page(builder.nodes, " ".join("".join(builder.title).split()))


def join_blocks(text_nodes: Iterable[Node]) -> str:
    """Join text nodes into one line per block, collapsing whitespace to single spaces."""
    blocks = (
        "".join(node.text for node in group)
        for _, group in groupby(text_nodes, lambda node: node.block)
    )
    return "\n".join(" ".join(block.split()) for block in blocks)


def _sanitize_html(html: str) -> str:
    """Rewrite markup that browsers tolerate but ``HTMLParser`` rejects or treats as text.

    Marked sections become comments, and overlong numeric character references are shortened (out-of-range
    values stay out of range). A trailing comment closes any tag or comment left open in a truncated page.
    """
    html = _LONG_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html.replace("<![", "<!-[")
    )
    return html + """<!--"'-->"""


class _OpenElement(NamedTuple):
    """An open element, with the parent node for its text and the stack index of the innermost open block."""

    tag: str
    node: int
    block_place: int
    in_link: bool = False
    is_hidden: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.title = [Node(-1, "html")], []
        self._open = [_OpenElement("", 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_link_chars = self._block = 0
        self._last_run, self._after_break = Node(0), False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._handle_void(tag)
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._open[stack_index := self._open[-1].block_place].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(stack_index)
        elif tag == "a":
            self.handle_endtag(tag)
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        node = parent.node
        tokens = _extract_attribute_tokens(attributes)
        if (is_block or tokens) and not is_hidden:
            self._end_run()
            node = len(self.nodes)
            self.nodes.append(Node(parent.node, tag, tokens))
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                len(self._open) if is_block else parent.block_place,
                in_link,
                is_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. Unmatched end tags are ignored, and inline end tags close no visible block."""
        if stack_indices := self._places[tag]:
            element = self._open[stack_indices[-1]]
            if (
                tag in _BLOCK_TAGS
                or element.is_hidden
                or stack_indices[-1] > self._open[-1].block_place
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title":
            self.title.append(data)
        elif not current.is_hidden:
            self._pieces.append(data)
            self._n_link_chars += len(data.strip()) if current.in_link else 0
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        self._end_run()

    def _handle_void(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. Two in a row, or an ``<hr>``, end the block."""
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._open[-1].block_place:
            self._end_block()
        if self._open[-1].node != self._open[stack_index - 1].node:
            self._end_run()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        self._end_run()
        self._block += 1

    def _end_run(self) -> None:
        text = "".join(self._pieces)
        if n_chars := len(text.strip()):
            n_link_chars = min(self._n_link_chars, n_chars)
            self._last_run = Node(
                self._open[-1].node,
                "",
                frozenset(),
                text,
                self._block,
                n_chars,
                n_link_chars,
            )
            self.nodes.append(self._last_run)
        elif (
            text
            and self._last_run.block == self._block
            and not self._last_run.text.endswith(" ")
        ):
            self._last_run.text += " "
        self._pieces, self._n_link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _extract_attribute_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    """Return lowercase tokens from an element's classes and id, plus its full ``role=`` and ``itemprop=`` values."""
    if not attributes:
        return frozenset()
    class_and_id = _QUALIFIER.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    semantic_tokens = (
        f"{key}={attributes[key]}"
        for key in ("role", "itemprop")
        if attributes.get(key)
    )
    return frozenset(
        token.lower() for token in (*_NAME_PART.findall(class_and_id), *semantic_tokens)
    )
