"""Extract named features for each DOM node from a page's markup and structure."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from fitmill.llm.extraction.dom import HEADINGS, Node, Page

# Tags, roles and class name tokens that sites commonly use to mark boilerplate and main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """role=alert role=banner role=complementary role=contentinfo role=dialog role=navigation role=search
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_TEXT_BLOCKS = HEADINGS | {"p", "pre", "blockquote"}


class PageFeatures:
    """Node features that depend on the whole page. ``blind`` ignores semantic hints from tags and attributes.

    ``landmark`` is the element marked up as the page's article, if any; among several, the one with the most
    prose (non-link text). ``densest`` is the element whose own paragraphs contain the most prose.
    """

    def __init__(self, page: Page, blind: bool = False):
        self._nodes = page.nodes
        self._title = page.title
        self._blind = blind
        self._prose = self._sum_up(
            [node.n_chars - node.n_link_chars for node in page.nodes]
        )
        self._is_clutter = (
            [False] * len(page.nodes) if blind else self._declared_clutter()
        )
        self._in_clutter = self._hand_down(self._is_clutter)
        self.landmark, self.densest = (
            None if blind else self._find_landmark()
        ), self._find_densest()
        self._in_landmark, self._in_densest = (
            self._hand_down(self._only(i)) for i in (self.landmark, self.densest)
        )
        self._holds_landmark = self._sum_up(self._only(self.landmark))

    def declared_content(self) -> list[Node]:
        """Return the text nodes inside the landmark and outside any element marked as boilerplate."""
        node_flags = zip(self._nodes, self._in_landmark, self._in_clutter)
        return [
            node
            for node, in_landmark, in_boilerplate in node_flags
            if node.text and in_landmark and not in_boilerplate
        ]

    def features(self, index: int) -> Iterator[tuple[str, float]]:
        """Return a node's features as (name, value) pairs. Absent features may be omitted or zero."""
        return (
            self._text_features(index)
            if self._nodes[index].text
            else self._element_features(index)
        )

    def _element_features(self, index: int) -> Iterator[tuple[str, float]]:
        node = self._nodes[index]
        yield "page", node.tag in ("html", "body")
        yield "densest", index == self.densest
        if not self._blind:
            yield "landmark", index == self.landmark
            yield "around_landmark", self._holds_landmark[
                index
            ] and index != self.landmark
            yield "clutter", self._is_clutter[index]
            yield "content_name", not self._in_clutter[
                index
            ] and not node.names.isdisjoint(_CONTENT_NAMES)
            yield f"<{node.tag}>", 1
            yield from ((f".{name}", 1) for name in sorted(node.names))

    def _text_features(self, index: int) -> Iterator[tuple[str, float]]:
        node = self._nodes[index]
        text = node.text.strip()
        tag = self._nodes[node.parent].tag
        in_boilerplate = self._in_clutter[index]
        yield "text", 1
        yield "log_length", math.log(min(node.n_chars, 400) / 50)
        yield "link_share", node.n_link_chars / node.n_chars
        yield "ends_sentence", text[-1] in ".!?。"
        yield "copyright", "©" in text
        yield "in_text_block", tag in _TEXT_BLOCKS
        yield "headline", tag == "h1" and not in_boilerplate
        yield "repeats_title", tag in HEADINGS and not in_boilerplate and " ".join(
            text.split()
        ) in self._title
        yield "in_clutter", in_boilerplate
        yield "in_densest", self._in_densest[index] and not in_boilerplate
        yield "in_landmark", self._in_landmark[index] and not in_boilerplate
        yield "beside_landmark", self.landmark is not None and not self._in_landmark[
            index
        ]

    def _declared_clutter(self) -> list[bool]:
        """Flag elements marked as boilerplate, except for whole-page wrappers and the article's own header."""
        has_main = self._sum_up([_landmark_rank(node) == 1 for node in self._nodes])
        has_headline = self._sum_up([node.tag == "h1" for node in self._nodes])
        in_landmark = self._hand_down(
            [_landmark_rank(node) > 0 for node in self._nodes]
        )

        def is_exempt(index: int, node: Node) -> bool:
            in_article = in_landmark[index] or node.names & _CONTENT_NAMES - {"main"}
            has_article_headline = has_headline[index] and (
                in_article or 2 * self._prose[index] > self._prose[0]
            )
            return bool(
                node.tag in ("html", "body") or has_main[index] or has_article_headline
            )

        return [
            (
                node.tag in _BOILERPLATE_TAGS
                or not node.names.isdisjoint(_BOILERPLATE_NAMES)
            )
            and not is_exempt(index, node)
            for index, node in enumerate(self._nodes)
        ]

    def _find_landmark(self) -> int | None:
        """Prefer an article to its enclosing main region, unless it has little of that region's text (e.g. a teaser)."""
        node_flags = zip(self._nodes, self._in_clutter)
        prose = self._sum_up(
            [
                0 if in_boilerplate else node.n_chars - node.n_link_chars
                for node, in_boilerplate in node_flags
            ]
        )
        ranks = {
            index: _landmark_rank(node)
            for index, node in enumerate(self._nodes)
            if node.tag
        }
        candidates = (
            index
            for index, rank in ranks.items()
            if rank and not self._in_clutter[index]
        )
        return max(
            candidates, key=lambda index: prose[index] * ranks[index] ** 2, default=None
        )

    def _find_densest(self) -> int | None:
        scores: Counter[int] = Counter()
        for node, in_boilerplate in zip(self._nodes, self._in_clutter):
            if node.text and not in_boilerplate:
                parent = self._nodes[node.parent]
                container = parent.parent if parent.tag in _TEXT_BLOCKS else node.parent
                scores[container] += 3 * (node.n_chars - node.n_link_chars)
                scores[max(self._nodes[container].parent, 0)] += 2 * (
                    node.n_chars - node.n_link_chars
                )
        return max(+scores, key=scores.get, default=None)

    def _only(self, index: int | None) -> list[bool]:
        return [i == index for i in range(len(self._nodes))]

    def _sum_up(self, values: list) -> list:
        sums = list(values)
        for index in range(len(sums) - 1, 0, -1):
            sums[self._nodes[index].parent] += sums[index]
        return sums

    def _hand_down(self, flags: list[bool]) -> list[bool]:
        inherited = list(flags)
        for index in range(1, len(inherited)):
            inherited[index] |= inherited[self._nodes[index].parent]
        return inherited


def _landmark_rank(node: Node) -> int:
    """Return 2 for an element marked up as an article, 1 for a main region, and 0 otherwise."""
    if (
        node.tag == "article"
        or "itemprop=articlebody" in node.names
        or "role=article" in node.names
    ):
        return 2
    return int(node.tag == "main" or "role=main" in node.names)
