"""Parse a web page into a sequence of leaf blocks, each with its enclosing elements.

A leaf block is a maximal run of visible text uninterrupted by block-level tags.
"""

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# On a labelled page, `main` or `other` in this attribute labels all text within an element.
LABEL_ATTRIBUTE = "data-label"

# HTML tags grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)

# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Maps each page zone to the tags, roles and class or id keywords that identify it.
ZONE_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social tags",
    "sidebar": "aside complementary popular recommended related side sidebar trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header logo masthead topbar",
    "content": "article body content entry main post story text",
}
_ZONE_BY_KEYWORD = {
    word: zone for zone, words in ZONE_KEYWORDS.items() for word in words.split()
}
_ZONE_TAGS = frozenset("article aside dialog footer form header main menu nav".split())
ARTICLE_TAGS = frozenset({"in:article", "in:main"})
_ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like `has-sidebar` or `border-bottom` describe a state or a style, not a zone.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category|text|align|border|margin|padding)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WRAPPER_RATIO_THRESHOLD = 0.7


def parse_leaf_blocks(html: str) -> list["Leaf"]:
    """Return the page's leaf blocks in document order."""
    parser = _BlockParser(html)
    if wrappers := parser.misnamed_wrappers():
        parser = _BlockParser(html, wrappers)
    return parser.leaves


class Element:
    """A block-level element spanning the leaves from `first_leaf` to `end_leaf` (exclusive).

    `context` holds the tags and zones of the element and its ancestors. `is_aside` is true inside
    any boilerplate zone.
    """

    def __init__(
        self,
        tag: str,
        attributes: dict,
        zone: str | None,
        parent: "Element | None",
        at: int,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first_leaf = at
        self.end_leaf = at
        if parent is None:
            self.context, self.container, self.label = frozenset({"bias"}), self, None
            self.is_aside = self.is_unseen = False
            return
        if zone == "header" and parent.context & ARTICLE_TAGS:
            zone = "headline"
        self.is_aside = parent.is_aside or zone not in (None, "content", "headline")
        self.is_unseen = (
            parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        self.container = self if tag in _CONTAINER_TAGS or zone else parent.container
        raw_label = attributes.get(LABEL_ATTRIBUTE)
        self.label = (
            raw_label == "main" if raw_label in ("main", "other") else parent.label
        )
        own_features = {f"in:{tag}", f"zone:{zone}"} if zone else {f"in:{tag}"}
        inherited = parent.context
        # An `article` inside a comments section means something different from one enclosing it.
        if self.is_aside:
            own_features = {f"aside:{feature}" for feature in own_features}
            inherited = inherited if parent.is_aside else frozenset({"aside"})
        self.context = (
            inherited if own_features <= inherited else inherited | own_features
        )


class Leaf(NamedTuple):
    """A text block with its link density (`linked`) and innermost enclosing element."""

    text: str
    n_words: int
    linked: float
    element: Element

    def prose(self) -> float:
        """Return the number of characters outside links."""
        return len(self.text) * (1 - self.linked)


class _BlockParser(HTMLParser):
    """Parses a page into `leaves`. Elements starting at a position in `wrappers` get no zone."""

    def __init__(self, html: str, wrappers: Collection[tuple[int, int]] = ()) -> None:
        super().__init__()
        self.leaves: list[Leaf] = []
        self._wrappers = wrappers
        self._named: dict[tuple[int, int], Element] = {}
        self._open = [Element("", {}, None, None, 0)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link, self._linked_chars = False, 0
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()

    def misnamed_wrappers(self) -> set[tuple[int, int]]:
        """Return the start positions of elements named like boilerplate that wrap the main content.

        For example, a `form` or `div class="sidebar-right"` around the headline and most text.
        """
        leaves = self.leaves
        if any(not e.is_aside and e.context & ARTICLE_TAGS for *_, e in leaves):
            return set()
        cum_chars = [0, *accumulate(map(Leaf.prose, leaves))]
        cum_headlines = [0, *accumulate(leaf.element.tag == "h1" for leaf in leaves)]
        return {
            position
            for position, element in self._named.items()
            if cum_headlines[element.end_leaf] > cum_headlines[element.first_leaf]
            and cum_chars[element.end_leaf] - cum_chars[element.first_leaf]
            > _WRAPPER_RATIO_THRESHOLD * cum_chars[-1]
        }

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._texts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = dict(attrs)
        if (
            tag in _INLINE_TAGS
            and not self._open[-1].is_unseen
            and not _is_hidden(attributes)
        ):
            self._in_link = "href" in attributes if tag == "a" else self._in_link
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._close_last()
        if tag != "head":
            zone = (
                None
                if self.getpos() in self._wrappers
                else _detect_zone(tag, attributes)
            )
            self._open.append(
                Element(tag, attributes, zone, self._open[-1], len(self.leaves))
            )
            self._n_open[tag] += 1
            if zone not in (None, "content", "comments") and tag in (
                "div",
                "form",
                "section",
            ):
                self._named[self.getpos()] = self._open[-1]

    def handle_endtag(self, tag: str) -> None:
        if (
            tag == "a"
            or (tag in _CONTAINER_TAGS and tag != "div")
            or tag in ("li", "p", "ul")
        ):
            self._in_link = False
        if self._n_open[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._texts.append(data)
            if self._in_link:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises for unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_last()
        self._end_block()
        self._open[0].end_leaf = len(self.leaves)

    def _close_last(self) -> str:
        self._end_block()
        element = self._open.pop()
        element.end_leaf = len(self.leaves)
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        """Flush buffered text into a leaf. Hidden elements do not split the surrounding text."""
        if self._texts and not self._open[-1].is_unseen:
            if words := "".join(self._texts).split():
                text = " ".join(words)
                link_density = min(self._linked_chars / len(text), 1)
                self.leaves.append(Leaf(text, len(words), link_density, self._open[-1]))
            self._texts, self._linked_chars = [], 0


def _detect_zone(tag: str, attributes: dict) -> str | None:
    """Return the first matching zone in `ZONE_KEYWORDS`. `html` and `body` never have a zone."""
    words = [tag] if tag in _ZONE_TAGS else []
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words += _NAME_WORDS.findall(_STATE_CLASS.sub("", names))
    words = set(map(str.lower, words))
    zones = set(map(_ZONE_BY_KEYWORD.get, words))
    if "header" in words and (tag in _HEADING_TAGS or words & _ARTICLE_KEYWORDS):
        return None if tag in _HEADING_TAGS else "headline"
    return next(filter(zones.__contains__, ZONE_KEYWORDS), None) if zones else None


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
