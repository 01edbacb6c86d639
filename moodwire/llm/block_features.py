"""Ancestor, text and position features of HTML leaf blocks, used for main-content extraction."""

from itertools import accumulate
from typing import NamedTuple

from moodwire.llm.html_blocks import ARTICLE_TAGS, Element, Leaf, parse_leaf_blocks

# Phrases typical of short boilerplate blocks.
_BOILERPLATE_PHRASES = (
    "©|copyright|rights reserved|cookies|privacy policy|subscribe|advertis".split("|")
)
_BOILERPLATE_WORD_LIMIT = 40

# Minimum share of a page's prose in the regions around its headline and its longest block.
_HEADLINE_SHARE, _CORE_SHARE = 0.25, 0.7


class Block(NamedTuple):
    """A text block with its ancestor features (`context`) and text and position features (`traits`).

    `continues` is true if the block has the same container as the previous block.
    """

    text: str
    context: frozenset[str]
    traits: list[str]
    continues: bool
    label: bool | None


def featurize_blocks(html: str) -> list[Block]:
    """Return a page's blocks and their features in document order.

    A block's `label` comes from `data-label` attributes. Without them, labels are inferred if the
    page has an `article` or `main` element: prose in the top-ranked such element is main content,
    unless it is inside a boilerplate zone.
    """
    leaves = parse_leaf_blocks(html)
    regions = _CandidateRegions(leaves)
    blocks, prev_container = [], None
    for index, leaf in enumerate(leaves):
        element = leaf.element
        features = _text_features(leaf)
        if not element.is_aside:
            features += regions.traits(index, leaf)
        label = element.label
        if label is None and regions.article:
            label = index in regions.article and not element.is_aside
            label = None if label and leaf.linked > 0.5 else label
        same_container = _find_container(element) is prev_container
        prev_container = _find_container(element)
        blocks.append(
            Block(leaf.text, element.context, features, same_container, label)
        )
    return blocks


class _CandidateRegions:
    """Three candidate regions for a page's article, as possibly empty ranges of leaf indices."""

    def __init__(self, leaves: list[Leaf]) -> None:
        self._leaves = leaves
        prose_sizes = [0 if leaf.element.is_aside else leaf.prose() for leaf in leaves]
        self._before = [0, *accumulate(prose_sizes)]
        eligible_indices = [
            index for index, leaf in enumerate(leaves) if not leaf.element.is_aside
        ]
        self._is_marked = any(
            "zone:content" in leaves[i].element.context for i in eligible_indices
        )

        longest_index = max(eligible_indices, key=prose_sizes.__getitem__, default=None)
        headline_indices = [
            index for index in eligible_indices if leaves[index].element.tag == "h1"
        ]
        self._headline = min(
            headline_indices,
            key=lambda i: (i > longest_index, abs(i - longest_index)),
            default=None,
        )
        self.headed = self._around(self._headline, _HEADLINE_SHARE)
        self.core = self._around(longest_index, _CORE_SHARE)

        article_indices = [
            i for i in eligible_indices if leaves[i].element.context & ARTICLE_TAGS
        ]
        best_index = max(
            article_indices,
            key=lambda i: (
                "in:article" in leaves[i].element.context,
                i == self._headline,
                prose_sizes[i],
            ),
            default=None,
        )
        self.article = (
            range(0)
            if best_index is None
            else _outermost_article_range(leaves[best_index].element)
        )

    def traits(self, index: int, leaf: Leaf) -> list[str]:
        if self.article:
            region = f"article:{index in self.article}"
        elif self._is_marked:
            region = f"content:{'zone:content' in leaf.element.context}"
        else:
            region = "unmarked"
        under_headline = (
            None
            if self._headline is None
            else self._headline <= index < self.headed.stop
        )
        share_bucket = (
            f"share:{min(int(5 * leaf.prose() / (self._before[-1] or 1)), 4)}"
        )
        return [
            f"{region}:headed:{under_headline}:core:{index in self.core}",
            f"{region}:tag:{leaf.element.tag}",
            f"headed:{under_headline}",
            f"{region}:{share_bucket}",
            f"alone:{len(self._leaves) == 1}",
        ]

    def _around(self, index: int | None, min_share: float) -> range:
        """Return the leaf range of the smallest qualifying element that encloses a leaf.

        The element must contain at least `min_share` of the page's prose and more than a title.
        """
        if index is None:
            return range(0)
        element = self._leaves[index].element
        min_prose = min_share * self._before[-1]
        is_headline = element.tag == "h1"
        if element is not element.container and element.tag != "td":
            element = element.parent
        while element.parent and (
            self._before[element.end_leaf] - self._before[element.first_leaf]
            < min_prose
            or (is_headline and element.end_leaf == index + 1)
            or "zone:headline" in element.context
        ):
            element = element.parent
        return range(element.first_leaf, element.end_leaf)


def _find_container(element: Element) -> Element:
    """Return an element's container, treating a plain single-block `div` as a paragraph."""
    while element.container.parent and element.container.tag == "div":
        container = element.container
        if (
            container.end_leaf - container.first_leaf > 1
            or container.is_aside != container.parent.is_aside
        ):
            break
        element = container.parent
    return element.container


def _outermost_article_range(element: Element) -> range:
    """Return the leaf range of the outermost enclosing `article`, falling back to `main`."""
    ancestor_feature = "in:article" if "in:article" in element.context else "in:main"
    while ancestor_feature in element.parent.context:
        element = element.parent
    return range(element.first_leaf, element.end_leaf)


def _text_features(leaf: Leaf) -> list[str]:
    text, n_words, link_density, element = leaf
    features = [
        f"tag:{element.tag}",
        f"words:{min(n_words.bit_length(), 7)}",
        f"links:{round(4 * link_density)}",
    ]
    if text[-1] in ".!?。":
        features.append("sentence")
    if n_words <= _BOILERPLATE_WORD_LIMIT and any(
        map(text.lower().__contains__, _BOILERPLATE_PHRASES)
    ):
        features += [
            "stock phrase",
            f"stock phrase:{'zone:content' in element.context}",
        ]
    return features
