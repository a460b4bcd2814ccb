"""Per-node features for the extraction model: markup, and text statistics for the node and its context."""

from __future__ import annotations

import numpy as np

from patronage.llm.common.arrays import lengths_to_offsets
from patronage.llm.pages.dom import (
    BLOCK_TAGS,
    BOILERPLATE_HINTS,
    TEXT_TAG,
    Hint,
    parse_pages,
)
from patronage.llm.pages.tree_model import Forest

_TAG_IDS = {
    tag: tag_id for tag_id, tag in enumerate([TEXT_TAG, "html", *sorted(BLOCK_TAGS)])
}
_LENGTH_BINS = (1, 25, 80, 250)
_LINK_DENSITY_BINS = (0.01, 0.35, 0.7)
_PAGE_SHARE_BINS = (0.5, 0.99)
_PROSE_SHARE_BINS = (0.001, 0.1, 0.35, 0.6, 0.9)
# Cardinality of each feature, in the order returned by ``PageTrees._describe``.
_FEATURE_CARDINALITIES = (
    len(_TAG_IDS),
    *[2] * len(Hint),
    4,
    2 * 5,
    2 * 4,
    2 * 3,
    2 * 6,
    5,
    4,
    2,
    2,
    3,
)
FEATURE_COUNT = sum(_FEATURE_CARDINALITIES)


class PageTrees:
    """DOM trees and node features for a batch of pages. Features ignore the words, so they are language-independent."""

    def __init__(self, pages: list[str | None]):
        self.nodes = nodes = parse_pages(pages)
        parents = np.array(nodes.parent)
        self.forest = Forest(parents, np.array(nodes.depth))
        self.page = np.cumsum(parents < 0) - 1
        self.tags = np.array([_TAG_IDS[tag] for tag in nodes.tag])
        self.hints = np.array(nodes.hints)
        self.is_text = self.has_tag(TEXT_TAG)
        self.chars = np.array([len(text) for text in nodes.text])
        self.link_chars = np.array(nodes.link_chars)
        self.kinds = self.is_text.astype(np.int64)
        self.features = (
            np.column_stack(self._describe())
            + lengths_to_offsets(_FEATURE_CARDINALITIES)[:-1]
        )

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self.tags, [_TAG_IDS[tag] for tag in tags])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        return self.forest.over_subtrees(np.add, values.astype(np.int64))

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes selected by ``mask`` and all their descendants."""
        return self.forest.over_ancestors(np.logical_or, mask)

    def _describe(self) -> list[np.ndarray]:
        root = self.forest.roots[self.page]
        parent = np.maximum(self.forest.parents, self.forest.roots[self.page])
        chars = self.total(self.chars)
        link_chars = self.total(self.link_chars)

        # Some sites wrap the whole page in a form, or name a wrapper after the boilerplate next to the article.
        has_boilerplate_hint = self.hints & BOILERPLATE_HINTS > 0
        has_content_hint = (
            self.hints & (Hint.ARTICLE | Hint.MAIN) > 0
        ) & ~has_boilerplate_hint
        n_paragraphs = self.total(self.has_tag("p"))
        wraps_article = (
            (self.total(self.has_tag("h1", "main")) > 0)
            & (2 * chars > chars[root])
            & (n_paragraphs > 0)
        )
        # An article that contains its headline overrides boilerplate classes such as "comments-open".
        wraps_article |= (
            self.has_tag("article", "main")
            & (self.total(self.has_tag("h1")) > 0)
            & (n_paragraphs > 0)
        )
        in_boilerplate = self.within(has_boilerplate_hint & ~wraps_article)
        prose_chars = self.total((self.chars - self.link_chars) * ~in_boilerplate)
        prose_share_bin = np.digitize(
            prose_chars / np.maximum(prose_chars[root], 1), _PROSE_SHARE_BINS
        )

        # Position relative to the article landmark (falling back to the main landmark): inside, ancestor or outside.
        is_landmark = (
            has_content_hint & (10 * prose_chars >= prose_chars[root]) & ~in_boilerplate
        )
        is_landmark |= (
            has_content_hint & (self.total(self.has_tag("h1")) > 0) & ~in_boilerplate
        )
        is_article = is_landmark & (self.hints & Hint.ARTICLE > 0)
        is_landmark = np.where(
            self.total(is_article)[root] > 0, is_article, is_landmark
        )
        n_landmarks = self.total(is_landmark)
        landmark_relation = np.select(
            [
                is_landmark,
                self.within(is_landmark),
                n_landmarks > 0,
                n_landmarks[root] > 0,
            ],
            [1, 2, 3, 4],
        )

        # Position relative to the headline: overlapping, after or before.
        is_headline = self.has_tag("h1") & (link_chars < chars)
        n_headlines = self.total(is_headline)
        cum_headlines = np.cumsum(is_headline)
        overlaps_headline = (n_headlines > 0) | self.within(is_headline)
        headline_relation = np.select(
            [
                overlaps_headline,
                cum_headlines > cum_headlines[root],
                n_headlines[root] > 0,
            ],
            [1, 2, 3],
        )

        is_full_article = is_landmark & (n_headlines > 0) & (n_paragraphs > 0)
        n_full_articles = self.total(is_full_article)
        outside_full_article = (
            (n_full_articles[root] > 0)
            & (n_full_articles == 0)
            & ~self.within(is_full_article)
        )

        n_prose_children = np.bincount(
            parent, self.has_tag("p", "h1") & (prose_chars > 0), len(parent)
        )
        return [
            self.tags,
            *(self.hints & hint > 0 for hint in Hint),
            2 * has_boilerplate_hint + wraps_article,
            2 * np.digitize(chars, _LENGTH_BINS) + self.is_text,
            2 * np.digitize(link_chars / np.maximum(chars, 1), _LINK_DENSITY_BINS)
            + self.is_text,
            2 * np.digitize(chars / np.maximum(chars[root], 1), _PAGE_SHARE_BINS)
            + self.is_text,
            2 * prose_share_bin + self.is_text,
            landmark_relation,
            headline_relation,
            outside_full_article,
            (n_headlines[parent] > 0) & (headline_relation == 2),
            np.minimum(n_prose_children, 2).astype(np.int64),
        ]
