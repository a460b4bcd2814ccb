"""Extract the main text of web pages with a graphical model over each page's DOM tree.

Each node is classified as ``FRAME`` (a wrapper around the article), ``CONTENT`` or ``BOILERPLATE``. Pairwise
potentials between parent and child let a one-word paragraph be classified with its article, and a long user comment
with its comment section.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import run_offsets
from patronage.llm.common.batches import make_arrow_udf
from patronage.llm.common.frames import bounded_sample
from patronage.llm.pages.dom import BOILERPLATE_HINTS
from patronage.llm.pages.features import FEATURE_COUNT, PageTrees
from patronage.llm.pages.layouts import generate_layout_pages
from patronage.llm.pages.tree_model import Forest, TreeModel

FRAME, CONTENT, BOILERPLATE = range(3)

LAYOUT_PAGES = 600
SAMPLE_PAGES = 60
# Larger pages are still extracted in full, but are excluded from training to bound the sample size in bytes.
SAMPLE_PAGE_BYTES = 500_000

_REGULARIZATION = 0.3
# A tag-heavy page can have a node for every few characters, so features are computed in small batches of pages.
_MAX_CHARS_PER_BATCH = 500_000


@dataclass(frozen=True)
class MainTextModel:
    model: TreeModel

    @classmethod
    def fit(
        cls,
        labelled: Sequence[str],
        unlabelled: Sequence[str | None] = (),
        transcribed: Sequence[tuple[str, str]] = (),
    ) -> MainTextModel:
        """Train on pages whose main text is annotated with ``dom.LABEL_ATTRIBUTE``.

        ``transcribed`` holds pairs of unannotated HTML and its main text, one block per line. ``unlabelled`` pages are
        used only if their markup is unambiguous: they have exactly one ``<article>``, which contains the headline and
        no potential boilerplate.
        """
        if not (labelled or transcribed):
            raise InvalidParameters("training needs at least one labelled page")
        trees = PageTrees([*(html for html, _ in transcribed), *labelled, *unlabelled])
        in_article, is_unambiguous = _infer_article_labels(trees)
        is_labelled = trees.page < len(transcribed) + len(labelled)
        labelled_main = (
            _align_main_text_blocks(trees, [text for _, text in transcribed])
            | trees.nodes.labelled_main
        )
        states = _derive_node_states(
            trees, np.where(is_labelled, labelled_main, in_article & trees.is_text)
        )

        is_train = is_labelled | is_unambiguous
        parents = trees.forest.parents[is_train]
        forest = Forest(
            np.where(parents < 0, -1, np.cumsum(is_train)[parents] - 1),
            np.array(trees.nodes.depth)[is_train],
        )
        initial_model = TreeModel(np.zeros((FEATURE_COUNT, 3)), np.zeros((2, 3, 3)))
        return cls(
            initial_model.fitted(
                forest,
                trees.features[is_train],
                trees.kinds[is_train],
                states[is_train],
                _REGULARIZATION,
            )
        )

    @classmethod
    def fit_to_crawl(
        cls,
        pages: DataFrame,
        labels: DataFrame | None = None,
        *,
        sample_pages: int = SAMPLE_PAGES,
    ) -> MainTextModel:
        """Train on the built-in layouts and a sample of at most ``sample_pages`` pages.

        If ``labels`` (the main ``text`` by ``page_id``) is given, only labelled pages are sampled. A null text is
        treated as unlabelled, and an empty text means that the page has no article.
        """
        eligible_pages = _select_within_size_limit(pages, "html")
        if labels is None:
            sample = bounded_sample(
                eligible_pages, "page_id", sample_pages, pages.count()
            )
            return cls.fit(
                generate_layout_pages(LAYOUT_PAGES),
                [html for _, html in sample.collect()],
            )
        valid_labels = _select_within_size_limit(labels, "text").join(
            pages.select("page_id"), "page_id", "semi"
        )
        sample = eligible_pages.join(
            broadcast(bounded_sample(valid_labels, "page_id", sample_pages)), "page_id"
        )
        transcribed = (
            sample.orderBy("page_id", "html", "text")
            .limit(sample_pages)
            .select("html", "text")
            .collect()
        )
        return cls.fit(generate_layout_pages(LAYOUT_PAGES), transcribed=transcribed)

    def blocks(self, pages: list[str | None]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in document order, each with its probability of being main text."""
        trees = PageTrees(pages)
        probs = self.model.marginals(trees.forest, trees.features, trees.kinds)[
            :, CONTENT
        ]
        page_blocks = [[] for _ in pages]
        for page, text, prob in zip(
            trees.page.tolist(), trees.nodes.text, probs.tolist()
        ):
            if text:
                page_blocks[page].append((text, prob))
        return page_blocks

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace each row's ``html`` with the main ``text`` extracted from the full page, without a shuffle.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
        A null page, or one without an article, yields an empty string. An existing ``text`` column is overwritten,
        other columns pass through unchanged, and duplicate rows are preserved.
        """

        def extract_batch(html: pa.Array) -> pa.Array:
            sources = [
                page and page.decode(errors="replace")
                for page in html.cast(pa.large_binary()).to_pylist()
            ]
            batch_ids = (
                np.cumsum([len(page or "") for page in sources]) // _MAX_CHARS_PER_BATCH
            )
            page_blocks = (
                page
                for start, end in pairwise(run_offsets(batch_ids))
                for page in self.blocks(sources[start:end])
            )
            return pa.array(
                [
                    "\n".join(text for text, prob in page if prob >= 0.5)
                    for page in page_blocks
                ],
                pa.string(),
            )

        extract_udf = make_arrow_udf(pages.sparkSession, extract_batch, "string")
        return pages.withColumn("text", extract_udf(col("html").cast("string"))).drop(
            "html"
        )


def _select_within_size_limit(df: DataFrame, column: str) -> DataFrame:
    return df.select("page_id", col(column).cast("string")).filter(
        octet_length(column) <= SAMPLE_PAGE_BYTES
    )


def _align_main_text_blocks(trees: PageTrees, main_texts: Sequence[str]) -> np.ndarray:
    """Return a mask of the blocks in the first ``len(main_texts)`` pages that match a line of their main text.

    Sequence alignment distinguishes a headline from its duplicates elsewhere on the page.
    """
    is_matched = np.zeros(len(trees.page), bool)
    for page, main_text in enumerate(main_texts):
        nodes = np.flatnonzero((trees.page == page) & trees.is_text)
        lines = [
            " ".join(words) for line in main_text.split("\n") if (words := line.split())
        ]
        matcher = SequenceMatcher(
            None, [trees.nodes.text[node] for node in nodes], lines
        )
        for start, _, size in matcher.get_matching_blocks():
            is_matched[nodes[start : start + size]] = True
    return is_matched


def _infer_article_labels(trees: PageTrees) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each node is in an ``<article>``, and whether its page can be labelled from that alone."""
    root = trees.forest.roots[trees.page]
    is_article = trees.has_tag("article")
    in_article = trees.within(is_article)
    maybe_boilerplate = (
        (trees.hints & BOILERPLATE_HINTS > 0)
        | trees.has_tag("div")
        | (2 * trees.link_chars > trees.chars)
    )
    is_unambiguous = (
        (trees.total(is_article) == 1)
        & (trees.total(in_article & trees.has_tag("h1")) == 1)
        & (trees.total(in_article & maybe_boilerplate) == 0)
    )
    return in_article, is_unambiguous[root]


def _derive_node_states(trees: PageTrees, is_main_text: np.ndarray) -> np.ndarray:
    """Return each node's state. Nodes containing main text are content, from its lowest common ancestor downwards."""
    subtree_counts = trees.total(is_main_text)
    is_common_ancestor = (
        subtree_counts == subtree_counts[trees.forest.roots[trees.page]]
    ) & ~trees.is_text
    return np.select(
        [
            subtree_counts == 0,
            is_common_ancestor & (trees.total(is_common_ancestor) > 1),
        ],
        [BOILERPLATE, FRAME],
        CONTENT,
    )
