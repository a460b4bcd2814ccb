"""Select the marker terms that distinguish toxic texts from clean ones.

Toxicity usually comes from a few words in a text on any topic. With the full vocabulary, a text's nearest neighbours
share its topic and language rather than its tone. The TF-IDF features are therefore limited to the words and stems
that correlate with the label, plus one out-of-vocabulary term for all other words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, expr, isnotnull

from patronage.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    to_list_array,
)
from patronage.llm.common.batches import Columns, map_batches
from patronage.llm.common.words import ALPHANUMERIC_MASK, WordSpans
from patronage.llm.filters.block_max import SparseRows
from patronage.sources.scratch import materialize

# A stem is a word prefix followed by "*". It lets rare word forms share statistics with related forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)
FOLDS = 5
# Minimum precision (the fraction of occurrences that are toxic) and G-test statistic for a term to be a marker.
MIN_PRECISION = 0.5
MIN_EVIDENCE = 25.0


class EncodedWords:
    """The lowercased words of a batch of texts, dictionary-encoded as indices into ``distinct``."""

    def __init__(self, texts: pa.Array):
        words = WordSpans(texts, ALPHANUMERIC_MASK, lower=True)
        encoded = words.strings.view(pa.string()).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.distinct = lowercased.dictionary
        self.codes = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]
        self.offsets = words.offsets
        self.counts = words.counts


class MarkerLexicon:
    """Terms ranked from most to least predictive. A word maps to its highest-ranked matching term, if any."""

    def __init__(self, terms: Sequence[str]):
        self.terms = pa.array(terms, pa.string())

    def _terms_of(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the marker words and their term ids."""
        stems = pc.if_else(
            pc.ends_with(self.terms, "*"), pc.utf8_rtrim(self.terms, "*"), None
        )
        matches = [pc.index_in(words.distinct, self.terms)]
        for length in pc.unique(pc.utf8_length(stems.drop_null())).to_pylist():
            stems_of_length = pc.if_else(
                pc.equal(pc.utf8_length(stems), length), stems, None
            )
            matches.append(
                pc.index_in(
                    pc.utf8_slice_codeunits(words.distinct, 0, length), stems_of_length
                )
            )
        term_ids = pc.min_element_wise(*matches).fill_null(-1).to_numpy()[words.codes]
        return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]

    def count(self, words: EncodedWords) -> SparseRows:
        """Return the term frequencies of each text."""
        positions, term_ids = self._terms_of(words)
        row_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        packed_keys, counts = np.unique(
            row_indices << 32 | term_ids, return_counts=True
        )
        sizes = np.bincount(packed_keys >> 32, minlength=len(words.counts))
        return SparseRows(lengths_to_offsets(sizes), packed_keys & 0xFFFFFFFF, counts)

    def condense(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each ``text`` filtered to its marker words, with its original word count as ``n_words``."""
        positions, _ = self._terms_of(words := EncodedWords(texts))
        marker_words = to_list_array(
            words.distinct.take(words.codes[positions]),
            np.searchsorted(positions, words.offsets),
        )
        return pa.record_batch(
            {"text": pc.binary_join(marker_words, " "), "n_words": words.counts}
        )


def select_markers(
    examples: DataFrame, max_terms: int
) -> tuple[MarkerLexicon, list[MarkerLexicon]]:
    """Build a lexicon from all ``examples`` (``text``, ``toxic``, ``fold``), and one per fold with that fold held out.

    A term occurs once per distinct matching word in an example. Each lexicon has at most ``max_terms`` terms.
    """
    count_cols = [
        f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    schema = ", ".join(["word string", *(f"{name} int" for name in count_cols)])
    words = map_batches(
        examples.select("text", "toxic", "fold"), _count_words_by_fold, schema
    )
    words = materialize(words.repartition("word").groupBy("word").agg(*sum_exprs))
    totals = np.array([total or 0 for total in words.agg(*sum_exprs).first()]).reshape(
        FOLDS, 2
    )

    stems = (
        f"IF(length(word) >= {length}, concat(left(word, {length}), '*'), NULL)"
        for length in STEM_LENGTHS
    )
    term_counts = words.selectExpr(
        f"explode(array(word, {', '.join(stems)})) AS term", *count_cols
    ).filter(isnotnull("term"))
    train_splits = [
        [fold for fold in range(FOLDS) if fold != held_out]
        for held_out in (None, *range(FOLDS))
    ]
    scores = array(
        *(
            expr(_precision_lower_bound_sql(folds, *totals[folds].sum(axis=0)))
            for folds in train_splits
        )
    )
    candidates = (
        term_counts.groupBy("term")
        .agg(*sum_exprs)
        .filter(" + ".join(count_cols[1::2]) + " > 1")
        .select("term", scores.alias("merits"))
        .filter(array_max("merits") > 0)
        .orderBy(array_max("merits").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    ranked = (
        sorted((values[i], len(term), term) for term, values in candidates)
        for i in range(len(train_splits))
    )
    lexicons = [
        MarkerLexicon([term for score, _, term in reversed(terms) if score])
        for terms in ranked
    ]
    return lexicons[0], lexicons[1:]


def _count_words_by_fold(texts: pa.Array, toxic: pa.Array, folds: pa.Array) -> Columns:
    words = EncodedWords(texts)
    packed_keys = np.sort(lengths_to_row_indices(words.counts) << 32 | words.codes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    col_indices = (2 * folds.to_numpy().astype(np.int64) + toxic.to_numpy())[
        packed_keys >> 32
    ]
    vocab_size = len(words.distinct)
    counts = np.bincount(
        col_indices * vocab_size + (packed_keys & 0xFFFFFFFF),
        minlength=2 * FOLDS * vocab_size,
    )
    return words.distinct, *counts.reshape(2 * FOLDS, vocab_size)


def _precision_lower_bound_sql(
    folds: list[int], clean_total: int, toxic_total: int
) -> str:
    """Build a SQL expression that gives a conservative estimate of a term's precision, or 0 if it is not a marker."""
    clean, toxic = (
        "(" + " + ".join(f"{label}_{fold}" for fold in folds) + ")"
        for label in ("clean", "toxic")
    )
    base_rate = (toxic_total + 1) / (clean_total + toxic_total + 2)
    occurrences = f"({clean} + {toxic})"
    g_statistic = " + ".join(
        f"2 * {count} * ln(greatest({count}, 1) / (greatest({occurrences}, 1) * {expected_rate:e}))"
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_marker = f"{toxic} >= {occurrences} * {max(base_rate, MIN_PRECISION):e} AND {g_statistic} >= {MIN_EVIDENCE}"
    return f"IF({is_marker}, {toxic} / ({occurrences} + 3), 0)"
