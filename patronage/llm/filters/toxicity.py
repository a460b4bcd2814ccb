"""Score texts for toxicity with a weighted k-nearest-neighbours classifier on TF-IDF cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from patronage.llm.common.batches import Columns, make_arrow_udf, map_batches
from patronage.llm.common.frames import (
    bounded_sample,
    select_id_and_text,
    select_texts_with_id,
)
from patronage.llm.common.words import ALPHANUMERIC_MASK, RollingHash, WordSpans
from patronage.llm.filters.block_max import MAX_ROWS, BlockMaxIndex, SparseRows
from patronage.llm.filters.markers import (
    FOLDS,
    MarkerLexicon,
    EncodedWords,
    select_markers,
)
from patronage.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 40_000
MAX_TERMS = 5_000
NEIGHBOURS = 7
THRESHOLD = 0.5

# Kept low because non-marker words are common. They distinguish a marker-dense text from a long one with a few markers.
_OTHER_WORDS_IDF = 0.3
# Kernel bandwidth: a vote's weight decays by a factor of e over this cosine distance.
_BANDWIDTH = 0.25
# Additive smoothing for both classes, so that distant neighbours have little effect even when they agree.
_PRIOR_WEIGHT = 0.25
# Calibration weights in the absence of data: texts default to clean, and the vote log odds are used unscaled.
_PRIOR_CALIBRATION = np.array([-2.0, 0.0, 1.0])
_SHINGLE_WORDS = 3
_ASSESSMENT_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: bigint, toxic: int, cosine: double>>"


class ExampleIndex:
    """Labelled texts indexed as unit vectors of ``sqrt(count) * idf``. Expects ``MarkerLexicon.condense`` output."""

    def __init__(self, rows: pa.RecordBatch, markers: MarkerLexicon, idf: np.ndarray):
        self.markers, self.idf = markers, idf
        self.doc_ids = rows["doc_id"].to_numpy()
        self.toxic = rows["toxic"].to_numpy()
        self._index = BlockMaxIndex(self.vectors(rows), len(idf) + 1)

    def vectors(self, texts: pa.RecordBatch) -> SparseRows:
        """Return L2-normalized TF-IDF vectors, whose last term represents all out-of-vocabulary (OOV) words.

        A text without markers has an empty vector and therefore no neighbours.
        """
        counts = self.markers.count(EncodedWords(texts["text"]))
        oov_counts = texts["n_words"].to_numpy() - np.diff(
            lengths_to_offsets(counts.weights)[counts.offsets]
        )
        needs_oov = (counts.sizes > 0) & (oov_counts > 0)
        term_ids = np.insert(counts.terms, counts.offsets[1:][needs_oov], len(self.idf))
        term_freqs = np.insert(
            counts.weights, counts.offsets[1:][needs_oov], oov_counts[needs_oov]
        )
        weights = np.sqrt(term_freqs) * np.append(self.idf, _OTHER_WORDS_IDF)[term_ids]
        sizes = counts.sizes + needs_oov
        norms = np.sqrt(
            np.bincount(lengths_to_row_indices(sizes), weights**2, len(sizes))
        )
        return SparseRows(
            lengths_to_offsets(sizes), term_ids, weights / np.repeat(norms, sizes)
        )

    def vote(
        self, texts: pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest examples, their cosine similarities, and the calibration features.

        The features are a no-neighbours indicator, a has-neighbours indicator, and the log odds of the weighted votes.
        """
        rows, cosines = self._index.search(self.vectors(texts), k)
        weights = np.exp((cosines - 1) / _BANDWIDTH) * (rows >= 0)
        toxic_weight = (weights * np.append(self.toxic, 0)[rows]).sum(axis=1)
        odds = (toxic_weight + _PRIOR_WEIGHT) / (
            weights.sum(axis=1) - toxic_weight + _PRIOR_WEIGHT
        )
        return (
            rows,
            cosines,
            np.column_stack([rows[:, 0] < 0, rows[:, 0] >= 0, np.log(odds)]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated k-NN classifier. Scores depend only on the text, so duplicates score the same, labelled or not."""

    examples: ExampleIndex
    neighbours: int
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        neighbours: int = NEIGHBOURS,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        ``max_examples`` and ``max_terms`` limit the size of the index, which is broadcast to every executor. Document
        frequencies are computed over all documents. Votes are calibrated by Platt scaling on folds held out from both
        marker selection and the neighbour index. Exact duplicates and most near-duplicates of an example count once.
        Null labels are ignored, and a document with conflicting labels is treated as toxic. With no examples, every
        text scores as probably clean.
        """
        if not (0 < max_examples <= MAX_ROWS and max_terms > 0 and neighbours > 0):
            raise InvalidParameters(
                f"the bounds of a toxicity model must be positive, and examples at most {MAX_ROWS}"
            )
        with scratch_scope():
            labelled = materialize(
                _deduplicate_examples(
                    select_texts_with_id(documents), labels, max_examples
                )
            )
            markers, fold_markers = select_markers(labelled, max_terms)
            all_markers = MarkerLexicon(
                sorted(
                    {
                        term
                        for lexicon in (markers, *fold_markers)
                        for term in lexicon.terms.to_pylist()
                    }
                )
            )
            rows = _collect_marker_texts(labelled, all_markers)
        idf, *fold_idfs = _compute_idf(
            select_id_and_text(documents), all_markers, [markers, *fold_markers]
        )

        features = np.zeros((len(rows), len(_PRIOR_CALIBRATION)))
        folds = rows["fold"].to_numpy()
        for fold in np.unique(folds):
            train_index = ExampleIndex(
                rows.filter(folds != fold), fold_markers[fold], fold_idfs[fold]
            )
            *_, features[folds == fold] = train_index.vote(
                rows.filter(folds == fold), neighbours
            )
        return cls(
            ExampleIndex(rows, markers, idf),
            neighbours,
            _fit_platt_scaling(features, rows["toxic"].to_numpy()),
        )

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a toxicity ``score`` from 0 to 1 for its full text, and supporting evidence.

        The evidence is the text's marker ``terms`` and its ``neighbours``, nearest first, with ties broken by lowest
        id. Texts without markers, including null and empty ones, get the score calibrated on examples with no
        neighbours. Null and duplicate ids pass through, and other columns are ignored.
        """
        assessed = select_id_and_text(documents).select(
            "doc_id", self._assessment(documents.sparkSession).alias("found")
        )
        return assessed.select("doc_id", "found.*")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold. Preserves all columns and does not shuffle."""
        return documents.filter(
            self._assessment(documents.sparkSession)["score"] < threshold
        )

    def _assessment(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        assess_udf = make_arrow_udf(
            spark,
            lambda texts: broadcast_model.value._assess(texts),
            _ASSESSMENT_SCHEMA,
        )
        return assess_udf(col("text").cast("string"))

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        examples = self.examples
        marker_texts = self.examples.markers.condense(texts)
        term_counts = examples.markers.count(EncodedWords(marker_texts["text"]))
        rows, cosines, features = examples.vote(marker_texts, self.neighbours)
        neighbour_rows = rows[rows >= 0]
        neighbour_fields = [
            examples.doc_ids[neighbour_rows],
            examples.toxic[neighbour_rows],
            cosines[rows >= 0],
        ]
        return pa.StructArray.from_arrays(
            [
                _chance(features, self.calibration),
                to_list_array(
                    examples.markers.terms.take(term_counts.terms), term_counts.offsets
                ),
                to_list_array(
                    pa.StructArray.from_arrays(
                        neighbour_fields, ["doc_id", "toxic", "cosine"]
                    ),
                    lengths_to_offsets((rows >= 0).sum(axis=1)),
                ),
            ],
            ["score", "terms", "neighbours"],
        )


def _deduplicate_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts and deduplicate them by MinHash, returning ``doc_id``, ``text``, ``toxic`` and ``fold``.

    Without deduplication, every word of a heavily duplicated toxic text would become a marker.
    """
    toxic = col("toxic").try_cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id"), "doc_id", "semi")
    )
    labelled = texts.join(
        broadcast(bounded_sample(valid_labels, "doc_id", limit)), "doc_id"
    )

    minhash_udf = make_arrow_udf(texts.sparkSession, _compute_minhashes, "bigint")
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("doc_id")
    )
    return (
        labelled.withColumn("family", minhash_udf("text"))
        .withColumn("first", row_number)
        .filter("first = 1")
        .select(
            "doc_id",
            "text",
            "toxic",
            pmod(xxhash64("family"), FOLDS).cast("int").alias("fold"),
        )
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. The collision probability is the Jaccard similarity of the texts' shingles."""
    words = WordSpans(texts, ALPHANUMERIC_MASK, lower=True)
    rolling_hash = RollingHash(words.hashes()[0])
    widths = np.minimum(words.counts, _SHINGLE_WORDS)
    minhashes = np.zeros(len(texts), np.uint64)
    for width in np.unique(widths[widths > 0]):
        shingle_counts = words.counts[widths == width] - width + 1
        hashes = rolling_hash.windows(width)[
            concat_ranges(words.offsets[:-1][widths == width], shingle_counts)
        ]
        minhashes[widths == width] = np.minimum.reduceat(
            hashes, lengths_to_offsets(shingle_counts)[:-1]
        )
    return pa.array(minhashes.view(np.int64))


def _collect_marker_texts(
    labelled: DataFrame, all_markers: MarkerLexicon
) -> pa.RecordBatch:
    """Collect the examples to the driver, filtered to their marker words and sorted by id."""
    marker_texts = map_batches(
        labelled.select("text", "doc_id", "toxic", "fold"),
        lambda texts, *other_cols: (*all_markers.condense(texts).columns, *other_cols),
        "text string, n_words bigint, doc_id bigint, toxic int, fold int",
    )
    table = marker_texts.toArrow().sort_by("doc_id")
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _compute_idf(
    documents: DataFrame, all_markers: MarkerLexicon, lexicons: list[MarkerLexicon]
) -> list[np.ndarray]:
    """Compute each lexicon's smoothed IDF in one pass over all documents. The last slot holds the document count."""
    offsets = lengths_to_offsets([len(lexicon.terms) for lexicon in lexicons])

    def count_doc_frequencies(texts: pa.Array) -> Columns:
        words = EncodedWords(all_markers.condense(texts)["text"])
        slots = [
            start + lexicon.count(words).terms
            for start, lexicon in zip(offsets, lexicons)
        ]
        return np.unique(
            np.concatenate([*slots, np.full(len(texts), offsets[-1])]),
            return_counts=True,
        )

    counts = np.zeros(offsets[-1] + 1)
    partial_counts = map_batches(
        documents.select("text"), count_doc_frequencies, "slot bigint, count bigint"
    )
    for slot, count in partial_counts.groupBy("slot").sum("count").collect():
        counts[slot] = count
    return np.split(1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), offsets[1:-1])


def _chance(features: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * calibration).sum(axis=1) / 2)


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a unit-variance Gaussian prior by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + (
            (weights - _PRIOR_CALIBRATION) ** 2
        ).sum() / 2

    weights = _PRIOR_CALIBRATION
    while True:
        probs = _chance(features, weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + weights - _PRIOR_CALIBRATION
        )
        while np.abs(step).max() > 1e-7 and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            return weights
        weights = weights - step
