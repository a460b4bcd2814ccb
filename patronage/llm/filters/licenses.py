"""Detect license text in documents using k-gram matching and diagonal voting.

When a document contains a template, their shared word k-grams all have the same offset between the position in the
document and the position in the template, so they lie on one diagonal. An inserted or deleted word shifts the rest of
the match to an adjacent diagonal.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    lag,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from patronage.llm.common.batches import Columns, map_batches
from patronage.llm.common.frames import select_texts_with_id
from patronage.llm.common.words import ALPHANUMERIC_MASK, RollingHash, WordSpans
from patronage.llm.filters.license_templates import TEMPLATES, LicenseTemplate
from patronage.sources.readers import create_literal_df
from patronage.sources.scratch import materialize

GRAM_WORDS = 3
# Each hit includes the words that a match on its diagonal could cover, up to this many on either side, so spans can
# be verified without shuffling or rereading the full text.
CONTEXT_WORDS = 40
# Texts are split into chunks of this many words before the join, which bounds the row size.
CHUNK_WORDS = 512


class _MatchSpan(NamedTuple):
    first_word: int
    last_word: int
    similarity: float


class _CompiledTemplate:
    """A tokenized template with its k-gram hashes and the thresholds derived from its minimum similarity."""

    def __init__(self, template: LicenseTemplate):
        words = WordSpans(pa.array([template.text]), ALPHANUMERIC_MASK, lower=True)
        if not (words.counts[0] and 0 < template.min_similarity <= 1):
            raise InvalidParameters(
                f"{template} needs words, and a similarity above 0 and up to 1"
            )
        self.template = template
        self.words = words.strings.view(pa.string()).to_pylist()
        self.width = min(GRAM_WORDS, len(self.words))
        grams = RollingHash(words.hashes()[0]).windows(self.width).view(np.int64)
        self.grams = grams[: len(self.words) - self.width + 1].tolist()
        # Each deleted, substituted or inserted word shifts the diagonal by at most one and invalidates a few k-grams.
        self.slack = math.floor(len(self.words) / template.min_similarity + 1e-9) - len(
            self.words
        )
        max_missing = len(self.words) - math.ceil(
            len(self.words) * template.min_similarity - 1e-9
        )
        self.min_votes = max(
            len(self.grams) - self.width * max_missing - (self.width - 1) * self.slack,
            1,
        )
        # Diagonals are neighbours if their contexts can overlap. An exact match stays on one diagonal.
        self.neighbourhood = len(self.words) + 2 * self.slack if self.slack else 0
        # Bitmasks of template positions: where each word occurs, and where a match can start.
        self._places: dict[str, int] = defaultdict(int)
        for position, word in enumerate(self.words):
            self._places[word] |= 1 << position
        self._openings = (2 << max_missing) - 1

    def verify(self, contexts: list[dict]) -> list[_MatchSpan]:
        """Return the best span of each match in a band. A span competes with those that start in its first half."""
        match_masks = {
            position: self._places[word]
            for context in contexts
            for position, word in enumerate(
                context["words"].split(" "), context["start"]
            )
            if word in self._places
        }
        spans: list[_MatchSpan] = []
        for i, start in enumerate(sorted(match_masks)):
            is_competing = (
                bool(spans) and 2 * start <= spans[-1].first_word + spans[-1].last_word
            )
            threshold = (
                spans[-1].similarity if is_competing else self.template.min_similarity
            )
            if (
                not match_masks[start] & self._openings
                or (len(match_masks) - i) / len(self.words) < threshold
            ):
                continue
            if (span := self._best_span(match_masks, start)).similarity >= threshold:
                if is_competing:
                    spans.pop()
                spans.append(span)
        return spans

    def _best_span(self, match_masks: dict[int, int], start: int) -> _MatchSpan:
        """Find the best span from ``start`` by bit-parallel longest common subsequence (Crochemore et al., 2001)."""
        size = len(self.words)
        best = _MatchSpan(start, start, 0.0)
        unmatched = full_mask = (1 << size) - 1
        for length, position in enumerate(range(start, start + size + self.slack), 1):
            match_bits = unmatched & match_masks.get(position, 0)
            unmatched = (
                (unmatched + match_bits) | (unmatched - match_bits)
            ) & full_mask
            lcs_length = size - unmatched.bit_count()
            if length - lcs_length > self.slack:
                break
            if (similarity := lcs_length / max(size, length)) > best.similarity:
                best = _MatchSpan(start, position, similarity)
        return best


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_words`` and its license ``matches``, sorted by position.

    A match has ``first_word`` and ``last_word`` (zero-based), the ``template`` index, its ``label``, and the
    ``similarity``: the length of the longest common subsequence of words divided by the length of the template or the
    span, whichever is longer. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Matches
    may overlap, and every occurrence of an exact-match template is reported. A fuzzy match must share a k-gram with
    its template and yields its most similar span, with ties broken by the latest start. A word more than
    ``CONTEXT_WORDS`` from every shared k-gram counts as a mismatch.

    Texts are never truncated. A null or empty text has no words and no matches. Duplicate rows count once, rows with a
    null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    patterns = [_CompiledTemplate(template) for template in templates]
    if not patterns:
        raise InvalidParameters("a scan needs at least one template")
    hits = materialize(_find_kgram_hits(select_texts_with_id(documents), patterns))
    word_counts = hits.filter("opens_text").select("doc_id", "n_words")
    matches = _verify_bands(
        _find_candidate_bands(hits.filter(isnotnull("template")), patterns), patterns
    )
    return (
        word_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("match")).alias("matches"),
        )
    )


def _find_kgram_hits(texts: DataFrame, patterns: list[_CompiledTemplate]) -> DataFrame:
    """Join text k-grams to template positions on their hash. Keep each text's first row even if it is unmatched."""
    widths = sorted({pattern.width for pattern in patterns})
    chunks = map_batches(
        texts,
        lambda doc_ids, batch: _hash_text_chunks(doc_ids, batch, widths),
        "doc_id bigint, n_words bigint, start bigint, words array<string>, grams array<bigint>",
    )
    postings = [
        (
            gram,
            template_id,
            offset,
            offset + pattern.slack,
            len(pattern.words) - offset + pattern.slack,
        )
        for template_id, pattern in enumerate(patterns)
        for offset, gram in enumerate(pattern.grams)
    ]
    index = create_literal_df(
        texts.sparkSession,
        postings,
        "gram bigint, template int, place int, before int, onward int",
    )

    word_offset = expr(f"int(slot DIV {len(widths)})")
    position = col("start") + word_offset
    radius = lit(CONTEXT_WORDS)
    before = least("before", position, radius)
    context_words = F.slice(
        "words",
        least("start", radius) + word_offset - before + 1,
        before + least("onward", radius),
    )
    context = struct(
        (position - before).alias("start"),
        array_join(context_words, " ").alias("words"),
    )
    is_first_row = (col("start") == 0) & (coalesce("slot", lit(0)) == 0)
    return (
        chunks.select("*", posexplode_outer("grams").alias("slot", "gram"))
        .join(broadcast(index), "gram", "left")
        .filter(isnotnull("template") | is_first_row)
        .select(
            "doc_id",
            "n_words",
            is_first_row.alias("opens_text"),
            "template",
            (position - col("place")).alias("diagonal"),
            when(isnotnull("template"), context).alias("context"),
        )
    )


def _hash_text_chunks(doc_ids: pa.Array, texts: pa.Array, widths: list[int]) -> Columns:
    """Return each chunk's words with context, and its k-gram hashes per width (0 if a k-gram overruns the text)."""
    words = WordSpans(texts, ALPHANUMERIC_MASK, lower=True)
    rolling_hash = RollingHash(words.hashes()[0])
    grams = np.stack([rolling_hash.windows(width) for width in widths], axis=1)
    for column, width in enumerate(widths):
        n_incomplete = np.minimum(words.counts, width - 1)
        grams[concat_ranges(words.offsets[1:] - n_incomplete, n_incomplete), column] = 0

    chunk_counts = np.maximum(-(-words.counts // CHUNK_WORDS), 1)
    row_indices = lengths_to_row_indices(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * CHUNK_WORDS
    first_words = words.offsets[row_indices] + starts
    overlap = np.minimum(starts, CONTEXT_WORDS)
    sizes = overlap + np.minimum(
        words.counts[row_indices] - starts, CHUNK_WORDS + CONTEXT_WORDS
    )
    return (
        doc_ids.take(row_indices),
        words.counts[row_indices],
        starts,
        to_list_array(
            words.strings.view(pa.string()).take(
                concat_ranges(first_words - overlap, sizes)
            ),
            lengths_to_offsets(sizes),
        ),
        to_list_array(
            grams.view(np.int64).ravel(),
            np.append(first_words, len(grams)) * len(widths),
        ),
    )


def _find_candidate_bands(
    hits: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Count votes per diagonal, merge neighbouring diagonals into bands, and keep bands with enough votes to match."""

    def lookup_by_template(values: list[int]) -> Column:
        return lit(values)[col("template")]

    diagonals = hits.groupBy("doc_id", "template", "diagonal").agg(
        count("*").alias("votes"), collect_set("context").alias("contexts")
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn(
            "opens_band",
            gap > lookup_by_template([pattern.neighbourhood for pattern in patterns]),
        )
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy("doc_id", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            flatten(collect_list("contexts")).alias("contexts"),
        )
        .filter(
            col("votes")
            >= lookup_by_template([pattern.min_votes for pattern in patterns])
        )
        .select("doc_id", "template", "contexts")
    )


def _verify_bands(bands: DataFrame, patterns: list[_CompiledTemplate]) -> DataFrame:
    def verify_batch(
        doc_ids: pa.Array, template_ids: pa.Array, contexts: pa.Array
    ) -> Columns:
        rows, matches = [], []
        for row, template_id in enumerate(template_ids.to_pylist()):
            for span in patterns[template_id].verify(contexts[row].as_py()):
                rows.append(row)
                matches.append(
                    {
                        **span._asdict(),
                        "template": template_id,
                        "label": patterns[template_id].template.label,
                    }
                )
        return doc_ids.take(np.array(rows, np.int64)), matches

    match_schema = "struct<first_word: bigint, last_word: bigint, template: int, label: string, similarity: double>"
    return map_batches(bands, verify_batch, f"doc_id bigint, match {match_schema}")
