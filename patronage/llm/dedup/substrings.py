"""Remove substrings that also occur in an earlier document, using Rabin-Karp hashes of sliding word windows.

Each window has two independent 64-bit hashes. One assigns it to a bucket, and only the other is shuffled and compared.
Buckets hold about a million windows regardless of corpus size, so the collision probability per window stays near
1e-13.

The input is scanned three times, and retried tasks must read rows in the same order, so pass a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    isnotnull,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh32_intdigest

from patronage.errors import InvalidParameters
from patronage.functions.text import column_named
from patronage.llm.common.arrays import (
    decode_varints,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
    encode_varints,
)
from patronage.llm.common.batches import (
    Batches,
    Columns,
    make_arrow_udf,
    map_groups,
    map_partitions,
)
from patronage.llm.common.frames import (
    select_id_and_text,
    select_texts_with_id,
    materialize_and_release,
    unique_column_name,
)
from patronage.llm.common.words import RollingHash, WordSpans
from patronage.llm.dedup.parcels import (
    BucketRouter,
    coalesce_batches,
    decode_window_locations,
    split_messages_by_kind,
)

WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024

# Ids are tracked modulo this many slots, which bounds the list of conflicts (different texts sharing an id).
_ID_SLOTS = 65_521
_CUT = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def compute_substring_removals(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    The output columns are ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and ``removed``,
    the maximal ``[start, end)`` intervals of removed word indices. Words are split on ASCII whitespace and compared
    without normalization. Windows are matched against the original input, and repetition within a single document
    does not trigger removal.

    Null texts stay null and have no words. Texts shorter than a window are unchanged. Rows that share an id are
    processed by their own text and are not deduplicated against each other. Rows with a null id are dropped, and other
    columns are ignored.
    """
    df, removal = _prepare_removals(select_id_and_text(documents), window_words)
    return df.select("doc_id", removal.alias("cut")).select("doc_id", "cut.*")


def remove_duplicate_substrings(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``compute_substring_removals``, preserving all other columns.

    Documents that have all their words removed are dropped.
    """
    df, removal = _prepare_removals(documents, window_words)
    row_struct = struct(*map(column_named, documents.columns))
    return (
        df.select(row_struct.alias("row"), explode(array(removal)).alias("cut"))
        .filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
        .select(col("row").withField("text", col("cut.text")).alias("row"))
        .select("row.*")
    )


def _prepare_removals(documents: DataFrame, width: int) -> tuple[DataFrame, Column]:
    if width < 1:
        raise InvalidParameters("a window must have at least one word")
    texts = select_texts_with_id(documents)
    positions_col = unique_column_name(documents, "positions")
    total_bytes, conflict_slots = _profile_texts(texts)
    router = BucketRouter.to(total_bytes // TEXT_BYTES_PER_BUCKET + 1)
    duplicates = _find_duplicate_windows(texts, width, router, conflict_slots).toDF(
        "doc_id", positions_col
    )
    removal_udf = make_arrow_udf(
        documents.sparkSession,
        lambda batch, starts: _remove_duplicate_spans(batch, starts, width),
        _CUT,
    )
    joined = documents.filter(isnotnull("doc_id")).join(duplicates, "doc_id", "left")
    return joined, removal_udf(col("text").cast("string"), positions_col)


def _profile_texts(texts: DataFrame) -> tuple[int, list[int]]:
    """Return the total text size in bytes and the slots of ids that have more than one distinct text."""
    text_hash = xxhash64("text")
    stats_by_id = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("size"),
        (F.min(text_hash) != F.max(text_hash)).alias("mixed"),
    )
    conflict_slots = collect_set(when(col("mixed"), pmod("doc_id", _ID_SLOTS)))
    return stats_by_id.agg(zeroifnull(F.sum("size")), conflict_slots).first()


def _find_duplicate_windows(
    texts: DataFrame, width: int, router: BucketRouter, conflict_slots: Sequence[int]
) -> DataFrame:
    """Return, per document, the varint-encoded first position of each window also found in an earlier document."""
    messages = map_partitions(
        texts,
        lambda batches: _emit_window_messages(batches, width, router, conflict_slots),
        router.schema,
    )
    routed = router.deliver(messages)
    duplicates = map_groups(
        routed,
        ["bucket"],
        lambda batches: _find_bucket_duplicates(batches, router),
        router.schema,
    )
    by_document = map_groups(
        router.deliver(duplicates),
        ["bucket"],
        _group_by_document,
        "doc_id bigint, positions binary",
    )
    return materialize_and_release(by_document)


class _WindowBatch:
    """The sliding windows of a batch of texts, with each window's row index, start position and hashes."""

    def __init__(self, words: WordSpans, width: int):
        self.counts = np.maximum(words.counts - width + 1, 0)
        self.owners = lengths_to_row_indices(self.counts)
        self.first_words = concat_ranges(words.offsets[:-1], self.counts)
        self.positions = self.first_words - words.offsets[self.owners]
        self.hashes, self.routes = (
            RollingHash(tokens).windows(width)[self.first_words]
            for tokens in words.hashes()
        )


def _emit_window_messages(
    batches: Batches,
    width: int,
    router: BucketRouter,
    conflict_slots: Sequence[int] = (),
) -> Iterator[Columns]:
    """Emit messages for each batch's candidate windows and known duplicates.

    Only a window's first occurrence in the batch becomes a candidate, so common passages do not cause bucket skew.
    """
    for batch in batches:
        doc_ids, texts = batch.sort_by("doc_id").columns
        windows = _WindowBatch(WordSpans(texts), width)
        window_doc_ids = doc_ids.to_numpy()[windows.owners]
        codes = _factorize_hashes(windows.hashes)
        first_seen = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        duplicates = np.flatnonzero(window_doc_ids > window_doc_ids[first_seen][codes])
        tags = _compute_text_tags(
            texts,
            np.flatnonzero(np.isin(doc_ids.to_numpy() % _ID_SLOTS, conflict_slots)),
        )
        positions = windows.positions | tags[windows.owners] << 32
        yield router.pack(
            windows.routes[first_seen],
            window_doc_ids[first_seen],
            positions[first_seen],
            windows.hashes[first_seen],
        )
        yield router.pack(
            window_doc_ids[duplicates],
            window_doc_ids[duplicates],
            positions[duplicates],
        )


def _compute_text_tags(texts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return a nonzero hash for the texts at ``row_indices`` and 0 for the rest.

    The tag is stored in the high 32 bits of a position to distinguish texts that share an id.
    """
    tags = np.zeros(len(texts), np.int64)
    tags[row_indices] = [
        xxh32_intdigest(text.as_buffer() or b"") >> 1 | 1
        for text in texts.take(row_indices)
    ]
    return tags


def _find_bucket_duplicates(
    batches: Batches, router: BucketRouter
) -> Iterator[Columns]:
    """Emit windows whose hash also occurs in a smaller ``doc_id``. Memory is bounded by the bucket's distinct hashes."""
    earliest_windows = np.zeros((3, 0), np.int64)
    for messages in coalesce_batches(batches):
        candidates, hashes, known_duplicates = split_messages_by_kind(messages)
        windows = np.hstack(
            [
                earliest_windows,
                np.vstack([*decode_window_locations(candidates), hashes]),
            ]
        )

        codes = _factorize_hashes(windows[2])
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, windows[0])
        is_duplicate = windows[0] > min_doc_ids[codes]
        earliest_windows = windows.compress(~is_duplicate, axis=1)

        doc_ids, positions = np.hstack(
            [
                np.vstack(decode_window_locations(known_duplicates)),
                windows[:2].compress(is_duplicate, axis=1),
            ]
        )
        yield router.pack(doc_ids, doc_ids, positions)


def _group_by_document(batches: Batches) -> Iterator[Columns]:
    """Group positions by ``doc_id``. Each bucket covers an even share of the text, which bounds its window count."""
    doc_ids, positions = np.hstack(
        [decode_window_locations(messages) for messages in batches]
    )
    order = np.argsort(doc_ids, kind="stable")
    offsets = run_offsets(doc_ids[order])
    yield doc_ids[order[offsets[:-1]]], encode_varints(
        positions[order].view(np.uint64), offsets
    )


def _factorize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Dictionary-encode the hashes, assigning codes in order of first appearance."""
    return pa.array(hashes).dictionary_encode().indices.to_numpy()


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_positions: pa.Array, width: int
) -> pa.StructArray:
    words = WordSpans(texts)
    affected_rows = np.flatnonzero(duplicate_positions.is_valid())
    row_indices, starts, ends = _find_removal_intervals(
        texts.take(affected_rows), duplicate_positions.take(affected_rows), width
    )
    row_indices = affected_rows[row_indices]

    # Remove each interval with its trailing whitespace, or with its leading whitespace if it ends the text.
    start_words = words.offsets[row_indices] + starts
    end_words = words.offsets[row_indices] + ends
    at_end = ends == words.counts[row_indices]
    whitespace_starts = np.where(
        starts > 0, words.ends[start_words - 1], words.bounds[row_indices]
    )
    start_bytes = np.where(at_end, whitespace_starts, words.starts[start_words])
    end_bytes = np.where(
        at_end, words.bounds[row_indices + 1], words.starts.take(end_words, mode="clip")
    )
    segment_lengths = np.diff(
        np.stack([start_bytes, end_bytes], axis=1).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    deduplicated = to_binary_array(
        retained_bytes,
        words.bounds - lengths_to_offsets(end_bytes - start_bytes)[offsets],
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_valid(), deduplicated, None),
            words.counts,
            np.diff(lengths_to_offsets(ends - starts)[offsets]),
            to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
            ),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )


def _find_removal_intervals(
    texts: pa.Array, duplicate_positions: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and exclusive end of each maximal word interval to remove.

    Intervals cover the windows at ``duplicate_positions`` and any identical windows in the same text.
    """
    windows = _WindowBatch(WordSpans(texts), width)
    positions, offsets = decode_varints(duplicate_positions)
    (tags, positions), row_indices = np.divmod(
        positions.view(np.int64), 1 << 32
    ), lengths_to_row_indices(np.diff(offsets))
    tag_matches = (
        tags == _compute_text_tags(texts, np.unique(row_indices[tags > 0]))[row_indices]
    )
    flagged = (lengths_to_offsets(windows.counts)[row_indices] + positions)[
        tag_matches & (positions < windows.counts[row_indices])
    ]
    row_scoped_hashes = windows.hashes + windows.owners.view(np.uint64)
    duplicates = np.flatnonzero(
        pc.is_in(pa.array(row_scoped_hashes), pa.array(row_scoped_hashes[flagged]))
    )

    row_indices = windows.owners[duplicates]
    starts = windows.positions[duplicates]
    runs = run_offsets(row_indices, np.cumsum(np.diff(starts, prepend=0) > width))
    return row_indices[runs[:-1]], starts[runs[:-1]], starts[runs[1:] - 1] + width
