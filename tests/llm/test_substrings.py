"""Test substring deduplication against a naive sliding-window search."""

from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import queries, queries_sql
from patronage.llm.common.arrays import decode_varints
from patronage.llm.dedup import substrings
from patronage.llm.dedup.parcels import BucketRouter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, data_dir, run_duckdb_query


def reference_word_coverage(
    texts: dict[int, str | None], width: int
) -> dict[int, list[tuple[bytes, bool]]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        covered = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        result[doc_id] = [
            (word, position in covered) for position, word in enumerate(words)
        ]
        seen.update(windows)
    return result


@pytest.mark.parametrize(
    ("width", "partitions", "hubs"),
    [
        (13, 1, False),
        (13, 7, False),
        (4, 4, False),
        (1, 2, False),
        (13, 7, True),
        (1, 2, True),
    ],
)
def test_removals_match_naive_search(spark, monkeypatch, width, partitions, hubs):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 100_000 // partitions**2)
    if hubs:
        monkeypatch.setattr("patronage.llm.dedup.parcels.DIRECT_BUCKETS", 1)
    rng = Random(width)
    passages = [prose(rng, length) for length in (12, 13, 14, 26, 60)] + ["la " * 40]
    parts = (
        [prose(rng, rng.randrange(4), 9), rng.choice(passages)] for _ in range(240)
    )
    bodies = [
        "\n".join(part for _ in range(3) for part in next(parts)) for _ in range(80)
    ]
    bodies += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000, vocabulary=3),
        prose(rng, 3000, vocabulary=3),
    ]
    texts = {rng.randrange(-(2**63), 2**63): body for body in bodies}

    actual = collect_by_key(
        substrings.compute_substring_removals(
            documents(spark, texts.items(), partitions), width
        ),
        "doc_id",
    )
    assert actual.keys() == texts.keys()
    for doc_id, words in reference_word_coverage(texts, width).items():
        row = actual[doc_id]
        retained_words = [word for word, covered in words if not covered]
        runs = [
            list(run)
            for covered, run in groupby(
                range(len(words)), lambda position: words[position][1]
            )
            if covered
        ]
        assert row["removed"] == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(retained_words),
        )
        assert (
            row["text"].encode().split() == retained_words
            if runs
            else row["text"] == texts[doc_id]
        )


def test_preserves_columns_and_whitespace_of_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b c\n\ny\nz a b c \n"),
        (3, "a b\nc"),
        (4, None),
        (5, ""),
        (None, "a b c"),
    ]
    rows += [(6, "p q r p q r"), (7, "A b c é"), (8, "é p q r"), (8, "é p q r")]
    source_df = with_conflicting_columns(
        documents(spark, rows), "positions", "cut", "row", "n_words"
    )
    deduplicated_df = substrings.remove_duplicate_substrings(source_df, 3)
    assert deduplicated_df.columns == source_df.columns
    assert sorted(
        (row.doc_id, row.text, row.positions) for row in deduplicated_df.collect()
    ) == [
        (doc_id, text, "extra")
        for doc_id, text in [
            rows[0],
            (2, " x\ty\nz"),
            (4, None),
            (5, ""),
            rows[6],
            rows[7],
            (8, "é"),
            (8, "é"),
        ]
    ]


def test_texts_sharing_doc_id_are_trimmed_independently(spark):
    expected_by_text = {
        "a b c x y z": "x y z",
        "p q r s t u": "p q r s t u",
        "p q r a b c": "p q r",
        "": "",
        None: None,
    }
    rows = [(-9, "a b c"), *((-2, text) for text in expected_by_text)]
    actual = (
        substrings.compute_substring_removals(documents(spark, rows), 3)
        .filter("doc_id = -2")
        .collect()
    )
    assert sorted((row.text for row in actual), key=repr) == sorted(
        expected_by_text.values(), key=repr
    )


def test_hot_window_is_counted_once_per_batch_and_reduced_incrementally(monkeypatch):
    monkeypatch.setattr("patronage.llm.dedup.parcels.PENDING_BYTES", 1)
    batches = [
        pa.record_batch(
            {"doc_id": range(first_id, first_id + 50), "text": ["a b"] * 50}
        )
        for first_id in (100, 0, 50)
    ]
    schema = pa.schema(
        {
            "bucket": pa.int32(),
            "hashes": pa.binary(),
            "id_steps": pa.binary(),
            "positions": pa.binary(),
        }
    )
    message_batches = [
        pa.record_batch(list(columns), schema)
        for columns in substrings._emit_window_messages(
            iter(batches), 2, BucketRouter(1)
        )
    ]
    assert (
        sum(
            len(hashes or b"")
            for batch in message_batches
            for hashes in batch["hashes"].to_pylist()
        )
        == 3 * 8
    )

    duplicate_columns = substrings._find_bucket_duplicates(
        iter(message_batches), BucketRouter(1)
    )
    duplicate_batches = (
        pa.record_batch(list(columns), schema) for columns in duplicate_columns
    )
    actual = list(substrings._group_by_document(duplicate_batches))
    assert sorted(doc_id for doc_ids, _ in actual for doc_id in doc_ids) == list(
        range(1, 150)
    )
    assert not any(decode_varints(positions)[0].any() for _, positions in actual)


def test_shuffle_messages_stay_densely_packed_at_100_tb():
    router = BucketRouter.to(10**14 // substrings.TEXT_BYTES_PER_BUCKET)
    routing_keys, hashes = np.random.default_rng(0).integers(2**63, size=(2, 500_000))
    doc_ids, positions = np.divmod(np.arange(500_000), 500)
    messages = pa.record_batch(
        list(router.pack(routing_keys, 10**10 + doc_ids, positions, hashes)),
        list("abcde"),
    )
    assert len(messages) < len(hashes) / 90 and messages.nbytes < 14 * len(hashes)


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_corpus_without_words_has_no_removals(spark, texts):
    actual = substrings.compute_substring_removals(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, text, 0, 0, []) for doc_id, text in enumerate(texts)
    ]


def test_repeated_passages_query_on_sample_data(spark):
    sample_dir = data_dir("sf0.001")
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_duckdb_query(sample_dir, queries_sql.REPEATED_PASSAGES),
    )
