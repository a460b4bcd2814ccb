"""Test that each stage handles its injected cases and leaves other documents unchanged. Toxic terms are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from patronage.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER, read_table
from patronage.sources.scratch import materialize
from tests.llm.support import (
    reference_token_ids,
    load_reference_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key, create_df, write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LONG, TWICE, TIED, NAMELESS = (
    prose(Random(seed), words) for seed, words in enumerate([60_000, 40, 40, 40], 1)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG),
    (4, TWICE),
    (4, TWICE),
    (5, TIED),
    (6, TIED),
    (7, "blorf snarg"),
]
EDGE_CASE_ROWS += [(None, NAMELESS)]
INTERNAL_COLUMN_NAMES = "score found fingerprint component_id copy positions cut row ids piece length offset".split()


def write_corpus(
    corpus_dir, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    write_parquet(corpus_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_parquet(
        corpus_dir / "labels.parquet", "doc_id bigint, toxic int", labels.items()
    )
    return str(corpus_dir)


def test_pipeline_removes_injected_toxic_and_duplicate_content(spark, tmp_path):
    rng = Random(0)
    passage = prose(rng, 55)
    toxic_ids = range(0, 300, 6)
    texts = {n: prose(rng, 120) + " blorf snarg" * (n in toxic_ids) for n in range(300)}
    texts |= {
        300: prose(rng, 3000),
        301: texts[1],
        303: f"{passage}\nfirst",
        304: f"second\n{passage}",
        305: None,
    }
    texts |= {
        302: texts[300] + " with a small change",
        306: texts[2][:200].rpartition(" ")[0],
    }
    texts |= {n: prose(rng, 100) + "\n" + texts[n] for n in (303, 304)}
    corpus_dir = write_corpus(
        tmp_path, texts, {n: int(n in toxic_ids) for n in range(200)}
    )

    non_toxic = {n: text for n, text in texts.items() if n not in toxic_ids}
    deduplicated = {n: text for n, text in non_toxic.items() if n not in (301, 302)}
    trimmed = {n: text for n, text in deduplicated.items() if n != 306} | {
        304: texts[304].removesuffix(f"\n{passage}")
    }
    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [non_toxic, deduplicated, trimmed]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert collect_column_by_key(docs_df, "text", "doc_id") == expected
        assert docs_df.filter("n_chars <> length(text)").isEmpty()

    token_counts_df = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), trimmed.values()
    )
    assert dict(token_counts_df.collect()) == {
        n: len(ids) + 1 for n, ids in zip(trimmed, encoded)
    }


@pytest.fixture(scope="module")
def labelled_folder(tmp_path_factory):
    """Write a labelled corpus that shares some IDs, but no texts, with ``EDGE_CASE_ROWS``, and return its path."""
    rng = Random(0)
    texts = {n: prose(rng, 120) + " blorf snarg" * (n % 6 == 0) for n in range(200)}
    return write_corpus(
        tmp_path_factory.mktemp("labelled"), texts, {n: int(n % 6 == 0) for n in texts}
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )
    return with_conflicting_columns(docs_df, *INTERNAL_COLUMN_NAMES)


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.without_toxic_documents, [1, 2, 3, 4, 4, 5, 6, None]),
        (corpus_pipeline.without_near_duplicates, [1, 3, 4, 5, 7]),
        (corpus_pipeline.without_repeated_passages, [1, 2, 3, 4, 4, 5, 7]),
    ],
)
def test_filter_stage_handles_edge_case_rows(
    spark, labelled_folder, odd_docs, stage, kept_ids
):
    filtered_df = stage(spark, odd_docs, labelled_folder)
    assert filtered_df.dtypes == odd_docs.dtypes
    rows = filtered_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept_ids)
    assert all(
        row.text == dict(EDGE_CASE_ROWS)[row.doc_id] and set(row[5:]) == {"extra"}
        for row in rows
    )


def test_sequence_packing_handles_edge_case_rows(spark, labelled_folder, odd_docs):
    expected_token_counts = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected_token_counts[doc_id] += (
            len(*reference_token_ids(load_reference_tokenizer(WORD_TOKENIZER), [text]))
            + 1
        )
    segments_df = materialize(
        corpus_pipeline.packed_sequences(spark, odd_docs, labelled_folder)
    )
    assert (
        dict(segments_df.groupBy("doc_id").sum("length").collect())
        == expected_token_counts
    )

    sequence_lengths = Counter()
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == SEQUENCE_TOKENS


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {})).collect() == []
