"""Test the index against brute-force cosine search, and the model on held-out labels. Toxic terms are synthetic."""

from random import Random

import numpy as np
import pytest

from patronage.llm import queries
from patronage.llm.common.arrays import lengths_to_offsets
from patronage.llm.filters.block_max import BlockMaxIndex, SparseRows
from patronage.llm.filters.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    collect_column_by_key,
    data_dir,
    create_df,
    collect_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorf", "snarg", *(f"grümpf{suffix}" for suffix in "abcdefghijklmnop")]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


def generate_unit_vectors(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 4, (count, 60)) * (
        rng.random((count, 60)) < 0.7 / np.arange(1, 61)
    )
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


@pytest.mark.parametrize("size", [0, 3, 128, 3000])
def test_index_returns_exact_top_k_by_cosine_similarity(size):
    indexed_vectors = generate_unit_vectors(0, size)
    query_vectors = generate_unit_vectors(1, 200)
    neighbours, cosines = BlockMaxIndex(to_sparse_rows(indexed_vectors), 60).search(
        to_sparse_rows(query_vectors), 7
    )
    for query, all_cosines in enumerate(query_vectors @ indexed_vectors.T):
        expected = [
            row
            for row in np.argsort(-all_cosines.round(10), kind="stable")[:7]
            if all_cosines[row] > 0
        ]
        assert neighbours[query].tolist() == expected + [-1] * (7 - len(expected))
        assert cosines[query, : len(expected)] == pytest.approx(all_cosines[expected])


def test_index_skips_most_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(generate_unit_vectors(0, 14_000)), 60)
    scored_block_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query_vectors, blocks: scored_block_counts.append(len(blocks))
        or original_score(query_vectors, blocks),
    )
    index.search(to_sparse_rows(generate_unit_vectors(1, 100)), 5)
    assert sum(scored_block_counts) < 0.5 * 100 * index._blocks


def insulting(random: Random, words: int) -> str:
    return " ".join([prose(random, words), *random.choices(INSULTS, k=2 + words // 60)])


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit a model on 300 unlabelled texts and 900 labelled ones, a third of which are duplicates of one toxic text."""
    rng = Random(0)
    texts = [
        (insulting if doc_id % 8 == 0 else prose)(rng, rng.randrange(5, 300))
        for doc_id in range(900)
    ]
    texts += ["harmless rare words beside blorf snarg"] * 300
    labels = [(n, int(n % 8 == 0 or n >= 900)) for n in range(300, 1200)] + [
        (1, None),
        (None, 1),
        (301, 0),
        (5000, 1),
    ]
    return (
        ToxicityModel.fit(
            documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
        ),
        texts,
    )


def test_classifies_unlabelled_texts_with_supporting_evidence(spark, fitted):
    model, texts = fitted
    for doc_id, row in collect_by_key(
        model.assess(documents(spark, texts[:300])), "doc_id"
    ).items():
        assert (row["score"] > 0.9) if doc_id % 8 == 0 else (row["score"] < 0.1)
        assert bool(row["terms"]) == bool(row["neighbours"]) == (doc_id % 8 == 0)
        assert all(
            neighbour["doc_id"] >= 300 and neighbour["toxic"] == 1
            for neighbour in row["neighbours"]
        )
        assert row["neighbours"] == sorted(
            row["neighbours"],
            key=lambda neighbour: (-neighbour["cosine"], neighbour["doc_id"]),
        )


def test_document_frequencies_include_unlabelled_texts(fitted):
    model, texts = fitted
    idf = model.examples.idf[model.examples.markers.terms.to_pylist().index("blorf*")]
    assert idf == pytest.approx(
        1 + np.log((1 + len(texts)) / (1 + sum("blorf" in text for text in texts)))
    )


def test_toxicity_filter_handles_edge_case_rows(spark, fitted):
    model, _ = fitted
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "harmless rare words"),
        (4, "one"),
    ]
    toxic_rows = [
        (20, "BLORF, SNARG!"),
        (21, "GRÜMPFZ grümpfzz"),
        (22, prose(Random(1), 60_000) + " snarg blorf"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows), "score", "found", "terms"
    )
    assert sorted(
        row["doc_id"]
        for row in collect_rows(model.assess(docs_df))
        if row["score"] >= 0.5
    ) == [20, 21, 22]
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=repr) == sorted(
        clean_rows, key=repr
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (EDGE_CASE_TEXTS, []), (EDGE_CASE_TEXTS, [(0, 0), (1, 0), (4, 0)])],
)
def test_predicts_non_toxic_without_positive_labels(spark, texts, labels):
    docs_df = documents(spark, texts)
    scores = collect_column_by_key(
        ToxicityModel.fit(docs_df, create_df(spark, LABEL_SCHEMA, labels)).assess(
            docs_df
        ),
        "score",
        "doc_id",
    )
    assert len(scores) == len(texts) and all(
        0 < score < 0.5 for score in scores.values()
    )


def test_held_out_accuracy_and_calibration_on_sample_data(spark):
    sample_dir = data_dir("sf0.1")
    scored = collect_rows(
        queries.toxicity_scores(spark, sample_dir).join(
            queries.read_table(spark, sample_dir, "labels"), "doc_id"
        )
    )
    held_out = [row for row in scored if row["held_out"]]
    assert not {row["nearest_example"] for row in scored} & {
        row["doc_id"] for row in held_out
    }
    labels, predictions, scores = (
        np.array([row[column] for row in held_out])
        for column in ("toxic", "predicted", "score")
    )
    assert (
        predictions[labels == 1].mean() > 0.85
        and predictions[labels == 0].mean() < 0.01
    )
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and ((scores - labels) ** 2).mean() < 0.02
    )
