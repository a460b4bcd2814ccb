"""Test SimHash fingerprints against a naive bit count, and near-duplicate groups against an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from patronage.llm import queries
from patronage.llm.dedup import hamming_trie, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key, data_dir, create_df


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return reference_connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def generate_similar_fingerprints(rng: Random, count: int) -> list[int]:
    """Generate clusters of distinct fingerprints by flipping a few bits of earlier ones."""
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_trie_join_components_match_brute_force(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    fingerprints = generate_similar_fingerprints(Random(distance), 700)[:650]
    offsets = [0, 1, 3, 400, 650]
    forest = hamming_trie.TrieForest(
        np.array(fingerprints, np.uint64), np.array(offsets)
    )
    actual = reference_connected_components(
        range(650), zip(forest.order, forest.order[forest.connect(distance)])
    )
    for start, end in zip(offsets, offsets[1:]):
        expected = reference_simhash_groups(
            {n: fingerprints[n] for n in range(start, end)}, distance
        )
        assert {n: actual[n] for n in expected} == expected


@pytest.mark.parametrize("trie_leaves", [1024, 8])
def test_splitting_oversized_tries_preserves_components(
    spark, monkeypatch, trie_leaves
):
    monkeypatch.setattr(simhash, "TRIE_LEAVES", trie_leaves)
    fingerprints = generate_similar_fingerprints(Random(5), 600)
    fingerprints += [fingerprints[77]] * 300
    fingerprints_df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(np.array(fingerprints, np.uint64).view(np.int64)),
    )
    actual = collect_column_by_key(
        simhash.group_fingerprints(fingerprints_df), "component_id", "doc_id"
    )
    assert actual == reference_simhash_groups(dict(enumerate(fingerprints)))


def test_deduplicates_edge_case_rows_to_one_per_group(spark, as_if_large):
    long_text = prose(Random(0), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper().replace(" ", "\n"),
        long_text + " and more",
        "five words make a tie",
        "ONE",
    ]
    docs_df = documents(spark, [*enumerate(texts), (4, "one"), (None, "no id")])
    docs_df = with_conflicting_columns(
        docs_df, "fingerprint", "component_id", "copy", "node"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_simhash_groups(fingerprints)

    actual = [
        (r.doc_id, r.fingerprint % 2**64, r.component_id)
        for r in simhash.find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(actual) == sorted(
        (n, fingerprints[n], groups[n]) for n in [*groups, 4]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_column_by_key(deduplicated_df, "text", "doc_id") == {
        n: texts[n] for n in groups.values()
    }


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_query_on_sample_data(spark):
    texts = collect_column_by_key(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "text", "doc_id"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_simhash_groups(fingerprints).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, data_dir("sf0.001")).collect())
    ) == sorted(expected)
