"""Test ragged arrays, word splitting, rolling hashes, sampling, grouped mapping and connected components."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.common import components
from patronage.llm.common.arrays import (
    decode_varints,
    lengths_to_offsets,
    to_list_array,
    encode_varints,
)
from patronage.llm.common.batches import map_small_groups
from patronage.llm.common.frames import bounded_sample
from patronage.llm.common.words import ALPHANUMERIC_MASK, RollingHash, WordSpans
from tests.llm.support import reference_connected_components
from tests.support import collect_column_by_key, create_df


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded_values, decoded_offsets = decode_varints(encode_varints(values, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9_é \n\x0b\x1c ."), min_size=1))
def test_word_splitting_matches_regex(texts):
    def to_word_lists(spans: WordSpans) -> list[list[bytes]]:
        return to_list_array(spans.strings, spans.offsets).to_pylist()

    batch = pa.array(["sliced off", *texts])[1:]
    text_bytes = [(text or "").encode() for text in texts]
    assert to_word_lists(WordSpans(batch)) == [
        re.findall(rb"[^\x20\x09-\x0D]+", text) for text in text_bytes
    ]
    alphanumeric = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in text_bytes
    ]
    assert (
        to_word_lists(WordSpans(batch, ALPHANUMERIC_MASK, lower=True)) == alphanumeric
    )


def test_rolling_hashes_are_equal_iff_windows_are_equal():
    words = Random(1).choices("ab", k=3000)
    hashes = (
        RollingHash(WordSpans(pa.array([" ".join(words)])).hashes()[0])
        .windows(9)
        .tolist()
    )
    windows = ["".join(words[start : start + 9]) for start in range(len(words) - 8)]
    assert len(set(windows)) == len(set(hashes[:-8])) == len(set(zip(windows, hashes)))
    assert hashes[-8:] == [0] * 8


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), "id", 40).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert bounded_sample(spark.range(9), "id", 40).count() == 9


def test_small_groups_are_not_split_at_batch_boundaries(spark):
    df = spark.range(45_000).selectExpr("IF(id < 25000, -1, id % 7) AS key", "id")
    sizes_df = map_small_groups(
        df, ["key"], lambda offsets, _: [np.diff(offsets)], "size bigint"
    )
    assert sorted(size for (size,) in sizes_df.collect()) == [2857] * 6 + [2858, 25_000]


@pytest.mark.parametrize("links_per_task", [10**6, 200])
def test_connected_components_of_chains_stars_and_loops(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    shuffled = Random(2).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((9999, n) for n in range(5000, 5250)),
    ]
    edges += [(-5, -5), (7000, 7001), (7001, 7000), (7000, 7001), (2**63 - 1, -(2**63))]
    actual_df = components.connected_components(
        create_df(spark, components.LINKS, edges)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_column_by_key(actual_df, "component_id", "node") == {
        n: root for n, root in expected.items() if n != root
    }
