"""Test sequence packing: each piece is placed once, with no overflow or gaps, and the sequence count stays low."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from patronage.llm.tokens.packing_plan import solve_configuration_lp, plan_packing
from patronage.llm.tokens.tokenizer import ENCODED_SCHEMA
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32_of,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    collect_column_by_key,
    data_dir,
    create_df,
    collect_rows,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Validate ``(sequence_id, offset, length)`` placements and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def pack(lengths: list[int], capacity: int, large_share: float, groups: int) -> int:
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    plan = plan_packing(
        np.bincount(lengths, minlength=capacity + 1), large_share, groups
    )
    assert (
        validate_and_count_sequences(
            zip(*plan.locate(np.arange(len(lengths)), lengths), lengths), capacity
        )
        == plan.sequences
    )
    return plan.sequences


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 30))),
    st.floats(0.05, 0.6),
    st.integers(1, 40),
)
def test_plan_is_valid_for_arbitrary_lengths(length_counts, large_share, groups):
    pack(
        [length for length, count in length_counts for _ in range(count)],
        60,
        large_share,
        groups,
    )


def test_configuration_lp_finds_optimal_solution():
    actual = solve_configuration_lp(
        np.array([51, 27, 26, 23]), np.array([600, 600, 600, 1200]), 100
    )
    assert sorted(actual) == [([27, 27, 23, 23], 300), ([51, 26, 23], 600)]


def test_grouping_improves_on_best_fit_worst_case():
    lengths = [510, 270, 260, 230, 230] * 600
    assert pack(lengths, 1000, large_share=1, groups=1) == 1100
    assert pack(lengths, 1000, large_share=1 / 5, groups=100) == 900


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 4096 + 1
    counts = np.bincount(lengths, minlength=4097) * 50_021
    plan = plan_packing(counts, 1 / 3, 512)
    assert len(plan.placements) < 50_000
    assert plan.sequences * 4096 < 1.002 * (counts @ np.arange(4097))


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rng = Random(1)
    rows = [
        (n, rng.choices(range(99), k=size))
        for n, size in enumerate([0, 1, 15, 16, 17, 32, 200, *[7] * 20])
    ]
    rows += [(None, [5, 6]), (90, None), rows[2]]
    pieces_df = split_into_pieces(create_df(spark, ENCODED_SCHEMA, rows), 16)
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "offset", "row", "running_rank", "place"),
        16,
    )
    assignments = collect_rows(assigned_df)
    expected = [
        (n, pos // 16, pos, ids[pos : pos + 16])
        for n, ids in rows
        if ids
        for pos in range(0, len(ids), 16)
    ]
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in assignments
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row["row"] for row in assignments} == {"extra"}

    sequences = collect_column_by_key(
        assemble_sequences(assigned_df), "ids", "sequence_id"
    )
    assert validate_and_count_sequences(
        [(r["sequence_id"], r["offset"], r["length"]) for r in assignments], 16
    ) == len(sequences)
    assert all(
        sequences[r["sequence_id"]][r["offset"] :][: r["length"]] == r["ids"]
        for r in assignments
    )


def test_binary_and_array_ids_produce_same_sequences(spark):
    rows = [
        (n, list(range(70_000, 70_000 + size)))
        for n, size in enumerate([0, 3, 5, 8, 21])
    ]
    binary_df = create_df(
        spark,
        "doc_id bigint, ids binary",
        [(n, np.array(ids, "<u4").tobytes()) for n, ids in rows],
    )
    as_bytes, as_lists = (
        collect_column_by_key(
            assemble_sequences(
                assign_pieces_to_sequences(split_into_pieces(encoded_df, 8), 8)
            ),
            "ids",
            "sequence_id",
        )
        for encoded_df in (binary_df, create_df(spark, ENCODED_SCHEMA, rows))
    )
    assert {
        key: np.frombuffer(ids, "<u4").tolist() for key, ids in as_bytes.items()
    } == as_lists


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(create_df(spark, ENCODED_SCHEMA, []), 16), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length between 1 and 4"):
        assign_pieces_to_sequences(
            split_into_pieces(create_df(spark, ENCODED_SCHEMA, [(1, [0] * 9)]), 16), 4
        )


def test_packing_layout_for_sample_and_edge_case_texts(spark):
    sample = collect_column_by_key(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "text", "doc_id"
    )
    texts = [*sample.values(), *EDGE_CASE_TEXTS]
    actual = collect_by_key(
        queries.compute_packing_layout(documents(spark, texts)), "doc_id", "piece"
    )
    encoded = [
        [*ids, 1]
        for ids in reference_token_ids(
            load_reference_tokenizer(queries.WORD_TOKENIZER), texts
        )
    ]
    assert {
        key: (row["start"], row["length"], row["ids_crc32"])
        for key, row in actual.items()
    } == {
        (doc_id, pos // 4096): (
            pos,
            len(ids[pos : pos + 4096]),
            crc32_of(ids[pos : pos + 4096]),
        )
        for doc_id, ids in enumerate(encoded)
        for pos in range(0, len(ids), 4096)
    }
    num_sequences = validate_and_count_sequences(
        [(row["sequence_id"], row["offset"], row["length"]) for row in actual.values()],
        4096,
    )
    assert num_sequences <= sum(map(len, encoded)) / 4096 + 2
