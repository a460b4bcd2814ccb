"""Test that the token store round-trips losslessly, compresses close to the entropy bound and detects corruption."""

import shutil
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from patronage.errors import InvalidParameters
from patronage.llm import queries
from patronage.llm.tokens.rans import ID_LIMIT, CorruptBlock, FrequencyTable
from patronage.llm.tokens.store import read_token_store, write_token_store
from patronage.llm.tokens.tokenizer import ENCODED_SCHEMA
from tests.llm.support import (
    crc32_of,
    reference_token_ids,
    load_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 300, ID_LIMIT - 1]), st.integers(1, 900)),
        max_size=8,
    )
)
def test_rans_round_trip(runs):
    ids = np.array([token for token, count in runs for _ in range(count)], np.int32)
    table = FrequencyTable.from_counts(np.bincount(ids))
    assert table.decode(*table.encode(ids), len(ids)).tolist() == ids.tolist()


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        sum(map(len, FrequencyTable.from_counts(counts).encode(ids)))
        < 1.03 * entropy_bytes
    )


def test_rans_rejects_truncated_stream_and_unknown_id():
    ids = np.arange(2000) % 37
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=40))
    checkpoint, stream = table.encode(ids)
    with pytest.raises(CorruptBlock):
        table.decode(checkpoint, stream[:-8], len(ids))
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([39]))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rng = Random(3)
    sizes = [0, 1, 9000, *(rng.randrange(300) for _ in range(150))]
    rows = [
        (rng.randrange(-(2**63), 2**63), rng.choices([0, 7, 50_256, 200_000], k=size))
        for size in sizes
    ]
    rows += [(5, None), (6, [1, 2]), (6, [1, 2])]
    path = tmp_path_factory.mktemp("tokens") / "store"
    encoded_df = with_conflicting_columns(
        create_df(spark, ENCODED_SCHEMA, [*rows, (None, [9])]),
        "shard",
        "start",
        "squeezed",
    )
    write_token_store(encoded_df.repartition(5), str(path), block_tokens=1000)
    rows = sorted((doc_id, ids or []) for doc_id, ids in rows)
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    return path, [(doc_id, offset, ids) for (doc_id, ids), offset in zip(rows, offsets)]


def test_store_round_trips_edge_case_rows(spark, stored):
    path, expected = stored
    assert sorted(map(tuple, read_token_store(spark, str(path)).collect())) == expected
    id_range_df = read_token_store(
        spark, str(path), doc_ids=(expected[20][0], expected[31][0])
    )
    assert sorted(map(tuple, id_range_df.collect())) == expected[20:32]


def test_documents_are_sorted_by_id_across_files(stored):
    path, expected = stored
    files = sorted(path.glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert sum(blocks, []) == [doc_id for doc_id, _, _ in expected]


def copy_without_first_file(source_dir, target_dir):
    first_file = min(source_dir.glob("*.parquet"))
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(".*", first_file.name),
        dirs_exist_ok=True,
    )
    return first_file


@pytest.mark.parametrize("column", ["stream", "checkpoint", "doc_ids"])
def test_read_fails_on_corrupt_block(spark, stored, tmp_path, column):
    first_file = copy_without_first_file(stored[0], tmp_path)
    table = pq.read_table(first_file)
    blocks = table.to_pylist()
    # Simulate corruption by flipping one bit in a copy of the store.
    value = blocks[0][column]
    blocks[0][column] = type(value)([value[0] ^ 1, *value[1:]])
    pq.write_table(
        pa.Table.from_pylist(blocks, table.schema), tmp_path / first_file.name
    )
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_store(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("prefixes", [[], ["", "copy-of-"]])
def test_read_fails_on_missing_or_duplicate_file(spark, stored, tmp_path, prefixes):
    first_file = copy_without_first_file(stored[0], tmp_path)
    for prefix in prefixes:
        shutil.copy(first_file, tmp_path / f"{prefix}{first_file.name}")
    with pytest.raises(CorruptBlock, match=first_file.name):
        read_token_store(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, []), (2, None)]])
def test_store_without_tokens(spark, tmp_path, rows):
    write_token_store(create_df(spark, ENCODED_SCHEMA, rows), f"{tmp_path}/store")
    assert sorted(
        map(tuple, read_token_store(spark, f"{tmp_path}/store").collect())
    ) == [(n, 0, []) for n, _ in rows]


def test_write_cleans_up_on_failure_and_rejects_overwrite(spark, stored, tmp_path):
    with pytest.raises(PythonException, match="token ids must lie"):
        write_token_store(
            create_df(spark, ENCODED_SCHEMA, [(1, [3, None])]), f"{tmp_path}/store"
        )
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(InvalidParameters):
        write_token_store(create_df(spark, ENCODED_SCHEMA, []), str(stored[0]))


def test_round_trip_query_on_sample_data(spark):
    texts = dict(
        sorted(
            row[:2]
            for row in queries.read_table(
                spark, data_dir("sf0.001"), "documents"
            ).collect()
        )
    )
    encoded = [
        [*ids, 0]
        for ids in reference_token_ids(
            load_reference_tokenizer(queries.BYTE_TOKENIZER), texts.values()
        )
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(crc32_of, encoded),
    )
    assert sorted(
        map(tuple, queries.token_store_round_trip(spark, data_dir("sf0.001")).collect())
    ) == list(expected)
