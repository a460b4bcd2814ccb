"""Test encoding and decoding against the ``tokenizers`` library, and the merge tree against a brute-force search."""

import hashlib
import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.errors import InvalidParameters
from patronage.llm import queries
from patronage.llm.common.arrays import lengths_to_offsets
from patronage.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from patronage.llm.tokens import chunks
from patronage.llm.tokens.bpe import BytePairCodec, vocabulary, word_pattern
from patronage.llm.tokens.pair_tree import EMPTY, MergeRules
from patronage.llm.tokens.tokenizer import (
    library_encoder,
    tokenize,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_column_by_key, data_dir, create_df

FRAGMENTS = [
    "a",
    "B",
    "s",
    "ll",
    "'",
    "é",
    "́",
    "Σ",
    "7",
    "²",
    ".",
    "!",
    "-",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
]
FRAGMENTS += [" ", "\u0085", " ", "　", " ", " ", "…", "😀", "<|endoftext|>", "<|", "࢏"]
TEXT_LISTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def read_tokenizer_definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text("utf-8")


@pytest.fixture(scope="module")
def byte_library():
    return load_reference_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def own_vocabulary():
    return vocabulary(read_tokenizer_definition(BYTE_TOKENIZER), word_pattern())


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def chunked_and_whole(request):
    return library_encoder(
        read_tokenizer_definition(request.param)
    ), load_reference_tokenizer(request.param)


def test_tree_merges_leftmost_lowest_rank_pair():
    rng, rules = Random(0), {}
    while len(rules) < 40:
        rules.setdefault(
            (rng.randrange(3 + len(rules) // 4), rng.randrange(3 + len(rules) // 4)),
            3 + len(rules),
        )

    def merge_brute_force(word: list[int]) -> list[int]:
        while candidates := [
            (rules[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in rules
        ]:
            merged_id, pos = min(candidates)
            word = [*word[:pos], merged_id, *word[pos + 2 :]]
        return word

    words = [
        rng.choices(range(3), k=length)
        for length in [*range(40), 127, 128, 255, 256, 257, 600]
    ] + [[0] * 9]
    offsets = lengths_to_offsets([len(word) for word in words])
    merged = MergeRules(
        [(*pair, merged_id) for pair, merged_id in rules.items()]
    ).apply(np.array(sum(words, [])), offsets)
    assert [
        word[word != EMPTY].tolist() for word in np.split(merged, offsets[1:-1])
    ] == list(map(merge_brute_force, words))


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS_STRATEGY)
def test_encoding_matches_reference_and_round_trips(
    own_vocabulary, byte_library, texts
):
    encoded = own_vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(byte_library, texts)
    assert own_vocabulary.decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(chunked_and_whole, texts):
    chunk_encoder, reference_tokenizer = chunked_and_whole
    assert isinstance(chunk_encoder, chunks.ChunkEncoder)
    assert chunk_encoder(pa.array(texts)).to_pylist() == reference_token_ids(
        reference_tokenizer, texts
    )


def test_chunk_cache_eviction_does_not_change_results(
    own_vocabulary, byte_library, monkeypatch
):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 20)
    for seed in range(5):
        texts = [prose(Random(seed), 60, vocabulary=80)]
        assert own_vocabulary.encode(
            pa.array(texts)
        ).to_pylist() == reference_token_ids(byte_library, texts)


def test_codec_round_trips_edge_case_rows(spark, byte_library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(Random(0), 40_000)),
        (51, "xyz" * 9000),
        (None, "no id"),
        (4, "one"),
    ]
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    actual = codec.decode(
        codec.encode(with_conflicting_columns(documents(spark, rows), "ids"))
    ).collect()
    expected = [
        (doc_id, reference_token_ids(byte_library, [text])[0], text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_decoding_invalid_ids_matches_reference(spark, byte_library):
    id_lists = [
        Random(seed).choices([*range(100, 256), 50256, 70_000], k=30)
        for seed in range(20)
    ]
    df = create_df(
        spark,
        "doc_id int, ids array<int>",
        [*enumerate(id_lists), (20, None), (21, [None, 64, -3])],
    )
    actual = collect_column_by_key(
        BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER)).decode(df),
        "text",
        "doc_id",
    )
    assert actual == dict(
        enumerate(
            [*byte_library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
        )
    )


def test_other_tokenizers_encode_full_text_without_truncation(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    expected = reference_token_ids(
        Tokenizer.from_str(json.dumps(definition)), EDGE_CASE_TEXTS
    )
    definition["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (path := tmp_path / "prefixed.json").write_text(json.dumps(definition))
    actual = collect_column_by_key(
        tokenize(documents(spark, EDGE_CASE_TEXTS), str(path), end_id=7),
        "ids",
        "doc_id",
    )
    assert actual == {doc_id: [*ids, 7] for doc_id, ids in enumerate(expected)}
    with pytest.raises(InvalidParameters):
        BytePairCodec(spark, str(path))


def test_round_trip_query_on_sample_data(spark, byte_library):
    texts = collect_column_by_key(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "text", "doc_id"
    )
    actual = collect_by_key(
        queries.bpe_round_trip(spark, data_dir("sf0.001")), "doc_id"
    )
    assert actual.keys() == texts.keys()
    for (doc_id, text), ids in zip(
        texts.items(), reference_token_ids(byte_library, texts.values())
    ):
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert list(actual[doc_id].values()) == [doc_id, len(ids), *digests]
