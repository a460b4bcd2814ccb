"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
from functools import cache, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from patronage.llm.common.batches import Columns, make_arrow_udf, map_batches
from patronage.llm.common.frames import select_id_and_text
from patronage.llm.tokens.chunks import ChunkEncoder
from patronage.llm.tokens.pair_tree import EMPTY, MergeRules
from patronage.llm.tokens.tokenizer import ENCODED_SCHEMA, is_plain_token


class BytePairCodec:
    """Byte-level BPE codec loaded from a tokenizer JSON file. Neither encoding nor decoding requires a shuffle."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text("utf-8")
        _check_supported(json.loads(definition))
        self._shared = spark.sparkContext.broadcast((definition, word_pattern()))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode the full ``text`` of each row, returning ``doc_id`` and the token ``ids``.

        Null or empty text yields no ids. Special token strings are encoded as those tokens. Merge ties go to the
        leftmost pair. Null and duplicate document ids pass through, and other columns are ignored.
        """
        broadcast = self._shared
        return map_batches(
            select_id_and_text(documents),
            lambda doc_ids, texts: (
                doc_ids,
                vocabulary(*broadcast.value).encode(texts),
            ),
            ENCODED_SCHEMA,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

        A null list decodes to an empty string. Null and unknown ids are skipped, special tokens are included, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        broadcast = self._shared
        decode_udf = make_arrow_udf(
            encoded.sparkSession,
            lambda ids: vocabulary(*broadcast.value).decode(ids),
            "string",
        )
        return encoded.withColumn("text", decode_udf("ids"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Compute ``decode(encode(documents))`` with one Python worker per task instead of two."""
        broadcast = self._shared

        def encode_and_decode(doc_ids: pa.Array, texts: pa.Array) -> Columns:
            ids = vocabulary(*broadcast.value).encode(texts)
            return doc_ids, ids, vocabulary(*broadcast.value).decode(ids)

        return map_batches(
            select_id_and_text(documents),
            encode_and_decode,
            f"{ENCODED_SCHEMA}, text string",
        )


class Vocabulary:
    """Per-worker encoder and decoder for Arrow batches."""

    def __init__(self, definition: dict, pattern: str):
        vocab = definition["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _bytes_to_unicode()], np.int32
        )
        self._find_words = re.compile(pattern).findall

        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._special_texts = pa.array(list(special_tokens), pa.string())
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._split_at_specials = re.compile(f"({special_pattern or '(?!)'})").split

        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        self._unknown_id = max((vocab | special_tokens).values()) + 1
        token_bytes = [b""] * (self._unknown_id + 1)
        for token, token_id in (vocab | special_tokens).items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        self._spellings = pa.array(token_bytes)
        self.encode = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            for index, part in enumerate(self._split_at_specials(chunk)):
                words += [part] if index % 2 else self._find_words(part)
            chunk_offsets.append(len(words))

        words = pa.array(words, pa.string())
        data, offsets = from_binary_array(words)
        special_indices = (
            pc.index_in(words, self._special_texts).fill_null(-1).to_numpy()
        )
        symbols = np.where(
            np.repeat(special_indices >= 0, np.diff(offsets)),
            EMPTY,
            self._byte_ids[data],
        )
        symbols[offsets[:-1][special_indices >= 0]] = self._special_ids[
            special_indices[special_indices >= 0]
        ]

        merged = self._merges.apply(symbols, offsets)
        return to_list_array(
            merged[merged != EMPTY],
            lengths_to_offsets(merged != EMPTY)[offsets[chunk_offsets]],
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids, offsets = from_list_array(id_lists)
        lookup_ids = np.where(
            (ids >= 0) & (ids < self._unknown_id), ids, self._unknown_id
        )
        data, starts = from_binary_array(self._spellings.take(lookup_ids))
        raw_texts = to_binary_array(data, starts[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


@lru_cache(maxsize=1)
def vocabulary(definition: str, pattern: str) -> Vocabulary:
    return Vocabulary(json.loads(definition), pattern)


@cache
def word_pattern() -> str:
    """Build the pre-tokenization regex that bounds merges: contractions, letters, digits, symbols and whitespace.

    Regex engines support different Unicode versions, so the character classes are derived from the ``tokenizers``
    library.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")

    def expand_class(character_class: str) -> str:
        chars = normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
            all_chars
        )
        runs = run_offsets(
            np.frombuffer(chars.encode("utf-32-le"), "<u4") - np.arange(len(chars))
        )
        return "".join(
            f"{re.escape(chars[start])}-{re.escape(chars[end - 1])}"
            for start, end in zip(runs, runs[1:])
        )

    letter = expand_class(r"\p{L}")
    digit = expand_class(r"\p{N}")
    space = expand_class(r"\s")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise the next code point from U+0100."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(map(is_plain_token, definition["added_tokens"]))
        or not model["vocab"].keys() >= set(_bytes_to_unicode())
    ):
        raise InvalidParameters(
            "the tokenizer is not plain byte-level BPE; use tokenize() for other kinds"
        )
