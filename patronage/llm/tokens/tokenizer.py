"""Tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import from_list_array
from patronage.llm.common.batches import Columns, map_batches
from patronage.llm.common.frames import select_id_and_text
from patronage.llm.tokens.chunks import ChunkEncoder, split_into_chunks
from patronage.llm.tokens.ids import ids_type, to_id_column

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"

# Split pattern for word-level vocabularies. Drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters, which never compose with each other under Unicode normalization.
_ALPHABETS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InvalidParameters(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def tokenize(
    documents_df: DataFrame,
    path: str,
    *,
    end_id: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id`` and ``ids``, appending ``end_id`` if given.

    ``path`` is a tokenizer JSON file, which only needs to exist on the driver. No truncation, padding or special
    tokens are applied. ``packed`` returns the ids as bytes. Null text is treated as empty, null and duplicate
    ``doc_id`` values pass through, and other columns are ignored.
    """
    definition_bc = documents_df.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )

    def encode(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, offsets = from_list_array(library_encoder(definition_bc.value)(texts))
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return doc_ids, to_id_column(ids, offsets, packed)

    return map_batches(
        select_id_and_text(documents_df),
        encode,
        f"doc_id bigint, ids {ids_type(packed)}",
    )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids. Each worker reuses it and its chunk cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    list_type = pa.list_(pa.int32())
    if not _supports_chunked_encoding(json.loads(definition)):
        return lambda texts: pa.array(
            map(encode_text, texts.fill_null("").to_pylist()), list_type
        )
    encode_chunk = _with_word_fast_path(tokenizer, encode_text)
    return ChunkEncoder(lambda chunks: pa.array(map(encode_chunk, chunks), list_type))


def _with_word_fast_path(
    tokenizer: Tokenizer, encode_text: Callable[[str], list[int]]
) -> Callable[[str], list[int]]:
    """Wrap ``encode_text`` so that single-word chunks go directly to the tokenizer's model.

    Normalization and pre-tokenization dominate the runtime. For such words they reduce to a per-character mapping,
    which is precomputed once.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(set(token.content).isdisjoint(string.punctuation) for token in added_tokens):
        return encode_text
    forms = {letter: "".join(pre_tokenize(letter)) for letter in _ALPHABETS}
    letters = {
        letter: form
        for letter, form in forms.items()
        if pre_tokenize(f"a{letter * 2}") == [f"a{form * 2}"]
    }
    char_map = str.maketrans(letters | {" ": pre_tokenize(" a")[0].removesuffix("a")})
    is_word = re.compile(f" ?[{''.join(letters)}]+").fullmatch
    run_model = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> list[int]:
        return (
            [token.id for token in run_model(chunk.translate(char_map))]
            if is_word(chunk)
            else encode_text(chunk)
        )

    return encode_chunk


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return True if every pipeline step is known to give the same result chunk by chunk as on the full text."""

    def is_chunk_safe(step: dict) -> bool:
        collapses_whitespace = (step.get("pattern"), step.get("content")) == (
            {"Regex": r"\s+"},
            " ",
        )
        maps_bytes = (
            step["type"] == "ByteLevel" and step.get("add_prefix_space") is False
        )
        return (
            step["type"] in ("NFC", "Lowercase") or collapses_whitespace or maps_bytes
        )

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and is_chunk_safe(step)
        return step == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }

    pre_tokenizers = list(_flatten_steps(definition["pre_tokenizer"]))
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(
            map(
                is_chunk_safe,
                [*_flatten_steps(definition["normalizer"]), *pre_tokenizers[1:]],
            )
        )
        and all(map(is_plain_token, definition["added_tokens"]))
    )


def is_plain_token(added: dict) -> bool:
    """Return True if an added token matches only its literal text, regardless of context, and is a single chunk."""
    is_context_dependent = added["single_word"] or added["lstrip"] or added["rstrip"]
    chunks, _ = split_into_chunks(pa.array(["a" + added["content"]]))
    return len(chunks) == 1 and not is_context_dependent


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        yield from chain.from_iterable(
            map(_flatten_steps, step.get("normalizers", step.get("pretokenizers")))
        )
    elif step:
        yield step
