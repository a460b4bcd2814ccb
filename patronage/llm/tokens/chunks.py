"""Tokenize each distinct word once by splitting texts at boundaries that no token can span."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.common.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)

# Maximum number of cached chunks: about 40 MB per Python worker.
REMEMBERED_CHUNKS = 1_000_000

_WHITE_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_STOPS = bytes(byte in b".,;:!?" for byte in range(256))
_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_END_IN_SPACE = np.array([byte in b"\xc2\x9a\x80\x81\xa0" for byte in range(256)])


def split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into chunks, returning a flat chunk array and each text's offsets into it.

    A chunk ends where whitespace follows a non-whitespace character, where one of ``.,;:!?`` follows an ASCII letter,
    and where an ASCII letter follows a single newline. Pre-tokenizer patterns that split text into runs of letters,
    digits, symbols and whitespace always split at these positions too.
    """
    data, text_offsets = from_binary_array(texts)
    raw = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    spaces = np.flatnonzero(np.frombuffer(raw.translate(_WHITE_SPACE), bool))
    prev_byte = data.take(spaces - 1, mode="clip")
    second_prev_byte = data.take(spaces - 2, mode="clip")
    is_boundary[
        spaces[
            (prev_byte > ord(" "))
            & ((prev_byte < 128) | ~_MAY_END_IN_SPACE[second_prev_byte])
        ]
    ] = True
    newlines = spaces[is_boundary[spaces] & (data[spaces] == ord("\n"))]
    is_boundary[newlines[_LETTERS[data.take(newlines + 1, mode="clip")]] + 1] = True
    punctuation = np.flatnonzero(np.frombuffer(raw.translate(_STOPS), bool))
    is_boundary[punctuation[_LETTERS[data[punctuation - 1]]]] = True

    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


class ChunkEncoder:
    """Encodes texts chunk by chunk and caches the results. ``encode_chunks`` is called only for cache misses."""

    def __init__(self, encode_chunks: Callable[[list[str]], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids, starts = from_list_array(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._forget_rare()
        return to_list_array(ids, starts[offsets])

    def _remember(self, distinct_chunks: pa.BinaryArray) -> np.ndarray:
        """Encode and cache any new chunks, and return the cache index of each chunk."""
        positions = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[positions[hits]] = hits

        if len(misses := distinct_chunks.filter(cache_indices < 0)):
            ids = self._encode_chunks(
                [chunk.decode(errors="replace") for chunk in misses.to_pylist()]
            )
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(misses)
            )
            self._chunks, self._ids = pa.concat_arrays(
                [self._chunks, misses]
            ), pa.concat_arrays([self._ids, ids])
            self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return cache_indices

    def _forget_rare(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: REMEMBERED_CHUNKS * 3 // 4]
        self._chunks, self._ids, self._uses = (
            self._chunks.take(most_used),
            self._ids.take(most_used),
            (self._uses[most_used] + 1) // 2,
        )
