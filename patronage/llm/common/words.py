"""Vectorized word tokenization and rolling hashes for text batches, avoiding a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from patronage.llm.common.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
)

# Lookup tables marking the bytes that belong to words. All non-ASCII bytes count as word bytes.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# Must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class WordSpans:
    """Tokenize texts into maximal runs of ``word_bytes``. Null texts have no words, and ``lower`` only affects A-Z.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and has ``counts[t]``
    words, starting at word index ``offsets[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE_MASK,
        *,
        lower: bool = False,
    ):
        data, self.bounds = from_binary_array(texts)
        raw = data.tobytes()
        self.data = np.frombuffer(raw.lower(), np.uint8) if lower else data
        self._inside = is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)

        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def strings(self) -> pa.BinaryArray:
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, along with their byte offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer[is_word_byte] = self.data[self._inside]
        return buffer.tobytes(), offsets

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of every word."""
        encoded = self.strings.dictionary_encode()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist())), "<u8"
        )
        codes = encoded.indices.to_numpy()
        return digests[0::2][codes], digests[1::2][codes]


class RollingHash:
    """Rabin-Karp hashes modulo 2**64. A window of any width is hashed from the difference of two prefix sums."""

    def __init__(self, tokens: np.ndarray):
        self._prefixes = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _powers(_BASE, len(tokens)), out=self._prefixes[1:])
        self._unshift = _powers(_INVERSE_BASE, len(tokens))

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of the ``width`` tokens starting at each position, or 0 for incomplete windows."""
        hashes = np.zeros(len(self._unshift), np.uint64)
        sums = self._prefixes[width:] - self._prefixes[:-width]
        hashes[: len(sums)] = sums * self._unshift[: len(sums)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
