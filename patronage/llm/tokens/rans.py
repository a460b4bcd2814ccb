"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block is assigned to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so each step codes one token per lane with a few vectorized operations.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from patronage.llm.common.arrays import lengths_to_offsets

PRECISION = 20
# Every observed id needs at least one of the 2**PRECISION slots.
ID_LIMIT = 1 << (PRECISION - 1)

_STATE_LOWER_BOUND = 1 << 31
# Enough tokens to amortize the eight bytes of state stored per lane.
_TOKENS_PER_LANE = 384


class CorruptBlock(ValueError):
    """Raised when stored bytes do not decode to the original data."""


class FrequencyTable:
    """Token frequencies quantized to ``2**PRECISION`` slots. All blocks of a store share one table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self._first_slots = lengths_to_offsets(self.frequencies).astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and distribute the rest in proportion to the counts."""
        frequencies = (counts > 0).astype(np.int64)
        if counts.any():
            frequencies += (
                counts / counts.sum() * ((1 << PRECISION) - frequencies.sum())
            ).astype(np.int64)
            frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32),
            self.frequencies.astype(np.int64),
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode ``ids`` and return the checkpoint (the lane states that decoding starts from) and the word stream."""
        num_lanes = len(ids) // _TOKENS_PER_LANE + 1
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        frequencies = self.frequencies[ids]
        first_slots = self._first_slots[ids]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        for start in reversed(range(0, len(ids), num_lanes)):
            frequency = frequencies[start : start + num_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION)
                + remainder
                + first_slots[start : start + num_lanes]
            )
        return states.astype("<u8").tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, stream: bytes, num_tokens: int) -> np.ndarray:
        if not checkpoint or len(checkpoint) % 8 or len(stream) % 4:
            raise CorruptBlock("the block is cut short")
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        ids = np.empty(num_tokens, np.int32)
        for start in range(0, num_tokens, len(states)):
            state = states[: num_tokens - start]
            slot = state & ((1 << PRECISION) - 1)
            ids[start : start + len(state)] = decoded = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self.frequencies.take(decoded) * (state >> PRECISION)
                + slot
                - self._first_slots.take(decoded)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise CorruptBlock("the stream ends before the last token")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        if len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlock(
                "the lanes do not end in the state that encoding began with"
            )
        return ids
