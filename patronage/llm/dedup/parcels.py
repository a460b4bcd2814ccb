"""Shuffle word windows as packed binary messages.

A message is one row holding a batch's windows for one bucket, at about 11 bytes per window. One row per window would
take more than twice that. A very large corpus has more buckets than a batch has windows, so its messages are first
shuffled to intermediate partitions (hubs). Each hub repacks them for a small range of buckets, which keeps messages
well filled in both shuffle stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from patronage.llm.common.arrays import (
    from_binary_array,
    decode_varints,
    lengths_to_offsets,
    run_offsets,
    to_binary_array,
    encode_varints,
)
from patronage.llm.common.batches import Batches, Columns, map_groups

# ``hashes`` is null for windows that are already known to be duplicates.
MESSAGE_SCHEMA = "bucket int, hashes binary, id_steps binary, positions binary"
# With more buckets, a message holds under eight windows and a second shuffle costs less than the per-row overhead.
DIRECT_BUCKETS = 65_535
# A task flushes its buffered messages at this size, which is only reached when a window is a hot key.
PENDING_BYTES = 16 * 1024 * 1024

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BucketRouter:
    """Route windows to ``buckets`` buckets via hubs of ``per_hub`` buckets each, or directly if ``per_hub`` is 1."""

    buckets: int
    per_hub: int = 1

    @classmethod
    def to(cls, buckets: int) -> BucketRouter:
        return cls(buckets, 1 if buckets <= DIRECT_BUCKETS else math.isqrt(buckets))

    @property
    def schema(self) -> str:
        """The output schema of ``pack``. Hub messages add ``onward``, each window's bucket index within the hub."""
        return (
            MESSAGE_SCHEMA if self.per_hub == 1 else f"{MESSAGE_SCHEMA}, onward binary"
        )

    def pack(
        self,
        routing_keys: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> Columns:
        """Pack windows into messages bucketed by ``routing_keys``. Hashing the keys avoids skew from patterned ids."""
        bucket_ids = (
            routing_keys.view(np.uint64) * _HASH_MULTIPLIER >> 32
        ) % self.buckets
        if self.per_hub == 1:
            return _encode_messages(bucket_ids, doc_ids, positions, hashes)
        return _encode_messages(
            bucket_ids // self.per_hub,
            doc_ids,
            positions,
            hashes,
            bucket_ids % self.per_hub,
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Return the packed windows as ``MESSAGE_SCHEMA`` rows keyed by their final bucket.

        Hubs are salted by source partition id (``lane``), so a retried task routes each window the same way.
        """
        if self.per_hub == 1:
            return messages
        salted = messages.withColumn("lane", spark_partition_id() % self.per_hub)
        return map_groups(salted, ["bucket", "lane"], self._forward, MESSAGE_SCHEMA)

    def _forward(self, batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches):
            first_bucket = batch["bucket"][0].as_py() * self.per_hub
            candidates, hashes, known_duplicates = split_messages_by_kind(batch)
            for messages, window_hashes in (
                (candidates, hashes),
                (known_duplicates, None),
            ):
                yield _encode_messages(
                    first_bucket + decode_varints(messages["onward"])[0],
                    *decode_window_locations(messages),
                    window_hashes,
                )


def coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= PENDING_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_messages_by_kind(
    messages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]:
    """Return the messages still to be checked for duplicates, their window hashes, and the known-duplicate messages."""
    candidates = messages.filter(messages["hashes"].is_valid())
    known_duplicates = messages.filter(messages["hashes"].is_null())
    return (
        candidates,
        from_binary_array(candidates["hashes"])[0].view(np.int64),
        known_duplicates,
    )


def decode_window_locations(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``doc_id`` and position of every window in the messages."""
    id_deltas, offsets = decode_varints(messages["id_steps"])
    prefix_sums = lengths_to_offsets(id_deltas.view(np.int64))
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return doc_ids, decode_varints(messages["positions"])[0].view(np.int64)


def _encode_messages(
    bucket_ids: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray | None,
    *extra_columns: np.ndarray,
) -> Columns:
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    first_indices = order[offsets[:-1]]
    id_deltas = np.diff(doc_ids[order], prepend=0)
    id_deltas[offsets[:-1]] = doc_ids[first_indices]
    return (
        bucket_ids[first_indices],
        (
            pa.nulls(len(first_indices))
            if hashes is None
            else to_binary_array(hashes[order], 8 * offsets)
        ),
        encode_varints(id_deltas.view(np.uint64), offsets),
        *(
            encode_varints(values[order].view(np.uint64), offsets)
            for values in (positions, *extra_columns)
        ),
    )
