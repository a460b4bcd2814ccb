"""On-disk storage for token ids, entropy-coded in independently decodable blocks.

A store is a directory. ``_manifest.json`` holds the frequency table, the file names and each shard's offset in the
token stream. A shard is a ``doc_id`` range in one Parquet file, which serves only as a splittable container: each row
is a block of whole documents (see ``BLOCK_SCHEMA``).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, isnotnull, spark_partition_id

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import lengths_to_offsets
from patronage.llm.common.batches import Batches, Columns, map_batches, map_partitions
from patronage.llm.tokens.ids import (
    from_id_column,
    has_packed_ids,
    ids_type,
    to_id_column,
)
from patronage.llm.tokens.rans import ID_LIMIT, CorruptBlock, FrequencyTable
from patronage.session import get_shuffle_partitions
from patronage.sources.folders import Folder
from patronage.sources.scratch import materialize, scratch_scope

FORMAT = "rans64-interleaved-2"
MANIFEST_FILE = "_manifest.json"
# ``offset`` is the block's token offset within its shard. ``checksum`` is a CRC-32 of the decoded ids and metadata.
BLOCK_SCHEMA = """
    shard int, offset bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, lengths array<bigint>,
    checksum bigint, checkpoint binary, stream binary"""

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 28
# The payload is already compressed, and rows are too large to buffer the default 100 before a flush. Row groups are
# small because writers and readers hold a whole one in memory, and files split only at row group boundaries.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 8 * 1024 * 1024,
}


def write_token_store(
    encoded_df: DataFrame, path: str, *, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Atomically write each row's ``ids`` to a new directory, in ascending ``doc_id`` order.

    Null lists are stored as empty lists, and a document that exceeds the block size gets a larger block. Rows with a
    duplicate ``doc_id`` are all stored contiguously. Rows with a null ``doc_id`` cannot be ordered and are dropped. A
    token id that is null, negative or at least ``ID_LIMIT`` is an error. Empty input produces a store with no blocks.
    """
    spark = encoded_df.sparkSession
    parent, _, name = (
        (path if "/" in path.rstrip("/") else f"./{path}").rstrip("/").rpartition("/")
    )
    if Folder(spark, path).exists():
        raise InvalidParameters(f"{path} exists already")
    ids = col("ids").cast(ids_type(has_packed_ids(encoded_df)))
    valid_df = encoded_df.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), ids
    )

    with scratch_scope(), Folder(spark, parent).publishing(name) as store:
        staged_df = materialize(
            map_batches(valid_df, _compress_ids, "doc_id bigint, squeezed binary")
        )
        counts = _count_ids(staged_df)
        frequencies = FrequencyTable.from_counts(counts).frequencies
        frequencies_bc = spark.sparkContext.broadcast(frequencies)

        total = int(counts.sum())
        num_shards = max(
            math.ceil(total / SHARD_TOKENS),
            min(get_shuffle_partitions(spark), total // block_tokens + 1),
        )
        sort_keys = ["doc_id", crc32("squeezed")]
        sorted_df = staged_df.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks_df = map_partitions(
            sorted_df.withColumn("shard", spark_partition_id()),
            lambda batches: _encode_shard(
                batches, FrequencyTable(frequencies_bc.value), block_tokens
            ),
            BLOCK_SCHEMA,
        )
        blocks_df.write.options(**_PARQUET_OPTIONS).parquet(store.path, mode="append")
        written_df = spark.read.schema(BLOCK_SCHEMA).parquet(store.path)
        layout = {
            "files": sorted(_file_names(written_df)),
            "shard_starts": _compute_shard_offsets(written_df),
        }
        (store / MANIFEST_FILE).write_json(
            {"format": FORMAT, **layout, "frequencies": frequencies.tolist()}
        )


def read_token_store(
    spark: SparkSession,
    path: str,
    *,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``ids`` and ``start`` (its offset in the token stream).

    ``doc_ids`` filters to an inclusive id range, and only overlapping blocks are decoded. ``packed`` returns the ids as
    bytes. A corrupt block fails the job with ``CorruptBlock``; a missing or unexpected file raises it immediately.
    """
    manifest = (Folder(spark, path) / MANIFEST_FILE).read_json()
    if manifest["format"] != FORMAT:
        raise InvalidParameters(f"{path} has the unknown format {manifest['format']!r}")
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    if diff := _file_names(blocks_df) ^ set(manifest["files"]):
        raise CorruptBlock(
            f"{len(diff)} files of {path} are missing or do not belong there, such as {min(diff)}"
        )
    metadata_bc = spark.sparkContext.broadcast(
        (np.array(manifest["frequencies"]), manifest["shard_starts"])
    )

    def decode(batches: Batches) -> Iterator[Columns]:
        frequencies, shard_starts = metadata_bc.value
        table = FrequencyTable(frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                yield _decode_block(block, table, shard_starts[block["shard"]], packed)

    schema = f"doc_id bigint, start bigint, ids {ids_type(packed)}"
    if doc_ids is None:
        return map_partitions(blocks_df, decode, schema)
    pruned_df = blocks_df.filter(
        (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
    )
    return map_partitions(pruned_df, decode, schema).filter(
        col("doc_id").between(*doc_ids)
    )


def _compress_ids(doc_ids: pa.Array, column: pa.Array) -> Columns:
    """Stage ids as compressed byte planes, a third of their integer size, until the frequency table is built."""
    ids, offsets = from_id_column(column)
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= ID_LIMIT:
        raise ValueError(f"token ids must lie between 0 and {ID_LIMIT - 1}")
    planes = np.stack([(ids >> shift).astype(np.uint8) for shift in (0, 8, 16)])
    compress = zstandard.ZstdCompressor(level=1).compress
    return doc_ids, [
        compress(planes[:, start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]


def _decompress_planes(compressed: pa.Array) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(decompress(document), np.uint8).reshape(3, -1)
        for document in compressed.to_pylist()
    ]


def _planes_to_ids(planes: list[np.ndarray]) -> np.ndarray:
    low, middle, high = np.concatenate(planes, axis=1)
    return high.astype(np.int32) << 16 | middle.astype(np.uint16) << 8 | low


def _count_ids(staged_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id across all documents. Collects at most ``ID_LIMIT`` counts to the driver."""

    def count_batch(compressed: pa.Array) -> Columns:
        counts = np.bincount(_planes_to_ids(_decompress_planes(compressed)))
        return np.flatnonzero(counts), counts[counts > 0]

    batch_counts_df = map_batches(
        staged_df.select("squeezed"), count_batch, "id bigint, count bigint"
    )
    ids, totals = (
        column.to_numpy()
        for column in batch_counts_df.groupBy("id").sum("count").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_shard(
    batches: Batches, table: FrequencyTable, block_tokens: int
) -> Iterator[Columns]:
    offset = 0
    for documents in _group_into_blocks(batches, block_tokens):
        shards, doc_ids, planes = zip(*documents)
        ids = _planes_to_ids(planes)
        lengths = [plane.shape[1] for plane in planes]
        checksum = _crc32(shards[0], offset, doc_ids, lengths, ids)
        block = (
            shards[0],
            offset,
            doc_ids[0],
            doc_ids[-1],
            doc_ids,
            lengths,
            checksum,
            *table.encode(ids),
        )
        yield [[value] for value in block]
        offset += len(ids)


def _group_into_blocks(batches: Batches, block_tokens: int) -> Iterator[list[tuple]]:
    """Group documents into blocks by token count. A per-document overhead also bounds blocks of empty documents."""
    documents, block_size = [], 0
    for batch in batches:
        for document in zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            _decompress_planes(batch["squeezed"]),
        ):
            documents.append(document)
            block_size += document[2].shape[1] + 16
            if block_size >= block_tokens:
                yield documents
                documents, block_size = [], 0
    if documents:
        yield documents


def _decode_block(
    block: dict, table: FrequencyTable, shard_start: int, packed: bool
) -> Columns:
    offsets = lengths_to_offsets(block["lengths"])
    ids = table.decode(block["checkpoint"], block["stream"], offsets[-1])
    if (
        _crc32(block["shard"], block["offset"], block["doc_ids"], block["lengths"], ids)
        != block["checksum"]
    ):
        raise CorruptBlock(
            f"wrong checksum in the block that starts with document {block['first_doc_id']}"
        )
    return (
        block["doc_ids"],
        shard_start + block["offset"] + offsets[:-1],
        to_id_column(ids, offsets, packed),
    )


def _crc32(
    shard: int, offset: int, doc_ids: list[int], lengths: list[int], ids: np.ndarray
) -> int:
    return zlib.crc32(
        ids.astype("<i4", copy=False),
        zlib.crc32(np.array([shard, offset, *doc_ids, *lengths], "<i8")),
    )


def _file_names(blocks_df: DataFrame) -> set[str]:
    return {file.rpartition("/")[2] for file in blocks_df.inputFiles()}


def _compute_shard_offsets(blocks_df: DataFrame) -> list[int]:
    """Compute each shard's token offset, followed by the total token count, from the written block headers."""
    block_end = aggregate(
        "lengths", col("offset"), lambda total, length: total + length
    )
    sizes = dict(blocks_df.groupBy("shard").agg(F.max(block_end)).collect())
    return lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    ).tolist()
