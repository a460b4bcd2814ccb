"""Streaming ingestion of raw records into the typed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.concurrency import map_concurrently
from patronage.operators import screening
from patronage.operators.joins import skew_join
from patronage.operators.mapping import ColumnMap
from patronage.sources.parquet import write_parquet
from patronage.sources.readers import Source
from patronage.sources.scratch import materialize
from patronage.sources.tables import KeyedTable
from patronage.streaming.base import StreamingJob, is_batch_committed


class TypedIngest(StreamingJob):
    """Append each record exactly once: typed if valid, otherwise quarantined with its raw values and errors.

    Records that share a ``key`` must be exact duplicates. Both tables are plain Parquet, partitioned by batch. A sorted
    index of all keys detects duplicates however late they arrive, and each batch reads only the relevant key ranges.
    Spark's streaming deduplication would keep every key in state indefinitely and shuffle all duplicates of a record
    to a single task.
    """

    def __init__(self, spark: SparkSession, path: str, columns: ColumnMap, key: str):
        super().__init__(spark, path)
        self.columns = columns
        self.key = key
        self.index = KeyedTable(spark, (self.folder / "keys").path, [key])

    def settings(self) -> dict:
        return {"columns": dict(self.columns.targets), "key": self.key}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self.columns.check(stream_df)
        return stream_df

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch. The index is committed last, so a retry treats the same records as new."""
        if is_batch_committed(self.index, batch_id):
            return
        keys_df = materialize(batch_df.select(self.key).distinct())
        if batch_id:
            seen_keys_df = materialize(self.index.rows_for(keys_df))
            batch_df, keys_df = (
                skew_join(df, seen_keys_df, [self.key], "left_anti")
                for df in (batch_df, keys_df)
            )
        validated_df = screening.validate_records(batch_df, self.columns)
        outputs = {
            "typed": screening.accepted(validated_df, self.key),
            "quarantine": screening.quarantined(validated_df),
        }
        partition = f"batch_id={batch_id}"

        def write_partition(table: str) -> None:
            with (self.folder / table).publishing(partition) as staging:
                write_parquet(outputs[table].distinct(), staging.path)

        map_concurrently(
            self.spark,
            write_partition,
            [
                table
                for table in outputs
                if not (self.folder / table / partition).exists()
            ],
        )
        self.index.upsert(keys_df, {"batch_id": batch_id})

    def typed(self) -> DataFrame:
        return self._read("typed").drop("batch_id")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("batch_id")

    def _read(self, table: str) -> DataFrame:
        return Source((self.folder / table).path).read(self.spark)
