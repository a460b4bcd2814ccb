"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.errors import InvalidParameters
from patronage.sources.folders import Folder
from patronage.sources.scratch import scratch_scope
from patronage.sources.versions import VersionedFolder

# Late data is never dropped, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint in one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so ``handle_batch`` must be
    idempotent, even after a partial run.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def settings(self) -> dict:
        """Return the parameters the output tables depend on, as JSON values. They are fixed on a folder's first run."""
        return {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).foreachBatch(self._handle)
        self._claim_folder()
        with _default_settings(stream_df.sparkSession, STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _claim_folder(self) -> None:
        """Save the settings on the first run and reject later changes, which would mix incompatible rows in a table."""
        settings_store = VersionedFolder(self.spark, (self.folder / "settings").path)
        job_settings = {"job": type(self).__name__, **self.settings()}
        if not settings_store.exists():
            settings_store.save_note(job_settings)
        elif settings_store.note() != job_settings:
            raise InvalidParameters(
                f"{self.folder.path} was started with {settings_store.note()}, not with {job_settings}"
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle_batch(batch_df, batch_id)


def is_batch_committed(table: VersionedFolder, batch_id: int) -> bool:
    """Return whether the table's commit metadata shows that the batch was already applied."""
    return table.note().get("batch_id", -1) >= batch_id


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    with _settings_lock, ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
