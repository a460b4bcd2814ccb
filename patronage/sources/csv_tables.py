"""CSV output tables. Values round-trip losslessly, and each run is published atomically and exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.session import use_utc
from patronage.sources.folders import Folder
from patronage.sources.readers import CSV_QUOTING, create_literal_df

# Null is written as an empty field, and the empty string as a quoted empty field.
CSV_DIALECT = {
    **CSV_QUOTING,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# ISO 8601 with microsecond precision. Readers need no pattern for it, and parse it faster without one.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 2_000_000

_RUN_PREFIX = "run_id="
_RUN_METADATA_FILE = "_run.json"
_RUN_SOURCES_FILE = "_source_files.json"
_REPLACED = "_replaced"


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    files: int | None = None,
    partition_by: str | None = None,
) -> None:
    """Append the rows to a directory as CSV with a header, first repartitioning to ``files`` partitions if set."""
    writer = (
        rows.repartition(files).write
        if files
        else rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.mode("append").options(**CSV_DIALECT).csv(path, timestampFormat=TIME_FORMAT)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any header or value that does not match the schema."""
    use_utc(spark)
    # With the default null marker Spark also reads quoted empty strings as null, so use one that matches no field.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**CSV_DIALECT, **options)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_marker,
        enforceSchema=False,
        mode="FAILFAST",
    )


class CsvHistory:
    """A CSV table to which each run adds one partition directory, ``run_id=<id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def record_of(self, run_id: str) -> dict[str, Any] | None:
        """Return the run's metadata and whether it has since been ``replaced``, or None if not found."""
        name = f"{_RUN_PREFIX}{run_id}"
        for parent in (self.folder, self.folder / _REPLACED):
            if (metadata_file := parent / name / _RUN_METADATA_FILE).exists():
                return {
                    **metadata_file.read_json(),
                    "replaced": name not in self._current_runs(),
                }
        return None

    def source_files_of(self, run_id: str) -> list[str] | None:
        """Return a published run's source files, or None if they were not recorded."""
        manifest = self.folder / f"{_RUN_PREFIX}{run_id}" / _RUN_SOURCES_FILE
        return manifest.read_json() if manifest.exists() else None

    def publish(
        self,
        rows: DataFrame,
        run_id: str,
        metadata: Mapping[str, Any],
        *,
        files: int | None = None,
        overwrite: bool = False,
        source_files: Sequence[str] | None = None,
    ) -> None:
        """Publish a run's rows with an atomic rename. With ``overwrite``, the same rename replaces all earlier runs.

        The replaced runs are listed in the new run's metadata. They are then moved under ``_replaced``, which hides
        them from readers that ignore the metadata and allows the overwrite to be rolled back.
        """
        with self.folder.publishing(f"{_RUN_PREFIX}{run_id}") as staging:
            write_csv(rows, staging.path, files=files)
            replaced_runs = self.folder.names(_RUN_PREFIX) if overwrite else []
            (staging / _RUN_METADATA_FILE).write_json(
                {**metadata, "replaces": replaced_runs}
            )
            if source_files is not None:
                (staging / _RUN_SOURCES_FILE).write_json(source_files)
        if overwrite:
            self.move_replaced_runs()

    def move_replaced_runs(self) -> None:
        """Complete an overwrite by moving replaced runs under ``_replaced``. This is idempotent."""
        for name in sorted(self._replaced_among(self.folder.names(_RUN_PREFIX))):
            (self.folder / name).move_into(self.folder / _REPLACED, name)

    def _replaced_among(self, names: Sequence[str]) -> set[str]:
        metadata_files = (self.folder / name / _RUN_METADATA_FILE for name in names)
        replaced = {
            name
            for file in metadata_files
            if file.exists()
            for name in file.read_json().get("replaces", [])
        }
        return replaced.intersection(names)

    def _current_runs(self) -> list[str]:
        names = self.folder.names(_RUN_PREFIX)
        return sorted(set(names) - self._replaced_among(names))

    def read(self, schema: str) -> DataFrame:
        """Read all current runs with the given schema plus a ``run_id`` column."""
        schema = f"{schema}, run_id string"
        if not (runs := self._current_runs()):
            return create_literal_df(self.folder.spark, [], schema)
        # Read only the run partitions, so the directory can also hold other data, such as the job's second table.
        paths = [(self.folder / name).path for name in runs]
        return read_csv(self.folder.spark, paths, schema, basePath=self.folder.path)
