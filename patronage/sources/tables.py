"""Versioned Parquet tables with atomic commits, so readers never see partial writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank, substring_index
from pyspark.sql.types import StructType

from patronage.concurrency import map_concurrently
from patronage.operators.joins import broadcast_if_small, join_on
from patronage.operators.key_ranges import build_key_range_filter
from patronage.sources.parquet import write_parquet
from patronage.sources.readers import create_literal_df
from patronage.sources.versions import VERSION, Manifest, Note, VersionedFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableSet(VersionedFolder):
    """A group of named tables that are overwritten in a single commit."""

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        note: Note | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically overwrite all tables. ``partition_by`` optionally maps table names to partition columns."""

        def write_table(name: str) -> None:
            write_parquet(
                tables[name],
                (staging / name).path,
                partition_by=(partition_by or {}).get(name),
            )

        with self.publishing(self.current(), note) as (staging, manifest):
            map_concurrently(self.spark, write_table, tables)
            manifest.schema = {
                name: df.schema.jsonValue() for name, df in tables.items()
            }

    def read(self, name: str) -> DataFrame:
        manifest = self.published()
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema[name]))
        return reader.parquet((self.folder / manifest.name / name).path)


class Table(VersionedFolder):
    """A table that is fully overwritten on each write."""

    def read(self, version: Manifest | None = None) -> DataFrame:
        return self._rows_of(version or self.published())

    def replace(self, df: DataFrame, note: Note | None = None) -> None:
        self._write(self.current(), df, note)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        note: Note | None = None,
    ) -> None:
        """Union the existing rows with ``df``, apply ``merge_fn`` and overwrite the table with the result."""
        base = self.current()
        if base.number:
            existing_df = self._rows_of(base)
            df = existing_df.unionByName(df.select(*existing_df.columns))
        self._write(base, merge_fn(df), note)

    def _rows_of(self, manifest: Manifest) -> DataFrame:
        return self._scan(manifest, manifest.folders).drop(VERSION)

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a manifest, with a column for the version that wrote each row."""
        schema = StructType.fromJson(manifest.schema).add(VERSION, "long")
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*((self.folder / name).path for name in folders)).select(
            *schema.names
        )

    def _write(
        self, base: Manifest, df: DataFrame, note: Note | None, kept: Sequence[str] = ()
    ) -> None:
        with self.publishing(base, note) as (staging, manifest):
            write_parquet(df, staging.path)
            manifest.folders = [*kept, manifest.name]
            manifest.schema = df.schema.jsonValue()


class PartitionedTable(Table):
    """A date-partitioned table that supports overwriting individual partitions or files.

    The manifest lists ``<version>/<partition>`` folders, or the remaining files of a partially replaced folder.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def partitions(self) -> list[date | None]:
        return list(dict.fromkeys(map(date_of_partition, self.current().folders)))

    def read_with_files(self) -> DataFrame:
        """Read the table with a ``file`` column holding the relative path that ``replace_files`` expects."""
        return self.read().withColumn(
            "file", substring_index(col("_metadata.file_path"), "/", -3)
        )

    def scattered_files(
        self, dates: Iterable[date | None], max_versions: int
    ) -> list[str]:
        """Return the files to compact in the given partitions that span more than ``max_versions`` versions.

        Files from each partition's oldest version are excluded.
        """
        entries_by_date = defaultdict(list)
        for entry in self.current().folders:
            entries_by_date[date_of_partition(entry)].append(entry.partition("/"))
        fragmented = (
            entries_by_date[day]
            for day in dates
            if len({version for version, _, _ in entries_by_date[day]}) > max_versions
        )
        newer_entries = (
            "".join(parts)
            for entries in fragmented
            for parts in entries
            if parts[0] != entries[0][0]
        )
        return [file for entry in newer_entries for file in self._files_of(entry)]

    def replace_files(
        self, df: DataFrame, files: Iterable[str], note: Note | None = None
    ) -> None:
        """Atomically append ``df`` and remove ``files`` from the table. All other files are unchanged."""
        base, files, kept = self.current(), set(files), []
        affected_paths = files | {file.rpartition("/")[0] for file in files}
        for entry in base.folders:
            kept += (
                [file for file in self._files_of(entry) if file not in files]
                if entry in affected_paths
                else [entry]
            )
        self._write(base, df, note, kept, adding=True)

    def _files_of(self, entry: str) -> list[str]:
        return (
            [entry]
            if entry.count("/") > 1
            else [f"{entry}/{name}" for name in (self.folder / entry).names("part-")]
        )

    def replace_partitions(
        self, df: DataFrame, dates: Iterable[date | None], note: Note | None = None
    ) -> None:
        """Atomically overwrite the partitions for ``dates`` with ``df``. Those with no rows in ``df`` are emptied."""
        base = self.current()
        replaced = {f"{self.partition_by}={day or _NULL_PARTITION}" for day in dates}
        self._write(
            base,
            df,
            note,
            [folder for folder in base.folders if folder.split("/")[1] not in replaced],
        )

    def _write(
        self,
        base: Manifest,
        df: DataFrame,
        note: Note | None,
        kept: Sequence[str] = (),
        adding: bool = False,
    ) -> None:
        with self.publishing(base, note) as (staging, manifest):
            write_parquet(df, staging.path, partition_by=self.partition_by)
            written_partitions = staging.names(f"{self.partition_by}=")
            if not adding and (
                conflicts := set(written_partitions)
                & {folder.split("/")[1] for folder in kept}
            ):
                raise ValueError(
                    f"rows for partitions that are not being replaced: {sorted(conflicts)}"
                )
            manifest.folders = [
                *kept,
                *(f"{manifest.name}/{name}" for name in written_partitions),
            ]
            manifest.schema = df.schema.jsonValue()


def date_of_partition(entry: str) -> date | None:
    """Parse the partition date from a ``PartitionedTable`` folder or file path."""
    value = entry.split("/")[1].partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class KeyedTable(Table):
    """A merge-on-read table for frequent small upserts, each of which replaces all rows for its keys.

    An upsert writes only its own rows as a delta, and reads return the latest version of each key. Recent deltas
    are compacted after ``MAX_UPSERTS``. Files are sorted by key so that lookups can skip unrelated Parquet pages.
    Key matching is null-safe.
    """

    MAX_UPSERTS = 24

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, note: Note | None = None) -> None:
        if len((base := self.current()).folders) > self.MAX_UPSERTS:
            self._merge_recent(base)
            base = self.current()
        self._write(base, df.sortWithinPartitions(*self.keys), note, kept=base.folders)

    def _merge_recent(self, base: Manifest) -> None:
        """Compact recent deltas into one folder.

        Leading folders larger than all later ones combined are skipped, so small upserts never rewrite a large table.
        """
        sizes = [(self.folder / name).size() for name in base.folders]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self._rows_of(
            replace(base, folders=base.folders[start:])
        ).repartitionByRange(*self.keys)
        self._write(
            base,
            compacted_df.sortWithinPartitions(*self.keys),
            None,
            kept=base.folders[:start],
        )

    def rows_for(
        self, lookup_df: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        """Return the stored rows for the keys in ``lookup_df``, which must be materialized.

        The scan is pruned by ``key_filter`` if given, otherwise by the ranges of the first key column in ``lookup_df``.
        """
        manifest = self.published()
        existing_df = self._scan(manifest, manifest.folders)
        existing_df = existing_df.filter(
            build_key_range_filter(lookup_df, self.keys[0])
            if key_filter is None
            else key_filter
        )
        keys_df = broadcast_if_small(lookup_df.select(*self.keys))
        return self._newest(
            join_on(existing_df, keys_df, self.keys, "left_semi", null_safe=True)
        )

    def _rows_of(self, manifest: Manifest) -> DataFrame:
        base_df = self._scan(manifest, manifest.folders[:1]).drop(VERSION)
        if len(manifest.folders) == 1:
            return base_df
        delta_df = self._scan(manifest, manifest.folders[1:])
        unchanged_df = join_on(
            base_df, delta_df.select(*self.keys), self.keys, "left_anti", null_safe=True
        )
        return unchanged_df.unionByName(self._newest(delta_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(VERSION))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age", VERSION)
        )
