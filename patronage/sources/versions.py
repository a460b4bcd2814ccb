"""Versioned folders with atomic commits.

Each version is a subfolder committed with a single rename. Its manifest lists the current data and holds a
``note``: commit metadata that records the writer's progress. Data and metadata are committed together, so an
interrupted job leaves the previous version readable and can resume from it. If two writers commit concurrently,
the second fails instead of overwriting the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from patronage.sources.folders import Folder, OwnedFolder

VERSION = "table_version"
# Number of recent versions to retain, since readers may still be using them.
RETAINED_VERSIONS = 10

_MANIFEST = "_manifest.json"

type Note = Mapping[str, Any]


@dataclass
class Manifest:
    """Metadata for one version. ``folders`` may reference earlier versions. Version 0 means no commits yet."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{VERSION}={self.number}"


class VersionedFolder:
    """A folder of numbered versions with arbitrary content. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: list[OwnedFolder] = []

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in self.folder.names(f"{VERSION}=")
        )

    def _manifest(self, version: int) -> Manifest:
        return Manifest(
            **(self.folder / Manifest(version).name / _MANIFEST).read_json()
        )

    def exists(self) -> bool:
        return bool(self._numbers())

    def current(self) -> Manifest:
        versions = self._numbers()
        return self._manifest(versions[-1]) if versions else Manifest()

    def published(self) -> Manifest:
        """Return the current manifest, or raise ``FileNotFoundError`` if nothing has been committed."""
        if not (manifest := self.current()).number:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return manifest

    def note(self) -> dict[str, Any]:
        return self.current().note

    @contextmanager
    def publishing(
        self, base: Manifest, note: Note | None = None
    ) -> Iterator[tuple[Folder, Manifest]]:
        """Yield the staging folder and manifest for the version after ``base``, and commit both on success."""
        manifest = Manifest(
            base.number + 1, schema=base.schema, note={**base.note, **(note or {})}
        )
        manifest.folders = [manifest.name]
        with self.folder.publishing(manifest.name) as staging:
            yield staging, manifest
            (staging / _MANIFEST).write_json(asdict(manifest))
        self._written.append(staging)
        if len(self._written) > RETAINED_VERSIONS:
            self._delete_own_expired()

    def save_note(self, note: Note) -> None:
        """Commit a metadata-only version, for example to store model parameters."""
        with self.publishing(Manifest(self.current().number), note):
            pass

    def expired_paths(self) -> list[str]:
        """Return the paths of versions that no retained version references.

        Expired versions from earlier runs are left for a retention job to delete.
        """
        versions = self._numbers()
        retained = [
            self._manifest(version) for version in versions[-RETAINED_VERSIONS:]
        ]
        referenced = {
            path.partition("/")[0]
            for manifest in retained
            for path in (manifest.name, *manifest.folders)
        }
        names = (Manifest(version).name for version in versions)
        return [(self.folder / name).path for name in names if name not in referenced]

    def _delete_own_expired(self) -> None:
        """Delete only the expired versions this instance wrote, so long-running streams do not accumulate them."""
        expired = set(self.expired_paths())
        for folder in [folder for folder in self._written if folder.path in expired]:
            folder.delete()
            self._written.remove(folder)
