"""Directory operations and atomic publishing on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the same Hadoop file system that Spark would use for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_directory(self) -> bool:
        return self._file_system.isDirectory(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.is_directory():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file at this path, failing if the file already exists."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=1))

    def move_into(self, parent: Folder, name: str) -> None:
        """Rename this directory to ``parent / name``, which must not exist."""
        target = parent / name
        if target.exists():
            raise FileExistsError(target.path)
        if not parent.exists():
            self._file_system.mkdirs(parent._location)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target, Hadoop moves the source inside it and still reports success.
        if (target / self._location.getName()).exists():
            raise FileExistsError(f"{target.path} was created by another writer")

    @contextmanager
    def publishing(self, name: str) -> Iterator[OwnedFolder]:
        """Yield a staging directory that is atomically renamed to ``self / name`` if the block succeeds.

        Spark skips names that start with an underscore, so readers never see partial output.
        """
        staging = OwnedFolder(self, "_staging")
        try:
            yield staging
            staging.move_into(self, name)
        except BaseException:
            staging.delete()
            raise


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. Only these directories support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def move_into(self, parent: Folder, name: str) -> None:
        super().move_into(parent, name)
        target = parent / name
        self.path, self._location = target.path, target._location

    def delete(self) -> None:
        self._file_system.delete(self._location, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
