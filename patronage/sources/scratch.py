"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import InvalidParameters
from patronage.sources.folders import Folder, OwnedFolder
from patronage.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise InvalidParameters(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        application_folder = OwnedFolder(Folder(spark, checkpoint_dir), "patronage")
        application_folder.delete_on_exit()
        _application_folders[key] = application_folder
    folder = OwnedFolder(Folder(spark, _application_folders[key].path), purpose)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them must not be used afterwards."""
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.delete()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    Unlike a cache, a Parquet copy survives executor loss without rescanning the source, supports column
    pruning for each consumer, and gives the optimizer accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table").path
    write_parquet(df, path, dictionaries=False)
    return spark.read.schema(df.schema).parquet(path)
