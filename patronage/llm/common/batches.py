"""Apply NumPy and Arrow transforms to a DataFrame's record batches. Transforms take and return columnar data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import patronage
from patronage.llm.common.arrays import run_offsets

type Columns = Sequence
type Batches = Iterator[pa.RecordBatch]

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text processing allocates about 30x the batch size in temporary arrays, so Spark's 64 MB default is too large.
BATCH_BYTES = 3 * 1024 * 1024


def _configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this package to local workers' PYTHONPATH."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(patronage.__file__).parents[1]),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )


def _use_system_allocator() -> None:
    """Use the system allocator, since Arrow's default pool retains its peak memory and NumPy cannot reuse it."""
    pa.set_memory_pool(pa.system_memory_pool())


def _wrap_arrow_transform(
    spark: SparkSession, transform: Callable[[Batches], Iterable[Columns]], schema: str
):
    _configure_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        for columns in transform(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return wrapper


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``transform`` with the non-empty batches of each partition."""
    return df.mapInArrow(
        _wrap_arrow_transform(df.sparkSession, transform, schema), schema
    )


def map_batches(
    df: DataFrame, transform: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``transform`` with the columns of each batch."""
    return map_partitions(
        df, lambda batches: (transform(*batch.columns) for batch in batches), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``transform`` with an iterator over each group's batches, so a group does not have to fit in memory."""
    return df.groupBy(*keys).applyInArrow(
        _wrap_arrow_transform(df.sparkSession, transform, schema), schema
    )


def map_small_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``transform`` on batches of complete groups, passing the group offsets followed by the non-key columns.

    This avoids per-group call overhead. The caller must bound the group size, and keys must not be null.
    """

    def transform_partition(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = get_group_offsets(batch)[:-1]
            pending_group = batch[offsets[-1] :]
            if offsets[-1]:
                yield transform(
                    offsets, *batch[: offsets[-1]].drop_columns(keys).columns
                )
        if pending_group is not None:
            yield transform(
                get_group_offsets(pending_group),
                *pending_group.drop_columns(keys).columns,
            )

    def get_group_offsets(batch: pa.RecordBatch):
        return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), transform_partition, schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF. Columns not passed to the UDF stay in the JVM."""
    _configure_workers(spark)

    def run(*columns: pa.Array) -> pa.Array:
        _use_system_allocator()
        return func(*columns)

    return arrow_udf(run, return_type)
