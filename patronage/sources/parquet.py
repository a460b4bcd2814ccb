"""Parquet writer for the library's internal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from patronage.functions.text import column_named
from patronage.session import use_utc


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    dictionaries: bool = True,
) -> None:
    """Append the rows to a directory as Parquet.

    ``dictionaries=False`` disables dictionary encoding, which speeds up writes but produces somewhat larger files.

    Timestamps are stored as TIMESTAMP_NTZ in UTC microseconds. Spark's default, the deprecated INT96, takes 50%
    longer to write a typical table. Read the files with the original DataFrame's schema, or through ``Source``.
    """
    use_utc(rows.sparkSession)
    ntz_types = {field.name: _to_ntz_type(field.dataType) for field in rows.schema}
    columns_to_cast = [
        field.name for field in rows.schema if ntz_types[field.name] != field.dataType
    ]
    if columns_to_cast:
        rows = rows.withColumns(
            {name: column_named(name).cast(ntz_types[name]) for name in columns_to_cast}
        )
    writer = rows.write.option("parquet.enable.dictionary", dictionaries)
    writer.parquet(path, mode="append", partitionBy=partition_by)


def _to_ntz_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_ntz_type(field.dataType), field.nullable)
                for field in data_type
            ]
        )
    return TimestampNTZType() if isinstance(data_type, TimestampType) else data_type
