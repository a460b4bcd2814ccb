"""File sources in any format, and small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from patronage.errors import InvalidParameters
from patronage.session import use_utc

# Spark 4.1 ships this class in its core; only the short name "avro" needs the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# A header and RFC 4180 quoting. Without the last option, NUL characters are dropped from quoted fields.
CSV_QUOTING = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_DEFAULT_OPTIONS = {
    # Skip in-progress uploads, which only get their extension once complete.
    "avro": {"pathGlobFilter": "*.avro"},
    "csv": CSV_QUOTING,
}


@dataclass(frozen=True)
class Source:
    """A source file or directory. If no ``schema`` (a DDL string) is given, it is inferred from the files."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def _configure[Reader: (DataFrameReader, DataStreamReader)](
        self, reader: Reader
    ) -> Reader:
        provider = AVRO_FORMAT if self.format == "avro" else self.format
        return reader.format(provider).options(
            **{**_DEFAULT_OPTIONS.get(self.format, {}), **self.options}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        use_utc(spark)
        df = self._configure(spark.read).load(self.path, schema=self.schema)
        if (
            self.format == "parquet"
            and not self.schema
            and (ltz_schema := _to_ltz_schema(df.schema)) != df.schema
        ):
            # NTZ and LTZ timestamps are the same microseconds on disk. A cast would add a third to the cost of a run.
            return self._configure(spark.read).load(self.path, schema=ltz_schema)
        return df

    def stream(self, spark: SparkSession, *, files_per_batch: int = 1000) -> DataFrame:
        """Read the files as a stream, processing at most ``files_per_batch`` files per micro-batch."""
        if not self.schema:
            raise InvalidParameters("a stream of files needs a declared schema")
        use_utc(spark)
        # By default Spark ignores a file that is a week older than the newest, such as a restored backup.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return self._configure(reader).load(self.path, schema=self.schema)


def _to_ltz_schema(schema: StructType) -> StructType:
    return StructType(
        [
            (
                StructField(column.name, TimestampType())
                if isinstance(column.dataType, TimestampNTZType)
                else column
            )
            for column in schema
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job or Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema
    )
