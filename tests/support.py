"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage import DateWindow
from patronage.sources.readers import create_literal_df

YEAR_WINDOW = DateWindow(date(2024, 1, 1), date(2024, 12, 31))
TRANSACTION_SCHEMA = "track_id string, tranx_date timestamp, amount float"
SALE_SCHEMA = "track_id bigint, tranx_date timestamp, amount decimal(12,2)"

_STRING_PARSERS = {
    "timestamp": datetime.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "decimal": Decimal,
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _coerce_rows(rows, schema: StructType) -> list[tuple]:
    """Convert tuple or dict rows to tuples, parsing timestamp, date and decimal strings. Missing keys become null."""
    parsers = [_STRING_PARSERS.get(field.dataType.typeName()) for field in schema]
    positional_rows = (
        [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    )
    return [
        tuple(
            parse(value) if parse and isinstance(value, str) else value
            for parse, value in zip(parsers, row, strict=True)
        )
        for row in positional_rows
    ]


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return create_literal_df(spark, _coerce_rows(rows, parsed_schema), parsed_schema)


def write_parquet(path: Path, schema: str, rows) -> str:
    """Write one Parquet file without going through Spark."""
    parsed_schema = StructType.fromDDL(schema)
    records = [
        dict(zip(parsed_schema.names, row, strict=True))
        for row in _coerce_rows(rows, parsed_schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema=to_arrow_schema(parsed_schema)), path
    )
    return str(path)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as naive UTC datetimes regardless of the local timezone."""
    table = df.toArrow()
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def validate_and_drop_uids(rows: list[dict]) -> list[dict]:
    """Assert that any ``uid`` values are unique version 4 UUIDs, and return the rows without them."""
    uids = [row["uid"] for row in rows if "uid" in row]
    assert len(set(uids)) == len(uids) and all(
        uuid.UUID(uid).version == 4 for uid in uids
    )
    return [
        {name: value for name, value in row.items() if name != "uid"} for row in rows
    ]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the ``keys`` columns, which must form a unique key."""
    rows = collect_rows(df)
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def collect_column_by_key(df: DataFrame, column: str, *keys: str) -> dict:
    return {key: row[column] for key, row in collect_by_key(df, *keys).items()}


def run_duckdb_query(input_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB, with each Parquet table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def _sort_key(row: dict) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row.values()
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def reference_quantile(
    values: Iterable[float | None], probability: Fraction
) -> float | None:
    """Return the exact nearest-rank quantile: the value at rank ``ceil(probability * n)``, ignoring nulls and NaNs."""
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return (
        sorted_values[math.ceil(probability * len(sorted_values)) - 1]
        if sorted_values
        else None
    )


def get_file_mtimes(directory: Path | str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time in nanoseconds of each matching file, searching recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.where(when(rand() >= 0, raise_error(lit("planned failure"))).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
