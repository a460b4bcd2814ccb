"""Test the conversion of source values to typed transactions. All malformed strings are synthetic."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from patronage import ColumnMap, InvalidParameters
from patronage.operators import screening
from tests.support import at, collect_column_by_key, create_df, collect_rows

COLUMN_MAP = ColumnMap({"who": "track_id", "time": "tranx_date", "paid": "amount"})

VALID_NUMBERS = {
    "12.5": 12.5,
    " \t12.5\r\n": 12.5,
    "+3.": 3.0,
    "-.5": -0.5,
    "1.25E+1": 12.5,
    "0.1": float(np.float32(0.1)),
    "16777217": 16777216.0,
    "1e-60": 0.0,
    "0" * 5000 + "1": 1.0,
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "12,50",
    "€12",
    "NaN",
    "Infinity",
    "1e39",
    "1e",
    "1f",
    "0x10",
    "1.2.3",
    "١٢",
    "\xa01",
]
VALID_TIMESTAMPS = {
    "2024-02-29": "2024-02-29 00:00:00",
    " 2024-03-01 10:15:30\n": "2024-03-01 10:15:30",
    "2024-03-01T10:15:30Z": "2024-03-01 10:15:30",
    "2024-03-01 10:15:30.1234569": "2024-03-01 10:15:30.123456",
    "2024-03-01T00:15:30+02:00": "2024-02-29 22:15:30",
    "2024-03-01 10:00:00.5-23:30": "2024-03-02 09:30:00.5",
}
INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-1-5",
    "2023-02-29",
    "31/12/2024",
    "2024-03-01 10:15",
    "2024-03-01 24:00:00",
    "now",
]


def convert_column_values(
    spark, source_column, values, source_type="string", **options
):
    """Apply ``COLUMN_MAP`` to the values of one source column and return the converted values in input order."""
    column_types = {
        "who": "int",
        "time": "string",
        "paid": "string",
        source_column: source_type,
    }
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    source_df = create_df(
        spark,
        schema,
        [{"who": index, source_column: value} for index, value in enumerate(values)],
    )
    converted_by_id = collect_column_by_key(
        COLUMN_MAP.apply(source_df, **options),
        COLUMN_MAP.targets[source_column],
        "track_id",
    )
    return [converted_by_id[str(index)] for index in range(len(values))]


def test_parses_numeric_strings_to_nearest_float(spark):
    assert convert_column_values(spark, "paid", list(VALID_NUMBERS)) == list(
        VALID_NUMBERS.values()
    )


def test_parses_timestamp_strings_to_utc(spark):
    assert convert_column_values(spark, "time", list(VALID_TIMESTAMPS)) == list(
        map(at, VALID_TIMESTAMPS.values())
    )


@pytest.mark.parametrize(
    ("name", "texts"), [("paid", INVALID_NUMBERS), ("time", INVALID_TIMESTAMPS)]
)
def test_malformed_strings_become_null(spark, name, texts):
    texts = [*texts, None, "9" * 20_000 + "x"]
    assert convert_column_values(spark, name, texts) == [None] * len(texts)


def test_non_finite_and_overflowing_floats_become_null(spark):
    values = [1.5, float("nan"), float("inf"), -1e300, None]
    assert convert_column_values(spark, "paid", values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_exact_money_preserves_precision(spark):
    assert convert_column_values(
        spark, "paid", ["16777217.01", "n/a"], exact_money=True
    ) == [Decimal("16777217.01"), None]


def test_exact_money_preserves_large_amounts_or_raises_on_overflow(spark):
    amounts = convert_column_values(
        spark, "paid", ["12345678901234567890.12", "1e999", "NaN"], exact_money=True
    )
    assert amounts == [Decimal("12345678901234567890.12"), None, None]
    with pytest.raises(Exception, match="-1e20 is too large for exact money"):
        convert_column_values(spark, "paid", ["-1e20"], exact_money=True)


def test_date_epoch_and_lenient_timestamp_conversion(spark):
    assert convert_column_values(spark, "time", [date(2024, 1, 5)], "date") == [
        at("2024-01-05")
    ]
    assert convert_column_values(spark, "time", [86400], "bigint") == [None]
    assert convert_column_values(
        spark, "time", [86400], "bigint", lenient_times=True
    ) == [at("1970-01-02")]
    assert convert_column_values(
        spark, "time", ["2024-1-5 10:15", "soon"], lenient_times=True
    ) == [at("2024-01-05 10:15"), None]


def test_timestamp_parsing_ignores_session_timezone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert convert_column_values(spark, "time", ["2024-03-01 10:15:30"]) == [
        at("2024-03-01 10:15:30")
    ]


def test_supports_special_characters_and_target_names_in_source_columns(spark):
    schema = "`a.b` int, `x``y` string, track_id string, amount string"
    source_df = create_df(spark, schema, [(1, "2024-01-01", "2.5", " As Is ")])
    column_map = ColumnMap(
        {
            "a.b": "track_id",
            "x`y": "tranx_date",
            "track_id": "amount",
            "amount": "product",
        }
    )
    expected = {
        "track_id": "1",
        "amount": 2.5,
        "tranx_date": at("2024-01-01"),
        "product": " As Is ",
    }
    assert collect_rows(column_map.apply(source_df)) == [expected]


def test_source_column_matching_is_case_sensitive(spark):
    with pytest.raises(InvalidParameters, match="unknown source column: 'paid'"):
        COLUMN_MAP.apply(create_df(spark, "who int, time string, PAID string", []))


def test_lists_all_validation_errors_per_record(spark):
    records_by_errors = {
        "": ("GUEST", "2024-01-01", "-5", " "),
        "missing_id,missing_date,missing_amount": ("\t", None, "", None),
        "bad_date,bad_amount,bad_orders": ("K1", "2024-02-30", "12,50", "2 pcs"),
    }
    rows = [(errors, *values) for errors, values in records_by_errors.items()]
    raw_df = create_df(
        spark,
        "expected string, who string, time string, paid string, units string",
        rows,
    )
    actual = collect_column_by_key(
        screening.validate_records(raw_df, COLUMN_MAP.plus(units="orders")),
        "faults",
        "expected",
    )
    assert actual == {errors: errors for errors in records_by_errors}
