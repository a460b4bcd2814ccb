"""Cast source values of any type to numbers and timestamps. Malformed values become null instead of raising."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    inline,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# These patterns are stricter than Spark's casts, which also accept "1f" or "2024-1". The casts trim whitespace.
# Possessive quantifiers keep matching linear in the length of the text.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"[ T]{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?+(?:Z|[+-]{_HOUR_MINUTE})?+"
TIMESTAMP_PATTERN = rf"\A\s*+(?!0000)\d{{4}}-\d\d-\d\d(?:{_TIME_OF_DAY})?+\s*+\z"
_UTC_OFFSET = r"[+-]\d\d:\d\d"

TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def _numeric_or_null(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, NumericType):
        return value
    text = value.cast("string")
    return when(text.rlike(NUMBER_PATTERN), text)


def to_float(value: Column, source_type: DataType) -> Column:
    """Cast to the nearest 32-bit float. Return null if the value is not numeric or the result is not finite."""
    number = _numeric_or_null(value, source_type).try_cast("float")
    if isinstance(source_type, (IntegralType, DecimalType)):
        return number
    if isinstance(source_type, NumericType):
        return when(F.abs(number) < math.inf, number)
    # x % inf is x for finite x and NaN otherwise. A when() condition would parse the string twice.
    return nanvl(number % lit(math.inf).cast("float"), lit(None).cast("float"))


def to_decimal(value: Column, source_type: DataType) -> Column:
    """Cast to a decimal with scale 6, leaving decimal inputs unchanged.

    Values that ``to_float`` cannot parse become null. A well-formed amount of 1e20 or more overflows and raises.
    """
    if isinstance(source_type, DecimalType):
        return value
    error_message = format_string(
        "the amount %s is too large for exact money", value.cast("string")
    )
    overflow_error = when(
        F.abs(to_float(value, source_type)) >= 1, raise_error(error_message)
    )
    return coalesce(
        _numeric_or_null(value, source_type).try_cast("decimal(26,6)"), overflow_error
    )


def to_time(value: Column, source_type: DataType, *, lenient: bool = False) -> Column:
    """Cast to a timestamp, or null if invalid. Values without a time zone are treated as UTC.

    Strings must be a valid ``YYYY-MM-DD`` date, alone or followed by a space or ``T``, ``HH:MM:SS``, optional
    fractional seconds and an optional ``Z`` or offset. With ``lenient``, anything Spark can cast is accepted,
    such as ``2024-1-5 10:15`` or Unix epoch seconds.
    """
    if lenient or isinstance(source_type, TIME_TYPES):
        return value.try_cast("timestamp")
    text = value.cast("string")
    # Spark only parses UTC offsets of up to 18 hours, so subtract larger offsets as an interval.
    offset = regexp_extract(text, _UTC_OFFSET, 0).try_cast("interval hour to minute")
    utc_timestamp = regexp_replace(text, _UTC_OFFSET, "").try_cast("timestamp") - offset
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), utc_timestamp),
    )


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Project named columns through a single-row generator to block predicate pushdown on them.

    Otherwise Spark copies the conversion into every pushed-down filter and parses the string once per filter.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
