"""Embed dates and small parameter tables in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, inline, lit


def constant_date(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, such as the placeholder 0001-01-01."""
    return lit(day and day.isoformat()).cast("date")


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Return an arbitrarily nested array literal, sent to the JVM as a single JSON string.

    The values are not inlined in the generated code, so an iterative job reuses one compiled plan across iterations.
    """
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def explode_records(records: Sequence[Mapping[str, Any]], schema: str) -> Column:
    """Explode each row into one row per record, with the columns defined by the DDL string ``schema``."""
    return inline(constant_array(records, f"struct<{schema}>"))
