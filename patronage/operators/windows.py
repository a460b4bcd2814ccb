"""Analysis windows: a fixed date range, or the last N days up to the latest transaction."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, unix_date

from patronage.errors import InvalidParameters
from patronage.functions.constants import constant_date

_EPOCH = date(1970, 1, 1)


def _subtract_year(day: date) -> date:
    return date(
        day.year - 1, day.month, min(day.day, 28) if day.month == 2 else day.day
    )


@dataclass(frozen=True)
class DateWindow:
    """A date range from 00:00 UTC on ``start`` to 00:00 UTC on ``end``, both inclusive.

    Transactions later on the end date are excluded unless ``whole_last_day`` is set. A window without
    dates is empty; "the last N days" resolves to one when no transaction has a timestamp.

    Spark supports dates outside Python's range of years 1 to 9999. Such a window is stored as in-range dates
    plus a ``days_later`` offset.
    """

    start: date | None
    end: date | None
    whole_last_day: bool = False
    days_later: int = 0

    def __post_init__(self) -> None:
        if (self.start is None) != (self.end is None):
            raise InvalidParameters("window: give both dates")
        if self.start and self.start > self.end:
            raise InvalidParameters(
                f"window: start date {self.start} is after end date {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start} 00:00 to {self.end} {'24:00' if self.whole_last_day else '00:00'}"

    def to_json(self) -> dict[str, Any]:
        start, end = (day and day.isoformat() for day in (self.start, self.end))
        offset_field = {"days_later": self.days_later} if self.days_later else {}
        return {
            "start": start,
            "end": end,
            "whole_last_day": self.whole_last_day,
            **offset_field,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> DateWindow:
        start, end = (
            data[bound] and date.fromisoformat(data[bound])
            for bound in ("start", "end")
        )
        return cls(start, end, data["whole_last_day"], data.get("days_later", 0))

    @classmethod
    def ending(cls, end: date | None, days: int) -> DateWindow:
        """Return the window that ends on ``end`` and starts ``days`` days earlier."""
        return cls(end and end - min(timedelta(days), end - date.min), end)

    @classmethod
    def ending_on_day(cls, epoch_day: int | None, days: int) -> DateWindow:
        """Like ``ending``, but take the end as days since the Unix epoch to support Spark's full date range."""
        if epoch_day is None:
            return cls(None, None)
        if (date.min - _EPOCH).days <= epoch_day <= (date.max - _EPOCH).days:
            return cls.ending(_EPOCH + timedelta(epoch_day), days)
        return replace(
            cls.ending(date.max, days), days_later=epoch_day - (date.max - _EPOCH).days
        )

    @classmethod
    def spanning(cls, windows: Iterable[DateWindow]) -> DateWindow:
        """Return the shortest window that covers all ``windows``, which must have the same ``days_later``."""
        non_empty = [window for window in windows if window.end]
        if not non_empty:
            return cls(None, None)
        end, whole_last_day = max(
            (window.end, window.whole_last_day) for window in non_empty
        )
        return cls(
            min(window.start for window in non_empty),
            end,
            whole_last_day,
            non_empty[0].days_later,
        )

    def year_earlier(self) -> DateWindow:
        """Return the window shifted back one year, mapping 29 February to 28 February."""
        return replace(
            self, start=_subtract_year(self.start), end=_subtract_year(self.end)
        )

    def month_starts(self) -> list[date]:
        """Return the month start dates that fall within the window."""
        days = (
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        )
        return [day for day in days if day.day == 1]

    def _date(self, day: date | None) -> Column:
        return (
            date_add(constant_date(day), self.days_later)
            if self.days_later
            else constant_date(day)
        )

    def _instant(self, day: date | None, time_of_day: str) -> Column:
        timestamp = lit(day and f"{day.isoformat()}T{time_of_day}Z").cast("timestamp")
        return timestamp + timedelta(self.days_later) if self.days_later else timestamp

    @property
    def start_date(self) -> Column:
        return self._date(self.start)

    @property
    def end_date(self) -> Column:
        return self._date(self.end)

    @property
    def opens_at(self) -> Column:
        """The window's start timestamp, inclusive."""
        return self._instant(self.start, "00:00:00")

    @property
    def closes_at(self) -> Column:
        """The window's end timestamp, inclusive."""
        return self._instant(
            self.end, "23:59:59.999999" if self.whole_last_day else "00:00:00"
        )

    def contains(self, time_column: str = "tranx_date") -> Column:
        return col(time_column).between(self.opens_at, self.closes_at)

    def is_followed_by(self, days: int, time_column: str = "tranx_date") -> Column:
        """Return a predicate matching timestamps in the ``days`` days after the window ends."""
        return (col(time_column) > self.closes_at) & (
            col(time_column) <= self.closes_at + timedelta(days)
        )

    def resolve(self, transactions: DataFrame) -> DateWindow:
        return self


@dataclass(frozen=True)
class LastDays:
    """A lookback window that ends on the latest transaction date across all customers."""

    days: int

    def __post_init__(self) -> None:
        if type(self.days) is not int or not 0 <= self.days <= timedelta.max.days:
            raise InvalidParameters(
                f"window: days must be a whole number from 0 up, not {self.days!r}"
            )

    def resolve(self, transactions: DataFrame) -> DateWindow:
        """Resolve the dates with one scan of the timestamp column, so that later scans can filter on literals."""
        return DateWindow.ending_on_day(get_latest_epoch_day(transactions), self.days)


def get_latest_epoch_day(df: DataFrame, time_column: str = "tranx_date") -> int | None:
    """Return the latest date as days since the Unix epoch, or None if no row has a timestamp."""
    return df.agg(unix_date(F.max(time_column).cast("date"))).first()[0]


def parse_date(text: str | None, param_name: str) -> date:
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
            return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidParameters(
            f"window: {param_name} {text!r} is not a real date"
        ) from error
    raise InvalidParameters(f"window: {param_name} must be YYYY-MM-DD, not {text!r}")


def parse_window(
    days: str | None, start: str | None, end: str | None
) -> DateWindow | LastDays:
    """Parse a window from raw parameters. ``days`` takes precedence over the dates; empty values count as unset."""
    if days:
        if not re.fullmatch(r"[0-9]{1,9}", days):
            raise InvalidParameters(
                f"window: days must be a whole number from 0 up, not {days!r}"
            )
        return LastDays(int(days))
    if not start and not end:
        raise InvalidParameters(
            "window: give a number of days, or a start date and an end date"
        )
    return DateWindow(parse_date(start, "start date"), parse_date(end, "end date"))
