"""Tests that column maps, date windows and job settings are validated before any data is read."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage import (
    ColumnMap,
    DateWindow,
    InvalidParameters,
    Job,
    LastDays,
    Options,
    Outputs,
    Segmentation,
    Source,
)
from patronage.operators.windows import parse_window
from tests.support import YEAR_WINDOW

COLUMN_MAP = ColumnMap({"who": "track_id", "when": "tranx_date", "paid": "amount"})
REQUIRED_MAPPINGS = '"who": "track_id", "when": "tranx_date", "paid": "amount"'


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (None, "not valid JSON"),
        ("", "not valid JSON"),
        ("{'who': 'track_id'}", "not valid JSON"),
        ('[["who", "track_id"]]', "not a JSON object"),
        ("null", "not a JSON object"),
        ("{}", "required target missing"),
        (
            '{"who": "track_id", "when": "tranx_date"}',
            "required target missing: 'amount'",
        ),
        (f'{{{REQUIRED_MAPPINGS}, "colour": "shade"}}', "unknown target: 'shade'"),
        (f'{{{REQUIRED_MAPPINGS}, "sku": "Product"}}', "unknown target"),
        (f'{{{REQUIRED_MAPPINGS}, "sku": ["product"]}}', "unknown target"),
        (f'{{{REQUIRED_MAPPINGS}, "sku": null}}', "unknown target"),
        (f'{{{REQUIRED_MAPPINGS}, "net": "amount"}}', "target mapped twice"),
        (f'{{{REQUIRED_MAPPINGS}, "paid": "orders"}}', "source column named twice"),
    ],
)
def test_invalid_column_map_is_rejected_with_reason(text, reason):
    with pytest.raises(InvalidParameters, match=reason):
        ColumnMap.from_json(text)


def test_column_map_is_order_independent():
    column_map = COLUMN_MAP.plus(
        tier="customer_type", chain="organization", sku="product"
    )
    reversed_map = ColumnMap(dict(reversed(column_map.targets.items())))
    assert list(column_map.sources.items()) == list(reversed_map.sources.items())
    assert reversed_map.dimensions == ("product", "customer_type")
    assert ColumnMap.from_json(reversed_map.to_json()) == column_map


@pytest.mark.parametrize(
    ("typed", "window"),
    [
        (("90", None, None), LastDays(90)),
        (("0", "", ""), LastDays(0)),
        (("007", "nonsense", "2024-01-01"), LastDays(7)),
        (("", "2024-01-01", "2024-12-31"), YEAR_WINDOW),
        (
            (None, "2024-02-29", "2024-02-29"),
            DateWindow(date(2024, 2, 29), date(2024, 2, 29)),
        ),
    ],
)
def test_days_take_precedence_over_date_range(typed, window):
    assert parse_window(*typed) == window


@pytest.mark.parametrize("days", ["-1", "1.5", " 30", "30\n", " ", "ten", "٣"])
def test_days_must_be_a_non_negative_integer(days):
    with pytest.raises(InvalidParameters, match="whole number"):
        parse_window(days, "2024-01-01", "2024-12-31")


@pytest.mark.parametrize(
    "start",
    [None, "", "2023-02-29", "20240101", "2024-1-1", "2024-01-01 ", "2025-01-01"],
)
def test_dates_must_be_valid_and_ordered(start):
    with pytest.raises(InvalidParameters, match="window"):
        parse_window(None, start, "2024-12-31")


@given(st.none() | st.text(), st.none() | st.text(), st.none() | st.text())
def test_arbitrary_input_parses_or_raises_invalid_parameters(days, start, end):
    for parse in (
        lambda: parse_window(days, start, end),
        lambda: ColumnMap.from_json(days),
    ):
        try:
            assert isinstance(parse(), (DateWindow, LastDays, ColumnMap))
        except InvalidParameters as error:
            assert str(error)


@given(st.none() | st.dates(), st.integers(0, 999_999_999))
def test_window_json_round_trip(end, days):
    window = DateWindow.ending(end, days)
    assert DateWindow.from_json(window.to_json()) == window


def test_window_arithmetic():
    window = DateWindow(date(2023, 12, 2), date(2024, 2, 29))
    assert window.year_earlier() == DateWindow(date(2022, 12, 2), date(2023, 2, 28))
    assert window.month_starts() == [date(2024, 1, 1), date(2024, 2, 1)]
    assert DateWindow.spanning(
        [YEAR_WINDOW, DateWindow(None, None), window]
    ) == DateWindow(window.start, YEAR_WINDOW.end)


@pytest.mark.parametrize(
    "settings",
    [{"mode": "replace"}, {"customer_files": 0}, {"run_id": "../up"}, {"run_id": ""}],
)
def test_invalid_job_settings_are_rejected(settings):
    with pytest.raises(InvalidParameters):
        Job(
            Source("in"),
            Segmentation(COLUMN_MAP, YEAR_WINDOW),
            Outputs.under("out"),
            **settings,
        )


def test_conflicting_settings_are_rejected():
    with pytest.raises(InvalidParameters, match="different folders"):
        Outputs("out", "out/")
    with pytest.raises(InvalidParameters, match="organization column"):
        Segmentation(COLUMN_MAP, YEAR_WINDOW, Options(per_organization=True))
    with pytest.raises(InvalidParameters, match="frozen cut points"):
        Segmentation(
            COLUMN_MAP.plus(sku="product"),
            YEAR_WINDOW,
            cutpoints={"recency": [1, 2, 3, 4]},
        )
    with pytest.raises(InvalidParameters, match="rank error"):
        Options(rank_error=0)
