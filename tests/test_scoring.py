"""Test scores, labels, options and summaries against hand-computed expected results."""

from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from patronage import ColumnMap, Options, Segmentation
from patronage.functions.scores import METRICS, SCORES
from patronage.operators.label_rules import label_by_rules
from patronage.operators.scoring import score, score_with_cutpoints
from tests.support import (
    YEAR_WINDOW,
    collect_by_key,
    collect_column_by_key,
    create_df,
    collect_rows,
)

METRIC_SCHEMA = "track_id string, recency int, frequency bigint, monetary_value double"
SCORE_THRESHOLDS = {name: (10, 20, 30, 40) for name in METRICS}

# All RFM codes by sub-segment, listed explicitly as a reference for the segment patterns.
RFM_SCORES_BY_SEGMENT = {
    "Champions": "555",
    "Loyal": "434 435 443 444 445 453 454 455 533 534 535 543 544 553 554",
    "New": "514 515 524 525 545",
    "Recent": "414 415 424 425 433",
    "Potential Loyalist": "332 333 334 335 342 343 344 345 352 353 354 355 432 442 452 532 542 552",
    "Faithful": "313 314 323 324 413 423 441 451 513 523 541 551",
    "Price Sensitive": "411 412 421 422 431 511 512 521 522 531",
    "Cant Lose Them": "114 115",
    "Hibernating": "113 123 124 125 133 134 135 143 144 145 153 154 155",
    "Inactive": "111 112 121 122 131 132 141 142 151 152",
    "At Risk": " ".join(f"2{f}{m}" for f, m in product("12345", repeat=2)),
    "Promising": "311 312 315 321 322 325 331 341 351",
}


def collect_rfm_scores(scored_df):
    return collect_column_by_key(scored_df, "rfm_score", "track_id")


def test_scores_and_labels_for_all_125_rfm_codes(spark):
    rows = [
        (f"{r}{f}{m}", 60 - 10 * r, 10 * f, 10.0 * m)
        for r, f, m in product(range(1, 6), repeat=3)
    ]
    rows_by_code = collect_by_key(
        score_with_cutpoints(create_df(spark, METRIC_SCHEMA, rows), SCORE_THRESHOLDS),
        "track_id",
    )
    assert len(rows_by_code) == 125
    for code, row in rows_by_code.items():
        total = sum(map(int, code))
        assert row["rfm_score"] == "".join(str(row[name]) for name in SCORES) == code
        assert (row["final_rfm_score"], row["rfm_score_avg"]) == (
            total,
            round(total / 3, 2),
        )
        assert (
            row["segments"]
            == f"{'Low' if total <= 6 else 'Mid' if total <= 10 else 'High'} Value Segment"
        )
        assert code in RFM_SCORES_BY_SEGMENT[row["sub_segments"]].split()


def test_distinct_values_are_split_into_quintiles(spark):
    scored_df = score(
        create_df(spark, METRIC_SCHEMA, [(str(i), 50 - i, i, i / 7) for i in range(50)])
    )
    assert Counter(collect_rfm_scores(scored_df).values()) == dict.fromkeys(
        ["111", "222", "333", "444", "555"], 10
    )


def test_ties_get_same_score_and_null_amount_scores_highest(spark):
    rows = [*((str(i), 3, 2, 9.99) for i in range(7)), ("no amount", 3, 2, None)]
    expected = {str(i): "511" for i in range(7)} | {"no amount": "515"}
    assert collect_rfm_scores(score(create_df(spark, METRIC_SCHEMA, rows))) == expected


def test_duplicate_cutpoints_skip_scores_and_null_cutpoints_never_match(spark):
    metrics_df = create_df(
        spark, METRIC_SCHEMA, [("one", 0, 1, 0.0), ("two", 0, 2, 0.0)]
    )
    cutpoints = {
        "recency": [None] * 4,
        "frequency": (1, 1, 1, 2),
        "monetary_value": [None] * 4,
    }
    assert collect_rfm_scores(score_with_cutpoints(metrics_df, cutpoints)) == {
        "one": "115",
        "two": "145",
    }


def test_custom_label_rules_are_resolved_by_priority_then_id(spark, caplog):
    rules = [
        (1, "tiers", None, "[1-5][1-5]5", "No priority"),
        (2, "tiers", 2, "5[1-5]5", "Top 111 club"),
        (3, "tiers", 2, "555", "Tied"),
        (4, "tiers", 1, "[5-1]55", "Reversed"),
        (5, "tiers", 9, "111", "Bottom"),
    ]
    labelled_df = label_by_rules(
        create_df(spark, "rfm_score string", [("555",), ("115",), ("234",)]),
        create_df(
            spark,
            "rule_id bigint, scheme string, priority int, code_pattern string, label_text string",
            rules,
        ),
    )
    labels = collect_column_by_key(labelled_df, "label_text", "rfm_score")
    assert labels == {"555": "Top 111 club", "115": "No priority", "234": "234"}
    assert "label rule 4 is ignored: reversed range" in caplog.text


SOURCE_SCHEMA = (
    "line int, version int, who string, time string, paid string, chain string"
)
SOURCE_ROWS = [
    (1, 1, "resent", "2024-03-01", "1", "north"),
    (1, 2, "resent", "2024-03-01", "2", "north"),
    (2, 1, "afternoon", "2024-12-31 15:00:00", "4", "north"),
    (3, 1, "large", "2024-03-01", "16777217.01", "north"),
    (4, 1, None, "2024-03-01", "8", "north"),
    (5, 1, "no amount", "2024-03-01", None, "north"),
    (6, 1, "loose date", "2024-3-1", "16", "north"),
    (7, 1, "alone", "2024-03-01", "32", "south"),
]
COLUMN_MAP = ColumnMap(
    {"who": "track_id", "time": "tranx_date", "paid": "amount", "chain": "organization"}
)

# Option name -> (option value, affected track_id, affected column, expected when off, expected when on).
OPTION_EFFECTS = {
    "whole_last_day": (True, "afternoon", "frequency", None, 1),
    "exact_money": (
        True,
        "large",
        "monetary_value",
        16777218.0,
        Decimal("16777217.01"),
    ),
    "latest_lines": (("line", "version"), "resent", "frequency", 2, 1),
    "drop_anonymous": (True, None, "frequency", 0, None),
    "missing_amount_lowest": (True, "no amount", "m_score", 5, 1),
    "per_organization": (True, "alone", "organization", None, "south"),
    "lenient_times": (True, "loose date", "frequency", None, 1),
}


@pytest.mark.parametrize("chosen", [None, *OPTION_EFFECTS])
def test_options_are_independent_and_disabled_by_default(spark, chosen):
    options = Options(**{chosen: OPTION_EFFECTS[chosen][0]}) if chosen else Options()
    source_df = create_df(spark, SOURCE_SCHEMA, SOURCE_ROWS)
    customers = collect_by_key(
        Segmentation(COLUMN_MAP, YEAR_WINDOW, options).customers(source_df), "track_id"
    )
    for name, (
        _,
        track_id,
        column,
        expected_off,
        expected_on,
    ) in OPTION_EFFECTS.items():
        assert customers.get(track_id, {}).get(column) == (
            expected_on if name == chosen else expected_off
        ), name


def test_segment_summary_aggregates_customer_metrics(spark):
    schema = f"""{METRIC_SCHEMA}, total_latency bigint, r_score int, f_score int, m_score int, rfm_score_avg double,
        final_rfm_score int, start_date date, end_date date, segments string, sub_segments string"""
    common_values = (YEAR_WINDOW.start, YEAR_WINDOW.end, "Mid Value Segment", "At Risk")
    customers = [
        ("a", 3, 1, -5.0, None, 2, 1, 4, 2.33, 7, *common_values),
        ("b", 40, 9, 12000000.51, 3, 2, 3, 5, 3.33, 10, *common_values),
        (None, 7, 0, None, 4, 2, 1, 5, 2.67, 8, *common_values),
    ]
    (summary,) = collect_rows(
        Segmentation(COLUMN_MAP, YEAR_WINDOW).segments(
            create_df(spark, schema, customers)
        )
    )
    expected = {
        "total_customers": 2,
        "monetary_value_range": "-5.00-12000000.51",
        "range_of_recency": "3-40 days",
        "range_of_frequency": "0-9",
        "avg_monetary_value": 5999997.76,
        "f_score": 1.67,
        "range_of_rfm_score": "7-10",
        "rfm_score_avg": 2.78,
        "date_range": "2024-01-01-2024-12-31",
        "total_recency": 50,
        "total_monetary_value": 11999995.51,
        "avg_latency": 3.5,
    }
    assert {name: summary[name] for name in expected} == expected
    assert "total_orders" not in summary
