"""RFM scores from 1 to 5 and the segment labels derived from them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, element_at, lit, when

from patronage.functions.constants import constant_array

METRICS = ("recency", "frequency", "monetary_value")
SCORES = ("r_score", "f_score", "m_score")
LABELS = ("rfm_score", "segments", "sub_segments")

MAX_SCORE = 5
SCORE_CODES = tuple("".join(digits) for digits in product("12345", repeat=3))

# Maps each value segment to its inclusive upper bound on the sum of the three scores.
VALUE_SEGMENTS = {
    "Low Value Segment": 6,
    "Mid Value Segment": 10,
    "High Value Segment": 15,
}

# Maps each standard sub-segment to its score code patterns (recency, frequency, monetary). The first match wins.
SUB_SEGMENTS = {
    "Champions": ("555",),
    "Loyal": ("43[4-5]", "53[3-5]", "4[4-5][3-5]", "5[4-5][3-4]"),
    "New": ("5[1-2][4-5]", "545"),
    "Recent": ("4[1-2][4-5]", "433"),
    "Potential Loyalist": ("[4-5][3-5]2", "3[3-5][2-5]"),
    "Faithful": ("3[1-2][3-4]", "[4-5][4-5]1", "[4-5][1-2]3"),
    "Price Sensitive": ("[4-5][1-2][1-2]", "[4-5]31"),
    "Cant Lose Them": ("11[4-5]",),
    "Hibernating": ("1[2-5][3-5]", "113"),
    "Inactive": ("1[1-5][1-2]",),
    "At Risk": ("2[1-5][1-5]",),
    "Promising": ("3[1-3][1-2]", "3[3-5]1", "3[1-2]5"),
}

# Fallback labels for reports that must assign a segment to every customer or purchase.
ABSENT = "Absent"
ANONYMOUS = "Anonymous"
UNSCORED = "Unscored"

SUB_SEGMENT_BY_CODE = {
    code: next(
        label
        for label, patterns in SUB_SEGMENTS.items()
        if re.fullmatch("|".join(patterns), code)
    )
    for code in SCORE_CODES
}

# The four cut points of each metric; None where the metric had no value.
type Cutpoints = Mapping[str, Sequence[float | None]]


def cutpoint_array(cutpoints: Sequence[Cutpoints]) -> Column:
    """Return an array literal with one struct per set of cut points."""
    return constant_array(
        cutpoints, f"struct<{', '.join(f'{name} array<double>' for name in METRICS)}>"
    )


def bucketize(value: Column, cutpoints: Column) -> Column:
    """Return the 1-based index of the first cut point >= ``value``, or 5 if there is none or the value is null."""
    bucket = when(value <= cutpoints[0], 1)
    for index in range(1, MAX_SCORE - 1):
        bucket = bucket.when(value <= cutpoints[index], index + 1)
    return bucket.otherwise(MAX_SCORE)


class Scores(NamedTuple):
    """Column expressions for a customer's recency, frequency and monetary scores."""

    r_score: Column
    f_score: Column
    m_score: Column

    @classmethod
    def of(
        cls,
        metrics: Column | Mapping[str, Column],
        cutpoints: Column,
        *,
        missing_amount_lowest: bool = False,
    ) -> Scores:
        """Score RFM metrics given as a mapping or struct. Lower recency and higher frequency and value score higher.

        A null monetary value matches no cut point, so it scores 5, or 1 with ``missing_amount_lowest``.
        """
        recency, frequency, monetary = (
            bucketize(metrics[name], cutpoints[name]) for name in METRICS
        )
        if missing_amount_lowest:
            monetary = when(metrics["monetary_value"].isNull(), 1).otherwise(monetary)
        return cls(MAX_SCORE + 1 - recency, frequency, monetary)

    def total(self) -> Column:
        return self.r_score + self.f_score + self.m_score

    def code(self) -> Column:
        """Return the three-digit RFM code as a string, such as "543"."""
        return self._pick(SCORE_CODES)

    def value_segment(self) -> Column:
        total = self.total()
        return coalesce(
            *(
                when(total <= upper_bound, name)
                for name, upper_bound in VALUE_SEGMENTS.items()
            )
        )

    def sub_segment(self) -> Column:
        return self._pick(list(SUB_SEGMENT_BY_CODE.values()))

    def _pick(self, labels: Sequence[str]) -> Column:
        """Return the score code's label using one array lookup per row, regardless of the number of patterns."""
        index = (
            (self.r_score - 1) * MAX_SCORE**2
            + (self.f_score - 1) * MAX_SCORE
            + self.m_score
        )
        return element_at(constant_array(labels, "string"), index)


def label_or_fallback(track_id: Column, label: Column) -> Column:
    """Return the customer's label, ``ANONYMOUS`` if the id is null, or ``UNSCORED`` if the label is null."""
    return when(track_id.isNull(), ANONYMOUS).otherwise(coalesce(label, lit(UNSCORED)))
