"""Forecast the size of each sub-segment from observed customer transitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    transform,
)

from patronage.functions.scores import ABSENT, SUB_SEGMENTS
from patronage.sources.readers import create_literal_df

STATES = (*SUB_SEGMENTS, ABSENT)


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions (``moves``) by ``origin`` and ``destination`` between consecutive snapshots.

    ``history`` is the output of ``build_label_history``. After first appearing, a customer is ``Absent`` in any
    snapshot they are missing from. Rows with a null destination hold the counts of the last snapshot.
    """
    labels = col("labels")
    first_pos = array_position(labels, array_compact(labels)[0]).cast("int")
    states = transform(
        F.slice(labels, first_pos, F.size(labels)),
        lambda label: coalesce(label, lit(ABSENT)),
    )
    next_states = F.slice("origin", 2, F.size("origin")).alias("destination")
    transitions = history.select(states.alias("origin")).select(
        inline(arrays_zip("origin", next_states))
    )
    return transitions.groupBy("origin", "destination").agg(F.count("*").alias("moves"))


def forecast_segment_mix(history: DataFrame, months: int = 12) -> DataFrame:
    """Forecast the customer count in each state for up to ``months`` after the last monthly snapshot.

    Spark aggregates the history to at most 13 x 14 counts, which define a Markov chain. No new customers are
    added, and a state with no observed outgoing transitions is treated as absorbing.
    """
    transition_counts, state_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for origin, destination, count in count_transitions(history).collect():
        if destination is None:
            state_counts[STATES.index(origin)] = count
        else:
            transition_counts[STATES.index(origin), STATES.index(destination)] = count
    origin_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts,
        origin_totals,
        out=np.eye(len(STATES)),
        where=origin_totals > 0,
    )

    rows = []
    for months_ahead in range(months + 1):
        rows += [
            (months_ahead, state, size)
            for state, size in zip(STATES, state_counts.tolist(), strict=True)
        ]
        state_counts = state_counts @ transition_matrix
    return create_literal_df(
        history.sparkSession,
        rows,
        "months_ahead int, state_label string, expected_customers double",
    )
