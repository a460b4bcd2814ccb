"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    col,
    collect_list,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from patronage.errors import InvalidParameters
from patronage.functions.text import column_named
from patronage.llm.common.batches import make_arrow_udf
from patronage.llm.tokens.ids import ID_BYTES, has_packed_ids
from patronage.llm.tokens.packing_plan import PackingPlan, plan_packing
from patronage.operators.ranking import with_running_totals
from patronage.sources.scratch import materialize

# Pairs of (fraction of capacity above which a piece is large, number of groups for rounding large piece lengths).
# The first suits corpora with many short documents to fill the gaps, and the second those with few.
GROUPINGS = ((1 / 3, 512), (1 / 5, 128))


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``ids`` (array or packed) into pieces of ``capacity`` tokens. The last may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids``. A null or empty list yields no pieces. Null and duplicate document ids pass through.
    """
    if capacity < 1:
        raise InvalidParameters("a sequence must hold at least one token")
    if has_packed_ids(encoded):
        n_tokens = (F.length("ids") / ID_BYTES).cast("int")
        piece_ids = substring("ids", col("start") * ID_BYTES + 1, capacity * ID_BYTES)
    else:
        n_tokens = array_size("ids")
        piece_ids = F.slice("ids", col("start") + 1, capacity)
    starts = when(n_tokens > 0, sequence(lit(0), n_tokens - 1, lit(capacity)))
    return encoded.select(
        "doc_id", "ids", posexplode(starts).alias("piece", "start")
    ).select(
        "doc_id",
        "piece",
        col("start").cast("bigint"),
        least(n_tokens - col("start"), lit(capacity)).cast("bigint").alias("length"),
        piece_ids.alias("ids"),
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, groupings: Sequence[tuple[float, int]] = GROUPINGS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based with no gaps.

    A single global plan is built from the ``length`` histogram, so at most ``capacity`` rows are collected, and each
    piece's position is looked up by rank. Ranks come from a range-partitioned sort that splits even the most common
    length across partitions; ties are broken by ``doc_id`` and ``piece``, and duplicate rows each get a position.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length between 1 and {capacity}"
        )
    plan = pieces.sparkSession.sparkContext.broadcast(
        _select_best_plan(counts, groupings)
    )

    def locate(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        positions = plan.value.locate(ranks.to_numpy(), lengths.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    row_struct = struct(*map(column_named, pieces.columns)).alias("row")
    order = [col("length").desc(), col("doc_id"), col("piece")]
    ranked = with_running_totals(
        pieces.select("length", "doc_id", "piece", row_struct), order, {"rank": lit(1)}
    )
    locate_udf = make_arrow_udf(
        pieces.sparkSession, locate, "sequence_id bigint, offset bigint"
    )
    return ranked.select(
        "row", locate_udf(col("running_rank") - 1, "length").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concat_expr = (
        "reduce(pieces.ids, X'', (a, b) -> concat(a, b))"
        if has_packed_ids(assigned_pieces)
        else "flatten(pieces.ids)"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            f"{concat_expr} AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _select_best_plan(
    counts: np.ndarray, groupings: Sequence[tuple[float, int]]
) -> PackingPlan:
    """Return the plan with the fewest sequences, stopping early if one is within 0.1% of the lower bound."""
    capacity = len(counts) - 1
    lower_bound = -(-int(counts @ np.arange(capacity + 1)) // capacity)
    plans = []
    for large_threshold, n_groups in groupings:
        plans.append(plan_packing(counts, large_threshold, n_groups))
        if plans[-1].sequences <= 1.001 * lower_bound:
            break
    return min(plans, key=lambda plan: plan.sequences)
