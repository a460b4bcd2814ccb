"""The segmentation plan, which transforms a source DataFrame into the customer and segment tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.errors import InvalidParameters
from patronage.functions.scores import Cutpoints
from patronage.operators.cutpoints import compute_cutpoints
from patronage.operators.latest import deduplicate_by_version
from patronage.operators.mapping import ColumnMap
from patronage.operators.metrics import TIMESTAMP_COLUMNS, compute_metrics
from patronage.operators.quantiles import validate_rank_error
from patronage.operators.scoring import score, score_with_cutpoints, score_within_groups
from patronage.operators.summary import summarize_segments, with_uid
from patronage.operators.windows import DateWindow, LastDays
from patronage.sources.scratch import materialize


@dataclass(frozen=True)
class Options:
    """Overrides of the standard rules. The options are independent, and all are disabled by default.

    Attributes:
        whole_last_day: include the entire end date instead of stopping at 00:00.
        exact_money: sum amounts as decimals instead of 32-bit floats.
        latest_lines: the source's (line id, version) columns, used to deduplicate lines to their latest version.
        drop_anonymous: drop transactions with a null id, which otherwise form one scored row.
        missing_amount_lowest: give customers whose amounts are all null a monetary score of 1 instead of 5.
        per_organization: segment each organization separately, with its own cut points.
        lenient_times: accept any timestamp that Spark can cast, not only ISO 8601 strings.
        rank_error: the relative rank error allowed per cut point, so they can be approximated in one pass.
    """

    whole_last_day: bool = False
    exact_money: bool = False
    latest_lines: tuple[str, str] | None = None
    drop_anonymous: bool = False
    missing_amount_lowest: bool = False
    per_organization: bool = False
    lenient_times: bool = False
    rank_error: float | None = None

    def __post_init__(self) -> None:
        if self.rank_error is not None:
            validate_rank_error(self.rank_error)

    @property
    def peer_group(self) -> tuple[str, ...]:
        """The columns to group by when computing cut points."""
        return ("organization",) if self.per_organization else ()


@dataclass(frozen=True)
class Segmentation:
    """A segmentation defined by a column map, a window and options, applicable to any compatible source.

    Customers are scored against quintiles of the input data, unless ``cutpoints`` from an earlier period are given.
    """

    columns: ColumnMap
    window: DateWindow | LastDays
    options: Options = Options()
    cutpoints: Cutpoints | None = None

    def __post_init__(self) -> None:
        if self.cutpoints and (self.dimensions or self.options.rank_error):
            raise InvalidParameters(
                "frozen cut points score whole customers, with no dimension and no rank error"
            )
        if self.options.per_organization and "organization" not in self.columns.sources:
            raise InvalidParameters(
                "column map: segmenting per organization needs an organization column"
            )

    @property
    def dimensions(self) -> tuple[str, ...]:
        """The columns that, together with the customer or segment, form the key of each output table."""
        return (*self.options.peer_group, *self.columns.dimensions)

    def check(self, source_df: DataFrame) -> None:
        """Validate that the source schema has all required columns, without reading any rows."""
        self.columns.check(source_df)
        if missing_columns := [
            name
            for name in self.options.latest_lines or ()
            if name not in source_df.columns
        ]:
            raise InvalidParameters(
                f"latest lines: unknown source column: {', '.join(missing_columns)}"
            )

    def transactions(self, source_df: DataFrame) -> DataFrame:
        """Return typed transactions, deduplicated and filtered according to the options."""
        self.check(source_df)
        options = self.options
        if options.latest_lines:
            source_df = deduplicate_by_version(source_df, *options.latest_lines)
        typed_df = self.columns.apply(
            source_df,
            exact_money=options.exact_money,
            lenient_times=options.lenient_times,
            integer_ids=True,
        )
        return (
            typed_df.filter(col("track_id").isNotNull())
            if options.drop_anonymous
            else typed_df
        )

    def resolve_window(self, source_df: DataFrame) -> DateWindow:
        """Resolve the window to start and end dates. For ``LastDays`` this scans the source's timestamp column."""
        return self._dates(self.transactions(source_df))

    def _dates(self, transactions: DataFrame) -> DateWindow:
        window = self.window.resolve(transactions)
        return (
            replace(window, whole_last_day=True)
            if self.options.whole_last_day
            else window
        )

    def customers(self, source_df: DataFrame) -> DataFrame:
        """Build the customer table. Metrics are materialized eagerly, once; the returned DataFrame only scores them."""
        transactions = self.transactions(source_df)
        metrics = materialize(
            compute_metrics(transactions, self._dates(transactions), self.dimensions)
        )
        rank_error = self.options.rank_error
        missing_lowest = self.options.missing_amount_lowest
        if peer_group := self.options.peer_group:
            scored_df = score_within_groups(
                metrics,
                peer_group,
                rank_error=rank_error,
                missing_amount_lowest=missing_lowest,
            )
            return with_uid(scored_df.drop("peers"))
        cutpoints = self.cutpoints or compute_cutpoints(metrics, rank_error=rank_error)
        return with_uid(
            score_with_cutpoints(
                metrics, cutpoints, missing_amount_lowest=missing_lowest
            )
        )

    def segments(self, customers: DataFrame) -> DataFrame:
        """Aggregate a customer table into the segment table."""
        return summarize_segments(customers, self.dimensions)


def build_segment_table(
    transactions: DataFrame, window: DateWindow, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Build only the segment table from typed transactions, using the standard rules."""
    return summarize_segments(
        score(
            compute_metrics(transactions, window, dimensions).drop(*TIMESTAMP_COLUMNS)
        ),
        dimensions,
    )
