"""The segmentation job, which reads source files and publishes two CSV tables."""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, input_file_name

from patronage.concurrency import map_concurrently
from patronage.errors import InvalidParameters, JobFailed
from patronage.operators.windows import DateWindow
from patronage.plans.outputs import Outputs
from patronage.plans.segmentation import Segmentation
from patronage.sources.csv_tables import CsvHistory
from patronage.sources.readers import Source, create_literal_df
from patronage.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

SAVE_MODES = ("append", "overwrite")
# Segment table aggregates that are exact, and therefore independent of summation order.
_EXACT_TOTALS = (
    "total_customers",
    "total_recency",
    "total_frequency",
    "total_monetary_value",
    "total_latency",
)


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Job:
    """A segmentation run identified by ``run_id``. Reusing an id restarts that run; a new id starts a new one.

    ``customer_files`` sets the number of output files for the customer table, which otherwise depends on its size.
    The segment table is always written as a single file.
    """

    source: Source
    segmentation: Segmentation
    outputs: Outputs
    mode: str = "append"
    customer_files: int | None = None
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        if self.mode not in SAVE_MODES:
            raise InvalidParameters(
                f"mode must be one of {SAVE_MODES}, not {self.mode!r}"
            )
        if self.customer_files is not None and self.customer_files < 1:
            raise InvalidParameters("the customer table needs at least one file")
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.run_id):
            raise InvalidParameters(
                f"a run id holds letters, digits, '.', '_' and '-', unlike {self.run_id!r}"
            )

    def run(self, spark: SparkSession) -> list[str]:
        """Publish the tables ("customers", "segments") that this run has not yet published and return their names.

        Each table is published atomically, and is attempted even if the other fails. A restart reuses the first
        attempt's output or input files, so the tables stay consistent even if new rows have arrived. If those input
        files have changed, the run fails rather than publish a customer table inconsistent with the segment table.

        Raises:
            InvalidParameters: validation failed; nothing was read or written.
            JobFailed: a table could not be published; rerun to retry it.
        """
        log.info("run %s started on %s", self.run_id, self.source.path)
        start_time = time.monotonic()
        try:
            with scratch_scope():
                return self._publish_missing(spark)
        finally:
            log.info(
                "run %s ended after %.1f seconds",
                self.run_id,
                time.monotonic() - start_time,
            )

    def _publish_missing(self, spark: SparkSession) -> list[str]:
        tables = {
            "customers": CsvHistory(spark, self.outputs.customers_dir),
            "segments": CsvHistory(spark, self.outputs.segments_dir),
        }
        run_records = {name: self._record_in(table) for name, table in tables.items()}
        window = self._window_of(filter(None, run_records.values()))
        missing_tables = [
            name for name, record in run_records.items() if record is None
        ]
        for name, record in run_records.items():
            if record and self.mode == "overwrite":
                tables[name].move_replaced_runs()
        if not missing_tables or any(
            record["replaced"] for record in run_records.values() if record
        ):
            log.info(
                "run %s is already published, or has been replaced by a later one",
                self.run_id,
            )
            return []

        if "customers" in missing_tables:
            source_df = self.source.read(spark)
            source_files = source_df.inputFiles()
            if run_records["segments"]:
                source_df = self._as_first_read(
                    source_df, tables["segments"].source_files_of(self.run_id)
                )
            window = window or self.segmentation.resolve_window(source_df)
            customers = replace(self.segmentation, window=window).customers(source_df)
            if run_records["segments"]:
                self._check_against_published_segments(customers)
            row_counts = (
                self._explain_empty_window(source_df) if customers.isEmpty() else None
            )
        else:
            customers, source_files, row_counts = (
                self._published_customers(spark),
                None,
                run_records["customers"].get("rows"),
            )
        record = {
            "parameters": self._parameters(),
            "window": window.to_json(),
            "rows": row_counts,
        }

        def publish_table(name: str) -> bool:
            try:
                if name == "customers":
                    df, write_options = customers, {"files": self.customer_files}
                else:
                    df, write_options = self.segmentation.segments(customers), {
                        "files": 1,
                        "source_files": source_files,
                    }
                tables[name].publish(
                    df,
                    self.run_id,
                    record,
                    overwrite=self.mode == "overwrite",
                    **write_options,
                )
            except Exception:
                log.exception(
                    "run %s could not publish its %s table", self.run_id, name
                )
                return False
            log.info(
                "run %s published its %s table in %s",
                self.run_id,
                name,
                tables[name].folder.path,
            )
            return True

        results = map_concurrently(spark, publish_table, missing_tables)
        if failed_tables := [
            name
            for name, succeeded in zip(missing_tables, results, strict=True)
            if not succeeded
        ]:
            raise JobFailed(
                f"not published: {', '.join(failed_tables)}; restart with run id {self.run_id}"
            )
        return missing_tables

    def _as_first_read(
        self, source_df: DataFrame, original_files: list[str] | None
    ) -> DataFrame:
        """Exclude rows from source files that were added after the segment table was built."""
        current_files = set(source_df.inputFiles())
        if original_files is None or current_files == set(original_files):
            return source_df
        if missing_files := sorted(set(original_files) - current_files):
            raise JobFailed(
                f"run {self.run_id} cannot be finished, as {missing_files[0]} is gone; start a new run"
            )
        new_files_df = create_literal_df(
            source_df.sparkSession,
            zip(current_files - set(original_files)),
            "_source_file string",
        )
        return source_df.withColumn("_source_file", input_file_name()).join(
            new_files_df, "_source_file", "left_anti"
        )

    def _check_against_published_segments(self, customers: DataFrame) -> None:
        """Raise ``JobFailed`` if the customers do not reconcile with the published segment table.

        Comparing file names cannot detect a file rewritten in place, or changes to a source that is not file-based.
        """
        columns = self.segmentation.columns
        options = self.segmentation.options
        compare_columns = [
            "segments",
            "sub_segments",
            *options.peer_group,
            *columns.dimensions,
            *_EXACT_TOTALS,
        ]
        history = self.outputs.read_segments(customers.sparkSession, columns, options)
        published_df = history.filter(history.run_id == self.run_id).select(
            compare_columns
        )
        combined_df = published_df.union(
            self.segmentation.segments(customers).select(compare_columns)
        )
        if (
            not combined_df.groupBy(compare_columns)
            .count()
            .filter("count <> 2")
            .isEmpty()
        ):
            raise JobFailed(
                f"run {self.run_id} cannot be finished, as its source has changed; start a new run"
            )

    def _explain_empty_window(self, source_df: DataFrame) -> dict[str, int]:
        """Log and return row counts that distinguish a period with no activity from unparseable timestamps.

        This takes a second scan of the source, so it runs only when the window is empty.
        """
        total_count, dated_count = (
            self.segmentation.transactions(source_df)
            .agg(count("*"), count("tranx_date"))
            .first()
        )
        row_counts = {
            "read": total_count,
            "undated": total_count - dated_count,
            "in_window": 0,
        }
        hint = (
            "; if the times are not ISO 8601, ask for lenient times"
            if total_count > dated_count
            else ""
        )
        log.warning(
            "run %s found no rows in its window: %s%s", self.run_id, row_counts, hint
        )
        return row_counts

    def _published_customers(self, spark: SparkSession) -> DataFrame:
        """Read the customer rows that this run has already published.

        Aggregating these avoids rescanning the source and keeps the tables consistent even if it has changed.
        """
        history = self.outputs.read_customers(
            spark, self.segmentation.columns, self.segmentation.options
        )
        return history.filter(history.run_id == self.run_id)

    def _record_in(self, table: CsvHistory) -> dict[str, Any] | None:
        """Return this run's metadata record from ``table``, or None if it is missing or unreadable.

        An unreadable directory must not block the other table; publishing to it will surface the error.
        """
        try:
            return table.record_of(self.run_id)
        except Exception:
            log.warning(
                "run %s could not inspect %s",
                self.run_id,
                table.folder.path,
                exc_info=True,
            )
            return None

    def _window_of(self, run_records: Iterable[dict[str, Any]]) -> DateWindow | None:
        """Return the window used by an earlier attempt, if any, so that both tables cover the same dates."""
        window = None
        for record in run_records:
            if record["parameters"] != self._parameters():
                raise InvalidParameters(
                    f"run {self.run_id} was published with other parameters"
                )
            window = DateWindow.from_json(record["window"])
        return window

    def _parameters(self) -> dict[str, Any]:
        # Exclude reader options because they may contain credentials.
        return {
            "source": self.source.path,
            "format": self.source.format,
            **_to_json_dict(self.segmentation),
        }


def _to_json_dict(config: Any) -> dict[str, Any]:
    """Convert a dataclass to a dict by round-tripping it through JSON."""
    return json.loads(json.dumps(asdict(config), default=str))
