"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronage import InvalidParameters, Source
from patronage.operators.cutpoints import compute_cutpoints
from patronage.operators.scoring import score_customers
from patronage.queries import streams_sql
from patronage.queries.periods import BASELINE_YEAR, FISCAL_YEAR
from patronage.queries.sql_parts import (
    VALIDATED_ENTRIES,
    last_days,
    metric_table_sql,
    scored,
)
from patronage.sources import retail
from patronage.sources.folders import OwnedFolder
from patronage.streaming.base import StreamingJob
from patronage.streaming.customers import StreamingMetrics, StreamingSegments
from patronage.streaming.ingest import TypedIngest
from patronage.streaming.lapses import LapseAlerts
from patronage.streaming.refresh import RollingSegmentation
from patronage.streaming.revenue import DailyRevenue
from tests.support import (
    SALE_SCHEMA,
    YEAR_WINDOW,
    assert_same_rows,
    at,
    collect_rows,
    run_duckdb_query,
    write_parquet,
)


@dataclass
class CrashRecoveryHarness:
    """Split a table's unordered rows into three input files and restart the job for each file.
    The first attempt at the second file crashes after publishing one table, before Spark commits the micro-batch.
    """

    source_dir: str
    inbox: str
    monkeypatch: pytest.MonkeyPatch

    def run(
        self,
        table_name: str,
        job_factory: Callable[[], StreamingJob],
        transform=lambda files: files,
    ) -> StreamingJob:
        arrow_table = pq.read_table(f"{self.source_dir}/{table_name}.parquet")
        files = transform(
            Source(self.inbox, schema=retail.SCHEMAS[table_name]).stream(
                job_factory().spark
            )
        )
        for file_index in range(3):
            pq.write_table(
                arrow_table.take(list(range(file_index, len(arrow_table), 3))),
                f"{self.inbox}/{file_index}.parquet",
            )
            if file_index == 1:
                self._die_after_first_publication(job_factory(), files)
            job_factory().catch_up(files)
        return job_factory()

    def _die_after_first_publication(self, job: StreamingJob, files: DataFrame) -> None:
        publish_counter = count()
        original_publish = OwnedFolder.move_into
        original_handle_batch = job.handle_batch

        def publish_once_then_fail(*args):
            if next(publish_counter):
                raise OSError("planned failure")
            original_publish(*args)

        def handle_batch_then_fail(*args):
            original_handle_batch(*args)
            raise OSError("planned failure")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned failure"
        ):
            patch.setattr(OwnedFolder, "move_into", publish_once_then_fail)
            patch.setattr(job, "handle_batch", handle_batch_then_fail)
            job.catch_up(files)


@pytest.fixture
def ride(odd_dir, tmp_path_factory, monkeypatch):
    return CrashRecoveryHarness(
        odd_dir, str(tmp_path_factory.mktemp("inbox")), monkeypatch
    )


@pytest.fixture(scope="module")
def baseline(spark, odd_dir):
    return score_customers(retail.read_transactions(spark, odd_dir), BASELINE_YEAR)


def as_transactions(files):
    return retail.MARKET_PURCHASE_COLUMNS.apply(files, integer_ids=True)


def as_sales(files):
    return retail.BASIC_PURCHASE_COLUMNS.apply(
        files, keep=["loaded_at"], exact_money=True, integer_ids=True
    )


def test_typed_ingest(spark, odd_dir, tmp_path, ride, either_size):
    job = ride.run(
        "till_export",
        lambda: TypedIngest(spark, tmp_path, retail.ALL_TILL_COLUMNS, "entry_no"),
    )
    assert_same_rows(
        job.typed(), run_duckdb_query(odd_dir, streams_sql.STREAM_TYPED_INGEST)
    )
    invalid_rows_sql = f"SELECT entry_no, sold_at, remark, faults FROM {VALIDATED_ENTRIES} WHERE faults <> ''"
    assert_same_rows(
        job.quarantine().select("entry_no", "sold_at", "remark", "faults"),
        run_duckdb_query(odd_dir, invalid_rows_sql),
    )


def test_streaming_metrics(spark, odd_dir, tmp_path, ride):
    job = ride.run(
        "purchases", lambda: StreamingMetrics(spark, tmp_path), as_transactions
    )
    assert_same_rows(
        job.read(), run_duckdb_query(odd_dir, streams_sql.STREAM_CUSTOMER_METRICS)
    )


def test_streaming_segments(spark, odd_dir, tmp_path, ride, baseline):
    cutpoints = compute_cutpoints(baseline)
    job = ride.run(
        "purchases",
        lambda: StreamingSegments(spark, tmp_path, FISCAL_YEAR, cutpoints),
        as_transactions,
    )
    assert_same_rows(
        job.read(), run_duckdb_query(odd_dir, streams_sql.STREAM_SEGMENT_UPSERT)
    )


@pytest.mark.parametrize("dimensions", [(), ("country", "customer_type")])
def test_rolling_segmentation(spark, odd_dir, tmp_path, ride, dimensions):
    job = ride.run(
        "purchases",
        lambda: RollingSegmentation(spark, tmp_path, 180, dimensions),
        as_transactions,
    )
    customers_df, segments_df = job.read()
    expected = run_duckdb_query(
        odd_dir, scored(metric_table_sql(window=last_days(180), dimensions=dimensions))
    )
    assert_same_rows(customers_df.drop("uid"), expected)
    assert segments_df.agg(F.sum("total_frequency")).first()[0] == sum(
        row["frequency"] for row in expected
    )


def test_daily_revenue(spark, odd_dir, tmp_path, ride, baseline, either_size):
    def get_sales_since_year_start(files):
        return as_sales(files.filter(col("tranx_date") >= YEAR_WINDOW.opens_at))

    job = ride.run(
        "purchases",
        lambda: DailyRevenue(spark, tmp_path, baseline),
        get_sales_since_year_start,
    )
    assert_same_rows(
        job.read(), run_duckdb_query(odd_dir, streams_sql.STREAM_SEGMENT_DAILY_REVENUE)
    )


def test_lapse_alerts(spark, odd_dir, tmp_path, ride, either_size):
    alerts_df = ride.run(
        "purchases", lambda: LapseAlerts(spark, tmp_path), as_sales
    ).read()
    expected = run_duckdb_query(odd_dir, streams_sql.STREAM_LAPSE_ALERTS)
    assert_same_rows(alerts_df.withColumnRenamed("track_id", "customer_id"), expected)


def test_alert_is_raised_on_inactivity_closed_on_repurchase_and_retracted_by_late_data(
    spark, tmp_path
):
    job = LapseAlerts(spark, tmp_path / "job")
    source = Source(str(tmp_path / "inbox"), schema=SALE_SCHEMA)

    def ingest_sale_and_get_alerts(track_id, sale_date):
        write_parquet(
            tmp_path / "inbox" / f"{sale_date}.parquet",
            SALE_SCHEMA,
            [(track_id, sale_date, "1")],
        )
        job.catch_up(source.stream(spark))
        return [
            (row["track_id"], row["lapsed_at"], row["returned_at"])
            for row in collect_rows(job.read())
        ]

    assert ingest_sale_and_get_alerts(1, "2024-01-01") == []
    assert ingest_sale_and_get_alerts(2, "2024-04-01") == [(1, at("2024-03-31"), None)]
    assert ingest_sale_and_get_alerts(1, "2024-05-01") == [
        (1, at("2024-03-31"), at("2024-05-01"))
    ]
    assert ingest_sale_and_get_alerts(1, "2024-03-01") == []

    with pytest.raises(InvalidParameters, match="was started with"):
        LapseAlerts(spark, tmp_path / "job", timedelta(days=30)).catch_up(
            source.stream(spark)
        )
