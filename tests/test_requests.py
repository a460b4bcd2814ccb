"""Test processing of raw user requests, comparing each valid request with a reference SQL query."""

import json
from datetime import date

import pytest

from patronage import DateWindow, Outputs, Source
from patronage.plans.requests import run_requests
from patronage.queries.jobs import segmentation_job_requests
from patronage.queries.sql_parts import (
    PURCHASES,
    TILL_ENTRIES,
    last_days,
    metric_table_sql,
    scored,
    total,
)
from patronage.sources import retail
from tests.support import (
    YEAR_WINDOW,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    collect_rows,
    run_duckdb_query,
)

TOTALS_COLUMNS = (
    "segments",
    "total_customers",
    "total_frequency",
    "total_monetary_value",
)
DEFAULT_REQUEST = {
    "env": "dev",
    "source_name": "purchases",
    "start_date": "2024-01-01",
    "end_date": "2024-12-31",
    "dict_columns": retail.BASIC_PURCHASE_COLUMNS.to_json(),
}
# Request ID -> (overrides for DEFAULT_REQUEST, SQL for the metrics it should be scored on).
VALID_REQUESTS = {
    1: ({"last_days": ""}, metric_table_sql()),
    2: (
        {"last_days": "0030", "start_date": "whenever", "env": "prod"},
        metric_table_sql(window=last_days(30)),
    ),
    3: (
        {"source_name": "till_export", "dict_columns": retail.TILL_COLUMNS.to_json()},
        metric_table_sql(TILL_ENTRIES),
    ),
    4: (
        {"dict_columns": retail.ALL_PURCHASE_COLUMNS.to_json()},
        metric_table_sql(
            PURCHASES, YEAR_WINDOW, ["product", "country", "customer_type"]
        ),
    ),
    5: (
        {"start_date": "0001-01-01", "end_date": "9999-12-31"},
        metric_table_sql(window=DateWindow(date.min, date.max)),
    ),
}
EDGE_CASE_REQUESTS = {
    10: ({"start_date": "1990-01-01", "end_date": "1990-01-01"}, "empty"),
    11: ({"env": "DEV"}, "rejected"),
    12: ({"env": None}, "rejected"),
    13: ({"source_name": " purchases"}, "rejected"),
    14: ({"source_name": "till_export"}, "rejected"),
    15: ({"last_days": "12345"}, "rejected"),
    16: ({"last_days": " "}, "rejected"),
    17: ({"end_date": "2023-12-31"}, "rejected"),
    18: ({"dict_columns": json.dumps({"customer_id": "track_id"})}, "rejected"),
    19: ({"source_name": "lost"}, "failed"),
}


def expected_totals(source_dir, metrics_sql):
    aggregates_sql = f"""count(track_id) AS total_customers, CAST(sum(frequency) AS BIGINT) AS total_frequency,
        {total("monetary_value")} AS total_monetary_value"""
    return run_duckdb_query(
        source_dir,
        f"SELECT segments, {aggregates_sql} FROM {scored(metrics_sql)} GROUP BY segments",
    )


def rows_for(report, request_id, columns):
    return [
        {column: row[column] for column in columns}
        for row in report
        if row["request_id"] == request_id
    ]


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("requests")


@pytest.fixture(scope="module")
def work_through(spark, odd_dir, out):
    rows = [
        {"request_id": request_id, **DEFAULT_REQUEST, **overrides}
        for request_id, (overrides, _) in (VALID_REQUESTS | EDGE_CASE_REQUESTS).items()
    ]
    sources = {
        name: Source(f"{odd_dir}/{name}.parquet")
        for name in ("purchases", "till_export", "lost")
    }
    environments = {name: Outputs.under(f"{out}/{name}") for name in ("dev", "prod")}
    return lambda: collect_rows(
        run_requests(
            create_df(spark, retail.SCHEMAS["run_requests"], rows),
            sources,
            environments,
        )
    )


@pytest.fixture(scope="module")
def report(work_through):
    return work_through()


@pytest.mark.parametrize("request_id", VALID_REQUESTS)
def test_valid_request_is_run_with_its_own_settings(report, odd_dir, request_id):
    assert_same_rows(
        rows_for(report, request_id, TOTALS_COLUMNS),
        expected_totals(odd_dir, VALID_REQUESTS[request_id][1]),
    )
    assert {
        tuple(row.values())
        for row in rows_for(report, request_id, ("status", "reason"))
    } == {("done", None)}


@pytest.mark.parametrize("request_id", EDGE_CASE_REQUESTS)
def test_empty_rejected_or_failed_request_has_one_row_with_null_totals(
    report, request_id
):
    (row,) = rows_for(report, request_id, ("status", "reason", *TOTALS_COLUMNS))
    assert row["status"] == EDGE_CASE_REQUESTS[request_id][1]
    assert (row["reason"] is None) == (row["status"] == "empty")
    assert all(row[column] is None for column in TOTALS_COLUMNS)


def test_outputs_are_written_per_environment_and_partitioned_by_request_id(report, out):
    for table in ("customers", "segments"):
        partitions = {
            (path.parts[-3], int(path.name.partition("=")[2]))
            for path in out.glob(f"*/{table}/*")
        }
        assert partitions == {
            ("dev", 1),
            ("prod", 2),
            ("dev", 3),
            ("dev", 4),
            ("dev", 5),
            ("dev", 10),
        }


def test_rerunning_requests_writes_nothing(report, work_through, out):
    mtimes_before = get_file_mtimes(out)
    assert_same_rows(work_through(), report)
    assert get_file_mtimes(out) == mtimes_before


def test_segmentation_job_requests_query(spark, odd_dir):
    report = collect_rows(segmentation_job_requests(spark, odd_dir))
    assert_same_rows(
        rows_for(report, 1, TOTALS_COLUMNS),
        expected_totals(odd_dir, metric_table_sql(window=last_days(30))),
    )
    assert rows_for(report, 2, ["status"]) == [{"status": "rejected"}]
