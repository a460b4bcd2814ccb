"""End-to-end CLI tests for job output, parameter validation and failure recovery."""

import logging
import os
import shutil
import subprocess
import sys
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import patronage
from patronage import ColumnMap, Options, Outputs, Segmentation
from patronage.cli.common import EXIT_FAILED, EXIT_OK, EXIT_REJECTED
from patronage.cli.main import main
from patronage.sources.csv_tables import CsvHistory
from patronage.sources.folders import Folder
from patronage.sources.readers import AVRO_FORMAT
from patronage.stores.segments import BaselineCutpoints
from tests.support import (
    YEAR_WINDOW,
    assert_same_rows,
    collect_column_by_key,
    make_failing_df,
    get_file_mtimes,
    collect_rows,
    write_parquet,
)

SCHEMA = "who bigint, time timestamp_ntz, paid decimal(12,2), units int, chain string, tier string"
SALES = [
    (customer_id, f"2024-{month:02}-01", f"{customer_id}.50", 1, "north", None)
    for customer_id in range(6)
    for month in range(1, customer_id + 2)
]
COLUMN_MAP = ColumnMap({"who": "track_id", "time": "tranx_date", "paid": "amount"})


@dataclass
class JobEnvironment:
    """Source data, settings file and output directories for a job, with segments_dir nested in customers_dir."""

    spark: SparkSession
    folder: Path

    def __post_init__(self):
        self.customers_dir, self.segments_dir = (
            self.folder / "out",
            self.folder / "out" / "segments",
        )
        self.outputs = Outputs(str(self.customers_dir), str(self.segments_dir))
        self.add_sales("first", SALES)
        settings = f"[dev]\ncustomers_dir = {self.customers_dir}\nsegments_dir = {self.segments_dir}\n[prod]\n"
        (self.folder / "settings.ini").write_text(settings)

    def add_sales(self, name, rows):
        write_parquet(self.folder / "in" / f"{name}.parquet", SCHEMA, rows)

    def arguments(self, *overrides, env="dev"):
        file_args = [
            f"--settings={self.folder}/settings.ini",
            f"--source={self.folder}/in",
            "--format=parquet",
        ]
        date_args = [
            f"--start-date={YEAR_WINDOW.start}",
            f"--end-date={YEAR_WINDOW.end}",
        ]
        return [
            "segment",
            env,
            *file_args,
            f"--columns={COLUMN_MAP.to_json()}",
            *date_args,
            *overrides,
        ]

    def run(self, *overrides, env="dev"):
        return main(self.arguments(*overrides, env=env), self.spark)

    def runs(self):
        """Return customer counts by run ID from the customer table and from the segment table."""
        customer_counts = Counter(
            row["run_id"]
            for row in collect_rows(self.outputs.read_customers(self.spark, COLUMN_MAP))
        )
        segment_totals_df = (
            self.outputs.read_segments(self.spark, COLUMN_MAP)
            .groupBy("run_id")
            .sum("total_customers")
        )
        return dict(customer_counts), dict(segment_totals_df.collect())


@pytest.fixture
def site(spark, tmp_path):
    return JobEnvironment(spark, tmp_path)


@contextmanager
def failing_segment_table():
    original_segments = Segmentation.segments
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Segmentation,
            "segments",
            lambda *args: make_failing_df(original_segments(*args)),
        )
        yield


def test_runs_append_without_modifying_existing_files(site, caplog):
    caplog.set_level(logging.INFO, "patronage")
    assert site.run("--run-id=a", "--customer-files=1") == EXIT_OK
    initial_mtimes = get_file_mtimes(site.customers_dir, "*.csv")
    assert sorted(file.read_text().partition(",")[0] for file in initial_mtimes) == [
        "segments",
        "uid",
    ]
    assert "run a started" in caplog.text and "run a ended after" in caplog.text

    assert site.run("--run-id=007") == EXIT_OK
    assert initial_mtimes.items() < get_file_mtimes(site.customers_dir).items()
    assert site.runs() == ({"a": 6, "007": 6}, {"a": 6, "007": 6})


def test_overwrite_permanently_replaces_earlier_runs(site):
    assert (
        site.run("--run-id=a")
        == site.run("--run-id=b", "--mode=overwrite")
        == site.run("--run-id=a")
        == EXIT_OK
    )
    assert site.runs() == ({"b": 6}, {"b": 6})


def test_restart_of_superseded_run_does_not_overwrite_newer_run(site):
    with failing_segment_table():
        assert site.run("--run-id=a", "--mode=overwrite") == EXIT_FAILED
    assert (
        site.run("--run-id=b", "--mode=overwrite")
        == site.run("--run-id=a", "--mode=overwrite")
        == EXIT_OK
    )
    assert site.runs() == ({"b": 6}, {"b": 6})


@pytest.mark.parametrize(("moved", "visible"), [("run_id=b", "a"), ("run_id=a", "b")])
def test_overwrite_is_atomic_when_either_rename_fails(
    site, monkeypatch, moved, visible
):
    assert site.run("--run-id=a") == EXIT_OK
    original_move = Folder.move_into

    def move_or_fail(folder, parent, name):
        if name == moved:
            raise OSError("planned failure")
        original_move(folder, parent, name)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_into", move_or_fail)
        assert site.run("--run-id=b", "--mode=overwrite") == EXIT_FAILED
    assert site.runs() == ({visible: 6}, {visible: 6})
    assert site.run("--run-id=b", "--mode=overwrite") == EXIT_OK
    assert site.runs() == ({"b": 6}, {"b": 6})
    assert (
        not (site.customers_dir / "run_id=a").exists()
        and not (site.segments_dir / "run_id=a").exists()
    )


def test_unparseable_timestamps_are_reported_and_parsed_in_lenient_mode(
    site, spark, caplog
):
    source_path = write_parquet(
        site.folder / "epoch.parquet",
        "Who int, TIME bigint, paid int",
        [(1, 1_717_200_000, 5)] * 3,
    )
    assert (
        site.run(f"--source={source_path}") == EXIT_REJECTED
        and "'who' (the source has 'Who')" in caplog.text
    )
    assert (
        site.run(f"--source={source_path}", "--any-case", "--run-id=a") == EXIT_OK
        and "lenient times" in caplog.text
    )
    assert CsvHistory(spark, site.segments_dir).record_of("a")["rows"] == {
        "read": 3,
        "undated": 3,
        "in_window": 0,
    }
    assert (
        site.run(
            f"--source={source_path}", "--any-case", "--lenient-times", "--run-id=b"
        )
        == EXIT_OK
    )
    assert site.runs() == ({"b": 1}, {"b": 1})


def test_last_days_window_can_end_after_year_9999(site, spark):
    rows = [
        (1, "9999-12-31T23:30:00-05:00", 1),
        (2, "9999-12-30", 1),
        (3, "9999-12-29", 1),
    ]
    source_path = write_parquet(
        site.folder / "far.parquet", "who int, time string, paid int", rows
    )
    assert site.run(f"--source={source_path}", "--days=2") == EXIT_OK
    customers_df = site.outputs.read_customers(spark, COLUMN_MAP).selectExpr(
        "track_id", "recency", "string(end_date)"
    )
    assert list(map(tuple, customers_df.collect())) == [("2", 2, "+10000-01-01")]


def test_restart_publishes_missing_table_exactly_once(site, caplog):
    with failing_segment_table():
        assert site.run("--run-id=a", "--days=60") == EXIT_FAILED
    assert "could not publish its segments table" in caplog.text
    assert site.runs() == ({"a": 2}, {}) and not get_file_mtimes(site.segments_dir)

    site.add_sales("late", [(9, "2024-05-15", "1.00", 1, None, None)])
    assert site.run("--run-id=a", "--days=61") == EXIT_REJECTED
    assert site.run("--run-id=a", "--days=60") == EXIT_OK
    published_mtimes = get_file_mtimes(site.customers_dir)
    assert site.run("--run-id=a", "--days=60") == EXIT_OK
    assert (
        site.runs() == ({"a": 2}, {"a": 2})
        and get_file_mtimes(site.customers_dir) == published_mtimes
    )


@contextmanager
def failing_customer_table():
    original_publish = CsvHistory.publish

    def publish_only_segments(table, df, *args, **kwargs):
        original_publish(
            table, make_failing_df(df) if "uid" in df.columns else df, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CsvHistory, "publish", publish_only_segments)
        yield


@pytest.mark.parametrize(
    "options",
    [[], ["--exact-money", f"--columns={COLUMN_MAP.plus(tier='product').to_json()}"]],
)
def test_restart_fails_if_source_file_was_modified_in_place(site, caplog, options):
    with failing_customer_table():
        assert site.run("--run-id=a", *options) == EXIT_FAILED
    site.add_sales("first", [(0, "2024-01-01", "0.51", 1, "north", None), *SALES[1:]])
    assert site.run("--run-id=a", *options) == EXIT_FAILED
    assert (
        "its source has changed" in caplog.text
        and not (site.customers_dir / "run_id=a").exists()
    )

    site.add_sales("first", SALES)
    assert site.run("--run-id=a", *options) == EXIT_OK


def test_restart_reuses_window_and_input_rows_of_first_attempt(site):
    with failing_customer_table():
        assert site.run("--run-id=a", "--days=60") == EXIT_FAILED
    assert site.runs() == ({}, {"a": 2})

    site.add_sales("newer", [(9, "2025-06-01", "1.00", 1, None, None)])
    site.add_sales("late & inside", [(8, "2024-05-20", "1.00", 1, None, None)])
    assert site.run("--run-id=a", "--days=60") == EXIT_OK
    assert site.runs() == ({"a": 2}, {"a": 2})


@pytest.mark.parametrize(
    "override",
    [
        "--columns={",
        f"--columns={COLUMN_MAP.plus(absent='product').to_json()}",
        "--days=-1",
        "--end-date=2023-12-31",
        "--rank-error=2",
        "--settings=absent.ini",
    ],
)
def test_invalid_parameters_are_rejected_before_reading_rows(site, override):
    corrupt_file = site.folder / "in" / "second.parquet"
    corrupt_file.write_text(
        "made up for the test: reading this file would fail the run"
    )
    assert site.run(override) == EXIT_REJECTED
    assert not site.customers_dir.exists()


def test_environment_without_output_dirs_is_rejected(site):
    assert site.run(env="prod") == site.run(env="staging") == EXIT_REJECTED


def test_missing_source_fails(site):
    assert site.run(f"--source={site.folder}/absent") == EXIT_FAILED


def test_empty_window_publishes_empty_tables(site):
    assert site.run("--start-date=2020-01-01", "--end-date=2020-01-31") == EXIT_OK
    assert site.runs() == ({}, {})


def test_avro_files_without_extension_are_skipped(site, spark):
    uploads_dir = site.folder / "uploads"
    spark.read.parquet(f"{site.folder}/in").repartition(2).write.format(
        AVRO_FORMAT
    ).save(str(uploads_dir))
    shutil.copy(next(uploads_dir.glob("*.avro")), uploads_dir / "unfinished")
    assert site.run(f"--source={uploads_dir}", "--format=avro") == EXIT_OK
    frequencies = collect_column_by_key(
        site.outputs.read_customers(spark, COLUMN_MAP), "frequency", "track_id"
    )
    assert frequencies == {
        str(customer_id): customer_id + 1 for customer_id in range(6)
    }


def test_csv_source_with_reader_options(site, spark):
    (site.folder / "till.csv").write_text(
        "who;time;paid\nK=1;2024-05-01;2.5\nK=1;2024-05-02;n/a\nK2;never;1\n"
    )
    assert (
        site.run(
            f"--source={site.folder}/till.csv", "--format=csv", "--read-option=sep=;"
        )
        == EXIT_OK
    )
    assert collect_column_by_key(
        site.outputs.read_customers(spark, COLUMN_MAP), "monetary_value", "track_id"
    ) == {"K=1": 2.5}


def test_published_tables_match_computed_results_with_custom_options(site, spark):
    column_map = COLUMN_MAP.plus(
        units="orders", chain="organization", tier="customer_type"
    )
    options = Options(exact_money=True, per_organization=True, rank_error=0.01)
    assert (
        site.run(
            f"--columns={column_map.to_json()}",
            "--exact-money",
            "--per-organization",
            "--rank-error=0.01",
        )
        == 0
    )
    segmentation = Segmentation(column_map, YEAR_WINDOW, options)
    customers_df = segmentation.customers(spark.read.parquet(f"{site.folder}/in"))
    assert_same_rows(
        site.outputs.read_customers(spark, column_map, options).drop("uid", "run_id"),
        customers_df.drop("uid"),
    )
    published_df = site.outputs.read_segments(spark, column_map, options).drop("run_id")
    assert_same_rows(published_df, segmentation.segments(customers_df))


def test_scores_reflect_growth_against_frozen_baseline_cutpoints(site, spark):
    site.add_sales(
        "last-year",
        [
            (customer_id, "2023-01-01", "0.10", 1, None, None)
            for customer_id in range(6)
        ],
    )
    transactions_df = COLUMN_MAP.apply(spark.read.parquet(f"{site.folder}/in"))
    BaselineCutpoints(spark, site.folder / "baseline").freeze(
        transactions_df, YEAR_WINDOW.year_earlier()
    )
    assert site.run(f"--baseline={site.folder}/baseline") == EXIT_OK
    rfm_scores = collect_column_by_key(
        site.outputs.read_customers(spark, COLUMN_MAP), "rfm_score", "track_id"
    )
    assert rfm_scores == {"0": "115", **dict.fromkeys("12345", "555")}


def test_cli_process_propagates_exit_code(site):
    env = {
        **os.environ,
        "PYTHONPATH": str(Path(patronage.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "patronage", *site.arguments("--days=soon")]
    process = subprocess.run(
        command, cwd=site.folder, env=env, capture_output=True, text=True, timeout=300
    )
    assert (
        process.returncode == EXIT_REJECTED
        and "days must be a whole number" in process.stderr
    )
