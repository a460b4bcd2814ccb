"""Test incrementally maintained tables with late, replayed, out-of-order and interrupted batches."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from patronage import DateWindow, InvalidParameters
from patronage.operators.latest import latest_per_key
from patronage.operators.metrics import compute_metrics
from patronage.operators.panel import MetricsPanel
from patronage.queries import streams_sql, upkeep_sql
from patronage.queries.sql_parts import CURRENT_LINES, VALIDATED_ENTRIES
from patronage.sources.retail import (
    ALL_TILL_COLUMNS,
    SCHEMAS,
    read_table,
    read_transactions,
)
from patronage.stores.amendments import (
    CorrectedLines,
    apply_changes,
    get_latest_changes,
)
from patronage.stores.purchases import PurchaseStore
from patronage.stores.quarantine import QuarantineStore
from patronage.stores.running_metrics import RunningMetrics
from patronage.stores.segments import (
    BaselineCutpoints,
    CurrentSegments,
    SnapshotHistory,
)
from tests.support import (
    TRANSACTION_SCHEMA,
    YEAR_WINDOW,
    assert_same_rows,
    collect_column_by_key,
    make_failing_df,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    run_duckdb_query,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def lines(spark, *rows):
    columns = ("line_id", "tranx_date", "gross_amount", "loaded_at")
    return create_df(
        spark,
        SCHEMAS["purchases"],
        [dict(zip(columns, row, strict=True)) for row in rows],
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path):
    store = PurchaseStore(spark, tmp_path)
    initial_df = lines(
        spark,
        (1, "2024-01-05", "1", "2024-04-01"),
        (2, "2024-02-05", "2", "2024-04-01"),
    )
    updates_df = lines(
        spark,
        (2, "2024-03-05", "3", "2024-05-01"),
        (1, "2024-01-05", "1", "2024-04-01"),
    )
    assert sorted(store.upsert(initial_df)) == [JANUARY, FEBRUARY]
    (january_file,) = (
        file for file in store.lines().inputFiles() if str(JANUARY) in file
    )

    assert sorted(store.upsert(updates_df)) == [FEBRUARY, MARCH]
    assert january_file in store.lines().inputFiles()
    assert collect_column_by_key(
        store.monthly_summary(), "revised_lines", "tranx_month"
    ) == {JANUARY: 0, MARCH: 1}

    mtimes_before = get_file_mtimes(tmp_path)
    for replay_df in (initial_df, initial_df.union(updates_df), initial_df.limit(0)):
        assert (
            store.upsert(replay_df) == [] and get_file_mtimes(tmp_path) == mtimes_before
        )


def test_upsert_rewrites_only_affected_files_until_compaction_threshold(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(PurchaseStore, "DELIVERIES_PER_MERGE", 2)
    store, files = PurchaseStore(spark, tmp_path), []
    for day, line_id in enumerate([1, 2, 2, 3, 4], start=1):
        store.upsert(lines(spark, (line_id, "2024-01-05", str(day), f"2024-04-0{day}")))
        files.append(set(store.lines().inputFiles()))
    assert (
        files[0] < files[1] and files[1] & files[2] == files[0] and files[2] < files[3]
    )
    assert files[3] & files[4] == files[0]
    assert collect_column_by_key(store.lines(), "gross_amount", "line_id") == {
        1: 1,
        2: 3,
        3: 4,
        4: 5,
    }


def test_apply_changes_scans_and_shuffles_each_input_once(spark, odd_dir, as_if_large):
    current_df = latest_per_key(
        read_table(spark, odd_dir, "purchases"), "line_id", "loaded_at"
    )
    plan = get_physical_plan(
        apply_changes(
            current_df,
            get_latest_changes(read_table(spark, odd_dir, "purchase_amendments")),
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 2


def test_purchase_store_is_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    purchases_df = read_table(spark, odd_dir, "purchases")
    store = PurchaseStore(spark, tmp_path)
    for bucket in (0, 1, 2):
        store.upsert(
            purchases_df.filter(pmod(F.hash("line_id", "loaded_at"), lit(3)) == bucket)
        )
    assert_same_rows(store.lines(), run_duckdb_query(odd_dir, CURRENT_LINES))
    assert_same_rows(
        store.monthly_summary(),
        run_duckdb_query(odd_dir, upkeep_sql.PURCHASE_STORE_LOAD),
    )


def test_running_metrics_apply_each_batch_exactly_once_after_failure(
    spark, odd_dir, tmp_path
):
    transactions_df = read_transactions(spark, odd_dir)
    is_late = F.hash("tranx_date") % 2 == 0
    first_batch_df = transactions_df.filter(~is_late)
    second_batch_df = transactions_df.filter(is_late)
    assert RunningMetrics(spark, tmp_path, YEAR_WINDOW).merge(1, first_batch_df)
    with pytest.raises(PySparkException, match="planned failure"):
        RunningMetrics(spark, tmp_path, YEAR_WINDOW).merge(
            2, make_failing_df(second_batch_df)
        )

    resumed = RunningMetrics(spark, tmp_path, YEAR_WINDOW)
    assert [
        resumed.merge(1, first_batch_df),
        resumed.merge(2, second_batch_df),
        resumed.merge(2, second_batch_df),
    ] == [False, True, False]
    assert resumed.applied_deliveries() == [1, 2]
    assert_same_rows(
        resumed.metrics().drop("last_delivery"),
        compute_metrics(transactions_df, YEAR_WINDOW),
    )
    with pytest.raises(InvalidParameters, match="holds metrics for"):
        RunningMetrics(spark, tmp_path, YEAR_WINDOW.year_earlier())


def test_amendments_upsert_and_delete_idempotently(spark, tmp_path):
    purchases_df = lines(
        spark, *((line_id, "2024-01-05", "1", "2025-01-01") for line_id in (1, 2, 3, 4))
    )
    amendment_rows = [
        (1, 1, "upsert", "2024-06-02", "10"),
        (2, 1, "void", "2024-06-01", None),
        (3, 2, "upsert", "2024-06-01", "20"),
        (4, 2, "void", "2024-06-01", None),
        (5, 3, "upsert", "2024-06-01", None),
        (6, 4, "VOID", "2024-06-01", None),
        (7, 5, "upsert", "2024-06-01", "50"),
        (8, 6, "void", "2024-06-01", None),
    ]
    columns = ("amendment_id", "line_id", "change_kind", "amended_at", "gross_amount")
    amendments_df = create_df(
        spark,
        SCHEMAS["purchase_amendments"],
        [dict(zip(columns, row, strict=True)) for row in amendment_rows * 2],
    )

    store = CorrectedLines(spark, tmp_path)
    for _ in range(2):
        store.restate(purchases_df, amendments_df)
        purchases_df = store.lines().drop("amended")
        assert collect_column_by_key(purchases_df, "gross_amount", "line_id") == {
            1: 10,
            3: None,
            4: 1,
            5: Decimal(50),
        }
    assert collect_column_by_key(store.set_aside(), "change_kind", "amendment_id") == {
        6: "VOID"
    }


def test_quarantine_preserves_raw_values_and_counts_validation_errors(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "till_export")
    store = QuarantineStore(spark, tmp_path, "entry_no")
    error_counts = store.load(raw_df, ALL_TILL_COLUMNS)
    invalid_rows = run_duckdb_query(
        odd_dir,
        f"SELECT {', '.join(raw_df.columns)}, faults FROM {VALIDATED_ENTRIES} WHERE faults <> ''",
    )
    assert_same_rows(store.quarantined(), invalid_rows)
    assert_same_rows(
        store.accepted(), run_duckdb_query(odd_dir, streams_sql.STREAM_TYPED_INGEST)
    )
    errors = [error for row in invalid_rows for error in row["faults"].split(",")]
    assert (
        error_counts == {error: errors.count(error) for error in errors}
        and len(error_counts) == 6
    )


def test_current_segments_are_independent_of_run_order(spark, odd_dir, tmp_path):
    windows = [
        DateWindow.ending(date(2024, *end), 180) for end in ((12, 31), (9, 30), (6, 30))
    ]
    panel = MetricsPanel(read_transactions(spark, odd_dir), windows)
    store = CurrentSegments(spark, tmp_path)
    for window in windows:
        store.upsert(panel.scored_rows([window]))
    with pytest.raises(PySparkException, match="planned failure"):
        store.upsert(make_failing_df(panel.scored_rows(windows[:1])))
    assert_same_rows(
        store.read(), run_duckdb_query(odd_dir, upkeep_sql.CURRENT_SEGMENT_UPSERT)
    )


def test_snapshot_rerun_overwrites_only_matching_end_date(spark, tmp_path):
    history = SnapshotHistory(spark, tmp_path)
    history.take(
        create_df(spark, TRANSACTION_SCHEMA, [("early", "2024-01-05", 1.0)]),
        [FEBRUARY, MARCH],
    )
    history.take(
        create_df(spark, TRANSACTION_SCHEMA, [("late", "2024-01-06", 1.0)]), [MARCH]
    )
    assert collect_column_by_key(history.read(), "track_id", "end_date") == {
        FEBRUARY: "early",
        MARCH: "late",
    }


def test_baseline_is_stored_with_its_window(spark, tmp_path):
    BaselineCutpoints(spark, tmp_path).freeze(
        create_df(spark, TRANSACTION_SCHEMA, [("one", "2024-12-21", None)]), YEAR_WINDOW
    )
    store = BaselineCutpoints(spark, tmp_path)
    assert store.window() == YEAR_WINDOW
    assert store.cutpoints() == {
        "recency": [10] * 4,
        "frequency": [1] * 4,
        "monetary_value": [None] * 4,
    }
