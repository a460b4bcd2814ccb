"""End-to-end smoke tests for the store, stream, model and report CLI commands."""

import re
from pathlib import Path

import pytest

from patronage.cli.common import EXIT_FAILED, EXIT_OK, EXIT_REJECTED
from patronage.cli.main import main
from patronage.cli.report import QUERIES
from patronage.queries import steps_sql, streams_sql
from patronage.queries.sql_parts import metric_table_sql
from patronage.sources import retail
from patronage.stores.amendments import CorrectedLines
from patronage.stores.quarantine import QuarantineStore
from patronage.stores.running_metrics import RunningMetrics
from patronage.stores.segments import BaselineCutpoints, SnapshotHistory
from patronage.streaming.customers import StreamingMetrics
from tests.support import (
    YEAR_WINDOW,
    assert_same_rows,
    get_file_mtimes,
    run_duckdb_query,
    write_parquet,
)

DATE_ARGS = (f"--start-date={YEAR_WINDOW.start}", f"--end-date={YEAR_WINDOW.end}")
PURCHASE_COLUMNS_ARG = f"--columns={retail.PURCHASE_COLUMNS.to_json()}"
TILL_COLUMNS_ARG = f"--columns={retail.ALL_TILL_COLUMNS.to_json()}"


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that runs a command on an edge-case table and returns its output directory."""

    def run_command(command, table, *arguments):
        output_dir = str(tmp_path / f"{command.split()[0]}-{command.split()[-1]}")
        source_args = [f"--source={odd_dir}/{table}.parq*", "--format=parquet"]
        if command.startswith("stream"):
            source_args.append(f"--schema={retail.SCHEMAS[table]}")
        assert (
            main(
                [*command.split(), f"--folder={output_dir}", *source_args, *arguments],
                spark,
            )
            == EXIT_OK
        )
        return output_dir

    return run_command


def test_store_screened(spark, odd_dir, run):
    store = QuarantineStore(
        spark,
        run("store screened", "till_export", TILL_COLUMNS_ARG, "--key=entry_no"),
        "entry_no",
    )
    assert_same_rows(
        store.accepted(), run_duckdb_query(odd_dir, streams_sql.STREAM_TYPED_INGEST)
    )


def test_store_purchases_then_corrected(spark, run):
    output_dir = run(
        "store corrected",
        "purchase_amendments",
        f"--purchases={run('store purchases', 'purchases')}",
    )
    assert not CorrectedLines(spark, output_dir).lines().filter("amended").isEmpty()


def test_store_metrics(spark, odd_dir, run):
    store = RunningMetrics(
        spark,
        run(
            "store metrics",
            "purchases",
            PURCHASE_COLUMNS_ARG,
            *DATE_ARGS,
            "--delivery=1",
        ),
        YEAR_WINDOW,
    )
    assert_same_rows(
        store.metrics().drop("last_delivery"),
        run_duckdb_query(odd_dir, steps_sql.CUSTOMER_METRICS),
    )


def test_store_snapshots(spark, run):
    history = SnapshotHistory(
        spark,
        run(
            "store snapshots",
            "purchases",
            PURCHASE_COLUMNS_ARG,
            "--as-of",
            str(YEAR_WINDOW.end),
        ),
    )
    assert history.table.partitions() == [YEAR_WINDOW.end]


@pytest.mark.parametrize(
    ("job", "table", "arguments"),
    [
        ("ingest", "till_export", [TILL_COLUMNS_ARG, "--key=entry_no"]),
        ("metrics", "purchases", [PURCHASE_COLUMNS_ARG]),
        ("refresh", "purchases", [PURCHASE_COLUMNS_ARG, "--days=30"]),
        ("lapses", "purchases", [PURCHASE_COLUMNS_ARG]),
    ],
)
def test_stream_writes_parquet_output(run, job, table, arguments):
    assert get_file_mtimes(run(f"stream {job}", table, *arguments), "*.parquet")


def test_streams_using_stored_scores_write_parquet_output(run):
    baseline_dir, segments_dir = (
        run(f"store {name}", "purchases", PURCHASE_COLUMNS_ARG, *DATE_ARGS)
        for name in ("baseline", "segments")
    )
    assert get_file_mtimes(
        run(
            "stream segments",
            "purchases",
            PURCHASE_COLUMNS_ARG,
            *DATE_ARGS,
            f"--baseline={baseline_dir}",
        ),
        "*.parquet",
    )
    assert get_file_mtimes(
        run(
            "stream revenue",
            "purchases",
            PURCHASE_COLUMNS_ARG,
            f"--segments={segments_dir}",
        ),
        "*.parquet",
    )


@pytest.mark.parametrize("kind", ["clusters", "churn", "spend", "repeat-buying"])
def test_saved_model_scores_another_period(spark, odd_dir, tmp_path, run, kind):
    run(f"model fit {kind}", "purchases", PURCHASE_COLUMNS_ARG, "--days=365")
    run(
        f"model score {kind}",
        "purchases",
        PURCHASE_COLUMNS_ARG,
        *DATE_ARGS,
        f"--out={tmp_path}/scores",
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    customers_sql = (
        f"SELECT track_id FROM {metric_table_sql()} WHERE track_id IS NOT NULL"
    )
    assert_same_rows(
        scores_df.dropna().select("track_id"), run_duckdb_query(odd_dir, customers_sql)
    )


def test_report_with_custom_dates_is_published_once(spark, odd_dir, tmp_path):
    command = ["report", "customer_metrics", f"--data={odd_dir}", f"--out={tmp_path}"]
    date_args = ["--start-date=2023-01-01", "--end-date=2023-12-31"]
    assert [main([*command, *date_args], spark) for _ in range(2)] == [
        EXIT_OK,
        EXIT_REJECTED,
    ]
    expected = run_duckdb_query(
        odd_dir, metric_table_sql(window=YEAR_WINDOW.year_earlier())
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/customer_metrics"), expected)
    assert (
        main(["report", "purchase_gaps", f"--data={odd_dir}", *date_args], spark)
        == EXIT_REJECTED
    )


def test_requests_command_fails_only_if_a_run_fails(spark, odd_dir, tmp_path):
    settings_path = tmp_path / "settings.ini"
    settings_path.write_text(
        f"[dev]\ncustomers_dir = {tmp_path}/customers\nsegments_dir = {tmp_path}/segments\n"
    )
    command = [
        "requests",
        f"--settings={settings_path}",
        f"--source={odd_dir}/run_requests.parquet",
        "--format=parquet",
    ]
    assert (
        main(
            [*command, "--allow", "purchases", f"{odd_dir}/lost.parquet", "parquet"],
            spark,
        )
        == EXIT_FAILED
    )
    assert (
        main(
            [
                *command,
                "--allow",
                "purchases",
                f"{odd_dir}/purchases.parquet",
                "parquet",
            ],
            spark,
        )
        == EXIT_OK
    )


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(QUERIES)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and f"{name}\n" in help_text for name, query in QUERIES.items()
    )


def test_winback_export_persists_and_uplift_ignores_later_source_changes(
    spark, odd_dir, empty_dir, tmp_path
):
    export_arg = f"--folder={tmp_path}/campaigns"
    output_arg = f"--out={tmp_path}/reports"
    assert (
        main(["winback", f"--data={odd_dir}", export_arg, *DATE_ARGS], spark) == EXIT_OK
    )
    mailed_count = spark.read.csv(
        f"{tmp_path}/campaigns/winback-{YEAR_WINDOW.end}/mail",
        header=True,
        multiLine=True,
    ).count()
    # Use empty tables to simulate deleting all members and purchases after the export.
    assert (
        main(
            [
                "report",
                "winback_uplift",
                f"--data={empty_dir}",
                export_arg,
                output_arg,
                *DATE_ARGS,
            ],
            spark,
        )
        == EXIT_OK
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reports/winback_uplift")
        .groupBy()
        .sum("mailed")
        .first()[0]
        == mailed_count
        > 0
    )
    for name in ("winback_uplift", "winback_audience_export"):
        assert (
            main(["report", name, f"--data={odd_dir}", output_arg], spark)
            == EXIT_REJECTED
        )


def test_stores_and_streams_accept_epoch_timestamps_and_case_insensitive_columns(
    spark, tmp_path
):
    schema = "Who int, Sold bigint, Paid int"
    write_parquet(tmp_path / "in" / "sales.parquet", schema, [(1, 1_717_200_000, 5)])
    columns_arg = (
        '--columns={"who": "track_id", "sold": "tranx_date", "paid": "amount"}'
    )
    common_args = [
        f"--source={tmp_path}/in",
        "--format=parquet",
        columns_arg,
        "--any-case",
        "--lenient-times",
    ]
    assert (
        main(
            [
                "store",
                "baseline",
                f"--folder={tmp_path}/baseline",
                *common_args,
                *DATE_ARGS,
            ],
            spark,
        )
        == EXIT_OK
    )
    assert (
        BaselineCutpoints(spark, tmp_path / "baseline").cutpoints()["monetary_value"]
        == [5.0] * 4
    )
    assert (
        main(
            [
                "stream",
                "metrics",
                f"--folder={tmp_path}/live",
                f"--schema={schema}",
                *common_args,
            ],
            spark,
        )
        == EXIT_OK
    )
    assert StreamingMetrics(spark, tmp_path / "live").read().count() == 1
