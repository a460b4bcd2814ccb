"""Tests for CSV round trips, atomic publishing, scratch directories and versioned tables."""

import csv
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from patronage import (
    ColumnMap,
    InvalidParameters,
    LastDays,
    Segmentation,
    scratch_scope,
)
from patronage.sources import versions
from patronage.sources.csv_tables import read_csv, write_csv
from patronage.sources.folders import Folder
from patronage.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_checkpoint_dir,
)
from patronage.sources.tables import KeyedTable, PartitionedTable, Table, TableSet
from tests.support import assert_same_rows, make_failing_df, get_file_mtimes, create_df

# Synthetic data: all short combinations of characters that CSV dialects handle differently.
TEXT_FRAGMENTS = [
    "",
    "a",
    " ",
    "\t",
    ",",
    '"',
    "'",
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "😀",
]
EDGE_CASE_STRINGS = [
    None,
    "null",
    "NA",
    "x" * 70_000,
    *sorted({"".join(chars) for chars in product(TEXT_FRAGMENTS, repeat=3)}),
]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = create_df(
        spark,
        "number int, middle string, last string",
        [(i, text, text) for i, text in enumerate(EDGE_CASE_STRINGS)],
    )
    write_csv(df, str(tmp_path), files=1)
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)

    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        stdlib_values = {
            int(row["number"]): row["last"] for row in csv.DictReader(csv_file)
        }
    assert stdlib_values == {i: text or "" for i, text in enumerate(EDGE_CASE_STRINGS)}


def test_csv_round_trip_preserves_datetimes_and_numbers(spark, tmp_path):
    rows = [
        ("2024-02-29 23:59:59.000001", "2024-02-29", 0.1 + 0.2, "-0.01"),
        ("0001-01-01 00:00:00", "0001-01-01", 1e300, "99999999999999999999.99"),
        ("1582-10-10 12:00:00", "9999-12-31", -5e-324, "0.00"),
        (None, None, None, None),
    ]
    df = create_df(
        spark, "time timestamp, day date, number double, money decimal(22,2)", rows
    )
    write_csv(materialize(df), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_folder_is_published_atomically(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), folder.publishing("edition") as staging:
        (staging / "half").write_text("written")
        raise ZeroDivisionError
    assert folder.names() == []

    with folder.publishing("edition") as staging:
        (staging / "note").write_text("first")
        assert not (folder / "edition").exists()
    with pytest.raises(FileExistsError), folder.publishing("edition") as staging:
        (staging / "note").write_text("second")
    assert (
        folder.names() == ["edition"]
        and (folder / "edition" / "note").read_text() == "first"
    )


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    unscoped_folder = create_scratch_folder(spark, "lasting")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "passing")
        assert scoped_folder.exists() and scoped_folder.path.startswith(
            get_checkpoint_dir(spark).rstrip("/")
        )
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_scratch_scope_deletes_intermediate_segmentation_files(spark):
    column_map = ColumnMap({"who": "track_id", "time": "tranx_date", "paid": "amount"})
    with scratch_scope():
        source_df = create_df(spark, "who int, time date, paid int", [(1, JANUARY, 5)])
        files = [
            Folder(spark, file)
            for file in Segmentation(column_map, LastDays(9))
            .customers(source_df)
            .inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(InvalidParameters, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    initial_df = spark.range(3)
    with pytest.raises(FileNotFoundError):
        tables.read("one")
    tables.replace({"one": initial_df, "other": initial_df}, {"step": 1})
    with pytest.raises(PySparkException, match="planned failure"):
        tables.replace(
            {"one": spark.range(5), "other": make_failing_df(initial_df)}, {"step": 2}
        )
    assert tables.read("one").count() == 3 and tables.note() == {"step": 1}


def test_merge_fails_on_concurrent_write(spark, tmp_path):
    table = Table(spark, tmp_path)

    def simulate_concurrent_write(df):
        Table(spark, tmp_path).replace(spark.range(1))
        return df

    with pytest.raises(FileExistsError):
        table.merge(spark.range(5), simulate_concurrent_write)
    assert table.read().count() == 1


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, tmp_path, "month")
    schema = "month date, value int"
    table.replace(create_df(spark, schema, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]))
    table.replace_partitions(create_df(spark, schema, [(None, 4)]), [None, FEBRUARY])
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(create_df(spark, schema, [(JANUARY, 5)]), [FEBRUARY])
    assert collect_sorted_tuples(table.read()) == [(None, 4), (JANUARY, 1)]


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_UPSERTS", 2)
    table, expected = KeyedTable(spark, tmp_path, ["key"]), []
    for step, keys in enumerate(
        [["a", "a", "b", None], ["a"], [None, "c", "c"], [], ["b", "c"]]
    ):
        rows = [(key, step) for key in keys]
        table.upsert(create_df(spark, "key string, step int", rows))
        expected = [row for row in expected if row[0] not in keys] + rows
        assert collect_sorted_tuples(table.read()) == sorted(expected, key=repr)
    assert collect_sorted_tuples(
        table.rows_for(create_df(spark, "key string", [("c",), (None,), ("z",)]))
    ) == [("c", 4), (None, 2)]


def test_base_table_is_rewritten_only_when_upserts_exceed_its_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_UPSERTS", 2)
    table = KeyedTable(spark, tmp_path, ["id"])

    def upsert(step: int, *bounds: int) -> list[str]:
        table.upsert(
            spark.range(*bounds, numPartitions=1).selectExpr("id", f"{step} AS step")
        )
        return table.current().folders

    (base_folder,) = upsert(0, 50_000)
    for step in range(1, 6):
        folders = upsert(step, step, step + 2)
        assert folders[0] == base_folder and len(folders) <= 3
    assert collect_sorted_tuples(table.read().filter("step > 0")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    upsert(6, 10, 200_000)
    assert base_folder not in upsert(7, 1) and table.read().count() == 200_000


def test_sparse_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(session, tmp_path, ["id"])
    table.upsert(session.range(2_000_000, numPartitions=2))
    matched_df = table.rows_for(
        session.range(1_999_000, 2_000_500).union(session.range(5, 1_000_000, 400_000))
    )
    assert len(matched_df.collect()) == 1003
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 120_000
    )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "RETAINED_VERSIONS", 2)
    versions.VersionedFolder(spark, tmp_path).save_note({"writer": "an earlier run"})
    initial_mtimes = get_file_mtimes(tmp_path)
    writer = versions.VersionedFolder(spark, tmp_path)
    for step in range(4):
        writer.save_note({"step": step})
    assert writer.folder.names() == [
        f"table_version={version}" for version in (1, 4, 5)
    ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert [Path(path).name for path in writer.expired_paths()] == ["table_version=1"]
