"""Tests for readers and writers: round trips, partition overwrites and failure recovery."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.session import JOB_SETTINGS, job_settings, temporary_settings
from shelfwise.sources import delimited
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.literals import literal_table
from shelfwise.sources.partitioned import PartitionedLayout
from shelfwise.sources.scratch import Scratch, get_shared_folder
from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import BatchId, VersionedTable
from tests.support import list_data_files, inject_failure, rows_of

LAYOUT = PartitionedLayout("day int, shop long, note string", ("day", "shop"))


def test_replace_clears_selected_partitions_without_new_rows(spark, tmp_path):
    old_rows = [(day, shop, "old") for day in (1, 2, 3) for shop in (1, 2)]
    LAYOUT.replace(literal_table(spark, old_rows, LAYOUT.schema), str(tmp_path), {})
    for _ in range(2):
        new_df = literal_table(spark, [(1, 1, "new")], LAYOUT.schema)
        LAYOUT.replace(new_df, str(tmp_path), {"day": range(1, 3), "shop": [1]})
        assert rows_of(LAYOUT.read(spark, str(tmp_path))) == [
            (1, 1, "new"),
            old_rows[1],
            *old_rows[3:],
        ]


def test_replace_overwrites_null_partition(spark, tmp_path):
    for note in ("old", "new"):
        LAYOUT.replace(
            literal_table(spark, [(1, None, note)], LAYOUT.schema), str(tmp_path), {}
        )
    assert rows_of(LAYOUT.read(spark, str(tmp_path))) == [(1, None, "new")]


def test_failed_replace_preserves_existing_partitions(spark, tmp_path):
    df = literal_table(spark, [(1, 1, "old")], LAYOUT.schema)
    LAYOUT.replace(df, str(tmp_path), {})
    with pytest.raises(Exception, match="stopped"):
        LAYOUT.replace(inject_failure(df, "note"), str(tmp_path), {})
    assert rows_of(LAYOUT.read(spark, str(tmp_path))) == [(1, 1, "old")]


def test_append_ignores_uncommitted_files_from_killed_job(spark, database, tmp_path):
    df = spark.range(1, numPartitions=1)
    table_dir = tmp_path / "table"
    df.write.parquet(
        str(table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000")
    )
    table = database.table("appended").create_if_absent(
        df.schema, location=str(table_dir)
    )
    table.append(df)
    assert rows_of(table.read()) == [(0,)]


def test_read_lists_only_selected_partitions(spark, tmp_path):
    LAYOUT.append(
        literal_table(spark, [(1, 1, "a"), (2, 1, "b")], LAYOUT.schema), str(tmp_path)
    )
    assert len(LAYOUT.read(spark, str(tmp_path), {"day": [2]}).inputFiles()) == 1
    assert LAYOUT.read(spark, str(tmp_path), {"day": [9]}).isEmpty()
    with pytest.raises(FileNotFoundError):
        LAYOUT.read(spark, str(tmp_path / "never written"))


def test_catalog_tables_match_columns_by_name(spark, database):
    table = database.table("pairs").create_if_absent("a int, b int", file_format="orc")
    table.append(literal_table(spark, [(2, 1)], "b int, a int"))
    table.create_if_absent("a int, b int").append(
        literal_table(spark, [(3, 4)], "a int, b int")
    )
    assert rows_of(Tables.in_database(spark, database.name)["pairs"]) == [
        (1, 2),
        (3, 4),
    ]
    table.overwrite(literal_table(spark, [(6, 5)], "b int, a int"))
    assert rows_of(table.read()) == [(5, 6)]


def test_overwrite_preserves_rows_on_failure_and_allows_schema_change(
    spark, database, tmp_path
):
    table = database.table("whole").create_if_absent(
        "id long", location=str(tmp_path / "a 5% b")
    )
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(inject_failure(spark.range(9), "id"))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]

    table.overwrite(table.read().selectExpr("id / 2 AS half"))
    assert rows_of(table.read()) == [(0.0,), (0.5,), (1.0,)]
    assert [
        Path(strip_file_scheme(folder)).is_dir()
        for folder in table.superseded_folders()
    ] == [True] * 2


def test_managed_table_overwrite_keeps_new_rows_on_schema_change(spark, database):
    table = database.table("managed").create_if_absent("note string")
    table.overwrite(spark.range(2))
    assert rows_of(table.read()) == [(0,), (1,)]


def strip_file_scheme(path):
    return path.removeprefix("file:")


def test_catalog_partitions_are_replaced_or_emptied(spark, database):
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    schema = "note string, day date"
    table = database.table("days").create_if_absent(schema, partition_by=["day"])
    table.append(literal_table(spark, [("old", day) for day in days], schema))
    table.replace_partitions(
        literal_table(spark, [("new", days[0])], schema), "day", days[:2]
    )
    assert rows_of(table.read()) == [("new", days[0]), ("old", days[2])]
    table.replace_partitions(literal_table(spark, [], schema), "day", days[:1])
    assert rows_of(table.read()) == [("old", days[2])]


def test_recover_partitions_registers_new_partitions_without_rewriting_files(
    spark, database, tmp_path
):
    df = literal_table(spark, [("a", 1), ("b", 2)], "note string, day int")
    table = database.table("landed")
    table.create_if_absent(df.schema, partition_by=["day"], location=str(tmp_path))
    df.write.mode("append").partitionBy("day").parquet(str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert table.read().isEmpty()
    assert table.recover_partitions() == [{"day": "1"}, {"day": "2"}]
    assert table.recover_partitions() == []
    assert (rows_of(table.read()), list_data_files(tmp_path)) == (
        rows_of(df),
        files_before,
    )


def test_recover_partitions_refreshes_unpartitioned_table(spark, database, tmp_path):
    (tmp_path / "table").mkdir()
    table = database.table("flat").create_if_absent(
        "id long", location=str(tmp_path / "table")
    )
    assert table.read().isEmpty()
    spark.range(1, numPartitions=1).write.parquet(str(tmp_path / "outside"))
    list_data_files(tmp_path / "outside")[0].rename(
        tmp_path / "table" / "landed.parquet"
    )
    table.recover_partitions()
    assert rows_of(table.read()) == [(0,)]


EDGE_CASE_STRINGS = [
    " a ",
    "a|b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "NA",
    "棚",
]


@given(st.lists(st.none() | st.text('a |"\\\r\n\t,#📦', max_size=6), min_size=50))
def test_delimited_text_round_trip(spark, tmp_path, texts):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "x" * 100_000, *texts]))
    df = literal_table(spark, rows, "n int, text string")
    path = tmp_path / "out.dat"
    delimited.write_delimited_file(df.select("text", "n"), str(path), header=True)
    actual_df = delimited.read_delimited(
        spark, str(path), "text string, n int", header=True, line_breaks=True
    )
    assert rows_of(actual_df, "n", "text") == [(n, text or None) for n, text in rows]
    with path.open(newline="", encoding="utf-8") as file:
        csv_values = {
            int(row["n"]): row["text"] for row in csv.DictReader(file, delimiter="|")
        }
    assert csv_values == {n: text or "" for n, text in rows}


@pytest.mark.parametrize("can_join", [True, False])
def test_writes_one_file_per_name_with_single_header(
    spark, tmp_path, monkeypatch, as_if_large, can_join
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: can_join)
    df = spark.range(30_000, numPartitions=6).withColumn("is_big", F.col("id") > 0)
    df = df.withColumn("kind", F.col("is_big").cast("string")).drop("is_big")
    file_names = {
        ("true",): "big.dat",
        ("false",): "small.dat",
        ("other",): "empty.dat",
    }
    (tmp_path / "small.dat").write_text("an earlier export")
    delimited.write_delimited_files(
        df, ["kind"], file_names, str(tmp_path), header=True
    )

    assert {path.name for path in tmp_path.iterdir()} == set(file_names.values())
    assert (tmp_path / "empty.dat").read_text() == "id\n"
    assert (tmp_path / "small.dat").read_text() == "id\n0\n"
    header, *lines = (tmp_path / "big.dat").read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(1, 30_000)))


def test_local_filesystem_does_not_support_zero_copy_concatenation(spark, tmp_path):
    assert not FileSystem(spark).can_concatenate(str(tmp_path))


def test_write_delimited_files_raises_for_rows_without_file_name(spark, tmp_path):
    df = spark.range(2).withColumn("kind", F.col("id"))
    with pytest.raises(ValueError, match="no file is named"):
        delimited.write_delimited_files(
            df, ["kind"], {(0,): "a"}, str(tmp_path), header=False
        )
    assert list(tmp_path.iterdir()) == []


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path))

    @staticmethod
    def add(table, rows, batch_number=None, damage=lambda df: df, stream="first"):
        def sum_by_key(df):
            return damage(df.groupBy("key").agg(F.sum("n").alias("n")).filter("n <> 0"))

        changes = literal_table(table.spark, rows, "key int, n long")
        batch_id = None if batch_number is None else BatchId(stream, batch_number)
        table.merge(changes, sum_by_key, F.expr("key div 10"), batch_id)

    def test_merge_rewrites_only_affected_partitions(self, table):
        self.add(table, [(1, 1), (2, 1), (11, 1), (21, 1)])
        files_before = set(table.read().inputFiles())
        self.add(table, [(1, 1), (21, -1), (31, 1)])
        assert rows_of(table.read()) == [(1, 2), (2, 1), (11, 1), (31, 1)]
        assert [
            Path(f).parent.name for f in files_before & set(table.read().inputFiles())
        ] == ["slice=1"]
        superseded = [Path(folder).name for folder in table.superseded_folders()]
        assert superseded == ["slice=0", "slice=2"]

    def test_merge_skips_replayed_batch(self, table):
        for batch_id in (0, 0, 1, None, 1):
            self.add(table, [(1, 1)], batch_id)
        assert rows_of(table.read()) == [(1, 3)]

    def test_merge_rejects_batch_from_different_stream(self, table):
        self.add(table, [(1, 1)], 0)
        self.add(table, [(1, 1)])
        with pytest.raises(ValueError, match="another checkpoint"):
            self.add(table, [(1, 1)], 0, stream="second")

    def test_failed_merge_preserves_previous_version(self, table):
        self.add(table, [(1, 1)], 0)
        with pytest.raises(Exception, match="stopped"):
            self.add(table, [(1, 5)], 1, damage=lambda df: inject_failure(df, "n"))
        assert rows_of(table.read()) == [(1, 1)]
        self.add(table, [(1, 5)], 1)
        assert rows_of(table.read()) == [(1, 6)]

    def test_read_distinguishes_empty_table_from_missing_table(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
        self.add(table, [])
        assert (table.read().columns, table.read().count()) == (["key", "n"], 0)


def test_scratch_is_created_in_shared_folder_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        materialized_df, odd_count = scratch.keep_counting(
            spark.range(5), F.col("id") % 2 == 1
        )
        assert (materialized_df.count(), odd_count) == (5, 2)
        scratch.discard(materialized_df)
        assert FileSystem(spark).names(scratch.root) == []
        assert scratch.root.startswith(get_shared_folder(spark).rstrip("/") + "/")
    assert not FileSystem(spark).exists(scratch.root)
    assert FileSystem(spark).exists(get_shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_job_settings_respect_overrides_and_restore_session_config(spark):
    overridden_key, *other_keys = JOB_SETTINGS
    with temporary_settings(spark, {overridden_key: "false"}), job_settings(spark):
        assert spark.conf.get(overridden_key) == "false"
        assert all(spark.conf.get(key) == JOB_SETTINGS[key] for key in other_keys)
    assert all(spark.conf.get(key, None) is None for key in JOB_SETTINGS)


def test_publish_text_does_not_overwrite_by_default(spark, tmp_path):
    fs = FileSystem(spark)
    path = str(tmp_path / "note")
    fs.publish_text(path, "größe")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "other")
    assert (fs.read_text(path), fs.names(str(tmp_path))) == ("größe", ["note"])
