"""Tests for dated feed load windows, reloads and exports, using small on-disk directory trees."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise.ingest import duckdb_sql as sql
from shelfwise.ingest import queries, reports
from shelfwise.ingest.config import FeedConfig, parse_configuration
from shelfwise.ingest.conversion import convert_feed, read_converted
from shelfwise.ingest.export import ShelfExport
from shelfwise.ingest.folders import MissingInputError, read_landing
from shelfwise.ingest.reload import refresh_window, reload_service_level
from shelfwise.ingest.windows import LoadType, LoadWindow, anchor, next_load_dates
from shelfwise.sources.literals import literal_table
from tests.support import assert_matches_sql, rows_of, table

EXPECTED_SQL = {
    queries.load_window_plan: sql.WINDOW_READINESS,
    queries.late_file_coverage: sql.LATE_COVERAGE,
    queries.shelf_shortfall_causes: sql.SHORTFALL_CAUSES,
}


def january_date(day):
    return date(2024, 1, day)


def write_file(path, *stores):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"store_nbr": pa.array(stores, pa.int64())}), path)
    for marker in ("_SUCCESS", "_started_1", "_committed_1"):
        (path.parent / marker).write_text("not data")


def write_feed_files(config, days, regions=None, name="a.parquet", stores=(1,)):
    for day in days:
        for region in regions or config.regions:
            write_file(
                Path(config.source, region, f"CALENDAR_DT={january_date(day)}", name),
                *stores,
            )


@pytest.fixture
def config(database, tmp_path):
    return FeedConfig(
        source=str(tmp_path / "posted files"),
        regions=["north", "south"],
        day_range=3,
        table=database.table("shelf").name,
        export_folder=str(tmp_path / "export"),
        control_log=database.table("log").name,
    )


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), EXPECTED_SQL[query], sample)


def test_load_window_extends_backward_or_forward_from_start_date():
    assert LoadWindow(january_date(13), 2).dates == [january_date(13), january_date(12)]
    assert LoadWindow(january_date(13), 2, LoadType.HISTORY).dates == [
        january_date(13),
        january_date(14),
    ]
    assert [anchor("ALL", january_date(day)).day for day in (12, 13, 17)] == [6, 13, 13]
    assert anchor("KEY", january_date(17)) == january_date(15)
    with pytest.raises(ValueError):
        LoadWindow(january_date(13), 0)


def test_next_load_dates_follow_control_log_even_past_anchor_date(spark):
    cases = [
        ("ALL", None, 13),
        ("ALL", 13, 13),
        ("ALL", 1, 8),
        ("KEY", 10, 11),
        ("KEY", 16, 17),
    ]
    log_rows = [
        (n, feed, january_date(last_day))
        for n, (feed, last_day, _) in enumerate(cases)
        if last_day
    ]
    log_df = literal_table(spark, log_rows, "n int, feed_type string, file_date date")
    run_rows = [(n, feed, january_date(17)) for n, (feed, _, _) in enumerate(cases)]
    runs_df = literal_table(spark, run_rows, "n int, feed_type string, run_date date")
    actual = rows_of(next_load_dates(log_df, runs_df), "n", "next_date")
    assert actual == [(n, january_date(case[2])) for n, case in enumerate(cases)]


def test_toml_config_is_parsed_and_validated(spark):
    toml_text = '[key]\nsource = "in"\nload_type = "History"\nstart_date = 2024-01-20'
    configuration = parse_configuration(toml_text)
    assert configuration["KEY"].window(january_date(20), 2).dates == [
        january_date(20),
        january_date(21),
    ]
    with pytest.raises(ValueError, match="regions, table"):
        refresh_window(spark, configuration, "Key", january_date(1))
    with pytest.raises(ValueError, match="ALL"):
        refresh_window(spark, configuration, "all", january_date(1))


class TestRefresh:
    @staticmethod
    def loaded(spark, config):
        counts_df = spark.table(config.table).groupBy("calendar_dt", "file_id").count()
        return [
            (day.day, file_id, row_count)
            for day, file_id, row_count in rows_of(counts_df)
        ]

    def test_overlapping_windows_load_late_files_without_duplicates(
        self, spark, config
    ):
        write_feed_files(config, range(11, 15))
        refresh_window(spark, {"KEY": config}, "key", january_date(15))
        write_feed_files(config, [11, 12], ["north"], "late.parquet")
        for _ in range(2):
            refresh_window(spark, {"KEY": config}, "key", january_date(16))
        expected = [
            (11, 20240115, 2),
            (12, 20240116, 3),
            (13, 20240116, 2),
            (14, 20240116, 2),
        ]
        assert self.loaded(spark, config) == expected

    def test_missing_partition_raises_and_leaves_table_unchanged(self, spark, config):
        write_feed_files(config, [13])
        refresh_window(spark, {"KEY": config}, "KEY", january_date(15), day_range=1)
        write_feed_files(config, [14], ["north"])
        with pytest.raises(MissingInputError, match="south/CALENDAR_DT=2024-01-14"):
            refresh_window(spark, {"KEY": config}, "KEY", january_date(16), day_range=2)
        assert self.loaded(spark, config) == [(13, 20240115, 2)]

    def test_hidden_data_file_raises_instead_of_being_skipped(self, spark, config):
        write_feed_files(config, [13])
        write_feed_files(config, [13], ["south"], "_late.parquet")
        with pytest.raises(ValueError, match="_late.parquet"):
            refresh_window(spark, {"KEY": config}, "KEY", january_date(15), day_range=1)

    def test_empty_redelivery_clears_date_partition(self, spark, config):
        write_feed_files(config, [11, 12, 13])
        refresh_window(spark, {"KEY": config}, "KEY", january_date(15))
        write_feed_files(config, [12], stores=())
        refresh_window(spark, {"KEY": config}, "KEY", january_date(15))
        assert [day for day, _, _ in self.loaded(spark, config)] == [11, 13]


class TestServiceLevel:
    @pytest.fixture(autouse=True)
    def posted(self, config):
        suffixes = [
            "20240110.parquet",
            "20240112 [b].parquet",
            "20240112.parquet.tmp",
            "20240112.PARQUET",
        ]
        for store, suffix in enumerate(suffixes):
            write_file(Path(config.source, f"Service_Level_{suffix}"), store)
        write_file(Path(config.source, "Trial_Service_Level_20240112.parquet"), 9)
        write_file(Path(config.source, "Service_Level_20240113.parquet", "part-0"), 5)

    def test_selects_files_by_name_and_overwrites_table(self, spark, config):
        assert len(reload_service_level(spark, config, january_date(12))) == 2
        reload_service_level(
            spark, replace(config, load_type=LoadType.HISTORY), january_date(12)
        )
        assert rows_of(spark.table(config.table)) == [
            ("Service_Level_20240112 [b].parquet", january_date(12), 1),
            ("Service_Level_20240113.parquet", january_date(13), 5),
        ]

    def test_missing_or_corrupt_input_leaves_table_unchanged(self, spark, config):
        config = replace(config, schema="store_nbr bigint")
        reload_service_level(spark, config, january_date(10), day_range=1)
        with pytest.raises(MissingInputError):
            reload_service_level(spark, config, january_date(20))
        # This corrupt file is synthetic test data.
        Path(config.source, "Service_Level_20240120.parquet").write_text(
            "cut off in transfer"
        )
        with pytest.raises(Exception, match="Service_Level_20240120"):
            reload_service_level(spark, config, january_date(20))
        assert rows_of(spark.table(config.table), "store_nbr") == [(0,)]


class TestExport:
    @staticmethod
    def logged(spark, config):
        rows = rows_of(
            spark.table(config.control_log), "file_date", "region_name", "row_count"
        )
        return [(day.day, region, count) for day, region, count in rows]

    def test_exports_partition_as_single_text_file(self, spark, config):
        config = replace(
            config, regions=["north"], day_range=1, start_date=january_date(3)
        )
        write_feed_files(config, [3], stores=(1, None))
        write_feed_files(config, [3], name="b.parquet", stores=(2,))
        write_feed_files(config, [3], name="empty.parquet", stores=())
        ShelfExport(
            spark, {"KEY": config}, "key", january_date(17)
        ).export_next_window()

        [output_path] = Path(config.export_folder).iterdir()
        header, *lines = output_path.read_text().splitlines()
        assert output_path.name == "osa_key_items_north_2024-01-03.dat"
        assert header == "store_nbr|TX_DATE|FILE_DOWNLOAD_DATE"
        assert sorted(lines) == [
            f"{store}|20240103|20240117" for store in ("1", "2", "")
        ]
        assert rows_of(spark.table(config.control_log)) == [
            (
                "KEY",
                f"{name}.parquet",
                january_date(3),
                "north",
                output_path.name,
                january_date(17),
                count,
            )
            for name, count in [("a", 2), ("b", 1), ("empty", 0)]
        ]

    def test_missing_partition_aborts_export_and_keeps_completed_output(
        self, spark, config
    ):
        write_feed_files(config, [13, 15])
        write_feed_files(config, [14], ["north"])
        with pytest.raises(MissingInputError, match="south/CALENDAR_DT=2024-01-14"):
            ShelfExport(
                spark, {"KEY": config}, "KEY", january_date(17)
            ).export_next_window()
        assert self.logged(spark, config) == [
            (14, "north", 1),
            (15, "north", 1),
            (15, "south", 1),
        ]
        assert len(list(Path(config.export_folder).iterdir())) == 3

    def test_catch_up_resumes_partial_export_without_skipping_dates(
        self, spark, config
    ):
        write_feed_files(config, [12, 13, 15])
        write_feed_files(config, [14], ["north"])
        initial_exporter = ShelfExport(spark, {"KEY": config}, "KEY", january_date(14))
        initial_exporter.export(initial_exporter.due_folders()[:1])

        exporter = ShelfExport(spark, {"KEY": config}, "KEY", january_date(17))
        with pytest.raises(MissingInputError):
            exporter.catch_up()
        assert [day for day, _, _ in self.logged(spark, config)] == [12, 12, 13, 13]
        write_feed_files(config, [14], ["south"])
        assert exporter.catch_up() == [january_date(14), january_date(15)]
        assert exporter.catch_up() == []
        totals_df = reports.exported_totals(spark.table(config.control_log))
        assert rows_of(totals_df, "run_no", "file_count") == sorted(
            [(n, 1) for n in (1, 2, 3, 4)] * 2
        )


def test_text_conversion_round_trip_preserves_region(spark, config, tmp_path):
    config = replace(config, schema="store_nbr bigint")
    output_path = str(tmp_path / "text")
    write_feed_files(config, [3], ["007", "far north+east"])
    for _ in range(2):
        convert_feed(spark, config, january_date(17), output_path)
    assert rows_of(read_converted(spark, config, output_path)) == [
        (region, 1, "20240103", "20240117") for region in ("007", "far north+east")
    ]


def test_read_landing_discovers_partitions_and_ignores_marker_files(spark, tmp_path):
    for batch in (20240105, 20240106):
        write_file(
            tmp_path / f"file_id={batch}" / "CALENDAR_DT=2024-01-03" / "a.parquet", 1
        )
    landing_df = read_landing(spark, str(tmp_path))
    assert landing_df.dtypes == [
        ("store_nbr", "bigint"),
        ("file_id", "bigint"),
        ("calendar_dt", "date"),
    ]
    assert rows_of(landing_df) == [
        (1, 20240105, january_date(3)),
        (1, 20240106, january_date(3)),
    ]


def test_reconciliation_distinguishes_complete_stale_and_absent(spark):
    def create_feed_df(*regions):
        dates = {"calendar_dt": january_date(1), "posted_dt": january_date(3)}
        return table(
            spark, "dated_feed", ({"region_name": name, **dates} for name in regions)
        )

    reconciliation_df = reports.reconcile(
        create_feed_df("a", "b", "b", None), create_feed_df("a", "b")
    )
    actual = rows_of(reconciliation_df, "region_name", "verdict")
    assert actual == [(None, "absent"), ("a", "complete"), ("b", "stale")]
