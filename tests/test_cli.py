"""End-to-end tests for every CLI command."""

import shlex
from datetime import date

import pytest

from shelfwise.cli import main
from shelfwise.cli.reports import parameter
from shelfwise.sources.tables import SCHEMAS
from shelfwise.sources.versioned import VersionedTable
from tests.support import rows_of, table

RULE_ARGS = "--min-gap 3 --history-limit 60 --spike-duration 5 --threshold-factor 0.75"
LOOKUP_DAY_ARGS = (
    "--day 71 --threshold-day 70 --velocity-base-day 0 --velocity-current-day 70 "
    "--spike-day 71 --reset-day 71"
)
POSTING = {
    "calendar_dt": date(2024, 1, 3),
    "posted_dt": date(2024, 1, 5),
    "file_name": "a",
}
INPUT_ROWS = {
    "last_sold": [
        {
            "venue_key": venue,
            "item_key": 1,
            "retailer_key": 1,
            "day_key": 71,
            "days_not_sold": venue,
        }
        for venue in range(1, 8)
    ],
    "gap_thresholds": [
        {"item_key": 1, "retailer_key": 1, "end_day": 70, "gap_p95": 8.0}
    ],
    "item_dim": [{"item_key": 1}],
    "venue_dim": [{"venue_key": venue, "county_key": 1} for venue in range(1, 8)],
    "counties": [{"county_key": 1, "cluster_id": 1}],
    "inventory_facts": [{"file_id": 2, "upc": "b"}, {"file_id": 1, "upc": "a"}],
    "po_lines": [
        {"po_dim_key": 1, "file_id": batch, "po_num": "x"} for batch in (1, 2)
    ],
    "feed_lines": [{"feed": "sales", "file_name": "a", "line_no": 1, "line_text": "9"}],
    "feed_layouts": [
        {"feed": feed, "column_no": 1, "column_name": "item_nbr", "column_type": "int"}
        for feed in ("sales", "item_master")
    ],
    "dated_feed": [
        {"feed_type": "KEY", "wanted_qty": 2, "available_qty": 1, **POSTING}
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        df = table(spark, name, INPUT_ROWS.get(name, [])).coalesce(1)
        df.write.parquet(str(folder / f"{name}.parquet"))
    return folder


def run(command):
    assert main(shlex.split(command)) == 0


def count(spark, folder):
    return spark.read.parquet(str(folder)).count()


def test_missing_required_argument_fails_fast(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            shlex.split(
                f"stock fact --input in --output out {LOOKUP_DAY_ARGS} --retailers all"
            )
        )
    assert exc_info.value.code == 2
    assert "--threshold-factor" in capsys.readouterr().err


def test_individual_stock_jobs_match_daily_run(spark, tables, tmp_path):
    source_args = f"--input {tables} --retailers 1,2"
    day_args = "--first-day 70 --last-day 71"
    output_args = f"--output {tmp_path}/steps"
    run(f"stock history {source_args} {output_args} {day_args} {RULE_ARGS}")
    run(f"stock fact {source_args} {output_args} {LOOKUP_DAY_ARGS} {RULE_ARGS}")
    run(f"stock rates {source_args} {output_args} {day_args}")
    run(f"stock budgets --retailers all {output_args} {day_args}")
    run(f"stock adjustments {source_args} {output_args} {day_args}")
    run(f"stock adjusted-fact {output_args} {day_args}")
    run(
        f"stock daily-run {source_args} --output {tmp_path}/run {LOOKUP_DAY_ARGS} {RULE_ARGS} --run-id night"
    )
    stepwise_df, daily_run_df = (
        spark.read.parquet(f"{tmp_path}/{folder}/adjusted_fact")
        for folder in ("steps", "run")
    )
    assert rows_of(stepwise_df) == rows_of(daily_run_df)
    assert rows_of(daily_run_df.filter("status <> original_status"), "venue_key") == [
        (6,)
    ]
    run(
        f"stock report {source_args} {output_args} {day_args} --name episodes --save-to {tmp_path}/episodes"
    )
    assert count(spark, tmp_path / "episodes") == 2


def test_inventory_commands(spark, tables, tmp_path):
    run(f"inventory dedup --input {tables} --output {tmp_path}/plain")
    run(f"inventory merge --input {tables} --output {tmp_path}/merged --delivery-no 1")
    filter_args = "--first-day 70 --last-day 71 --retailer 1"
    run(
        f"inventory detection-inputs --input {tables} --output {tmp_path} {filter_args}"
    )
    assert (tmp_path / "gap_thresholds.parquet").is_dir()
    assert rows_of(spark.read.parquet(f"{tmp_path}/plain"), "upc") == [("a",)]
    assert rows_of(VersionedTable(spark, f"{tmp_path}/merged").read(), "upc") == [
        ("a",)
    ]


def test_dimension_commands(spark, tables, database, tmp_path):
    source_df = table(spark, "inventory_facts", INPUT_ROWS["inventory_facts"])
    database.table("source").create_if_absent(source_df.schema).append(source_df)
    query = "SELECT upc AS member_value FROM IDENTIFIER(:database || '.source')"
    config_path = tmp_path / "dimensions.toml"
    config_path.write_text(
        f'[[dimension]]\nname = "upc"\nquery = "{query} WHERE file_id = :last_batch"'
    )
    db_args = f"--database {database.name}"
    run(
        f"dimensions load {db_args} --config {config_path} --batch-table source --run-no 1"
    )
    assert rows_of(database.table("upc").read()) == [("b", None, 1)]

    run(f"dimensions key-orders --input {tables} {db_args} --run-no 1 --with-earlier")
    run(f"dimensions export-orders {db_args} --output {tmp_path}/orders.txt")
    assert (tmp_path / "orders.txt").read_text() == "1|30001" + "|30000" * 42 + "\n"
    run(f"dimensions upsert-orders --input {tables} --output {tmp_path}/current")
    current_df = VersionedTable(spark, f"{tmp_path}/current").read()
    assert rows_of(current_df, "first_file_id", "file_id") == [(1, 2)]


def test_text_feed_commands(spark, tables, database, tmp_path):
    (tmp_path / "in" / "sales").mkdir(parents=True)
    (tmp_path / "in" / "sales" / "a.dat").write_text("9\n")
    layout_args = f"--input {tables}"
    root_args = f"--root {tmp_path}/in"
    feed_args = "--feeds sales,item_master"
    db_args = f"--database {database.name}"
    run(f"text-feeds load-raw {layout_args} {root_args} {feed_args} {db_args}")
    run(f"text-feeds load-typed {layout_args} {root_args} {feed_args} {db_args}")
    run(
        f"text-feeds profile {layout_args} {root_args} {feed_args} --output {tmp_path}/profile"
    )
    run(
        f"text-feeds orphans {layout_args} {feed_args} {db_args} --output {tmp_path}/orphans"
    )
    run(f"text-feeds publish {layout_args} {root_args} {db_args}")
    assert rows_of(database.table("sales_typed").read()) == [(9,)]
    assert (count(spark, tmp_path / "profile"), count(spark, tmp_path / "orphans")) == (
        1,
        2,
    )
    assert rows_of(database.table("quarantine").read(), "reason") == [
        ("orphan_item_nbr",)
    ]


def test_dated_feed_commands(spark, database, tmp_path):
    for path in (
        "KEY/north/CALENDAR_DT=2024-01-03",
        "SL/Service_Level_20240103.parquet",
    ):
        spark.range(2, numPartitions=1).write.parquet(f"{tmp_path}/{path}")
    (tmp_path / "feeds.toml").write_text(f"""
        [KEY]
        source = "{tmp_path}/KEY"
        regions = ["north"]
        table = "{database.name}.shelf"
        export_folder = "{tmp_path}/export"
        control_log = "{database.name}.log"
        [SL]
        source = "{tmp_path}/SL"
        table = "{database.name}.service"
    """)
    config_args = f"--config {tmp_path}/feeds.toml"
    for job in ("refresh", "export", "catch-up", f"convert --output {tmp_path}/text"):
        run(f"dated-feeds {job} {config_args} --feed-type key --run-date 2024-01-05")
    run(
        f"dated-feeds service-level {config_args} --feed-type sl --file-date 2024-01-04 --day-range 2"
    )
    run(f"dated-feeds recover-partitions --table {database.name}.shelf")
    assert [
        database.table(name).read().count() for name in ("shelf", "log", "service")
    ] == [2, 1, 2]
    assert main(shlex.split(f"dated-feeds refresh {config_args} --feed-type KEY")) == 1


@pytest.mark.parametrize(
    ("job", "inbox", "options", "rows"),
    [
        ("budgets", "last_sold", f"--input {{tables}} {RULE_ARGS}", 1),
        ("stock-state", "last_sold", f"--input {{tables}} {RULE_ARGS}", 7),
        ("inventory", "inventory_facts", "", 1),
        ("fill-rates", "dated_feed", "", 1),
        ("orphans", "feed_lines", "--input {tables}", 1),
    ],
)
def test_streaming_merge_commands(spark, tables, tmp_path, job, inbox, options, rows):
    path_args = f"--inbox {tables}/{inbox}.parquet --output {tmp_path}/out --checkpoint {tmp_path}/c"
    run(f"stream {job} {path_args} {options.format(tables=tables)}")
    assert VersionedTable(spark, f"{tmp_path}/out").read().count() == rows


def test_streaming_append_commands(spark, tables, database, tmp_path):
    def run_stream(job, inbox, options):
        run(f"stream {job} --inbox {inbox} --checkpoint {tmp_path}/{job} {options}")

    label_args = f"--input {tables} --output {tmp_path}/fact {RULE_ARGS}"
    run_stream("stock-labels", f"{tables}/last_sold.parquet", label_args)
    run_stream(
        "order-keys", f"{tables}/po_lines.parquet", f"--database {database.name}"
    )
    run_stream(
        "postings", f"{tables}/dated_feed.parquet", f"--output {tmp_path}/ingested"
    )
    run_stream("load-log", f"{tmp_path}/ingested", f"--output {tmp_path}/log")
    assert count(spark, tmp_path / "fact") == 7
    assert database.table("po_attribute_keys").read().count() == 1
    assert rows_of(VersionedTable(spark, f"{tmp_path}/log").read(), "delay_days") == [
        (2,)
    ]


def test_report_commands(spark, tables, tmp_path):
    run(
        f"report query --name snapshot_funnel --input {tables} --output {tmp_path}/report"
    )
    (tmp_path / "query.sql").write_text(
        "SELECT id, ? AS process_date FROM range(9) WHERE id < ?"
    )
    run(
        f"report extract --query-file {tmp_path}/query.sql --parameters x 4 --output {tmp_path}/out"
    )
    assert (count(spark, tmp_path / "report"), count(spark, tmp_path / "out")) == (1, 4)
    assert [parameter(text) for text in ("7", "-7", "007", "7.5")] == [
        7,
        -7,
        "007",
        "7.5",
    ]
