"""Tests for streaming jobs with out-of-order input, restarts and micro-batch replay."""

from datetime import date

import pytest
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.availability.jobs import FACT
from shelfwise.availability.parameters import STANDARD_RULES, Schedule
from shelfwise.dimensions.attributes import AttributeKeys
from shelfwise.feeds.layouts import LayoutColumn
from shelfwise.sources.tables import SCHEMAS, Tables
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming import feeds, stock, upkeep
from shelfwise.streaming.batches import read_file_stream, run_available_now
from tests.support import list_data_files, rows_of, table, create_tables


@pytest.fixture
def result(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "result"))


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append rows, fail the stream between batch processing and commit, then restart it."""
    processed_batch_ids = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in processed_batch_ids:
                processed_batch_ids.add(batch_id)
                raise RuntimeError("stopped")

        return original_foreach_batch(writer, process_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)

    def run(name, columns, rows, start_query):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        table(spark, name, records).write.mode("append").parquet(input_dir)
        with pytest.raises(Exception, match="stopped"):
            run_available_now(
                start_query(
                    read_file_stream(spark, input_dir, SCHEMAS[name]), checkpoint
                )
            )
        run_available_now(
            start_query(read_file_stream(spark, input_dir, SCHEMAS[name]), checkpoint)
        )

    return run


@pytest.fixture
def snapshots(spark, deliver):
    """Send (venue, day, gap) rows to a stock stream for a single item with a threshold of 8."""
    tables = create_tables(
        spark,
        gap_thresholds=[(1, 1, 70, 8.0)],
        item_dim=[(1, 1, 1, None)],
        venue_dim=[(venue, 1, None) for venue in range(1, 20)],
        counties=[(1, None, 1)],
    )

    def run(rows, start_query, target, schedule=Schedule()):
        deliver(
            "last_sold",
            "item_key retailer_key venue_key day_key days_not_sold",
            [(1, 1, *row) for row in rows],
            lambda df, checkpoint: start_query(
                df, tables, STANDARD_RULES, target, checkpoint, schedule
            ),
        )

    return run


def test_label_arrivals_deduplicates_late_rows(spark, snapshots, tmp_path):
    output = str(tmp_path / "fact")
    snapshots([(1, 75, 9), (1, 75, 9), (0, 75, 1)], stock.label_arrivals, output)
    snapshots([(1, 75, 9), (1, 70, 1), (1, 3, 1)], stock.label_arrivals, output)
    assert rows_of(FACT.read(spark, output), "day_key", "status") == [
        (3, 3),
        (70, 1),
        (75, 2),
    ]


def test_stream_reads_newly_published_lookup_versions(spark, deliver, tmp_path):
    tables = Tables.in_folder(spark, str(tmp_path))
    output = str(tmp_path / "fact")

    def publish(name, *rows):
        table(spark, name, rows).write.mode("append").parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def start_query(df, checkpoint):
        return stock.label_arrivals(df, tables, STANDARD_RULES, output, checkpoint)

    publish("item_dim", {"item_key": 1})
    publish("velocity_ratios")
    publish("demand_signals")
    columns = "item_key retailer_key venue_key day_key days_not_sold"
    for day in (70, 77):
        threshold_row = {
            "item_key": 1,
            "retailer_key": 1,
            "end_day": day,
            "gap_p95": 8.0,
        }
        publish("gap_thresholds", threshold_row)
        deliver("last_sold", columns, [(1, 1, 1, day, 9)], start_query)
    assert rows_of(FACT.read(spark, output), "day_key", "status") == [(70, 2), (77, 2)]


def test_budgets_update_incrementally(snapshots, result):
    snapshots(
        [(venue, 70, 0) for venue in (1, 2, 3, 4, 99)],
        stock.keep_budgets_current,
        result,
    )
    assert rows_of(result.read()) == [(1, 1, 70, 4, 4, 0)]
    snapshots([(4, 70, 0), (5, 70, 0), (6, 70, 9)], stock.keep_budgets_current, result)
    assert rows_of(result.read()) == [(1, 1, 70, 5, 6, 1)]


def test_late_snapshot_updates_only_last_in_stock_day(snapshots, result):
    snapshots([(1, 75, 9)], stock.keep_stock_state_current, result)
    assert rows_of(result.read()) == [(1, 1, 1, 75, 2, 9, None)]
    snapshots([(1, 71, 0), (1, 76, 99)], stock.keep_stock_state_current, result)
    assert rows_of(result.read()) == [(1, 1, 1, 75, 2, 9, 71)]


def test_state_update_rewrites_only_affected_files(snapshots, result):
    schedule = Schedule(pinned={"threshold_day": 70})
    snapshots(
        [(1, 80, 9), (5_000, 80, 9)], stock.keep_stock_state_current, result, schedule
    )
    files_before = set(result.read().inputFiles())
    snapshots([(1, 81, 0)], stock.keep_stock_state_current, result, schedule)
    assert len(files_before & set(result.read().inputFiles())) == 1
    assert rows_of(result.read(), "venue_key", "status") == [(1, 1), (5_000, 2)]


def test_existing_table_rejects_different_checkpoint(spark, result, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, "inventory_facts", [{"file_id": 1}]).write.parquet(input_dir)
    df = read_file_stream(spark, input_dir, SCHEMAS["inventory_facts"])
    run_available_now(
        upkeep.deduplicate_inventory_stream(df, result, str(tmp_path / "first"))
    )
    with pytest.raises(Exception, match="another checkpoint"):
        run_available_now(
            upkeep.deduplicate_inventory_stream(df, result, str(tmp_path / "second"))
        )


def test_deduplication_keeps_lowest_file_id_regardless_of_arrival_order(
    deliver, result
):
    for rows in ([(None, 7, 1), (None, 7, 1), (3, 5, 1)], [(None, 6, 2), (3, 9, 2)]):
        deliver(
            "inventory_facts",
            "tm_dim_key file_id unit_qty",
            rows,
            lambda df, checkpoint: upkeep.deduplicate_inventory_stream(
                df, result, checkpoint
            ),
        )
    actual = rows_of(result.read(), "tm_dim_key", "file_id", "unit_qty", "row_count")
    assert actual == [(None, 6, 2, 3), (3, 5, 1, 2)]


def test_surrogate_keys_are_increasing_and_stable(deliver, database):
    keys = AttributeKeys(database.table("keys"))
    for values in (["m", "z", None], ["", "m", "a"]):
        deliver(
            "po_lines",
            "cat",
            zip(values),
            lambda df, checkpoint: upkeep.maintain_surrogate_keys(
                df, ["cat"], keys, checkpoint
            ),
        )
    actual = rows_of(keys.read(), "avp_key", "attribute_value")
    assert actual == [(30001, "m"), (30002, "z"), (30003, ""), (30004, "a")]


def test_late_master_record_resolves_orphans(deliver, result):
    layouts = dict.fromkeys(["item_master", "sales"], [LayoutColumn("item_nbr", "int")])

    def send_and_read_orphans(*lines):
        deliver(
            "feed_lines",
            "feed line_text",
            lines,
            lambda df, checkpoint: feeds.track_orphans(df, layouts, result, checkpoint),
        )
        return rows_of(feeds.read_unresolved_orphans(result), "key_number", "row_count")

    assert send_and_read_orphans(("sales", "7"), ("sales", "9"), ("sales", "x")) == [
        (7, 1),
        (9, 1),
    ]
    assert send_and_read_orphans(("item_master", "007"), ("sales", "09")) == [(9, 2)]
    member_files = list_data_files(f"{result.path}/members")
    assert send_and_read_orphans(("sales", "7")) == [(9, 2)]
    assert member_files and list_data_files(f"{result.path}/members") == member_files


def test_late_row_updates_weekly_fill_rate(deliver, result):
    friday, saturday, sunday = (date(2024, 3, day) for day in (8, 9, 10))
    for rows in (
        [(saturday, 4, 1), (sunday, 0, 3)],
        [(friday, 4, 5), (friday, -1, 2), (friday, 1, None)],
    ):
        deliver(
            "dated_feed",
            "calendar_dt wanted_qty available_qty",
            rows,
            lambda df, checkpoint: feeds.maintain_fill_rates(df, result, checkpoint),
        )
    rates = rows_of(result.read(), "week_end", "row_count", "fill_rate")
    assert rates == [(saturday, 2, 0.75), (date(2024, 3, 16), 1, 0.0)]


def test_files_are_ingested_and_logged_exactly_once(spark, deliver, result, tmp_path):
    output = tmp_path / "ingested"
    day = date(2024, 3, 1)

    def ingest_then_log(df, checkpoint):
        run_available_now(
            feeds.ingest_postings(df, str(output), f"{checkpoint}-of-ingest")
        )
        return feeds.maintain_load_log(spark, str(output), result, checkpoint)

    columns = "feed_type calendar_dt file_name region_name posted_dt"
    deliver(
        "dated_feed", columns, [("KEY", day, "a", "north", day)] * 2, ingest_then_log
    )
    deliver(
        "dated_feed",
        columns,
        [("KEY", day, "a", None, date(2024, 3, 31))],
        ingest_then_log,
    )
    log_rows = rows_of(result.read(), "region_name", "delay_days", "row_count")
    assert log_rows == [(None, 30, 1), ("north", 0, 2)]
    assert spark.read.parquet(str(output)).count() == 3
    assert {f.parent for f in list_data_files(output)} == {
        output / "feed_type=KEY" / f"calendar_dt={day}"
    }
