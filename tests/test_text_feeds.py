"""Tests for text feeds, using reference SQL on the sample tables and small files on disk."""

import gzip
from datetime import date
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from shelfwise.feeds import duckdb_sql as sql
from shelfwise.feeds import loading, queries, stock_flow, validation
from shelfwise.feeds.layouts import LayoutColumn
from shelfwise.feeds.orphans import ForeignKeyChecks
from shelfwise.feeds.profile import fill_drift
from shelfwise.feeds.records import LINES_SCHEMA, read_lines, to_records
from shelfwise.sources.catalog import Table
from shelfwise.sources.literals import literal_table
from tests.support import (
    assert_estimate,
    assert_matches_sql,
    sort_rows,
    rows_of,
    run_sql,
)

EXPECTED_SQL = {
    queries.orphan_key_listing: sql.ORPHAN_LISTING,
    queries.master_key_collisions: sql.MASTER_COLLISIONS,
    queries.feed_profile_drift: sql.FILL_DRIFT,
}

LAYOUTS = {
    "item_master": [
        LayoutColumn("ITEM_NBR", "int"),
        LayoutColumn("is.active", "boolean"),
    ],
    "sales": [
        LayoutColumn("Item_Nbr", "int"),
        LayoutColumn("Amount", "decimal(18,2)"),
        LayoutColumn("Sale Date", "date"),
    ],
    "returns": [LayoutColumn("item_nbr", "int")],
    "rates": [LayoutColumn("file_name", "string")],
}
SPECIAL_CHARS_FILE_NAME = "week 1+2 [100%].dat"


@pytest.fixture
def root(tmp_path):
    # The malformed lines and invalid values are synthetic test data.
    files = {
        "item_master/items.dat": '7|true\n007|FALSE\n"8|true\n',
        f"sales/{SPECIAL_CHARS_FILE_NAME}": '7|1.005|20240229|extra\n"007"|-2\n\n9|0|2024-02-30\n009\nx|1"\n',
        "sales/_SUCCESS": "not data",
        "stray/upload.dat": "1|2\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
    (tmp_path / "in/sales/late.dat.gz").write_bytes(gzip.compress(b"x|1e1\r\n|\r\n"))
    return str(tmp_path / "in")


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), EXPECTED_SQL[query], sample)


def test_approx_orphan_report_is_within_tolerance_without_false_positives(
    spark, sample
):
    exact_rows = sort_rows(run_sql(sql.ORPHAN_REPORT, sample)[1])
    approx_rows = rows_of(queries.approx_orphan_report(spark, sample))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert_estimate(actual[3], expected[3], relative=0.05, absolute=2)
        assert_estimate(actual[4], expected[4], relative=0.1, absolute=2)


def test_raw_load_preserves_text_and_rejects_malformed_lines(database, root):
    loading.load_raw_feeds(database, root, LAYOUTS, ["sales", "returns"])
    assert rows_of(database.table("sales_raw").read()) == [
        (None, None, None, "late.dat.gz"),
        ("007", "-2", None, SPECIAL_CHARS_FILE_NAME),
        ("009", None, None, SPECIAL_CHARS_FILE_NAME),
        ("7", "1.005", "20240229", SPECIAL_CHARS_FILE_NAME),
        ("9", "0", "2024-02-30", SPECIAL_CHARS_FILE_NAME),
        ("x", "1e1", None, "late.dat.gz"),
    ]
    assert rows_of(database.table(loading.REJECTED_LINES).read()) == [
        ("sales", SPECIAL_CHARS_FILE_NAME, "", "empty_line"),
        ("sales", SPECIAL_CHARS_FILE_NAME, 'x|1"', "stray_quote"),
    ]
    assert database.table("returns_raw").read().isEmpty()
    assert not database.table("item_master_raw").exists()


def test_incremental_raw_load_appends_only_new_files(database, root):
    loading.load_raw_feeds(database, root, LAYOUTS, ["sales"])
    Path(root, "sales", "new.dat").write_text("7\n7\n\n")
    loading.load_raw_feeds(database, root, LAYOUTS, ["sales"])
    assert database.table("sales_raw").read().count() == 6 + 2
    assert database.table(loading.REJECTED_LINES).read().count() == 2 + 1


def test_raw_load_rejects_file_modified_after_loading(database, root):
    loading.load_raw_feeds(database, root, LAYOUTS, ["item_master"])
    Path(root, "item_master", "items.dat").write_text("9|true\n")
    with pytest.raises(loading.ChangedFileError, match="item_master/items.dat"):
        loading.load_raw_feeds(database, root, LAYOUTS, ["item_master"])
    assert database.table("item_master_raw").read().count() == 2


def test_failed_raw_load_resumes_without_duplicates(database, root, monkeypatch):
    def fail_on_rejected_lines_append(table, df, original_append=Table.append):
        if loading.REJECTED_LINES in table.name:
            raise RuntimeError("stopped")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "append", fail_on_rejected_lines_append)
        loading.load_raw_feeds(database, root, LAYOUTS, ["sales"])
    loading.load_raw_feeds(database, root, LAYOUTS, ["sales"])
    assert database.table("sales_raw").read().count() == 6
    assert database.table(loading.REJECTED_LINES).read().count() == 2


def test_skips_marker_files_but_loads_hidden_data_files(database, root):
    loading.load_raw_feeds(database, root, LAYOUTS, ["returns"])
    Path(root, "returns").mkdir()
    for name in (
        "a.dat",
        "_b.dat",
        ".c.dat",
        "_started_7",
        "_committed_7",
        ".gone.dat.crc",
    ):
        Path(root, "returns", name).write_text("7\n")
    for _ in range(2):
        loading.load_raw_feeds(database, root, LAYOUTS, ["returns"])
    loaded_rows = rows_of(database.table("returns_raw").read())
    assert loaded_rows == [("7", ".c.dat"), ("7", "_b.dat"), ("7", "a.dat")]

    Path(root, "_odd").mkdir()
    Path(root, "_odd", "_d.dat").write_text("7\n")
    reported_files = rows_of(
        validation.publish_feeds(database, root, LAYOUTS), "feed", "file_name"
    )
    assert {("_odd", "_d.dat"), ("returns", "_b.dat")} <= set(reported_files)


def test_raw_load_rejects_feed_without_layout(database, root):
    with pytest.raises(ValueError, match="stray"):
        loading.load_raw_feeds(database, root, LAYOUTS, ["stray"])


def test_typed_load_counts_cast_failures(database, root):
    for _ in range(2):
        counts_df = loading.load_typed_feeds(
            database, root, LAYOUTS, ["sales", "returns"]
        )
    assert rows_of(counts_df) == [
        ("returns", "item_nbr", "int", 0, 0, 0, None),
        ("sales", "Amount", "decimal(18,2)", 6, 4, 0, 9.01),
        ("sales", "Item_Nbr", "int", 6, 4, 1, 32.0),
        ("sales", "Sale Date", "date", 6, 1, 1, None),
    ]
    typed_rows = rows_of(database.table("sales_typed").read())
    assert len(typed_rows) == 6
    assert (7, Decimal("1.01"), date(2024, 2, 29)) in typed_rows


def test_infers_schema_from_values(database, root):
    loading.load_inferred_feeds(database, root, LAYOUTS, ["item_master"])
    items_df = database.table("item_master_typed").read()
    assert items_df.dtypes == [("ITEM_NBR", "bigint"), ("is.active", "boolean")]
    assert rows_of(items_df) == [(7, False), (7, True)]

    Path(root, "item_master", "more.dat").write_text("2.75|true\n")
    loading.load_inferred_feeds(database, root, LAYOUTS, ["item_master"])
    assert rows_of(database.table("item_master_typed").read())[0] == (2.75, True)


def test_weekly_stock_flow_converts_cases_to_units_and_rejects_incomplete_rows(
    database, tmp_path
):
    feeds = {
        "club_pos": (
            "Club_Nbr:int Item_Nbr:int Sale_Date:date Unit_Qty:int Net_Amount:decimal(18,2)",
            "1|7|2024-03-08|5|9.50\n01|007|20240309|-1|x\n1|8|2024-03-10|2|\n1||2024-03-08|1\n",
        ),
        "dc_shipments": (
            "STORE_NBR:int ITEM_NBR:int SHIP_DATE:date CASE_QTY:int",
            "1|7|2024-03-03|2\n1|9|2024-03-03|1\n1|7|never|1\n\n",
        ),
        "item_master": ("item_nbr:int pack_qty:int", "7|6\n07|12\n9|0\n"),
    }
    layouts = {}
    for feed, (columns, text) in feeds.items():
        layouts[feed] = [LayoutColumn(*column.split(":")) for column in columns.split()]
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "a.dat").write_text(text)
    assert rows_of(stock_flow.load_stock_flow(database, str(tmp_path), layouts)) == [
        (1, 7, date(2024, 3, 9), 4, Decimal("9.50"), 2, 24, 20),
        (1, 8, date(2024, 3, 16), 2, 0, 0, 0, -2),
        (1, 9, date(2024, 3, 9), 0, 0, 1, None, None),
    ]
    reasons = rows_of(database.table(stock_flow.SET_ASIDE).read(), "reason")
    assert reasons == [("empty_line",), ("no_day",), ("no_item_nbr",)]


def test_profile_infers_types_and_partitions_output_by_feed(spark, root, tmp_path):
    output = tmp_path / "profile"
    assert rows_of(
        validation.save_file_profile(spark, root, LAYOUTS, LAYOUTS, str(output))
    ) == [
        ("item_master", "ITEM_NBR", "bigint", 1.0, 0.0, 1.0, 0.0),
        ("item_master", "is.active", "boolean", 1.0, None, None, 0.5),
        ("sales", "Amount", "double", 4 / 6, 1 / 6, 2 / 6, 1 / 6),
        ("sales", "Item_Nbr", "string", 5 / 6, None, None, 0.0),
        ("sales", "Sale Date", "string", 2 / 6, None, None, 0.0),
    ]
    assert sorted(path.name for path in output.glob("feed=*")) == [
        "feed=item_master",
        "feed=sales",
    ]


def test_orphan_rate_divides_numeric_orphan_keys_by_distinct_raw_values(
    database, root, tmp_path
):
    loading.load_raw_feeds(database, root, LAYOUTS, LAYOUTS)
    feeds = ["sales", "returns", "rates"]
    assert rows_of(
        validation.save_orphan_report(database, LAYOUTS, feeds, str(tmp_path / "out"))
    ) == [
        ("returns", "item_nbr", "Item", 0, 0, None),
        ("sales", "item_nbr", "Item", 5, 1, 0.2),
    ]


def test_publish_reconciles_line_counts_and_is_idempotent(database, root):
    for _ in range(2):
        assert rows_of(validation.publish_feeds(database, root, LAYOUTS)) == [
            ("item_master", "items.dat", 3, 1, 0, 2),
            ("sales", "late.dat.gz", 2, 0, 0, 2),
            ("sales", SPECIAL_CHARS_FILE_NAME, 6, 2, 2, 2),
            ("stray", "upload.dat", 1, 1, 0, 0),
        ]
    assert rows_of(
        database.table(validation.QUARANTINE).read(), "reason", "line_text"
    ) == [
        ("empty_line", ""),
        ("no_layout", "1|2"),
        ("orphan_item_nbr", "009"),
        ("orphan_item_nbr", "9|0|2024-02-30"),
        ("stray_quote", '"8|true'),
        ("stray_quote", 'x|1"'),
    ]


def test_missing_input_directory_does_not_truncate_published_tables(database, root):
    validation.publish_feeds(database, root, LAYOUTS)
    with pytest.raises(FileNotFoundError):
        validation.publish_feeds(database, f"{root}x", LAYOUTS)
    assert database.table("sales_published").read().count() == 4


def test_numerically_equal_master_keys_collide(spark, root):
    records_df = to_records(read_lines(spark, root, LAYOUTS), LAYOUTS)
    assert rows_of(ForeignKeyChecks(LAYOUTS).master_collisions(records_df)) == [
        ("item_master", 7, 2, 2, True)
    ]


def test_fill_drift_is_exact_at_tolerance_boundary(spark):
    def get_drift_flags(second_file_fill_count):
        lines = [("rates", "a", "x")] * 8 + [("rates", "a", "|")] * 2
        lines += [
            ("rates", "b", "x" if n < second_file_fill_count else "|")
            for n in range(10)
        ]
        records_df = to_records(literal_table(spark, lines, LINES_SCHEMA), LAYOUTS)
        return rows_of(fill_drift(records_df, LAYOUTS, Fraction(1, 5)), "drifted")

    assert 0.8 - 0.6 > 0.2
    assert get_drift_flags(6) == [(False,), (False,)]
    assert get_drift_flags(5) == [(True,), (True,)]
