"""Tests for dimension maintenance: SQL parity on sample tables, reruns, restarts and repairs."""

import pytest

from shelfwise.dimensions import duckdb_sql as sql
from shelfwise.dimensions import facts, loader, order_lines, queries
from shelfwise.dimensions.attributes import AttributeKeys
from shelfwise.dimensions.batches import BatchRange
from shelfwise.dimensions.order_dimension import OrderDimension, export_dimension
from shelfwise.dimensions.releases import OrderReleases
from shelfwise.sources.literals import literal_table
from shelfwise.sources.versioned import VersionedTable
from tests.support import (
    assert_estimate,
    assert_matches_sql,
    assert_one_candidate_per_key,
    list_data_files,
    sort_rows,
    rows_of,
    run_sql,
)

EXPECTED_SQL = {
    queries.dimension_batch_load: sql.INVENTORY_DIMENSIONS,
    queries.inventory_fact_keying: sql.KEYED_INVENTORY,
    queries.po_attribute_keying: sql.ORDER_DIMENSION,
    queries.po_keying_restart: sql.ATTRIBUTE_KEYS,
    queries.po_key_audit: sql.KEY_AUDIT,
    queries.po_dimension_export: sql.EXPORTED_ORDER_DIMENSION,
    queries.po_attribute_changes: sql.ATTRIBUTE_CHANGES,
    queries.vendor_delivery_scorecard: sql.DELIVERY_SCORECARD,
}
LINES_SCHEMA = "po_dim_key long, file_id long, colour string, size string"


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), EXPECTED_SQL[query], sample)


def test_upsert_keeps_one_row_per_line_from_latest_batch(spark, sample):
    current_df = queries.po_current_upsert(spark, sample)
    assert_one_candidate_per_key(
        current_df, ["po_dim_key"], sql.CURRENT_LINE_CANDIDATES, sample
    )


def test_attribute_growth_estimates_are_within_tolerance(spark, sample):
    exact_rows = sort_rows(run_sql(sql.EXACT_ATTRIBUTE_GROWTH, sample)[1])
    estimates = rows_of(queries.approx_attribute_growth(spark, sample))
    for actual, expected in zip(estimates, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert_estimate(actual[3], expected[3], relative=0.05, absolute=2)
        assert_estimate(actual[4], expected[4], relative=0.05, absolute=2)


def test_upsert_replaces_entire_row_only_for_later_batch(spark, tmp_path):
    target_table = VersionedTable(spark, str(tmp_path))
    deliveries = [(5, "red", "S"), (6, None, "M"), (6, "blue", "L"), (4, "green", "XL")]
    for delivery in deliveries:
        rows = [(line_key, *delivery) for line_key in range(10)]
        order_lines.upsert_lines(target_table, literal_table(spark, rows, LINES_SCHEMA))
    assert rows_of(target_table.read()) == [
        (line_key, 6, None, "M", 4) for line_key in range(10)
    ]


def test_configured_dimensions_load_in_order_with_stable_keys(spark, database):
    rows = [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, "b"), (2, "")]
    source_table = database.table("source").create_if_absent(
        "file_id long, code string"
    )
    source_table.append(literal_table(spark, rows, "file_id long, code string"))
    dimensions = loader.parse_dimensions('''
        [[dimension]]
        name = "codes"
        query = """SELECT code AS member_value, :highest_key AS keys_above
                   FROM IDENTIFIER(:database || '.source') WHERE file_id = :last_batch"""
        [[dimension]]
        name = "capitals"
        query = "SELECT upper(member_value) AS member_value FROM IDENTIFIER(:database || '.codes')"
    ''')
    latest_batch = BatchRange.latest(source_table.read())
    inserted_counts = [
        loader.load_dimensions(database, dimensions, batches, run_no)
        for run_no, batches in enumerate(
            [latest_batch.earlier(), latest_batch, latest_batch], 1
        )
    ]
    assert inserted_counts == [{"codes": n, "capitals": n} for n in (2, 1, 0)]
    codes_df = database.table("codes").read()
    assert rows_of(codes_df) == [("", 30003, 2), ("a", 30001, 1), ("b", 30002, 1)]
    assert all(name.endswith(".orc") for name in codes_df.inputFiles())
    assert rows_of(database.table("capitals").read()) == [
        ("", None, 2),
        ("A", None, 1),
        ("B", None, 1),
    ]


def test_dimension_supports_composite_natural_key_and_highest_key_query(database):
    values_sql = "VALUES ('a', 10, 2.5), ('a', 9, 7), ('a', 9, 1.5), ('b', NULL, 1), ('B', 1, NULL)"
    dimension = loader.Dimension(
        name="prices",
        query=f"SELECT *, :highest_key AS keys_above FROM {values_sql} AS offered(sku, store, price)",
        natural_key=["sku", "store"],
        highest_key_query="SELECT 500",
    )
    for expected in (3, 0):
        assert (
            loader.load_dimensions(database, [dimension], BatchRange(1, 1), 1)["prices"]
            == expected
        )
    members = rows_of(database.table("prices").read().drop("run_no"))
    assert members == [("B", 1, None, 501), ("a", 9, 1.5, 502), ("a", 10, 2.5, 503)]


def test_publishes_only_released_batches_and_excludes_withdrawn(spark, database):
    rows = [
        (1, 1, "red", None),
        (2, 2, "blue", None),
        (3, 3, None, None),
        (4, 4, "ash", None),
    ]
    lines_df = literal_table(spark, rows, LINES_SCHEMA)
    releases = OrderReleases(database, ["colour", "size"])
    published_table = releases.dimension.published

    def release_batches(*batch_ids):
        return releases.run(
            lines_df, literal_table(spark, zip(batch_ids), "file_id long"), run_no=1
        )

    with pytest.raises(FileNotFoundError):
        release_batches()
    assert release_batches(2) == [1, 2]
    first_batch_files = list_data_files(f"{published_table.location()}/file_id=1")
    releases.withdraw(2)
    assert published_table.read().count() == 1
    assert (release_batches(2, 3), release_batches(3)) == ([3], [])
    assert rows_of(releases.dimension.read_published()) == [
        (1, 1, 30001, None),
        (3, 3, None, None),
    ]
    assert rows_of(releases.dimension.keys.members("colour")) == [
        ("blue", 30002),
        ("red", 30001),
    ]
    assert (
        first_batch_files
        and list_data_files(f"{published_table.location()}/file_id=1")
        == first_batch_files
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 300, 10**6])
def test_surrogate_keys_are_independent_of_broadcast_threshold(
    spark, database, broadcast_bytes
):
    rows = [(n, 1, f"{n:02d}", ["M", None, "m"][n % 3]) for n in range(30)]
    lines_df = literal_table(spark, rows, LINES_SCHEMA)
    keys = AttributeKeys(database.table("keys"))
    keys.extend(lines_df.filter("po_dim_key < 29"), ["colour", "size"], run_no=1)
    keyed_df = keys.attach(
        lines_df, {"colour": "c", "size": "s"}, ["po_dim_key"], broadcast_bytes
    )
    assert rows_of(keyed_df) == [
        (n, 30001 + n if n < 29 else None, [30001, None, 30002][n % 3])
        for n in range(30)
    ]


def test_audit_detects_key_conflicts_from_concurrent_loads(spark, database):
    keys = AttributeKeys(database.table("keys"))
    members = [
        (value, key, 1, "size")
        for value, key in (("S", 30001), ("M", 30001), ("S", 30004))
    ]
    keys.table.append(literal_table(spark, members, keys.table.read().schema))
    assert rows_of(keys.audit()) == [("size", 3, 30004, 1, 1, 2)]


def test_interrupted_load_publishes_nothing_and_completes_on_restart(spark, database):
    rows = [
        (1, 1, "red", "S"),
        (1, 2, "blue", "M"),
        (1, 2, "blue", "M"),
        (1, 2, "red", None),
    ]
    lines_df = literal_table(spark, rows, LINES_SCHEMA)
    order_dim = OrderDimension(database, ["colour", "size"])
    order_dim.load(lines_df, run_no=1, batches=BatchRange(1, 1))
    order_dim.stage(lines_df, BatchRange(2, 2))
    order_dim.extend_attributes(run_no=2, attributes=["colour"])
    keys_before_restart = rows_of(order_dim.keys.read())
    assert rows_of(order_dim.read_published()) == [(1, 1, 30001, 30001)]

    for _ in range(2):
        order_dim.load(lines_df, run_no=2)
        assert rows_of(order_dim.keys.read()) == sort_rows(
            [*keys_before_restart, ("size", "M", 30002, 2)]
        )
        published_rows = rows_of(order_dim.read_published())
        assert published_rows == [
            (1, 1, 30001, 30001),
            (1, 2, 30001, None),
            (1, 2, 30002, 30002),
        ]


def test_only_batches_with_unknown_keys_are_repaired(spark, database):
    source_df = literal_table(
        spark, [(1, "a"), (1, None), (2, "b"), (2, "c")], "file_id long, code string"
    )

    def build_lookups(*members):
        return {
            "code": (
                "code_key",
                literal_table(spark, members, "member_value string, member_key long"),
            )
        }

    fact_table = database.table("fact")
    facts.write_keyed_fact(fact_table, source_df, build_lookups(("a", 30001)))
    assert rows_of(fact_table.read(), "code_key") == [
        (30000,),
        (30000,),
        (30000,),
        (30001,),
    ]
    for _ in range(2):
        assert facts.repair_keyed_fact(
            fact_table, build_lookups(("a", 30001), ("b", 30002))
        ) == [2]
        assert rows_of(fact_table.read(), "code", "code_key", "repaired") == [
            (None, 30000, False),
            ("a", 30001, False),
            ("b", 30002, True),
            ("c", 30000, False),
        ]


def test_export_fills_null_keys_after_deduplication(spark, tmp_path):
    rows = [(1, 5, None), (1, 6, None), (1, 7, 30000), (0, 7, 30001)]
    dimension_df = literal_table(spark, rows, "line long, file_id long, key long")
    path = tmp_path / "po"
    export_dimension(dimension_df, str(path))
    assert sorted(path.read_text().splitlines()) == ["0|30001", "1|30000", "1|30000"]
    export_dimension(dimension_df, str(path), limit=1)
    assert path.read_text() == "0|30001\n"
    export_dimension(dimension_df, str(tmp_path / "parts"), single_file=False)
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in list_data_files(tmp_path / "parts")
        )
        == 3
    )
