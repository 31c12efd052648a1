"""Referential integrity checks for orphan keys: foreign keys missing from their master feed.

Keys are compared numerically, so ``'009'`` matches ``'9'`` and non-numeric keys are never orphans.
Exact checks shuffle only a feed's distinct keys, so hot keys do not cause skew.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.feeds.layouts import (
    Layouts,
    select_layouts,
    lookup_by_feed,
    find_column_index,
)
from shelfwise.functions.sketches import distinct_sketch
from shelfwise.functions.text import with_pushdown_barrier, key_number
from shelfwise.sources.literals import literal_table


class ForeignKeyRule(NamedTuple):
    """Declares that ``key_column`` in any feed references ``master_column`` in ``master``."""

    key_column: str
    master: str
    master_column: str
    label: str


STANDARD_KEY_RULES = (
    ForeignKeyRule("item_nbr", "item_master", "item_nbr", "Item"),
    ForeignKeyRule("vendor_nbr", "vendor_master", "vendor_number", "Vendor"),
    ForeignKeyRule("store_nbr", "store_info", "store_nbr", "Store"),
    ForeignKeyRule("club_nbr", "store_info", "store_nbr", "Store"),
    ForeignKeyRule("dc_nbr", "dc_master", "dc_nbr", "DC"),
)

MASTER_JOIN_KEY = ["master", "key_number"]
FEED_COLUMN = ["feed", "key_column"]


class ForeignKeyChecks:
    """Applies foreign key rules to ``feeds`` (default: all), matching columns case-insensitively.

    The records passed to any method must include the master feeds' records.
    """

    def __init__(
        self,
        layouts: Layouts,
        feeds: Iterable[str] | None = None,
        rules: Sequence[ForeignKeyRule] = STANDARD_KEY_RULES,
    ):
        if len({(r.master, r.master_column) for r in rules}) > len(
            {r.master for r in rules}
        ):
            raise ValueError("all rules for one master must refer to the same column")
        selected_layouts = layouts if feeds is None else select_layouts(layouts, feeds)
        self.rules = rules
        self._positions = {
            (feed, rule): position
            for feed, columns in selected_layouts.items()
            for rule in rules
            if (position := find_column_index(columns, rule.key_column)) is not None
        }
        masters = {
            r.master: find_column_index(layouts.get(r.master, ()), r.master_column)
            for r in rules
        }
        self._master_positions = {
            name: pos for name, pos in masters.items() if pos is not None
        }

    @property
    def masters(self) -> list[str]:
        return list(self._master_positions)

    def key_text(self, rule: ForeignKeyRule) -> Column:
        """Return a record's raw key for ``rule``, or null if its feed has no such column."""
        return _field_at(
            {feed: pos for (feed, r), pos in self._positions.items() if r == rule}
        )

    def keys(self, records: DataFrame) -> DataFrame:
        """Explode records to a row per non-null ``key_text`` with ``key_column`` and ``master``."""
        keys_by_feed: dict[str, list[Column]] = {}
        for (feed, rule), position in self._positions.items():
            keys_by_feed.setdefault(feed, []).append(
                F.struct(
                    F.lit(rule.key_column).alias("key_column"),
                    F.lit(rule.master).alias("master"),
                    F.col("field_values")[position].alias("key_text"),
                )
            )
        null_array = F.lit(None).cast(
            "array<struct<key_column string, master string, key_text string>>"
        )
        keys = lookup_by_feed(
            {feed: F.array(*keys) for feed, keys in keys_by_feed.items()}, null_array
        )
        return (
            records.filter(F.col("feed").isin(list(keys_by_feed)))
            .select("feed", "file_name", keys.alias("keys"))
            .select("feed", "file_name", F.inline_outer("keys"))
            .filter(F.isnotnull("key_text"))
        )

    def members(self, records: DataFrame) -> DataFrame:
        """Return the master records with ``master``, ``key_text`` and ``key_number`` added."""
        return (
            records.filter(F.col("feed").isin(self.masters))
            .withColumns(
                {"master": F.col("feed"), "key_text": _field_at(self._master_positions)}
            )
            .withColumn(
                "key_number", with_pushdown_barrier(key_number(F.col("key_text")))
            )
        )

    def master_numbers(self, records: DataFrame) -> DataFrame:
        """Return the distinct ``key_number`` values for each ``master``."""
        return self.members(records).select(*MASTER_JOIN_KEY).distinct()

    def orphan_listing(self, records: DataFrame) -> DataFrame:
        """List orphan keys per feed and column, with row and raw variant counts and first file."""
        return (
            self._numbers(records)
            .filter(F.isnotnull("key_number"))
            .join(self.master_numbers(records), MASTER_JOIN_KEY, "anti")
            .select(
                *FEED_COLUMN, "key_number", "row_count", "spelling_count", "first_file"
            )
        )

    def orphan_report(self, records: DataFrame) -> DataFrame:
        """Report distinct raw keys, distinct orphan keys and their ratio per feed and column."""
        master_keys_df = self.master_numbers(records).withColumn(
            "is_known", F.lit(True)
        )
        counts = (
            self._numbers(records)
            .join(master_keys_df, MASTER_JOIN_KEY, "left")
            .groupBy(*FEED_COLUMN)
            .agg(
                F.sum("spelling_count").alias("distinct_count"),
                F.count(_orphan_key_number()).alias("orphan_count"),
            )
        )
        return self._report(counts, "distinct_count", "orphan_count")

    def estimated_orphan_report(
        self, records: DataFrame, master_numbers: DataFrame
    ) -> DataFrame:
        """Build the orphan report with both counts estimated by HLL sketches.

        The master lookup is still exact, so a clean feed never produces false positives. If
        ``master_numbers`` is materialized and small enough to broadcast, no feed rows are shuffled.
        """
        keys = self.keys(records).withColumn(
            "key_number", key_number(F.col("key_text"))
        )
        counts = (
            keys.join(
                master_numbers.withColumn("is_known", F.lit(True)),
                MASTER_JOIN_KEY,
                "left",
            )
            .withColumn("orphan_number", _orphan_key_number())
            .groupBy(*FEED_COLUMN)
            .agg(
                F.hll_sketch_estimate(distinct_sketch("key_text")).alias(
                    "distinct_estimate"
                ),
                F.hll_sketch_estimate(distinct_sketch("orphan_number")).alias(
                    "orphan_estimate"
                ),
            )
        )
        return self._report(counts, "distinct_estimate", "orphan_estimate")

    def master_collisions(self, records: DataFrame) -> DataFrame:
        """Find duplicate keys in each master and flag those with conflicting non-key values."""
        key_position = lookup_by_feed(self._master_positions, F.lit(-1))
        non_key_values = F.filter(
            "field_values", lambda _, position: position != key_position
        )
        return (
            self.members(records)
            .groupBy("feed", "key_number", "key_text", non_key_values.alias("others"))
            .count()
            .groupBy("feed", "key_number")
            .agg(
                F.sum("count").alias("row_count"),
                F.count_distinct("key_text").alias("spelling_count"),
                (F.min("others") != F.max("others")).alias("conflicting"),
            )
            .filter(F.isnotnull("key_number") & (F.col("row_count") > 1))
        )

    def _numbers(self, records: DataFrame) -> DataFrame:
        """Compute row count, raw variant count and first file per feed, column and numeric key."""
        return (
            self.keys(records)
            .groupBy(*FEED_COLUMN, "master", "key_text")
            .agg(F.count("*").alias("rows"), F.min("file_name").alias("file_name"))
            .groupBy(
                *FEED_COLUMN,
                "master",
                key_number(F.col("key_text")).alias("key_number"),
            )
            .agg(
                F.sum("rows").alias("row_count"),
                F.count("*").alias("spelling_count"),
                F.min("file_name").alias("first_file"),
            )
        )

    def _report(
        self, counts: DataFrame, distinct_col: str, orphan_col: str
    ) -> DataFrame:
        """Build a report with one row per check, including columns with no values."""
        checks = literal_table(
            counts.sparkSession,
            ((feed, rule.key_column, rule.label) for feed, rule in self._positions),
            "feed string, key_column string, label string",
        )
        return (
            checks.join(counts, FEED_COLUMN, "left")
            .fillna(0, [distinct_col, orphan_col])
            .withColumn("orphan_frac", F.try_divide(orphan_col, distinct_col))
        )


def _field_at(positions: dict[str, int]) -> Column:
    fields = {
        feed: F.col("field_values")[position] for feed, position in positions.items()
    }
    return lookup_by_feed(fields, F.lit(None).cast("string"))


def _orphan_key_number() -> Column:
    return F.when(F.isnull("is_known"), F.col("key_number"))
