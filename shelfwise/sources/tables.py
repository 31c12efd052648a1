"""Input tables, loaded from a directory of Parquet tables or from a catalog database."""

from collections.abc import Callable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import schemas

SCHEMAS = {
    "last_sold": schemas.LAST_SOLD,
    "gap_thresholds": schemas.GAP_THRESHOLDS,
    "velocity_ratios": schemas.VELOCITY_RATIOS,
    "demand_signals": schemas.DEMAND_SIGNALS,
    "item_dim": schemas.ITEM_DIM,
    "venue_dim": schemas.VENUE_DIM,
    "counties": schemas.COUNTIES,
    "inventory_facts": schemas.INVENTORY_FACTS,
    "po_lines": schemas.PO_LINES,
    "feed_lines": schemas.FEED_LINES,
    "feed_layouts": schemas.FEED_LAYOUTS,
    "dated_feed": schemas.DATED_FEED,
}


class Tables:
    """Lazily loads input tables by name, e.g. ``tables["last_sold"]``.

    Only the tables that are accessed need to exist.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._read_once = cache(read_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Load tables from ``<folder>/<name>.parquet``, each a file or a partitioned directory."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
        )

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Self:
        """Load tables or views from a catalog database."""

        def read_table(name: str) -> DataFrame:
            spark.catalog.refreshTable(f"{database}.{name}")
            return spark.table(f"{database}.{name}")

        return cls(spark, read_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read_once(name)

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden.

        All other tables are reloaded on access, with a fresh file listing.
        """
        return type(self)(
            self.spark,
            lambda name: tables[name] if name in tables else self._read(name),
        )
