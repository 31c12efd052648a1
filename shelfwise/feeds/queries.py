"""Data quality checks on text feeds already loaded into the ``feed_lines`` table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfwise.feeds.layouts import Layouts, collect_layouts
from shelfwise.feeds.orphans import ForeignKeyChecks
from shelfwise.feeds.profile import fill_drift
from shelfwise.feeds.records import to_records
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables


def orphan_key_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List keys missing from the master feeds so the data provider can fix them."""
    records, layouts = _load_records(spark, sf_dir)
    return ForeignKeyChecks(layouts).orphan_listing(records)


def approx_orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an approximate orphan report as an initial quality check on a large delivery."""
    records, layouts = _load_records(spark, sf_dir)
    checks = ForeignKeyChecks(layouts)
    master_numbers = Scratch(spark).keep(checks.master_numbers(records))
    return checks.estimated_orphan_report(records, master_numbers)


def master_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate master keys, which would cause join fan-out."""
    records, layouts = _load_records(spark, sf_dir)
    return ForeignKeyChecks(layouts).master_collisions(records)


def feed_profile_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag per-file column fill rates more than 20 percentage points from the rest of the feed."""
    return fill_drift(*_load_records(spark, sf_dir), tolerance=Fraction(1, 5))


def _load_records(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Layouts]:
    tables = Tables.in_folder(spark, sf_dir)
    layouts = collect_layouts(tables["feed_layouts"])
    return to_records(tables["feed_lines"], layouts), layouts
