"""Validation jobs that save data quality reports and publish only valid rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.feeds.layouts import Layouts, select_layouts
from shelfwise.feeds.loading import read_raw_records
from shelfwise.feeds.orphans import ForeignKeyChecks
from shelfwise.feeds.profile import profile_feeds
from shelfwise.feeds.records import (
    read_lines,
    records_to_rows,
    rejection_reason,
    rows_to_records,
    to_records,
    parse_accepted_lines,
    with_field_values,
)
from shelfwise.functions.text import key_number
from shelfwise.operators.combine import union_all
from shelfwise.plans.concurrent import parallel_map
from shelfwise.sources.catalog import Database
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.partitioned import overwrite_partitions
from shelfwise.sources.scratch import Scratch

QUARANTINE = "quarantine"
_ORPHAN_PREFIX = "orphan_"


def save_file_profile(
    spark: SparkSession,
    root: str,
    layouts: Layouts,
    feeds: Iterable[str],
    output_path: str,
) -> DataFrame:
    """Profile the files in ``<root>/<feed>``; save the report to ``output_path`` and return it."""
    layouts = select_layouts(layouts, feeds)
    records_df = to_records(read_lines(spark, root, layouts), layouts)
    return _save_report(profile_feeds(records_df, layouts), output_path)


def save_orphan_report(
    database: Database, layouts: Layouts, feeds: Iterable[str], output_path: str
) -> DataFrame:
    """Find orphan keys in the feeds' raw tables; save the report to ``output_path`` and return it.

    The master tables must also be loaded. Feeds with no foreign key rule are not reported on.
    """
    feeds = list(feeds)
    checks = ForeignKeyChecks(layouts, feeds)
    records_df = read_raw_records(
        database, select_layouts(layouts, [*feeds, *checks.masters])
    )
    return _save_report(checks.orphan_report(records_df), output_path)


def publish_feeds(database: Database, root: str, layouts: Layouts) -> DataFrame:
    """Publish the valid rows of every feed in ``root`` and return per-file reconciliation counts.

    Valid rows overwrite the ``<feed>_published`` table. Unparseable lines and rows with an orphan
    key overwrite the ``quarantine`` table, with their rejection reason. A master row's key still
    satisfies foreign key checks even if the row itself is quarantined.
    """
    spark = database.spark
    fs = FileSystem(database.spark)
    lines_df = read_lines(spark, root, fs.names(root) + fs.hidden_data(root))
    quarantine_table = database.table(QUARANTINE)

    with Scratch(spark) as scratch:
        validated_df = scratch.keep(_validate_lines(lines_df, layouts, scratch))

        def publish_feed(feed: str) -> DataFrame:
            valid_df = validated_df.filter((F.col("feed") == feed) & F.isnull("reason"))
            output_df = records_to_rows(valid_df, layouts[feed])
            table = database.table(f"{feed}_published")
            table.overwrite(output_df)
            return rows_to_records(table.read(), feed, layouts[feed])

        published_dfs = parallel_map(spark, publish_feed, layouts)
        quarantine_table.overwrite(
            validated_df.filter(F.isnotnull("reason")).drop("field_values")
        )

    is_orphan = F.col("reason").startswith(_ORPHAN_PREFIX)
    return (
        union_all([quarantine_table.read(), *published_dfs])
        .groupBy("feed", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_orphan).alias("rejected_count"),
            F.count_if(is_orphan).alias("orphan_row_count"),
            F.count_if(F.isnull("reason")).alias("published_count"),
        )
    )


def _validate_lines(
    lines_df: DataFrame, layouts: Layouts, scratch: Scratch
) -> DataFrame:
    """Return ``field_values`` for valid lines, and ``reason`` and ``line_text`` for the rest."""
    checks = ForeignKeyChecks(layouts)
    records_df = to_records(lines_df, layouts)
    masters = sorted({rule.master for rule in checks.rules})
    master_keys_df = checks.master_numbers(records_df)

    # Materialize each master separately so small ones are broadcast even if another is too large.
    # In joins with a large master, adaptive query execution handles skew from hot and null keys.
    def materialize_keys(master: str) -> DataFrame:
        return scratch.keep(master_keys_df.filter(F.col("master") == master))

    keys_by_master = dict(
        zip(masters, parallel_map(lines_df.sparkSession, materialize_keys, masters))
    )
    df = with_field_values(lines_df, layouts).withColumn(
        "reason", rejection_reason(layouts)
    )
    is_orphan = F.isnotnull("key_number") & F.isnull("master")
    for rule in checks.rules:
        reason = F.coalesce(
            "reason", F.when(is_orphan, _ORPHAN_PREFIX + rule.key_column)
        )
        df = (
            df.withColumn("key_number", key_number(checks.key_text(rule)))
            .join(keys_by_master[rule.master], "key_number", "left")
            .withColumn("reason", reason)
            .drop("master")
        )
    return parse_accepted_lines(df)


def _save_report(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the partition of each feed in the report, then read back all saved partitions."""
    overwrite_partitions(df, output_path, ["feed"])
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_path).select(*df.columns)
    )
