"""Wide purchase order dimension with text attributes replaced by surrogate keys."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.dimensions.attributes import UNKNOWN_KEY, AttributeKeys, AttributeStats
from shelfwise.dimensions.batches import BatchRange
from shelfwise.sources.catalog import Database
from shelfwise.sources.delimited import write_delimited_file, write_delimited_parts
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.partitioned import rebalance_for_write
from shelfwise.sources.schemas import PO_ATTRIBUTES


class OrderDimension:
    """Manages the order dimension tables in a database and their four-step load.

    Every step is idempotent, so an interrupted run can be completed by rerunning it. Changes are
    not visible in the published table until the final step.
    """

    def __init__(self, database: Database, attributes: Sequence[str] = PO_ATTRIBUTES):
        self.attributes = list(attributes)
        self._key_columns = {name: f"{name}_avp_key" for name in attributes}
        id_ddl = "po_dim_key bigint, file_id bigint"
        attribute_ddl = ", ".join(f"{name} string" for name in attributes)
        key_ddl = ", ".join(f"{name} bigint" for name in self._key_columns.values())

        self.keys = AttributeKeys(database.table("po_attribute_keys"))
        self.staging = database.table("po_staging").create_if_absent(
            f"row_id bigint, {id_ddl}, {attribute_ddl}", file_format="orc"
        )
        self.wide, self.published = (
            database.table(name).create_if_absent(
                f"{id_ddl}, {key_ddl}", partition_by=["file_id"], file_format="orc"
            )
            for name in ("po_dimension", "po_dimension_published")
        )

    def load(
        self, lines: DataFrame, run_no: int, batches: BatchRange | None = None
    ) -> None:
        """Run all four load steps for the given batches, defaulting to the latest batch."""
        self.stage(lines, batches or BatchRange.latest(lines))
        self.append_keyed_rows(self.extend_attributes(run_no))
        self.publish()

    def stage(self, lines: DataFrame, batches: BatchRange) -> None:
        """Overwrite the staging table with deduplicated rows from the given batches."""
        df = (
            batches.rows_of(lines)
            .select("po_dim_key", "file_id", *self.attributes)
            .distinct()
        )
        self.staging.refill(df.withColumn("row_id", F.monotonically_increasing_id()))

    def extend_attributes(
        self,
        run_no: int,
        attributes: Sequence[str] | None = None,
        *,
        batch_by_batch: bool = False,
    ) -> dict[str, AttributeStats]:
        """Assign surrogate keys to new staged values of the given attributes (default: all)."""
        batch_column = "file_id" if batch_by_batch else None
        return self.keys.extend(
            self.staging.read(), attributes or self.attributes, run_no, batch_column
        )

    def append_keyed_rows(
        self, stats: Mapping[str, AttributeStats] | None = None
    ) -> None:
        """Write the staged batches to the wide dimension, one partition per batch."""
        id_cols = ["row_id", "po_dim_key", "file_id"]
        keyed_df = self.keys.attach(
            self.staging.read(), self._key_columns, id_cols, extents=stats
        )
        self.wide.replace_partitions(
            rebalance_for_write(keyed_df, "file_id"), "file_id"
        )

    def publish(self) -> None:
        """Sync the published table with the wide dimension, keeping it readable throughout.

        Only partitions whose files have changed since the last sync are copied.
        """
        fs = FileSystem(self.wide.spark)
        manifest_path = f"{self.published.location()}/_copied_versions.json"
        manifest = (
            json.loads(fs.read_text(manifest_path)) if fs.exists(manifest_path) else {}
        )
        versions = self.wide.partition_versions()
        published_ids = self.published.partition_values()
        changed_ids = [
            int(batch_id)
            for batch_id, version in versions.items()
            if batch_id not in published_ids or manifest.get(batch_id) != version
        ]
        if changed_ids:
            changed_df = self.wide.read().filter(F.col("file_id").isin(changed_ids))
            self.published.replace_partitions(changed_df, "file_id", changed_ids)
        self.published.drop_partitions("file_id", published_ids - versions.keys())
        fs.publish_text(manifest_path, json.dumps(versions), replace=True)

    def read_published(self) -> DataFrame:
        return self.published.read().select(
            "po_dim_key", "file_id", *self._key_columns.values()
        )


def export_dimension(
    dimension: DataFrame,
    path: str,
    limit: int | None = None,
    *,
    single_file: bool = True,
) -> None:
    """Write the distinct key rows as headerless pipe-separated text, replacing an earlier export.

    The batch id is left out, and a missing key is written as 30000. ``limit`` keeps only the first
    rows in key order, as a preview. Without ``single_file``, ``path`` is a new folder of parts.
    """
    export_df = dimension.drop("file_id").distinct()
    if limit is not None:
        export_df = export_df.orderBy(*export_df.columns).limit(limit)
    write = write_delimited_file if single_file else write_delimited_parts
    write(export_df.fillna(UNKNOWN_KEY), path)
