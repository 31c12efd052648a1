"""Atomic merges into a plain Parquet table."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.combine import union_all
from shelfwise.session import UNSORTED_WRITE, job_settings
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.literals import literal_table
from shelfwise.sources.partitioned import rebalance_for_write

INCOMING = "_incoming"


class BatchId(NamedTuple):
    """A micro-batch ID. Numbers start at 0 for each checkpoint, so ``stream`` qualifies them."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int
    batch_id: int | None
    schema: dict
    folders: dict[str, str]
    stream: str | None = None
    slicing: str | None = None


class VersionedTable:
    """A keyed table partitioned into slices, where a merge rewrites only the affected slices.

    A merge writes to a new directory, then commits a small manifest that maps every slice to its
    current directory. Readers see the previous version until the commit. Concurrent writers are
    not supported. Changing the slice expression between merges rewrites the whole table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first merge."""
        if self._latest() is None:
            self._publish(_Version(0, None, schema.jsonValue(), {}))

    def read(self) -> DataFrame:
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._read(version, version.folders)

    def has_merged(self, batch_id: BatchId) -> bool:
        """Return whether the batch is already merged. Raise if it comes from another stream."""
        version = self._latest()
        if version is None or version.batch_id is None:
            return False
        if version.stream not in (None, batch_id.stream):
            raise ValueError(
                f"{self.path} is fed from another checkpoint; resume that one, or start a new table"
            )
        return batch_id.number <= version.batch_id

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        slice_expr: Column,
        batch_id: BatchId | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Merge ``changes_df`` with the existing rows of the affected slices using ``merge_fn``.

        ``merge_fn`` receives the union of both, with the changes flagged in the ``INCOMING`` column.
        ``slice_expr`` must be a non-null integer derived from the row key, with at most a few
        thousand distinct values. Streams pass ``batch_id`` so that replayed batches are skipped.
        Set ``arranged`` to skip rebalancing when ``merge_fn`` already yields few slices per task.
        """
        if batch_id and self.has_merged(batch_id):
            return
        previous = self._latest() or _Version(0, None, {}, {})
        stream_id, batch_no = batch_id or (previous.stream, previous.batch_id)

        df, folders = changes_df.withColumn(INCOMING, F.lit(True)), previous.folders
        if folders:
            affected = {
                f"slice={row[0]}"
                for row in changes_df.select(slice_expr).distinct().collect()
            }
            if previous.slicing != str(slice_expr):
                affected = set(folders)
            existing_df = self._read(previous, affected & folders.keys())
            df = union_all([existing_df.withColumn(INCOMING, F.lit(False)), df])
            folders = {
                key: name for key, name in folders.items() if key not in affected
            }

        merged_df = merge_fn(df).drop(INCOMING)
        write_id = uuid.uuid4().hex
        with job_settings(merged_df.sparkSession, UNSORTED_WRITE if arranged else None):
            output_df = merged_df.withColumn("slice", slice_expr)
            output_df = (
                output_df if arranged else rebalance_for_write(output_df, "slice")
            )
            output_df.write.partitionBy("slice").parquet(f"{self.path}/data/{write_id}")
        folders = folders | dict.fromkeys(
            self._files.names(f"{self.path}/data/{write_id}"), write_id
        )
        schema = merged_df.schema.jsonValue()
        slicing = str(slice_expr)
        self._publish(
            _Version(previous.number + 1, batch_no, schema, folders, stream_id, slicing)
        )

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to delete."""
        version = self._latest()
        current_folders = version.folders if version else {}
        return [
            f"{self.path}/data/{write_id}/{key}"
            for write_id in self._files.names(f"{self.path}/data")
            for key in self._files.names(f"{self.path}/data/{write_id}")
            if current_folders.get(key) != write_id
        ]

    def _latest(self) -> _Version | None:
        manifests = self._files.names(f"{self.path}/versions")
        if not manifests:
            return None
        return _Version(
            **json.loads(self._files.read_text(f"{self.path}/versions/{manifests[-1]}"))
        )

    def _publish(self, version: _Version) -> None:
        path = f"{self.path}/versions/{version.number:012d}.json"
        self._files.publish_text(path, json.dumps(asdict(version)))

    def _read(self, version: _Version, slices: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.path}/data/{version.folders[key]}/{key}" for key in slices]
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
