"""Parquet datasets whose partitions are written and overwritten independently."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.session import SMALL_SPLITS, job_settings
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.literals import literal_table

# Maps integer columns to the values to select; ``None`` leaves a column unfiltered.
Selection = Mapping[str, Collection[int] | None]


def select_rows(rows: DataFrame, selection: Selection) -> DataFrame:
    """Filter rows by ``selection``, allowing predicate pushdown and partition pruning."""
    for column, values in selection.items():
        if values is None:
            continue
        distinct = sorted(set(values))
        if len(distinct) > 1 and distinct[-1] - distinct[0] + 1 == len(distinct):
            rows = rows.filter(F.col(column).between(distinct[0], distinct[-1]))
        else:
            rows = rows.filter(F.col(column).isin(distinct))
    return rows


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows so small partitions get one file and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Existing files are replaced only after all new files are written, so a failed write leaves the
    data unchanged.
    """
    writer = rows.write.partitionBy(*partition_by).format(file_format).mode("overwrite")
    with job_settings(rows.sparkSession):
        writer.options(**options, partitionOverwriteMode="dynamic").save(path)


def append_compacted(rows: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Append exactly one file per partition and return the row count observed during the write.

    Intended for summary tables, since a single task writes each partition.
    """
    observation = Observation()
    observed_df = rows.repartition(*partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    with job_settings(rows.sparkSession):
        observed_df.write.partitionBy(*partition_by).mode("append").parquet(path)
    return observation.get["rows"]


@dataclass(frozen=True)
class PartitionedLayout:
    """The schema and integer partition columns of a Parquet table.

    ``write_options`` are passed to the writer. Files written with other options remain readable.
    """

    schema: str
    partition_by: tuple[str, ...]
    write_options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(
        self, spark: SparkSession, path: str, selection: Selection | None = None
    ) -> DataFrame:
        """Read the selected rows, listing files only in the matching top-level partitions."""
        selection = selection or {}
        fs = FileSystem(spark)
        if not fs.exists(path):
            raise FileNotFoundError(f"no table has been written at {path}")
        partition_dirs = _list_partition_folders(
            fs, path, self.partition_by[:1], selection
        )
        if not partition_dirs:
            return literal_table(spark, [], self.schema)
        df = (
            spark.read.schema(self.schema)
            .option("basePath", path)
            .parquet(*partition_dirs)
        )
        return select_rows(df, selection).select(*self.columns)

    def replace(
        self,
        rows: DataFrame,
        path: str,
        selection: Selection,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate selected ones that receive no rows.

        Set ``arranged`` to skip the shuffle if each task already holds rows for few partitions.
        """
        spark = rows.sparkSession
        observation = Observation()
        old_dirs = _list_partition_folders(
            FileSystem(spark), path, self.partition_by, selection
        )
        rows = self._laid_out(rows, arranged)
        if old_dirs:
            rows = rows.observe(
                observation, F.collect_set(F.array(*self.partition_by)).alias("values")
            )
        with job_settings(spark, SMALL_SPLITS):
            overwrite_partitions(rows, path, self.partition_by, **self.write_options)

        written_dirs = {
            _partition_path(path, self.partition_by, values)
            for values in (observation.get["values"] if old_dirs else ())
        }
        for stale_dir in set(old_dirs) - written_dirs:
            empty_df = literal_table(spark, [], rows.drop(*self.partition_by).schema)
            empty_df.write.mode("overwrite").parquet(stale_dir)

    def stored_values(self, spark: SparkSession, path: str) -> list[int]:
        """Return the sorted values of the existing top-level partition directories."""
        partition_dirs = _list_partition_folders(
            FileSystem(spark), path, self.partition_by[:1], {}
        )
        return sorted(
            int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
        )

    def append(self, rows: DataFrame, path: str, *, arranged: bool = False) -> None:
        """Append rows to their partitions; see ``replace`` for ``arranged``."""
        writer = self._laid_out(rows, arranged).write.options(**self.write_options)
        with job_settings(rows.sparkSession, SMALL_SPLITS):
            writer.partitionBy(*self.partition_by).mode("append").parquet(path)

    def _laid_out(self, rows: DataFrame, arranged: bool) -> DataFrame:
        rows = rows.select(*self.columns)
        return rows if arranged else rebalance_for_write(rows, *self.partition_by)


def _partition_path(
    path: str, partition_by: Sequence[str], values: Sequence[int | None]
) -> str:
    names = (
        "__HIVE_DEFAULT_PARTITION__" if value is None else value for value in values
    )
    return "/".join(
        [path, *(f"{column}={name}" for column, name in zip(partition_by, names))]
    )


def _list_partition_folders(
    fs: FileSystem, path: str, partition_by: Sequence[str], selection: Selection
) -> list[str]:
    """List existing directories matching ``selection``, to the last ``partition_by`` level."""
    partition_dirs = [path]
    for column in partition_by:
        prefix, values = f"{column}=", selection.get(column)
        partition_dirs = [
            f"{parent}/{name}"
            for parent in partition_dirs
            for name in fs.names(parent)
            if name.startswith(prefix)
            and (values is None or int(name[len(prefix) :]) in values)
        ]
    return partition_dirs
