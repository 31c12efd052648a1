"""Catalog tables, which other jobs and analysts read by name."""

import json
import threading
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.names import quoted
from shelfwise.session import job_settings, temporary_settings
from shelfwise.sources.filesystem import FileSystem, list_files
from shelfwise.sources.scratch import Scratch

# For catalog tables the overwrite mode is session-wide, so a lock serializes its use by threads.
_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_OVERWRITE_MODE_LOCK = threading.Lock()

# Directory under a table's original location that holds one subdirectory per overwrite.
_VERSIONS = "/_versions"


@dataclass(frozen=True)
class Table:
    """A table in the session catalog. Writes resolve columns by name."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create_if_absent(
        self,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        location: str | None = None,
    ) -> Self:
        if isinstance(schema, StructType):
            schema = ", ".join(
                f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
            )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {file_format}"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        self.spark.sql(" ".join([*clauses, _location_clause(self.spark, location)]))
        return self

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table, adopting the schema of ``df`` if it differs.

        The data is written once, to a new directory, before the table location is switched, so a
        failed write leaves the table unchanged. A missing table is created as Parquet.
        """
        details = self.create_if_absent(df.schema)._details()
        new_dir = f"{details['location'].partition(_VERSIONS)[0]}{_VERSIONS}/{uuid.uuid4().hex}"
        table_dtypes = self.read().dtypes
        schema_matches = sorted(df.dtypes) == sorted(table_dtypes)
        if schema_matches:
            df = df.selectExpr(*(quoted(name) for name, _ in table_dtypes))
        with job_settings(df.sparkSession):
            df.write.format(details["provider"]).save(new_dir)

        if schema_matches:
            self._move_to(new_dir)
        else:
            # Dropping a managed table deletes its directory, so point it at an unused path first.
            self._move_to(f"{new_dir}-nothing")
            self.spark.sql(f"DROP TABLE {self.name}")
            self.create_if_absent(
                df.schema, file_format=details["provider"], location=new_dir
            )
        self.spark.catalog.refreshTable(self.name)

    def refill(self, df: DataFrame) -> None:
        """Overwrite the table in place; intended for staging tables that a rerun rebuilds."""
        self._insert(df, overwrite=True)

    def superseded_folders(self) -> list[str]:
        """List the directories of previous or failed overwrites, for a retention job to delete."""
        base_dir, _, current_version = self.location().partition(_VERSIONS + "/")
        names = FileSystem(self.spark).names(base_dir + _VERSIONS)
        return [
            f"{base_dir}{_VERSIONS}/{name}" for name in names if name != current_version
        ]

    def location(self) -> str:
        return self._details()["location"]

    def replace_partitions(
        self, df: DataFrame, column: str, values: Collection[object] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any in ``values`` that receive no rows.

        Existing files are replaced only after all new files are written.
        """
        observation = Observation()
        if values:
            df = df.observe(observation, F.collect_set(column).alias("values"))
        with _OVERWRITE_MODE_LOCK, temporary_settings(
            df.sparkSession, _DYNAMIC_OVERWRITE
        ):
            self._insert(df, overwrite=True)
        for value in set(values) - set(observation.get["values"] if values else ()):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({quoted(column)} = {_quote_literal(value)}) "
                "SELECT * FROM {nothing}",
                nothing=df.drop(column).filter(F.lit(False)),
            )

    def drop_partitions(self, column: str, values: Collection[object]) -> None:
        """Drop the given partitions if they exist."""
        for value in values:
            partition_spec = f"PARTITION ({quoted(column)} = {_quote_literal(value)})"
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def partition_values(self) -> set[str]:
        """Return the values of the table's single partition column as strings."""
        return {
            unquote(partition.partition("=")[2]) for partition in self._partitions()
        }

    def partition_versions(self) -> dict[str, int]:
        """Map each value of the single partition column to a hash of its files' metadata."""
        location = self.location()
        partitions = self._partitions()
        partition_dir = FileSystem(self.spark).name_below(location, 1)
        grouped = list_files(self.spark, [location]).groupBy(partition_dir)
        hashes = grouped.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).collect()
        return {
            unquote(name.partition("=")[2]): h
            for name, h in hashes
            if name in partitions
        }

    def recover_partitions(self) -> list[dict[str, str]]:
        """Discover files and partitions that external writers added to the table location.

        Data files are not modified. Returns the specs of the newly registered partitions.
        """
        if not any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            self.spark.catalog.refreshTable(self.name)
            return []
        existing_partitions = self._partitions()
        self.spark.catalog.recoverPartitions(self.name)
        return [
            dict(
                map(unquote, segment.split("=", 1)) for segment in partition.split("/")
            )
            for partition in sorted(self._partitions() - existing_partitions)
        ]

    def _move_to(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET {_location_clause(self.spark, location)}"
        )

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _partitions(self) -> set[str]:
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        aligned_df = df.selectExpr(*map(quoted, self.read().columns))
        with job_settings(df.sparkSession):
            aligned_df.write.insertInto(self.name, overwrite=overwrite)


@dataclass(frozen=True)
class Database:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def create_if_absent(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Self:
        location_clause = _location_clause(spark, location)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
        return cls(spark, name)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty database in the shared directory, for a run with no prior state."""
        return cls.create_if_absent(
            spark, f"shelfwise_{uuid.uuid4().hex}", Scratch(spark).root
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{quoted(self.name)}.{quoted(name)}")


def _location_clause(spark: SparkSession, location: str | None) -> str:
    # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
    return (
        ""
        if location is None
        else f"LOCATION {_quote_literal(FileSystem(spark).full_path(location))}"
    )


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
