"""Intermediate tables materialized in the cluster's shared directory to survive executor loss."""

import itertools
import os
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import job_settings
from shelfwise.sources.filesystem import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may do without."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return "file://" + os.path.join(tempfile.gettempdir(), "shelfwise")


class Scratch(TemporaryFolder):
    """A per-run scratch directory inside the shared directory.

    Jobs that write their output use this as a context manager, which deletes the directory on exit.
    Jobs that return a DataFrame must keep the directory, since the DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_shared_folder(spark), "shelfwise")
        self._spark = spark
        self._numbers = itertools.count(1)
        self._names: dict[DataFrame, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to Parquet and read it back, truncating lineage and freezing values."""
        name = f"kept-{next(self._numbers)}"
        with job_settings(df.sparkSession):
            df.write.parquet(self.path(name))
        checkpoint_df = self._spark.read.schema(df.schema).parquet(self.path(name))
        self._names[checkpoint_df] = name
        return checkpoint_df

    def discard(self, *checkpoint_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``; they must not be read again."""
        for df in checkpoint_dfs:
            self.remove(self._names.pop(df))

    def keep_measuring(self, df: DataFrame, *aggs: Column) -> tuple[DataFrame, list]:
        """Checkpoint ``df`` with ``keep`` and compute global aggregates in the same pass."""
        observation = Observation()
        names = [f"value_{index}" for index in range(len(aggs))]
        checkpoint_df = self.keep(
            df.observe(observation, *(a.alias(n) for a, n in zip(aggs, names)))
        )
        metrics = observation.get
        return checkpoint_df, [metrics[name] for name in names]

    def keep_counting(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``df`` and count all rows, or those matching ``where``, in the same pass."""
        count_expr = F.count("*") if where is None else F.count_if(where)
        checkpoint_df, [count] = self.keep_measuring(df, count_expr)
        return checkpoint_df, count
