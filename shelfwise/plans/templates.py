"""Extracts defined by parameterized SQL files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.partitioned import append_compacted

log = logging.getLogger(__name__)

Parameters = Sequence[object] | Mapping[str, object]


def run_template(
    spark: SparkSession,
    query_file: str,
    params: Parameters,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the query in a SQL file. Parameters are bound as values, never interpolated.

    The query marks positional parameters as ``?`` and named ones as ``:name``. It references
    catalog tables by name, and the DataFrames in ``tables`` as ``{name}``.
    """
    sql_args = dict(params) if isinstance(params, Mapping) else list(params)
    return spark.sql(
        FileSystem(spark).read_text(query_file), args=sql_args, **(tables or {})
    )


def append_extract(
    spark: SparkSession,
    query_file: str,
    params: Parameters,
    output_path: str,
    *,
    partition_by: Sequence[str] = ("process_date",),
    tables: Mapping[str, DataFrame] | None = None,
) -> int:
    """Append a stored query's result as one Parquet file per partition; return its row count."""
    df = run_template(spark, query_file, params, tables)
    row_count = append_compacted(df, output_path, partition_by)
    log.info("appended %d rows to %s", row_count, output_path)
    return row_count
