"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.literals import literal_table
from shelfwise.sources.tables import SCHEMAS, Tables


def get_data_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_sample_names() -> list[str]:
    """Return the sample datasets for end-to-end query tests.

    Use TEST_SAMPLES if set, otherwise the available sample with the most edge-case rows.
    """
    if "TEST_SAMPLES" in os.environ:
        return os.environ["TEST_SAMPLES"].split(",")
    return ["odd" if Path(get_data_folder("odd")).is_dir() else "sf0.001"]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted((tuple(row) for row in rows), key=_sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result, checking column order but not row order."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = rows_of(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_one_candidate_per_key(
    df: DataFrame, key_columns: Sequence[str], sql: str, data_dir: str
) -> None:
    """Assert that the DataFrame has exactly one of the SQL result's candidate rows for each key."""
    columns, candidates = run_sql(sql, data_dir)
    assert df.columns == columns
    assert set(rows_of(df)) <= set(candidates)
    key_indices = [columns.index(name) for name in key_columns]
    assert rows_of(df, *key_columns) == sort_rows(
        {tuple(row[i] for i in key_indices) for row in candidates}
    )


def assert_estimate(estimate: int, exact: int, relative: float, absolute: int) -> None:
    assert abs(estimate - exact) <= max(
        relative * exact, absolute
    ), f"{estimate} for {exact}"
    assert (estimate == 0) == (exact == 0)


def list_data_files(data_dir: Path | str) -> list[Path]:
    """Recursively list the part files in a local directory."""
    return sorted(Path(str(data_dir).removeprefix("file:")).rglob("part-*"))


def inject_failure(rows: DataFrame, column: str) -> DataFrame:
    """Make a column raise an error when evaluated, to simulate a mid-job failure."""
    data_type = rows.schema[column].dataType
    return rows.repartition(2).withColumn(
        column, F.raise_error("stopped").cast(data_type)
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build the named input table from dicts, filling omitted columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    rows = list(rows)
    assert all(row.keys() <= set(schema.names) for row in rows)
    return literal_table(
        spark, ([row.get(c) for c in schema.names] for row in rows), schema
    )


def create_tables(spark: SparkSession, **rows: Iterable[Sequence[object]]) -> Tables:
    """Build input tables from complete rows. Omitted tables are empty."""
    return Tables(
        spark, lambda name: literal_table(spark, rows.get(name, []), SCHEMAS[name])
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
