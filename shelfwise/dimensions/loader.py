"""Incremental loading of configured dimension tables, each from its own source query."""

import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.dimensions.attributes import UNKNOWN_KEY
from shelfwise.dimensions.batches import BatchRange
from shelfwise.functions.names import quoted
from shelfwise.operators.combine import union_all
from shelfwise.operators.dedup import deduplicate_by_key
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.sources.catalog import Database
from shelfwise.sources.scratch import Scratch

log = logging.getLogger(__name__)

_SEQUENCE = "keys_above"


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the source query that returns its candidate members.

    The query may use the parameters ``:database``, ``:first_batch``, ``:last_batch`` and
    ``:highest_key``. It returns the ``natural_key`` columns and any others, and the table inherits
    their names and types. It may return existing members or duplicates; deduplication keeps the
    row whose other columns sort first. Rows with a null in the natural key are dropped.

    For a table with a surrogate key sequence, the query also returns the offset ``keys_above``,
    normally just ``:highest_key``. The loader fills the ``key`` column with keys above that offset,
    because a ``row_number()`` in the query would run in a single task. ``:highest_key`` is the
    scalar result of ``highest_key_query`` (by default the table's maximum key), or 30000 if null.
    """

    name: str
    query: str
    natural_key: Sequence[str] = ("member_value",)
    key: str = "member_key"
    highest_key_query: str | None = None


def parse_dimensions(text: str) -> list[Dimension]:
    """Parse the ``[[dimension]]`` entries of a TOML configuration, preserving their order."""
    return [Dimension(**entry) for entry in tomllib.loads(text)["dimension"]]


def load_dimensions(
    database: Database,
    dimensions: Sequence[Dimension],
    batches: BatchRange,
    run_no: int,
) -> dict[str, int]:
    """Append new members from ``batches`` to each ORC table and return the counts per table.

    Tables load in the listed order, so a query may read earlier tables. New members get
    consecutive keys in natural key order and are tagged with ``run_no``. Reruns are idempotent.
    """
    added_counts = {}
    for dimension in dimensions:
        added_counts[dimension.name] = _load_dimension(
            database, dimension, batches, run_no
        )
        log.info("added %d members to %s", added_counts[dimension.name], dimension.name)
    return added_counts


def read_dimensions(database: Database, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the union of the listed dimension tables, with a ``dimension_name`` column."""
    return union_all(
        database.table(dim.name)
        .read()
        .select(F.lit(dim.name).alias("dimension_name"), "*")
        for dim in dimensions
    )


def _load_dimension(
    database: Database, dimension: Dimension, batches: BatchRange, run_no: int
) -> int:
    def run_query(query: str, highest_key: int = UNKNOWN_KEY) -> DataFrame:
        parameters = {"first_batch": batches.first, "last_batch": batches.last}
        parameters |= {"database": quoted(database.name), "highest_key": highest_key}
        return database.spark.sql(query, args=parameters)

    def build_members(df: DataFrame, surrogate_key: Column) -> DataFrame:
        generated_columns = {
            dimension.key: surrogate_key.cast("bigint"),
            "run_no": F.lit(run_no),
        }
        return df.withColumns(generated_columns).drop(_SEQUENCE)

    schema = build_members(run_query(dimension.query), F.lit(None)).schema
    table = database.table(dimension.name).create_if_absent(schema, file_format="orc")
    max_key_query = f"SELECT max({quoted(dimension.key)}) FROM {table.name}"
    [highest_key] = run_query(dimension.highest_key_query or max_key_query).first() or [
        None
    ]

    natural_key = list(dimension.natural_key)
    candidates_df = run_query(
        dimension.query, UNKNOWN_KEY if highest_key is None else highest_key
    )
    unmatched_df = _deduplicate_members(candidates_df, natural_key).join(
        table.read(), natural_key, "anti"
    )
    with Scratch(database.spark) as scratch:
        if _SEQUENCE in candidates_df.columns:
            new_members_df, new_count = add_row_numbers(
                unmatched_df, _SEQUENCE, natural_key, "_position", scratch
            )
            surrogate_key = F.col(_SEQUENCE) + F.col("_position")
        else:
            new_members_df, new_count = scratch.keep_counting(unmatched_df)
            surrogate_key = F.lit(None)
        if new_count:
            table.append(build_members(new_members_df, surrogate_key))
    return new_count


def _deduplicate_members(candidates_df: DataFrame, natural_key: list[str]) -> DataFrame:
    valid_df = candidates_df.dropna(subset=natural_key)
    attribute_columns = candidates_df.drop(*natural_key, _SEQUENCE).columns
    return (
        deduplicate_by_key(valid_df, natural_key, attribute_columns)
        if attribute_columns
        else valid_df.distinct()
    )
