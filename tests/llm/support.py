"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.literals import literal_table

# Column names that operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "id",
    "digest",
    "features",
    "node",
    "tilt",
    "language",
    "col",
    "a.b",
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return literal_table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *extra_cols)}
    )


def collect_records(df: DataFrame, order_by: str | None = None) -> list[dict]:
    """Collect rows as dictionaries and assert that any clashing columns are unchanged."""
    table = df.toArrow()
    rows = (table.sort_by(order_by) if order_by else table).to_pylist()
    assert all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS if name in row
    )
    return rows


def read_sample_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba de fi go hu ka le mo nu pa re so tu wa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random,
    count: int,
    stop_words: Sequence[str] = ("the", "of", "and", "a"),
) -> str:
    """Generate synthetic text with about one third stop words and occasional full stops."""
    words = (
        rng.choice(stop_words) if rng.random() < 1 / 3 else w
        for w in generate_words(rng, count)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
