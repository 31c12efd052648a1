"""Loaders for the corpus tables and the tokenizer vocabulary used by the queries."""

import os
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.bpe import Vocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@cache
def multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
