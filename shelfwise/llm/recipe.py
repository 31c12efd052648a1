"""Corpus-specific settings and helpers shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import bpe, toxicity
from shelfwise.llm.corpus import multilingual_vocabulary
from shelfwise.llm.mixing import MixConfig
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.sources.scratch import Scratch

MIX = MixConfig(budget=1.5, max_copies=2)
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels that are not held out."""
    return toxicity.train(docs, labels.filter(~is_held_out()))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        "source", F.isnull("source").alias("unnamed"), F.lit(0).alias("all")
    )
    scratch = Scratch(docs.sparkSession)
    numbered, _ = add_row_numbers(
        sources.distinct(), "all", ["unnamed", "source"], "place", scratch
    )
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return numbered.select(
        "source", F.lit(SOURCE_WEIGHTS)[weight_index].alias("weight")
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), multilingual_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
