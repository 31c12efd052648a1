"""Queries that run each corpus operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    jaccard_join,
    licenses,
    mixing,
    packing,
    quality,
    recipe,
    secret_scan,
)
from shelfwise.llm.corpus import multilingual_vocabulary, read_table
from shelfwise.llm.neighbours import NeighbourIndex
from shelfwise.sources.scratch import Scratch


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels the model has not seen."""
    docs = read_table(spark, sf_dir, "documents")
    model = recipe.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    return recipe.tokenize_documents(read_table(spark, sf_dir, "documents")).drop(
        "token_ids"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings, and find the 20 nearest other rows for each id divisible by 20.

    The search expands until its recall, measured against brute force, exceeds 0.9.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % 20 == 0)
    neighbours, _ = NeighbourIndex.build(vectors).search_to_recall(query_vectors, k=20)
    return neighbours


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, write the sequences, and read them back."""
    docs = read_table(spark, sf_dir, "documents")
    sequences = packing.pack_texts(docs, multilingual_vocabulary())
    return packing.write_sequences(sequences, Scratch(spark).path("sequences"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate document quality against reference distributions fitted on the corpus itself."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(
        docs, quality.fit_reference_distributions(docs)
    ).drop("text", "lang")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list each document's secrets of the basic kinds, and list live ones of other kinds.

    Each source is treated as an owner, and each document as a repository.
    """
    basic_kinds = [kind.name for kind in secret_scan.BASIC_KINDS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def is_reported(finding: Column) -> Column:
        return finding["kind"].isin(basic_kinds) | (
            finding["verdict"] == secret_scan.LIVE
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    reported = F.filter("findings", is_reported)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in basic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(reported).alias("spans"),
        F.array_join(reported["verdict"], ",").alias("verdicts"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match and similarity, if any, and all matched licences."""
    best_match = F.get("licenses", 0)
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["similarity"].alias("similarity"),
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity of 5-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs).drop("class_size")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, including repeats."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(
        docs, recipe.assign_source_weights(docs), recipe.MIX
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        *("rate", "copies"),
    )
