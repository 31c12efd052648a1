"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a session, the previous stage's output, and the table directory. All but the last
preserve the input columns, including any extra ones. Text is never truncated. Null text is treated
as empty, and a null source as a separate source. Duplicate rows are removed in the second stage.
Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, mixing, recipe, secret_scan
from shelfwise.llm.columns import restore_input_columns, nest_input_columns
from shelfwise.llm.corpus import read_table
from shelfwise.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5.

    The model is always trained on the labelled documents in ``sf_dir``, regardless of ``docs``.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return recipe.fit_toxicity_model(*training_tables).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials and update ``n_chars``, keeping all rows and example credentials."""
    scan_columns = {
        name: F.col(name) for name in ("doc_id", "text", "source", "n_chars")
    }
    scanned = secret_scan.scan_secrets(nest_input_columns(docs, **scan_columns))
    cleaned = scanned.withColumn(
        "cleaned", secret_scan.redacted(F.col("text"), F.col("findings"))
    )
    length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("cleaned") != F.col("text"), length).otherwise(
        F.col("n_chars")
    )
    row = F.col("row").withField("text", F.col("cleaned")).withField("n_chars", n_chars)
    return restore_input_columns(cleaned.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words.

    Upsampled copies keep their original id. Documents with no words are dropped.
    """
    return mixing.resample(docs, recipe.assign_source_weights(docs), recipe.MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return recipe.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
