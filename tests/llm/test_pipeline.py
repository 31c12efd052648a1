"""End-to-end pipeline tests on a synthetic corpus. All insults and credentials are fake."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.llm.corpus import read_table
from shelfwise.sources.literals import literal_table
from tests.llm.support import generate_prose, collect_records, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_CREDENTIAL = " password=Tr0ub4dor-3"


def write_corpus(spark, corpus_dir, texts, labels):
    sources = ("a", "b", "c", None)
    rows = [
        (n, text, "en", sources[n % 4], text and len(text) or None) for n, text in texts
    ]
    docs = with_clashing_columns(
        literal_table(spark, rows, DOCUMENTS_SCHEMA), "score", "findings", "copies"
    )
    pq.write_table(docs.toArrow(), corpus_dir / "documents.parquet")
    labels = literal_table(spark, labels, "doc_id long, toxic int")
    pq.write_table(labels.toArrow(), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name.

    Documents 0-199 are non-toxic, 200-249 are toxic, and 300+ are exact or near duplicates.
    """
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_prose(rng, 120) + " grolk" * 4 * (n >= 200) for n in range(250)
    }
    texts |= {
        5: texts[5] + LEAKED_CREDENTIAL,
        6: None,
        300: texts[0],
        301: texts[1] + " more",
        302: "",
    }
    labels = [(n, int(n >= 200)) for n in range(0, 250, 2)]
    sf_dir = write_corpus(spark, corpus_dir, [*texts.items(), (2, texts[2])], labels)

    docs = read_table(spark, sf_dir, "documents")
    results = {"input": collect_records(docs, "doc_id")}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(corpus_dir / name))
        docs = spark.read.parquet(str(corpus_dir / name))
        results[name] = collect_records(docs, "doc_id")
    return results


def test_toxicity_stage_drops_only_toxic_documents(results):
    expected = [row for row in results["input"] if not 200 <= row["doc_id"] < 250]
    assert results["toxicity"] == expected


def test_deduplication_keeps_one_document_per_duplicate_group(results):
    assert [row["doc_id"] for row in results["near_duplicates"]] == list(range(200))
    assert all(row in results["toxicity"] for row in results["near_duplicates"])


def test_secrets_stage_redacts_only_leaked_credential(results):
    expected = [dict(row) for row in results["near_duplicates"]]
    text = expected[5]["text"].replace(LEAKED_CREDENTIAL, " password=[REDACTED]")
    expected[5] |= {"text": text, "n_chars": len(text)}
    assert results["secrets"] == expected


def test_mixing_upsamples_by_50_percent_and_favours_high_weight_sources(results):
    assert all(row in results["secrets"] for row in results["mixing"])
    sources = [row["source"] for row in results["mixing"]]
    assert len(sources) == pytest.approx(1.5 * 199, abs=3)
    assert sources.count("a") == sources.count(None) == 100 > sources.count("b") > 50
    assert sources.count("c") < 50


def test_bpe_stage_encodes_every_mixed_row(results):
    assert [(row["doc_id"], row["decoded_sha256"]) for row in results["byte_bpe"]] == [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in results["mixing"]
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
