"""Tests for quality rules: metrics against SQL, and filtering of synthetic prose and junk."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import duckdb_sql as sql
from shelfwise.llm import quality, queries
from shelfwise.sources.literals import literal_table
from tests.llm.support import (
    has_python_udf,
    generate_words,
    generate_prose,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_matches_sql

DOCS_SCHEMA = "doc_id long, text string, lang string"
GERMAN_STOPWORDS = ("der", "die", "und", "zu")
VERDICT_COLUMNS = ("kept", "class_distance", "word_distance")


def create_corpus(spark, rows):
    return literal_table(spark, ((n, *row) for n, row in enumerate(rows)), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 5_000), "en"),
        (generate_prose(rng, 5_000, GERMAN_STOPWORDS), "de"),
        ("zu kurz", "lb"),
    ]
    return quality.fit_reference_distributions(
        create_corpus(spark, [*rows, (None, None)]), common_words=4
    )


def test_sample_corpus_results_match_sql_and_labels(spark, sample, scratch):
    quality_df = queries.quality_verdicts(spark, sample)
    assert not has_python_udf(quality_df)
    quality_df = scratch.keep(quality_df)
    assert_matches_sql(quality_df.drop(*VERDICT_COLUMNS), sql.BASIC_QUALITY, sample)
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_records(quality_df)
        if not row["base_failed"]
    }
    labels = [
        row for row in read_sample_rows(sample, "labels") if row["doc_id"] in kept_by_id
    ]
    junk_verdicts, good_verdicts = (
        [kept_by_id[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert np.mean(good_verdicts) > 0.98 and np.mean(junk_verdicts) < 0.1


def test_metrics_for_edge_case_texts_match_sql(spark, references, tmp_path):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n\n \n \n",
        "a\na\na \n \n ",
        "📦 <#> é\x0b|\x1c",
        "x " * 30_000,
    ]
    texts += [
        "a b c d e a b c d e",
        "a b c d e f a b c d",
        "1 1 1 1 1 1 2 3",
        generate_prose(rng, 50_000),
    ]
    texts += ["".join(rng.choices("aab \n", k=rng.randrange(300))) for _ in range(60)]
    docs = create_corpus(
        spark, [(text, rng.choice(["en", "xx", None])) for text in texts]
    )
    docs = docs.union(docs.filter("doc_id = 6"))
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    metrics_df = quality.evaluate_quality(docs, references).drop(
        "text", "lang", *VERDICT_COLUMNS
    )
    assert_matches_sql(metrics_df, sql.BASIC_QUALITY, str(tmp_path))


def test_distribution_checks_reject_junk_and_skip_short_texts(spark, references):
    rng = random.Random(3)
    cases = {
        "prose": (generate_prose(rng, 300), "en", True),
        "german": (generate_prose(rng, 300, GERMAN_STOPWORDS), "de", True),
        "mislabelled": (generate_prose(rng, 300, GERMAN_STOPWORDS), "en", False),
        "no language": (generate_prose(rng, 300, GERMAN_STOPWORDS), None, True),
        "rare language": (generate_prose(rng, 300), "lb", True),
        "shouting": (generate_prose(rng, 300).upper(), None, False),
        "symbols": (generate_prose(rng, 300).replace(" ", " ### "), "en", False),
        "word list": (" ".join(generate_words(rng, 300)), "en", False),
        "short word list": (" ".join(generate_words(rng, 30)), "en", True),
        "short digits": ("1 2 3 4 5 6 7 8 9 10", "en", True),
        "nine words": (generate_prose(rng, 9), "en", False),
    }
    docs = with_clashing_columns(
        create_corpus(spark, (case[:2] for case in cases.values())), "kept"
    )
    results = dict(
        zip(
            cases, collect_records(quality.evaluate_quality(docs, references), "doc_id")
        )
    )
    assert [
        name for name, row in results.items() if row["kept"] != cases[name][2]
    ] == []
    assert results["short digits"]["class_distance"] is None
    assert results["short word list"]["word_distance"] is None


def test_js_distance_matches_jensen_shannon_formula(spark):
    p = np.array([0.75, 0.25])
    q = np.array([0.5, 0.5])
    expected_distance = np.sqrt(
        sum((probs * np.log2(2 * probs / (p + q))).sum() for probs in (p, q)) / 2
    )
    cases = [([3, 1], [0.5, 0.5]), ([2, 2], [0.5, 0.5]), ([5, 0, 0], [0.0, 1.0, 0.0])]
    distances_df = spark.range(1).select(
        *(quality.js_distance(*map(F.lit, case)) for case in cases)
    )
    assert list(distances_df.first()) == pytest.approx([expected_distance, 0, 1])


def test_empty_corpus_has_no_references_or_verdicts(spark):
    empty_df = create_corpus(spark, [])
    references = quality.fit_reference_distributions(empty_df)
    assert (
        references.languages == 0
        and quality.evaluate_quality(empty_df, references).isEmpty()
    )
