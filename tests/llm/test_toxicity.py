"""Tests for toxicity scoring: held-out accuracy and feature extraction. Toxic texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import queries, recipe, toxicity
from shelfwise.llm.lexicon import LearnedTerms, Lexicon, normalize_words
from shelfwise.llm.toxicity_features import FEATURES, INSULTS, extract_features
from shelfwise.sources.literals import literal_table
from tests.llm.support import (
    make_documents,
    generate_prose,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING_CONFIG = toxicity.TrainingConfig(trees=4)


def generate_labelled_texts(seed, count):
    """Yield (text, label) pairs; every fifth text has variants of a fake, out-of-lexicon slur."""
    rng = random.Random(seed)
    for i in range(count):
        words = generate_prose(rng, rng.randint(10, 200)).split()
        is_toxic = i % 5 == 0
        for _ in range(is_toxic * rng.randint(2, 5)):
            words.insert(
                rng.randrange(len(words)), "grolk" + "".join(rng.sample("aeimnrs", 3))
            )
        yield " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 400), (None, 0))
    rows = [*enumerate(labels), (0, 1), (1, None), (None, 1), (2, 7)]
    docs = with_clashing_columns(make_documents(spark, texts), "label", "toxic", "fold")
    return toxicity.train(
        docs.union(docs),
        literal_table(spark, rows, LABELS_SCHEMA),
        FAST_TRAINING_CONFIG,
    )


def features(*texts):
    learned_terms = LearnedTerms(Lexicon.of_words("grolk*"), Lexicon(()))
    values = extract_features(pa.array(texts, pa.string()), INSULTS, learned_terms)
    return [dict(zip(FEATURES, row)) for row in values]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    scored = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, sample))
    }
    assert len(scored) == len(read_sample_rows(sample, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    errors = [
        scored[label["doc_id"]]["predicted"] != label["toxic"]
        for label in read_sample_rows(sample, "labels")
        if label["toxic"] is not None and scored[label["doc_id"]]["held_out"]
    ]
    assert np.mean(errors) <= 0.04


def test_learns_out_of_lexicon_slur_with_calibrated_scores(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 300))
    scores = [
        row["score"]
        for row in collect_records(model.score(make_documents(spark, texts)), "doc_id")
    ]
    assert model.learned.core.terms == ("grolk",)
    assert np.mean((np.array(scores) - labels) ** 2) < 0.01


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_prose(random.Random(3), 100_000)
    texts = [
        None,
        "",
        " ",
        long_text,
        long_text + " grolkam" * 5_000,
        "a b G.R.O.L.K c gr0lks d grolllkim!",
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts), "score", "probability", "prediction"
    )
    non_toxic_df = model.drop_toxic(docs.union(docs))
    assert non_toxic_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_records(non_toxic_df, "doc_id")] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert model.score(docs.limit(0)).isEmpty()


def test_falls_back_to_insult_lexicon_without_labels(spark):
    docs = make_documents(spark, ["what a stupid idiot", "what a fine day"])
    model = toxicity.train(
        docs, literal_table(spark, [], LABELS_SCHEMA), FAST_TRAINING_CONFIG
    )
    assert [
        row["score"] >= 0.5 for row in collect_records(model.score(docs), "doc_id")
    ] == [True, False]


def test_held_out_labels_are_excluded_from_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda docs, labels: labels)
    training_labels = recipe.fit_toxicity_model(
        None, literal_table(spark, ((n, 1) for n in range(50)), LABELS_SCHEMA)
    )
    expected = [n for n in range(50) if zlib.crc32(str(n).encode()) % 5]
    assert [
        row["doc_id"] for row in collect_records(training_labels, "doc_id")
    ] == expected


def test_obfuscated_words_are_flagged_and_normalized():
    words, is_obfuscated = normalize_words(
        pa.array(["1D10T!", "i.d.i.o.t", "idioooot", '"Book,"', "42"])
    )
    assert words.to_pylist() == ["idiot "] * 3 + ["book ", "42 "]
    assert is_obfuscated.tolist() == [True, True, True, False, False]


def test_features_match_hand_computed_values():
    [actual] = features("YOU are a m0ron, grolkim!!")
    assert {name: value for name, value in actual.items() if value} == pytest.approx(
        {
            "listed_hits": 1,
            "listed_density": 1 / 5,
            "core_hits": 1,
            "core_density": 1 / 5,
            "all_hits": 2,
            "all_density": 2 / 5,
            "damped_density": 2 / 205,
            "densest_passage": 2,
            "second_person_density": 1 / 5,
            "aimed_hits": 2,
            "second_person_closeness": 1 / 3,
            "capital_rate": 3 / 26,
            "shouted_word_rate": 1 / 5,
            "punctuation_rate": 3 / 26,
            "exclamation_rate": 2 / 26,
            "disguised_word_rate": 1 / 5,
            "disguised_hits": 1,
        }
    )


def test_features_do_not_leak_between_texts_in_a_batch():
    texts = ["thank you", "idiot", None, "idiot aa", "ab you", ""]
    assert features(*texts) == [features(text)[0] for text in texts]
    assert not any(features(None)[0].values())
