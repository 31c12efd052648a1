"""Tests for the near-duplicate join against a brute-force pairwise comparison of shingle sets."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, queries
from shelfwise.llm.bloom import might_contain
from shelfwise.llm.columns import WORD_PATTERN
from shelfwise.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfwise.llm.minhash import SimilarityConfig, Sketches
from shelfwise.session import temporary_settings
from shelfwise.sources.literals import literal_table
from tests.brute_force import component_roots
from tests.llm.support import (
    make_documents,
    generate_words,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import rows_of


def shingles(text):
    words = re.findall(WORD_PATTERN, text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2)
        if 0.8 <= len(left) / len(right) <= 1.25
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = component_roots([*({doc_id} for doc_id in shingle_sets), *map(set, edges)])
    degrees = Counter(itertools.chain(*edges))
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, root, degrees[doc_id], cluster_sizes[root])
        for doc_id, root in sorted(roots.items())
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return words


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    expected = [row[:3] for row in brute_force_clusters(texts)]
    assert rows_of(queries.near_duplicates(spark, sample)) == expected


def test_counts_each_edge_once_across_block_and_batch_boundaries(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 7)
    rng = random.Random(1)
    original = generate_words(rng, 150)
    boundary_doc = generate_words(rng, 54)
    edit_chain = [generate_words(rng, 100)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(90)]
    long_doc = generate_words(rng, 60_000)
    edge_cases = [
        boundary_doc,
        boundary_doc[:44],
        boundary_doc[11:],
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:30_000],
    ]
    texts = [" ".join(words) for words in (*variants, *edit_chain, *edge_cases)]
    texts += [None, "", " \n", "a b", "a  b\n", "a b c", "A b", "x " * 50, "x " * 9]

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ):
        actual = rows_of(cluster_near_duplicates(make_documents(spark, texts)))
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    at_threshold, below_threshold = actual[131:133]
    assert (at_threshold[1:3], below_threshold[1:3]) == ((130, 1), (132, 0))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = " ".join(generate_words(random.Random(2), 80))
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (3, text + " more"),
        (3, text + " more"),
    ]
    rows += [
        (3, "same id, other text"),
        (None, "unnamed"),
        (None, "unnamed"),
        (9, None),
        (8, ""),
    ]
    docs_df = with_clashing_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ) == Counter(
        [(3, text + " more"), (3, "same id, other text"), (None, "unnamed"), (8, "")]
    )


def test_posterior_assumes_uniform_prior():
    grid = np.linspace(0, 1, 200_001)
    for matches, comparisons in [(10, 16), (16, 16), (120, 160)]:
        density = grid**matches * (1 - grid) ** (comparisons - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(matches, comparisons) == pytest.approx(
            expected, rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng, config = random.Random(3), SimilarityConfig()
    originals = [generate_words(rng, 104) for _ in range(300)]
    texts = [
        " ".join(words[:length]) for length in (104, 84, 44) for words in originals
    ]
    sketches = Sketches(pa.array(texts), config)
    original_ids = np.arange(300)
    near_pairs, far_pairs = (
        np.stack((original_ids, original_ids + offset)) for offset in (300, 600)
    )
    assert (set(sketches.jaccard(near_pairs)), set(sketches.jaccard(far_pairs))) == (
        {0.8},
        {0.4},
    )
    assert sketches.plausible(near_pairs, config.hurdles()).shape[1] == 300
    assert sketches.plausible(far_pairs, config.hurdles()[:3]).shape[1] < 60
    assert sketches.plausible(far_pairs, config.hurdles()).shape[1] == 0


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(threshold=0.5)
    assert SimilarityConfig(threshold=0.5, band_width=2).hashes == 64


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 30_000, 3).toDF("known")
    filtered_df = spark.range(30_000).filter(
        might_contain(keys_df, 10_000, F.col("id"))
    )
    true_positives, false_positives = filtered_df.agg(
        *(F.count_if(F.expr(f"id % 3 {op} 0")) for op in "=>")
    ).first()
    assert true_positives == 10_000 and false_positives < 600


@pytest.fixture
def near_copies(spark):
    words = generate_words(random.Random(1), 200)
    return make_documents(
        spark, [" ".join(words), " ".join(words[1:]), " ".join(words[::-1])]
    )


def test_drop_near_duplicates_does_not_broadcast(near_copies, written_plans, scratch):
    deduplicated_df = scratch.keep(drop_near_duplicates(near_copies))
    assert rows_of(deduplicated_df, "doc_id") == [(0,), (2,)]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def test_cluster_near_duplicates_does_not_broadcast(
    near_copies, written_plans, scratch
):
    clusters_df = scratch.keep(cluster_near_duplicates(near_copies))
    assert rows_of(clusters_df) == [(0, 0, 1, 2), (1, 0, 1, 2), (2, 2, 0, 1)]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)
