"""Tests for source mixing: target sizes against SQL, sampling rates and rounding error."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import duckdb_sql as sql
from shelfwise.llm import queries, recipe
from shelfwise.llm.mixing import MixConfig, mix_sources, resample
from shelfwise.sources.literals import literal_table
from tests.llm.support import (
    has_python_udf,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, rows_of

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "hot": 1.0,
    "rare": 50.0,
    None: 0.6,
    "unwanted": 0.0,
    "blank": 1.0,
    "absent": 9.0,
}
MIX = MixConfig(budget=0.8, max_copies=3)


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["source"]].append(row)
    return grouped


def assert_near_target(rows, max_copies):
    sampled_size = sum(row["size"] * row["copies"] for row in rows)
    assert abs(sampled_size - rows[0]["target"]) <= max(row["size"] for row in rows) / 2
    assert all(
        abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= max_copies
        for row in rows
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 3_000 + ["rare"] * 10 + [None] * 600 + ["unwanted", "unlisted"] * 5
    )
    rows = [(n, source, "w " * rng.randint(1, 60)) for n, source in enumerate(sources)]
    rows += [
        (-1, "blank", None),
        (-2, "hot", ""),
        (None, "hot", "w"),
        (-3, "hot", "w " * 5_000),
    ]
    return with_clashing_columns(
        literal_table(spark, [*rows, rows[0]], DOCS_SCHEMA), "size", "copies"
    )


@pytest.fixture(scope="module")
def weights(spark):
    return literal_table(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def mixed(docs, weights):
    return collect_records(mix_sources(docs, weights, MIX))


def test_sample_corpus_mix_approximates_sql_targets(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    assert not has_python_udf(mix_df)
    assert_matches_sql(
        mix_df.drop("taken", "rate", "copies"), sql.SOURCE_TARGETS, sample
    )
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_sample_rows(sample, "documents")
    }
    mixed = (
        row | {"source": source_by_id[row["doc_id"]]} for row in collect_records(mix_df)
    )
    for rows in group_by_source(mixed).values():
        assert_near_target(rows, max_copies=2)


def test_excess_budget_of_capped_source_is_redistributed_by_weight(mixed):
    first_rows = {source: rows[0] for source, rows in group_by_source(mixed).items()}
    assert sum(row["target"] for row in first_rows.values()) == pytest.approx(
        MIX.budget * sum(row["size"] for row in mixed)
    )
    assert first_rows["rare"]["target"] == 3 * first_rows["rare"]["source_size"]
    assert first_rows[None]["target"] == pytest.approx(
        0.6 * first_rows["hot"]["target"]
    )
    assert [
        first_rows[name]["target"] for name in ("unwanted", "unlisted", "blank")
    ] == [0, 0, 0]


def test_rates_are_exponential_in_size_and_meet_targets(mixed):
    for source, rows in group_by_source(mixed).items():
        expected_size = sum(row["size"] * row["rate"] for row in rows)
        assert expected_size == pytest.approx(rows[0]["target"], rel=MIX.tolerance)
        assert_near_target(rows, MIX.max_copies)
        tilts = [
            math.log(row["rate"]) / row["size"] for row in rows if 0 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert bool(tilts) == (source in ("hot", None))


def test_resample_is_deterministic_after_repartitioning(docs, weights, mixed):
    resampled_df = resample(docs.repartition(5), weights, MIX)
    assert resampled_df.columns == docs.columns
    expected = Counter(row["doc_id"] for row in mixed for _ in range(row["copies"]))
    assert Counter(row["doc_id"] for row in collect_records(resampled_df)) == expected


def test_sources_with_duplicate_rows_or_null_ids_meet_targets(spark, weights):
    rows = [(7, "hot", "w w w")] * 900 + [(None, None, f"w w{n}") for n in range(500)]
    docs = with_clashing_columns(
        literal_table(spark, rows, DOCS_SCHEMA), "place", "serial"
    )
    first_run, rerun = (
        collect_records(mix_sources(df, weights, MIX))
        for df in (docs, docs.repartition(5))
    )
    assert len(first_run) == len(rows)
    for source_rows in group_by_source(first_run).values():
        assert_near_target(source_rows, MIX.max_copies)
    assert Counter((row["text"], row["copies"]) for row in first_run) == Counter(
        (row["text"], row["copies"]) for row in rerun
    )


def test_zero_length_power_gives_uniform_rate_within_source(docs, weights):
    mix_df = mix_sources(
        docs.filter("source = 'hot'"), weights, MixConfig(budget=0.25, length_power=0)
    )
    assert rows_of(mix_df.select("rate").distinct()) == [(0,), (pytest.approx(0.25),)]


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    rows = [(0, source, "") for source in ("src2", None, "src10", "Z", "é", "src2")]
    assert dict(
        rows_of(recipe.assign_source_weights(literal_table(spark, rows, DOCS_SCHEMA)))
    ) == {
        "Z": 5,
        "src10": 2,
        "src2": 1,
        "é": 5,
        None: 2,
    }
