"""Tests for byte-level BPE, using round trips and tiktoken as a reference."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import bpe, queries
from shelfwise.llm.perfect_hash import PerfectHash
from shelfwise.sources.literals import literal_table
from tests.llm.support import (
    make_documents,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "trailing  ",
    "leading",
    "it's  they'LL 'd ''s\r\n\n\t x",
    "<|endoftext|> 12345.678",
    "a  b \u0085c  d 　e \x1cf \x1f   ​ ﻿",
    "größe 棚 📦 é \x00",
    "a" * 20_000,
    " " * 3_000 + "x",
]


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def test_sample_corpus_has_expected_digests(spark, sample, expected_ids):
    def build_expected_row(row):
        ids = expected_ids(row["text"])
        texts = ",".join(map(str, ids)), row["text"] or ""
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sort_rows(map(build_expected_row, read_sample_rows(sample, "documents")))
    assert rows_of(queries.bpe_round_trip(spark, sample)) == expected


def test_round_trip_preserves_edge_cases_and_duplicates(
    spark, vocabulary, expected_ids
):
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    rows = collect_records(
        bpe.decode(bpe.encode(docs_df.union(docs_df), vocabulary), vocabulary)
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"].decode() == (row["text"] or "")


@settings(max_examples=300)
@given(
    st.lists(st.text(" \n\t 'stlé1.棚") | st.text(st.characters(max_codepoint=0x7FF)))
)
def test_batch_encoding_matches_tiktoken(encoder, expected_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(expected_ids, texts))


def test_word_cache_eviction_does_not_affect_encoding(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 1)
    encoder = bpe.Encoder(vocabulary)
    for text in ("shelfwise words, again", "again shelfwise, words"):
        assert encoder.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_bytes(spark, vocabulary):
    lead_id = vocabulary.ranks()[b"\xc3"]
    id_lists = [
        None,
        [],
        [lead_id],
        [lead_id, vocabulary.size],
        [-1],
        [None, lead_id],
        [lead_id, lead_id],
    ]
    df = literal_table(
        spark, enumerate(id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row["decoded"] for row in collect_records(bpe.decode(df, vocabulary), "n")
    ]
    assert decoded == [b"", b"", b"\xc3", None, None, None, b"\xc3\xc3"]


@pytest.mark.parametrize("count", [1, 2, 3, 5_000])
def test_perfect_hash_assigns_unique_slots(count):
    keys = [random.Random(n).randbytes(n % 9 + 8) for n in range(count)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(count))


def test_vocabulary_lookup_matches_only_whole_tokens(vocabulary):
    ranks = vocabulary.ranks()
    assert vocabulary.look_up(list(ranks)).tolist() == list(ranks.values())
    assert vocabulary.look_up([b" no such token", b""]).tolist() == [-1, -1]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.from_ranks({b"a": 0})
