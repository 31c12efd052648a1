"""Tests for sequence packing, using a naive best-fit baseline and document round trips."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import bpe, packing, queries
from shelfwise.llm.packing import SequenceLayout, best_fit_decreasing, pack_tokens
from shelfwise.session import temporary_settings
from shelfwise.sources.literals import literal_table
from tests.llm.support import read_sample_rows, with_clashing_columns

TOKENS_SCHEMA = "doc_id long, token_ids array<int>"


def unpack_segments(sequences, layout):
    """Yield (doc_id, offset, token_ids) per segment, validating position IDs and padding."""
    table = sequences.toArrow()
    assert len(table["sequence_id"].unique()) == len(table)
    matrices = (layout.matrix(table[name]) for name in ("input_ids", "position_ids"))
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds = itertools.pairwise(row["cu_seqlens"])
        padding_start = row["cu_seqlens"][-1]
        assert row["cu_seqlens"][0] == 0
        assert (ids[padding_start:] == layout.end_id).all() and not positions[
            padding_start:
        ].any()
        for (start, end), *doc_location in zip(
            bounds, row["doc_ids"], row["doc_offsets"], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield *doc_location, tuple(ids[start:end].tolist())


def test_packed_sample_corpus_round_trips_with_low_padding(spark, sample, vocabulary):
    sequences = queries.packed_sequences(spark, sample)
    layout = SequenceLayout(2048, vocabulary.size)
    restored = defaultdict(list)
    for doc_id, offset, ids in sorted(unpack_segments(sequences, layout)):
        assert offset == len(restored[doc_id]) and offset % layout.length == 0
        restored[doc_id] += ids

    docs = read_sample_rows(sample, "documents")
    encoded = (
        bpe.Encoder(vocabulary)
        .encode(pa.array([row["text"] for row in docs]))
        .to_pylist()
    )
    assert restored == {
        row["doc_id"]: [*ids, layout.end_id] for row, ids in zip(docs, encoded)
    }
    assert sum(map(len, restored.values())) > 0.98 * layout.length * sequences.count()


@pytest.mark.parametrize(
    "layout", [SequenceLayout(8, 999, window_tokens=50), SequenceLayout(5, 70_000)]
)
def test_edge_case_rows_are_chunked_without_token_loss(spark, layout):
    rng = random.Random(1)
    sizes = [0, 1, 4, 5, 7, 8, 15, 16, 1000, *(rng.randrange(20) for _ in range(50))]
    rows = list(enumerate(rng.choices(range(layout.end_id), k=size) for size in sizes))
    rows += [(None, [1]), (-1, None), rows[6], rows[6]]
    expected = Counter(
        (doc_id, chunk_index * layout.length, chunk)
        for doc_id, ids in rows
        for chunk_index, chunk in enumerate(
            split_into_chunks([*(ids or []), layout.end_id], layout.length)
        )
    )
    docs = with_clashing_columns(
        literal_table(spark, rows, TOKENS_SCHEMA), "source"
    ).coalesce(2)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        assert Counter(unpack_segments(pack_tokens(docs, layout), layout)) == expected


def split_into_chunks(ids, length):
    return [tuple(ids[start : start + length]) for start in range(0, len(ids), length)]


@settings(max_examples=200)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_load)] += size
    assignments = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(assignments, sizes).tolist()) == sorted(loads)


def test_accepts_empty_input_and_rejects_out_of_range_token_id(spark):
    assert pack_tokens(
        literal_table(spark, [], TOKENS_SCHEMA), SequenceLayout(4, 9)
    ).isEmpty()
    with pytest.raises(Exception, match="between 0 and 9"):
        pack_tokens(
            literal_table(spark, [(1, [70_000])], TOKENS_SCHEMA), SequenceLayout(4, 9)
        ).collect()


def test_tokenizes_very_long_whitespace_run(vocabulary):
    texts = pa.array([" " * 1_100_000 + "end", None])
    assert packing.build_tiktoken_tokenizer(vocabulary)(texts) == bpe.Encoder(
        vocabulary
    ).encode(texts)
