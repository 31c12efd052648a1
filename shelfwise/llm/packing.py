"""Packing tokenized documents into fixed-length training sequences, stored as binary matrices.

Only documents longer than a sequence are split, and no tokens are dropped. The chunks are packed by
best-fit decreasing, with a segment tree to find the best-fitting sequence, as in Ding et al.,
"Fewer Truncations Improve Language Modeling" (2024).

Each task packs its own partition, one window of documents at a time. Thousands of chunks fill
sequences almost completely, so no shuffle is needed and no source or document can be a hot key.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    limit_batch_sizes,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    iter_slices_by_size,
)
from shelfwise.llm.bpe import SPLIT_PATTERN, Encoder, Vocabulary
from shelfwise.llm.columns import column
from shelfwise.session import job_settings

Tokenize = Callable[[pa.Array], pa.ListArray]

_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SequenceLayout:
    """The shape of packed sequences.

    ``end_id`` is the end-of-document and padding token; no token id may be higher. A task buffers
    about ``window_tokens`` tokens at a time.
    """

    length: int
    end_id: int
    window_tokens: int = 16_000_000

    def __post_init__(self) -> None:
        if self.length < 1 or self.end_id < 0:
            raise ValueError("length must be positive, and end_id must not be negative")

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16 if all ids and positions fit, otherwise uint32."""
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 1 << 16 else "<u4")

    def matrix(self, rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """View stored ``input_ids`` or ``position_ids`` as a matrix, as a data loader would."""
        return flatten_bytes(rows)[1].view(self.dtype).reshape(-1, self.length)


def pack_tokens(
    docs: DataFrame,
    layout: SequenceLayout,
    token_ids_col: str = "token_ids",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Pack lists of token ids, and return one row per sequence.

    ``input_ids`` and ``position_ids`` are matrix rows; see ``SequenceLayout.matrix``. Positions
    restart at 0 in every segment and are 0 in the padding. ``cu_seqlens`` holds the cumulative
    segment lengths, from 0 to the number of tokens. Segment ``i`` comes from document ``doc_ids[i]``
    and starts at token ``doc_offsets[i]``, which is enough to reconstruct every document.

    A null or empty list becomes a single ``end_id``, and duplicate rows are each packed. A token id
    that is null or outside 0 to ``end_id`` raises an error. Chunks of equal size are placed in input
    order. Other columns are not read, and an empty input produces no sequences.
    """
    return _pack(
        docs, layout, token_ids_col, doc_id_col, lambda: lambda token_ids: token_ids
    )


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Tokenize and pack in one pass; ``end_id`` is the vocabulary's first unused id."""
    layout = SequenceLayout(length, vocabulary.size)
    return _pack(
        docs, layout, text_col, doc_id_col, lambda: build_tiktoken_tokenizer(vocabulary)
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory, and return the written table."""
    spark = sequences.sparkSession
    with job_settings(spark):
        # Rows are unique, so dictionary encoding does not help. Small row groups let a data loader
        # read a few rows at a time.
        options = {
            "parquet.enable.dictionary": "false",
            "parquet.block.size": str(16 << 20),
        }
        sequences.write.options(**options).parquet(path)
    return spark.read.schema(sequences.schema).parquet(path)


def build_tiktoken_tokenizer(vocabulary: Vocabulary) -> Tokenize:
    """Build a tiktoken tokenizer that produces the same ids as ``Encoder`` in a third of the time."""
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)
        except ValueError:
            # tiktoken's regex engine fails on a run of a million whitespace characters.
            return Encoder(vocabulary).encode(pa.array([text])).values.to_numpy()

    def tokenize(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            list(map(encode, texts.fill_null("").to_pylist())), pa.list_(pa.int32())
        )

    return tokenize


class CapacityTree:
    """A segment tree that indexes partially filled sequences by remaining capacity.

    Leaf ``r`` holds ``r`` if some sequence has that remaining capacity, otherwise 0. Each internal
    node holds the maximum of its children. Both operations take O(log length).
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence)
        self._set(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` with its capacity, or return None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        capacity = node - self._leaves
        sequence = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence, capacity

    def _set(self, capacity: int, value: int) -> None:
        tree, node = self._most, self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Assign a 0-based sequence index to each chunk of 1 to ``length`` tokens."""
    tree, num_sequences = CapacityTree(length), 0
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for chunk, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, capacity = tree.take_tightest(size) or (num_sequences, length)
        num_sequences = max(num_sequences, sequence + 1)
        assignments[chunk] = sequence
        if capacity > size:
            tree.add(sequence, capacity - size)
    return assignments


def _pack(
    docs: DataFrame,
    layout: SequenceLayout,
    input_col: str,
    doc_id_col: str,
    tokenizer_factory: Callable[[], Tokenize],
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in _iter_windows(batches, tokenizer_factory(), layout):
            yield from _sequences(*window, layout)

    limit_batch_sizes(docs.sparkSession)
    rows = docs.select(
        column(doc_id_col).alias("doc_id"), column(input_col).alias("source")
    )
    packed = rows.mapInArrow(
        pack_partition,
        "input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{rows.schema['doc_id'].dataType.simpleString()}>, doc_offsets array<long>",
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _iter_windows(
    batches: Iterable[pa.RecordBatch], tokenize: Tokenize, layout: SequenceLayout
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Buffer batches into windows, yielding document ids, sizes and concatenated tokens for each."""
    doc_ids, sizes, tokens = [], [], []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        window = (
            pa.concat_arrays(doc_ids),
            np.concatenate(sizes),
            np.concatenate(tokens),
        )
        for buffer in (doc_ids, sizes, tokens):
            buffer.clear()
        return window

    for batch in batches:
        offsets, values = flatten_lists(tokenize(batch["source"]))
        if len(values) and not 0 <= values.min() <= values.max() <= layout.end_id:
            raise ValueError(f"token ids must lie between 0 and {layout.end_id}")
        doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
        sizes.append(np.diff(offsets) + 1)
        tokens.append(
            np.insert(values.astype(layout.dtype), offsets[1:], layout.end_id)
        )
        if sum(map(len, tokens)) >= layout.window_tokens:
            yield flush()
    if tokens:
        yield flush()


def _sequences(
    doc_ids: pa.Array, doc_sizes: np.ndarray, tokens: np.ndarray, layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Split one window's documents into chunks, bin-pack them, and yield batches of sequences."""
    length = layout.length
    doc_chunk_offsets = lengths_to_offsets(-(-doc_sizes // length))
    doc_idx = offsets_to_parent_indices(doc_chunk_offsets)
    doc_offsets = (np.arange(len(doc_idx)) - doc_chunk_offsets[doc_idx]) * length
    sizes = np.minimum(doc_sizes[doc_idx] - doc_offsets, length)
    starts = lengths_to_offsets(sizes)

    assignments = best_fit_decreasing(sizes, length)
    order = np.argsort(assignments, kind="stable")
    bounds = find_run_offsets(assignments[order])
    for batch in iter_slices_by_size(
        np.full(len(bounds) - 1, length), _TOKENS_PER_BATCH
    ):
        chunk_idx = order[bounds[batch.start] : bounds[batch.stop]]
        segment_offsets = bounds[batch.start : batch.stop + 1] - bounds[batch.start]
        yield pa.record_batch(
            {
                **_build_matrices(
                    tokens, starts[chunk_idx], sizes[chunk_idx], segment_offsets, layout
                ),
                "doc_ids": build_list_array(
                    segment_offsets, doc_ids.take(doc_idx[chunk_idx])
                ),
                "doc_offsets": build_list_array(
                    segment_offsets, doc_offsets[chunk_idx]
                ),
            }
        )


def _build_matrices(
    tokens: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    segment_offsets: np.ndarray,
    layout: SequenceLayout,
) -> dict[str, pa.Array]:
    """Copy chunks into padded sequences; ``segment_offsets`` delimits each sequence's chunks."""
    rows = offsets_to_parent_indices(segment_offsets)
    cum_sizes = lengths_to_offsets(sizes)
    dest_offsets = cum_sizes[:-1] - cum_sizes[segment_offsets[rows]]
    input_ids = np.full(
        (len(segment_offsets) - 1, layout.length), layout.end_id, layout.dtype
    )
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(layout.length).astype(layout.dtype)
    for row, dest_offset, start, size in np.column_stack(
        (rows, dest_offsets, starts, sizes)
    ).tolist():
        input_ids[row, dest_offset : dest_offset + size] = tokens[start : start + size]
        position_ids[row, dest_offset : dest_offset + size] = position_range[:size]

    row_offsets = (
        np.arange(len(segment_offsets)) * layout.length * layout.dtype.itemsize
    )
    counts = np.diff(segment_offsets) + 1
    cu_seqlens = cum_sizes[concat_ranges(segment_offsets[:-1], counts)] - np.repeat(
        cum_sizes[segment_offsets[:-1]], counts
    )
    return {
        "input_ids": build_binary_array(row_offsets, input_ids),
        "position_ids": build_binary_array(row_offsets, position_ids),
        "cu_seqlens": build_list_array(
            lengths_to_offsets(counts), cu_seqlens.astype(np.int32)
        ),
    }
