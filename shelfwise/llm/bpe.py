"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash resolves
exact vocabulary matches. The rest are merged from their bytes, lowest rank first, using a heap
over a linked list. Neither encoding nor decoding requires a shuffle.
"""

import base64
import itertools
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    limit_batch_sizes,
    build_list_array,
    lengths_to_offsets,
)
from shelfwise.llm.columns import column, restore_input_columns, nest_input_columns
from shelfwise.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern: matches contractions, letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Approximate memory limit for an encoder's word cache, and the estimated overhead per word.
_MEMORY_BYTES, _BYTES_PER_WORD = 56 << 20, 120


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ids, both ordered by perfect hash slot."""

    table: PerfectHash
    tokens: pa.BinaryArray
    ids: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build from ranks, used as both ids and merge order. Every byte must be a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        tokens = list(ranks)
        table = PerfectHash(tokens)
        order = np.argsort(table.slots(tokens))
        ids = np.fromiter(ranks.values(), np.int32)
        return cls(table, pa.array(tokens, pa.binary()).take(order), ids[order])

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read one base64 token and rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @property
    def size(self) -> int:
        """The maximum id plus one, which is the first id available for a special token."""
        return int(self.ids.max()) + 1

    def ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens.to_pylist(), self.ids.tolist()))

    def look_up(self, pieces: list[bytes]) -> np.ndarray:
        """Return the token id of each piece, or -1 if it is not in the vocabulary."""
        slots = self.table.slots(pieces)
        is_token = pc.equal(self.tokens.take(slots), pa.array(pieces, pa.binary()))
        return np.where(is_token.to_numpy(zero_copy_only=False), self.ids[slots], -1)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self.tokens.take(pc.index_in(id_lists.flatten(), pa.array(self.ids)))
        cumulative_unknown = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()), offsets
        )
        byte_offsets, data = flatten_bytes(tokens)
        texts = build_binary_array(byte_offsets[offsets], data)
        return pc.if_else(np.diff(cumulative_unknown) == 0, texts, None)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each full text. Null or empty text produces an empty list.

    Special tokens are not recognized; their strings are encoded as ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocabulary).encode, batches)

    limit_batch_sizes(docs.sparkSession)
    return docs.withColumn(output, encode_udf(column(text)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. Cast it to string if the ids represent a complete text.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    limit_batch_sizes(docs.sparkSession)
    return docs.withColumn(output, decode_udf(column(ids)))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add the ``token_ids`` and ``decoded`` columns using a single UDF.

    Equivalent to ``encode`` followed by ``decode``, which would use two Python workers per task.
    """

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(Encoder(vocabulary).encode, batches):
            columns = [ids, vocabulary.decode(ids)]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    limit_batch_sizes(docs.sparkSession)
    nested_df = nest_input_columns(docs, both=round_trip_udf(column(text))).select(
        "row", "both.*"
    )
    return restore_input_columns(nested_df, "token_ids", "decoded")


class Encoder:
    """Batch text encoder with a word cache, so most words are encoded only once.

    Frequent words tend to appear early, so the newest entries are evicted when the cache is full.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = vocabulary.ranks()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}
        # Cache size after each batch, as (entry count, estimated bytes).
        self._marks = [(0, 0)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._marks[-1][1] > _MEMORY_BYTES:
            self._forget(down_to=_MEMORY_BYTES * 3 // 4)
        word_offsets, words = split_before_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(
            list(itertools.filterfalse(self._known.__contains__, distinct_words))
        )

        encoded = pa.array(
            list(map(self._known.get, distinct_words)), pa.large_binary()
        )
        offsets, data = flatten_bytes(encoded.take(words.indices))
        return build_list_array(offsets[word_offsets] // 4, data.view(np.int32))

    def _learn(self, words: list[str]) -> None:
        """Cache the token ids of new words and their pre-tokens, packed as 32-bit integers."""
        cache = self._known
        splits = list(map(self._split, words))
        pieces = {piece for split in splits for piece in split if piece not in cache}
        piece_bytes = list(map(str.encode, pieces))
        token_ids = self._vocabulary.look_up(piece_bytes).tolist()
        for piece, data, token_id in zip(pieces, piece_bytes, token_ids):
            ids = [token_id] if token_id >= 0 else merge_bytes(data, self._ranks)
            cache[piece] = array("i", ids).tobytes()
        for word, split in zip(words, splits):
            if len(split) > 1:
                cache[word] = b"".join(map(cache.get, split))
        added_bytes = _BYTES_PER_WORD * len(words) + 8 * sum(map(len, words))
        self._marks.append((len(cache), self._marks[-1][1] + added_bytes))

    def _forget(self, down_to: int) -> None:
        while self._marks[-1][1] > down_to:
            self._marks.pop()
        for _ in range(len(self._known) - self._marks[-1][0]):
            self._known.popitem()


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, in O(n log n) for n bytes.

    Parts are indexed by start offset and form a doubly linked list via ``prev_pos`` and
    ``next_pos``. The heap holds candidate merges; stale entries are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, end, next_pos[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def split_before_words(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Split texts before each word's leading space and return per-text offsets and the segments.

    ``SPLIT_PATTERN`` always starts a pre-token there, so segments can be tokenized independently.
    """
    offsets, data = flatten_bytes(texts)
    is_word_start = np.ones(256, bool)
    is_word_start[list(_WHITESPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = is_word_start[data[spaces + 1]]
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return np.searchsorted(bounds, offsets), build_binary_array(bounds, data).view(
        pa.string()
    )
