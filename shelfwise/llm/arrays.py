"""Arrow and NumPy helpers for executor-side code.

Variable-length lists are stored flattened: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Spark's defaults are tuned for small rows. On text data they produce batches of tens of
# megabytes, and neither the JVM nor Python releases those buffers to the OS.
_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def limit_batch_sizes(spark: SparkSession) -> None:
    """Set small Parquet reader and Arrow batch sizes, unless already configured on the session.

    DataFrames are evaluated lazily, so the settings must remain on the session.
    """
    for config_key, limit in _BATCH_LIMITS.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a list column, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array delimited by ``offsets`` without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary column, treating nulls as empty."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch items into consecutive slices, each at most ``limit`` plus its last item's size."""
    bounds = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return per-text offsets, word indices and the word dictionary.

    Most words repeat, so dictionary encoding lets callers process each distinct word only once.
    """
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(pieces.values), 0)
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        pieces.offsets.to_numpy()
    ]
    words = pieces.values.filter(is_word).dictionary_encode()
    return offsets, words.indices.to_numpy(), words.dictionary


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
