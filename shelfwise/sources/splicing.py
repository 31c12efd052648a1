"""Parallel concatenation of part files on a mounted file system, with multiple tasks per file.

Part sizes determine each part's byte offset in the output file, so tasks can write concurrently.
Task functions are nested so they are pickled by value: executors do not need this package.
"""

import math
import shutil
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import SparkSession

from shelfwise.sources.filesystem import FileSystem

_BYTES_PER_TASK = 64 << 20
_BYTES_PER_READ = 1 << 20

# (output path, part file path, byte offset of the part in the output)
_Piece = tuple[str, str, int]


def concat_files(spark: SparkSession, parts_of: Mapping[str, Sequence[str]]) -> None:
    """Create each output file in ``parts_of`` by concatenating its part files in order.

    Some mounts reject or silently drop random-access writes, so every part is verified against the
    output afterwards. A file that fails verification is rewritten sequentially by a single task.
    """
    fs, sc = FileSystem(spark), spark.sparkContext
    chunks: list[_Piece] = []
    total_bytes = 0
    for output_path, part_paths in parts_of.items():
        fs.write_text(output_path, "")
        local_path = fs.mounted_path(output_path)
        start_offset = total_bytes
        for part_path in part_paths:
            chunks.append(
                (local_path, fs.mounted_path(part_path), total_bytes - start_offset)
            )
            total_bytes += fs.size_and_time(part_path)[0]
    if not chunks:
        return

    def write_at_offset(chunk: _Piece) -> None:
        output_path, part_path, offset = chunk
        with open(part_path, "rb") as source, suppress(OSError), open(
            output_path, "r+b"
        ) as target:
            target.seek(offset)
            shutil.copyfileobj(source, target, _BYTES_PER_READ)

    def has_mismatch(chunk: _Piece) -> bool:
        output_path, part_path, offset = chunk
        with open(part_path, "rb") as source, open(output_path, "rb") as target:
            target.seek(offset)
            blocks = iter(lambda: source.read(_BYTES_PER_READ), b"")
            return any(block != target.read(len(block)) for block in blocks)

    def write_sequentially(file_chunks: Sequence[_Piece]) -> None:
        with open(file_chunks[0][0], "wb") as target:
            for _, part_path, _ in file_chunks:
                with open(part_path, "rb") as source:
                    shutil.copyfileobj(source, target, _BYTES_PER_READ)

    rdd = sc.parallelize(
        chunks, min(math.ceil(total_bytes / _BYTES_PER_TASK) or 1, len(chunks))
    )
    rdd.foreach(write_at_offset)
    if failed_paths := set(rdd.filter(has_mismatch).keys().collect()):
        retry_groups = [
            [chunk for chunk in chunks if chunk[0] == path] for path in failed_paths
        ]
        sc.parallelize(retry_groups, len(retry_groups)).foreach(write_sequentially)
        if rdd.filter(has_mismatch).count():
            raise OSError(f"could not join the parts of {sorted(failed_paths)}")
