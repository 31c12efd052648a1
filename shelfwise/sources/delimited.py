"""Readers and writers for pipe-delimited files exchanged with external parties.

Fields containing a pipe, a quote or a line break are double-quoted, and embedded quotes are
doubled. Whitespace is preserved. Nulls and empty strings are both written as empty fields.
"""

import csv
import io
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.plans.concurrent import parallel_map
from shelfwise.session import job_settings
from shelfwise.sources.filesystem import FileSystem, TemporaryFolder, literal_path
from shelfwise.sources.partitioned import overwrite_partitions
from shelfwise.sources.splicing import concat_files

SEPARATOR = "|"
_DIALECT = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    header: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a delimited file or a directory of files with an explicit schema.

    Set ``line_breaks`` only if fields may contain newlines, as multiline files are not splittable.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, header=header, multiLine=line_breaks
    )
    return reader.csv(literal_path(path))


def write_delimited_parts(rows: DataFrame, folder: str) -> None:
    """Write the rows to a new directory, as one headerless part file per task."""
    with job_settings(rows.sparkSession):
        rows.write.options(**_DIALECT).csv(folder)


def write_delimited_partitions(
    rows: DataFrame, partition_by: Sequence[str], folder: str
) -> None:
    """Overwrite the partitions present in ``rows`` with delimited files, each with a header."""
    overwrite_partitions(rows, folder, partition_by, "csv", **_DIALECT, header=True)


def write_delimited_file(rows: DataFrame, path: str, *, header: bool = False) -> None:
    """Write all rows to a single file at ``path``, overwriting any existing file."""
    folder, _, name = path.rpartition("/")
    write_delimited_files(rows, [], {(): name}, folder or ".", header=header)


def write_delimited_files(
    rows: DataFrame,
    partition_by: Sequence[str],
    names: Mapping[tuple, str],
    folder: str,
    *,
    header: bool,
) -> None:
    """Write one file per entry in ``names``, which maps ``partition_by`` values to file names.

    Partition columns are omitted from the output. One Spark job writes all files. If the file
    system supports native concat, or is mounted so that tasks can merge files, each task writes its
    own part files without a shuffle; otherwise a single task writes each file. Once complete, each
    file is renamed to its final path, overwriting any existing file.
    """
    spark = rows.sparkSession
    fs = FileSystem(spark)
    has_native_concat = fs.can_concatenate(folder)
    can_merge_parts = has_native_concat or fs.is_mounted(folder)
    header_line = _format_header(rows.drop(*partition_by).columns) if header else ""
    if not can_merge_parts:
        rows = rows.repartition(*partition_by) if partition_by else rows.repartition(1)

    with TemporaryFolder(spark, folder, "_writing") as staging:
        writer = rows.write.options(**_DIALECT, header=header and not can_merge_parts)
        with job_settings(spark):
            writer.partitionBy(*partition_by).csv(f"{staging.root}/parts")
        part_dirs = _list_partition_folders(
            fs, f"{staging.root}/parts", depth=len(partition_by)
        )
        unmapped_partitions = part_dirs.keys() - {tuple(map(str, key)) for key in names}
        if unmapped_partitions:
            raise ValueError(
                f"no file is named for the rows of {sorted(unmapped_partitions)}"
            )

        def prepare_parts(key: tuple) -> tuple[str, list[str]]:
            """Write a header part if needed; return the staged file path and the parts to merge."""
            part_dir = part_dirs.get(
                tuple(map(str, key)), f"{staging.root}/empty/{names[key]}"
            )
            parts = [f"{part_dir}/{name}" for name in fs.names(part_dir)]
            if not parts or (header_line and can_merge_parts):
                parts.insert(0, f"{part_dir}/heading")
                fs.write_text(parts[0], header_line)
            return (f"{part_dir}/whole", parts) if len(parts) > 1 else (parts[0], [])

        staged_files = dict(zip(names, parallel_map(spark, prepare_parts, names)))
        if not has_native_concat:
            concat_files(
                spark, {path: parts for path, parts in staged_files.values() if parts}
            )

        def publish(key: tuple) -> None:
            staged_path, parts = staged_files[key]
            if parts and has_native_concat:
                fs.concatenate(parts, staged_path)
            fs.move(staged_path, f"{folder}/{names[key]}", replace=True)

        parallel_map(spark, publish, names)


def _list_partition_folders(fs: FileSystem, root: str, depth: int) -> dict[tuple, str]:
    """Map partition values, as tuples of strings, to their directories under ``root``."""
    partition_dirs: dict[tuple, str] = {(): root}
    for _ in range(depth):
        partition_dirs = {
            (*values, unquote(name.partition("=")[2])): f"{parent}/{name}"
            for values, parent in partition_dirs.items()
            for name in fs.names(parent)
        }
    return partition_dirs


def _format_header(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=SEPARATOR, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
