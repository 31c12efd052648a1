"""File and directory operations on any file system that Spark is configured to access."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Self
from urllib.parse import urlsplit

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Non-data entries left by writers: commit markers, summary files, checksums and staging output.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|_(common_)?metadata|_temporary|\.spark-staging-.*|\..*\.crc"
)

# File systems that concatenate files by relinking their blocks. Others would copy every byte.
_NATIVE_CONCAT_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat a path like ``report[1].dat`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list non-empty files with their ``path``, ``length`` and ``modificationTime``.

    Files are not opened unless ``content`` is selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(map(literal_path, paths)))


class FileSystem:
    """Hadoop FileSystem wrapper to list, move and concatenate files on any path Spark can read."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._hadoop("Path")
        self._file_systems: dict[tuple[str, str], JavaObject] = {}

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it is missing.

        Like Spark, this skips names that begin with ``_`` or ``.``, such as commit markers.
        """
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_data(self, directory: str) -> list[str]:
        """List non-marker entries that Spark would skip because of a ``_`` or ``.`` prefix."""
        fs, pattern = self._locate(f"{literal_path(directory)}/[_.]*")
        names = (status.getPath().getName() for status in fs.globStatus(pattern) or [])
        return sorted(
            name for name in names if not _MARKER_FILE_PATTERN.fullmatch(name)
        )

    def has_data(self, directory: str) -> bool:
        """Return whether a directory has any non-marker entry, stopping at the first one found."""
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path):
            return False
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not _MARKER_FILE_PATTERN.fullmatch(statuses.next().getPath().getName()):
                return True
        return False

    def size_and_time(self, path: str) -> tuple[int, datetime]:
        """Return the size in bytes and the modification time of a file or directory."""
        fs, hadoop_path = self._locate(path)
        mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
        return fs.getUsed(hadoop_path), datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, *, replace: bool = False) -> None:
        """Write a small file atomically by renaming a temporary file."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path, replace=replace)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename a file or directory; an existing target is an error unless ``replace`` is set."""
        fs, source_path = self._locate(source)
        target_path = self._path_class(target)
        if not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target}")
        elif replace:
            rename_enum = self._hadoop("Options$Rename")
            options = self._array(rename_enum, [rename_enum.OVERWRITE])
            self._hadoop("FileUtil").rename(fs, source_path, target_path, options)
        else:
            raise FileExistsError(target)

    def copy(self, source: str, target: str) -> None:
        resolved_source = self._locate(source)
        resolved_target = self._locate(target)
        self._hadoop("FileUtil").copy(
            *resolved_source, *resolved_target, False, self._conf
        )

    def can_concatenate(self, directory: str) -> bool:
        """Return whether the file system can concatenate files without copying data, like HDFS."""
        return urlsplit(self.full_path(directory)).scheme in _NATIVE_CONCAT_SCHEMES

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Use native concat to merge ``parts``, in order, into a new file in the same directory."""
        self.write_text(target, "")
        fs, target_path = self._locate(target)
        sources = [
            path
            for path in map(self._path_class, parts)
            if fs.getFileStatus(path).getLen()
        ]
        if sources:
            fs.concat(target_path, self._array(self._path_class, sources))

    def is_mounted(self, path: str) -> bool:
        """Return whether tasks can open the path as a local file, allowing random-access writes."""
        return urlsplit(self.full_path(path))[:2] == ("file", "")

    def mounted_path(self, path: str) -> str:
        """Convert a mounted path to a local OS path."""
        return self._path_class(self.full_path(path)).toUri().getPath()

    def name_below(self, root: str, level: int) -> Column:
        """Return the segment of each row's source file path at depth ``level`` under ``root``."""
        depth = self.full_path(root).rstrip("/").count("/") + 1 + level
        segment = F.substring_index(
            F.substring_index("_metadata.file_path", "/", depth), "/", -1
        )
        decoded = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
        return F.when(segment.contains("%"), decoded).otherwise(segment)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        cache_key = urlsplit(path)[:2]
        if cache_key not in self._file_systems:
            fs = hadoop_path.getFileSystem(self._conf)
            if is_instance_of(self._gateway, fs, self._hadoop("ChecksumFileSystem")):
                # Avoid leaving checksum files in directories that external consumers read from.
                fs = fs.getRawFileSystem()
            self._file_systems[cache_key] = fs
        return self._file_systems[cache_key], hadoop_path

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _array(
        self, element_class: JavaClass, items: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


class TemporaryFolder:
    """A new, uniquely named directory, deleted on exit when used as a context manager.

    Apart from partitions that Spark overwrites or drops, this is the only data the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.root = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs, self._location = FileSystem(spark)._locate(self.root)
        self._fs.mkdirs(self._location)

    def remove(self, name: str) -> None:
        """Delete one entry from this directory ahead of the final cleanup."""
        self._fs.delete(self._location.suffix(f"/{name}"), True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._location, True)
