"""Tests for concatenating the output of multiple tasks into a single text file."""

import pytest

from shelfwise.dimensions.order_dimension import export_dimension
from shelfwise.sources import splicing
from shelfwise.sources.delimited import write_delimited_file
from shelfwise.sources.filesystem import FileSystem


def test_export_dimension_writes_one_file_without_single_partition_shuffle(
    spark, tmp_path, as_if_large, written_plans
):
    df = spark.range(20_000).selectExpr(
        "id % 9000 AS key", "bigint(NULL)", "id AS file_id"
    )
    path = tmp_path / "100% of it" / "dimension.txt"
    export_dimension(df, str(path))
    assert list(path.parent.iterdir()) == [path]
    assert sorted(path.read_text().splitlines()) == sorted(
        f"{key}|30000" for key in range(9_000)
    )
    assert "SinglePartition" not in written_plans[-1]


@pytest.mark.parametrize("loses_writes", [False, True])
def test_concat_files_preserves_part_order(spark, tmp_path, monkeypatch, loses_writes):
    monkeypatch.setattr(splicing, "_BYTES_PER_TASK", 1)
    contents = [b"first\n", b"", "größer\n".encode() * 300_000, b"last\n"]
    part_paths = [tmp_path / str(index) for index in range(len(contents))]
    for part_path, content in zip(part_paths, contents):
        part_path.write_bytes(content)
    output_path = tmp_path / "whole"
    rdd_class = type(spark.sparkContext.emptyRDD())
    task_counts = []
    original_foreach = rdd_class.foreach

    def patched_foreach(rdd, func):
        original_foreach(rdd, func)
        task_counts.append(rdd.getNumPartitions())
        if loses_writes and task_counts[-1] > 1:
            output_path.write_bytes(contents[0])

    monkeypatch.setattr(rdd_class, "foreach", patched_foreach)
    splicing.concat_files(spark, {f"file://{output_path}": list(map(str, part_paths))})
    assert output_path.read_bytes() == b"".join(contents)
    assert task_counts == ([4, 1] if loses_writes else [4])


def test_writes_complete_file_without_concat_or_splice_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "is_mounted", lambda *_: False)
    write_delimited_file(
        spark.range(100, numPartitions=4), str(tmp_path / "ids"), header=True
    )
    header, *lines = (tmp_path / "ids").read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(100)))
