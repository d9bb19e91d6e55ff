"""Ordered text files: one file from many tasks, the same bytes again, and numbered reading."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlearn.sources.text_file import join_files, read_lines, write_text_file


def numbers(spark, n, parts=7):
    return spark.range(n).repartition(parts).select(
        (F.lit(n) - F.col("id")).alias("key"), F.concat(F.lit("Zeile ü "), F.col("id").cast("string")).alias("line"))


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_one_file_in_order_twice_the_same(spark, folder, n):
    path = os.path.join(folder, "lines with space.txt")
    seen = []
    for parts in (7, 2):
        write_text_file(numbers(spark, n, parts), path, "key")
        assert os.path.isfile(path) and os.listdir(folder) == [os.path.basename(path)]
        seen.append(open(path, encoding="utf-8").read())
    assert seen[0] == seen[1] == "".join(f"Zeile ü {i}\n" for i in reversed(range(n)))


def test_a_shorter_file_replaces_a_longer_one(spark, folder):
    path = os.path.join(folder, "lines.txt")
    for n in (100, 3):
        write_text_file(numbers(spark, n), path, "key")
    assert len(open(path).readlines()) == 3


def test_lines_are_numbered_over_all_blocks(spark, folder):
    path = os.path.join(folder, "lines.txt")
    write_text_file(numbers(spark, 5000), path, "key")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    try:
        got = sorted((r.position, r.line) for r in read_lines(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, f"Zeile ü {4999 - i}") for i in range(5000)]


def test_a_store_joins_its_own_files(spark, folder):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = []
    for name in ("a", "b", "c"):
        parts.append(os.path.join(folder, name))
        with open(parts[-1], "w") as file:
            file.write(name * 3)
    checked = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    with pytest.raises(OSError, match="cannot join"):
        join_files(spark, checked, parts, hadoop.Path(folder, "whole"))
    join_files(spark, checked.getRawFileSystem(), parts, hadoop.Path(folder, "whole"))
    assert open(os.path.join(folder, "whole")).read() == "aaabbbccc"
