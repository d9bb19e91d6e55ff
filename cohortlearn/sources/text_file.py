"""One ordered text file, written and read by many tasks.

Spark writes a folder of part files. Programs that open a training file by its
name need one file, which no single task should have to copy. Where files can
be written at any place (local and mounted folders), every task writes its part
at the offset given by the sizes of the parts before it. Other stores join the
parts themselves, without reading them, if they can (HDFS does).
"""

from __future__ import annotations

import os
import shutil
import uuid
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COPY_BYTES = 16 << 20


def write_text_file(lines: DataFrame, path: str, order_by: str, line: str = "line") -> None:
    """Write ``line`` of all rows as the file ``path``, in ascending ``order_by``, each ended by a line feed.

    With distinct values in ``order_by`` the same rows always give the same
    bytes. An earlier file is replaced once the new one is complete. Raises
    ``OSError`` on stores that can neither write at an offset nor join files.
    """
    spark = lines.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    store = target.getFileSystem(conf)
    target = store.makeQualified(target)
    folder = hadoop.Path(target.getParent(), f"_parts-{uuid.uuid4().hex}")
    lines.orderBy(order_by).select(line).write.option("lineSep", "\n").text(folder.toString())
    parts = sorted((s.getPath().toString(), s.getLen()) for s in store.listStatus(folder)
                   if s.getPath().getName().startswith("part-") and s.getLen())
    whole = hadoop.Path(folder, "whole")
    if target.toUri().getScheme() == "file":
        _write_at_offsets(spark, parts, _local(whole.toString()))
    elif parts:
        join_files(spark, store, [part for part, _ in parts], whole)
    else:
        store.create(whole).close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(whole, target, overwrite)
    store.delete(folder, True)


def _local(uri: str) -> str:
    return unquote(urlparse(uri).path)


def _write_at_offsets(spark: SparkSession, parts: list[tuple[str, int]], path: str) -> None:
    """Copy every part to its place in ``path``; a task that runs again writes the same bytes again."""
    open(path, "wb").close()
    if not parts:
        return
    places, offset = [], 0
    for part, size in parts:
        places.append((_local(part), offset))
        offset += size

    def copy(batches):
        for batch in batches:
            for part, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open(part, "rb") as source, open(path, "r+b") as target:
                    target.seek(start)
                    shutil.copyfileobj(source, target, COPY_BYTES)
                yield pa.RecordBatch.from_pydict({"written": [os.path.getsize(part)]})

    rows = spark.createDataFrame(places, "part string, start long").repartition(len(places), "start")
    written = rows.mapInArrow(copy, "written long").agg(F.sum("written")).first()[0]
    if written != offset:
        raise OSError(f"{path}: {written} of {offset} bytes were written")


def join_files(spark: SparkSession, store, parts: list[str], whole) -> None:
    """Let the store append all ``parts`` to the new file ``whole``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = path(part)
    store.create(whole).close()
    try:
        store.concat(whole, sources)
    except Exception as error:
        raise OSError(f"{store.getUri()} cannot join files; write to a store that can") from error


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``position, line`` of a text file, positions from 1.

    Tasks read blocks of the file. A line's position is its place in its block
    plus the lines of all blocks before, of which there is one row each.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    blocks = lines.groupBy("block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("block")) - F.col("_lines")
    starts = blocks.select("block", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, "block").select((F.col("_row") + F.col("_shift")).alias("position"), "line")
