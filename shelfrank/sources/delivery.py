"""Read a delivery: a folder of gzip text files, with one subfolder for each feed.

``<delivery>/reviews/2014/a.jsonl.gz`` is file ``2014/a.jsonl.gz`` of feed ``reviews``. A gzip
file cannot be split, so one task reads each file from its start; a task that reads several
files numbers each one's lines from 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ship_package

FILES = {"pathGlobFilter": "*.gz", "recursiveFileLookup": "true"}


def _number_lines(batches):
    """Add each line's place in its file; the lines of a file arrive together and in order."""
    current, count = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch.column("path"))
        numbers, start = np.empty(batch.num_rows, "int64"), 0
        for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if path != current:
                current, count = path, 0
            numbers[start:end] = np.arange(count + 1, count + 1 + end - start)
            count, start = count + end - start, end
        yield batch.append_column("line_no", pa.array(numbers))


def _names(spark: SparkSession, folder: str, path: Column) -> list[Column]:
    """Feed and file name from a file's full path."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    below = F.substring(F.regexp_replace(path, r"^\w+:(?://[^/]*)?(?=/)", ""), len(root.rstrip("/")) + 2, 1 << 30)
    return [F.substring_index(below, "/", 1).alias("feed"), F.regexp_replace(below, r"^[^/]*/", "").alias("src_file")]


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """(feed, src_file) of every file, also of empty ones; no file is opened."""
    return spark.read.format("binaryFile").options(**FILES).load(folder).select(*_names(spark, folder, F.col("path")))


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(feed, src_file, line_no, line) of every line, without its line end."""
    ship_package(spark)
    lines = spark.read.options(**FILES, lineSep="\n").text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"))
    numbered = lines.mapInArrow(_number_lines, "line string, path string, line_no bigint")
    # Spark gives these paths in URL form, in which a plus sign stands for itself.
    decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return numbered.select(*_names(spark, folder, decoded), "line_no", "line")
