"""Tables made of one folder per micro-batch, and how their small files are merged.

A merge writes the rows of all batches but the newest into one new folder beside
them. Readers use the latest complete merge and the batches after it, so they
switch once Spark has marked the merge as complete. The newest batch stays out,
as a stream that was stopped may write it again.

A merge deletes nothing: jobs that read older folders go on. ``merged_away``
names the folders that new readers no longer use, for the table's owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = "_merged"  # Spark passes over such names when it reads the folder around it


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [status.getPath().getName() for status in found]


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.removeprefix("batch=")) for name in _names(spark, folder) if name.startswith("batch="))


def _merges(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Complete merges, oldest first: the last batch that each holds, and its folder."""
    return sorted((int(name.split("-")[0]), f"{folder}/{MERGED}/{name}") for name in _names(spark, f"{folder}/{MERGED}")
                  if path_exists(spark, f"{folder}/{MERGED}/{name}/_SUCCESS"))


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All rows, with the column ``batch``; merged rows have the last batch of their merge."""
    def read(path: str) -> DataFrame:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)

    merges = _merges(spark, folder)
    if not merges:
        return read(folder)
    until, merged = merges[-1]
    return read(folder).where(F.col("batch") > until).unionByName(read(merged).withColumn("batch", F.lit(until)))


def merge_batches(spark: SparkSession, folder: str, combine: Callable[[DataFrame], DataFrame],
                  partition_by: str | None = None, schema: str | None = None) -> bool:
    """Merge all batches but the newest; False if no batch has come since the last merge.

    ``combine`` gets their rows and returns fewer that mean the same to readers.
    """
    until = max(_batches(spark, folder)[:-1], default=-1)
    if until <= max((last for last, _ in _merges(spark, folder)), default=-1):
        return False
    rows = combine(read_batches(spark, folder, schema).where(F.col("batch") <= until).drop("batch"))
    rows = rows.hint("rebalance", F.col(partition_by)) if partition_by else rows.hint("rebalance")
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{folder}/{MERGED}/{until}-{uuid.uuid4().hex[:12]}")
    return True


def merged_away(spark: SparkSession, folder: str) -> list[str]:
    """Folders whose rows the latest merge holds."""
    merges = _merges(spark, folder)
    if not merges:
        return []
    return [f"{folder}/batch={batch}" for batch in _batches(spark, folder) if batch <= merges[-1][0]] + [
        path for _, path in merges[:-1]]
