"""Read CSV exports that are files (any Hadoop-readable URI).

Files are read with a header and a declared schema, never inferred, with RFC
4180 quoting (a doubled quote inside a quoted field is one quote). Lines
that do not fit the schema are not dropped: Spark's permissive mode keeps
their raw text, and they are returned apart as the quarantine.

Spark's CSV reader splits large files across tasks, so reading scales with
the data; the exports that arrive as a table of lines are parsed by
``encore.sources.csv_exports`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.sources.tables import ARTIST_SCHEMA, SCROBBLE_SCHEMA

CORRUPT = "_corrupt_record"


@dataclass
class CsvRead:
    """Typed rows, and the raw text of lines that did not parse."""
    rows: DataFrame
    quarantine: DataFrame


def read_csv_files(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> CsvRead:
    """Read CSV files under ``path`` with a header and ``schema``.

    The parsed lines are written once to a new folder ``out_dir/parsed``
    and both outputs are read from it: the files are parsed in one pass, a
    lost executor recomputes only from the written table, and queries on
    the quarantine alone are allowed (Spark refuses raw-file queries that
    read nothing but the corrupt-record column).
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    raw = (spark.read.schema(with_corrupt)
           .options(header=True, quote='"', escape='"', mode="PERMISSIVE",
                    columnNameOfCorruptRecord=CORRUPT, enforceSchema=False)
           .csv(path)
           .withColumn("file_name", F.input_file_name()))
    raw.write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    stored = spark.read.parquet(f"{out_dir}/parsed")
    rows = stored.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    quarantine = stored.where(F.col(CORRUPT).isNotNull()).select(
        "file_name", F.col(CORRUPT).alias("line"))
    return CsvRead(rows, quarantine)


def read_scrobble_files(spark: SparkSession, path: str, out_dir: str) -> CsvRead:
    """Play-count exports: user_id, artist_id, scrobbles."""
    return read_csv_files(spark, path, SCROBBLE_SCHEMA, out_dir)


def read_artist_files(spark: SparkSession, path: str, out_dir: str) -> CsvRead:
    """Artist catalogue exports: artist_id, artist_name."""
    return read_csv_files(spark, path, ARTIST_SCHEMA, out_dir)
