"""Typed readers for the listening tables.

Each reader loads one table from a folder of Parquet files, checks that the
expected columns exist with compatible types and returns them cast to the
declared schema, so later operators never depend on inferred types. Column
projection happens here, so Parquet scans read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DataType, IntegerType,
                               LongType, ShortType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

SCROBBLE_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("artist_id", LongType()),
    StructField("scrobbles", LongType())])
ARTIST_SCHEMA = StructType([
    StructField("artist_id", LongType()), StructField("artist_name", StringType())])
PLAY_EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("user_id", LongType()),
    StructField("artist_id", LongType()), StructField("track_name", StringType()),
    StructField("played_at", TimestampType()), StructField("received_at", TimestampType()),
    StructField("ms_played", IntegerType()), StructField("client", StringType())])
CSV_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType())])

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_TIMESTAMPS = (TimestampType, TimestampNTZType)


def _compatible(found: DataType, wanted: DataType) -> bool:
    if isinstance(wanted, _INTEGRAL):
        return isinstance(found, _INTEGRAL)
    if isinstance(wanted, _TIMESTAMPS):
        return isinstance(found, _TIMESTAMPS)
    if isinstance(wanted, (StringType, BooleanType)):
        return isinstance(found, type(wanted))
    return found == wanted


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to the declared types.

    Fails with a message naming the table and every missing or mistyped
    column, instead of failing deep inside a later stage.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif not _compatible(present[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``name`` from ``data_dir`` and conform it to ``schema``."""
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def read_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts per listener and artist: user_id, artist_id, scrobbles."""
    return read_table(spark, data_dir, "scrobble_counts", SCROBBLE_SCHEMA)


def read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist catalogue: artist_id, artist_name."""
    return read_table(spark, data_dir, "artists", ARTIST_SCHEMA)


def read_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listen log, one row per received listen."""
    return read_table(spark, data_dir, "play_events", PLAY_EVENT_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the CSV exports: file_name, line_no, line."""
    return read_table(spark, data_dir, "csv_lines", CSV_LINE_SCHEMA)
