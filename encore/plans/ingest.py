"""Ingest of the raw CSV exports (csv_lines): line counts, typed parsing with
quarantine, and the whole ingest job that writes the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_work_dir
from encore.sources import csv_exports as csv
from encore.sources.tables import read_csv_lines


def csv_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per export file, header, blank and malformed lines included."""
    return (read_csv_lines(spark, data_dir).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines")))


CSV_LINE_COUNTS_SQL = "SELECT file_name, COUNT(*) AS n_lines FROM csv_lines GROUP BY file_name"


def parse_export(lines: DataFrame, fmt: csv.ExportFormat, quarantine_dir: str) -> DataFrame:
    """Typed rows of one kind of export; its malformed lines are written to ``quarantine_dir``."""
    classified = csv.classify_lines(lines, fmt)
    csv.quarantined_rows(classified).write.mode("errorifexists").parquet(quarantine_dir)
    return csv.parsed_rows(classified, fmt)


def parse_scrobble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the play-count exports (one per parsed line)."""
    return parse_export(read_csv_lines(spark, data_dir), csv.SCROBBLE_EXPORT,
                        new_work_dir(spark, "scrobble-quarantine"))


def parse_artist_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the artist catalogue exports (one per parsed line)."""
    return parse_export(read_csv_lines(spark, data_dir), csv.ARTIST_EXPORT,
                        new_work_dir(spark, "artist-quarantine"))


def ingest_exports(lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole ingest: classify every line once, write the outcome table,
    then the typed scrobble and artist tables, the quarantine and the
    per-file report, all under ``out_dir``. Returns the report, read back.

    Each output is a new folder; the job fails rather than replace one that
    exists. The classified lines are written once (partitioned by outcome) and every
    output is read from that table, so the raw lines are parsed once and a
    lost executor only recomputes its own share of that single pass.
    """
    spark = lines.sparkSession
    classified = None
    for fmt in csv.EXPORTS:
        part = csv.classify_lines(lines, fmt).select(
            "file_name", "line_no", "line", "outcome", "reason",
            *[F.col(c).cast("string").alias(c) for c in ("user_id", "artist_id", "scrobbles")
              if c in fmt.columns],
            *[F.lit(None).cast("string").alias(c) for c in ("user_id", "artist_id", "scrobbles")
              if c not in fmt.columns],
            (F.col("artist_name") if "artist_name" in fmt.columns
             else F.lit(None).cast("string")).alias("artist_name"))
        classified = part if classified is None else classified.unionByName(part)
    other = lines.where(~csv.kind_of(F.col("file_name")).isin(*[f.kind for f in csv.EXPORTS]))
    classified = classified.unionByName(
        other.select("file_name", "line_no", "line", F.lit("quarantined").alias("outcome"),
                     F.lit("unknown_export").alias("reason"),
                     *[F.lit(None).cast("string").alias(c)
                       for c in ("user_id", "artist_id", "scrobbles", "artist_name")]))
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    for fmt, name in ((csv.SCROBBLE_EXPORT, "scrobble_counts"), (csv.ARTIST_EXPORT, "artists")):
        rows = stored.where(csv.kind_of(F.col("file_name")) == fmt.kind)
        csv.parsed_rows(rows, fmt).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    csv.quarantined_rows(stored).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    csv.line_report(stored).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def csv_exports_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder under the shared folder and
    return its per-file report."""
    return ingest_exports(read_csv_lines(spark, data_dir), new_work_dir(spark, "ingest"))
