"""Parse raw CSV exports held one line per row into typed tables.

Input rows are (file_name, line_no, line). Each file starts with a header on
line 1 (a leading byte-order mark is dropped); a trailing carriage return is
removed from every line, and lines left empty are blank and skipped. Fields
follow RFC 4180 quoting. Lines that do not parse are quarantined with the
file, line number, text and a reason; nothing is dropped silently.

Schemas are declared, never inferred. A file whose header differs from the
expected one is rejected: all its data lines are quarantined.

Parsing is a projection over the lines plus one join with a one-row-per-file
header table, so it scales with the number of lines and files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.csv_fields import is_well_formed, parse_long, raw_fields, strip_line, unquote


@dataclass(frozen=True)
class ExportFormat:
    """One kind of export: its folder, header and typed columns."""
    kind: str
    header: str
    columns: tuple[str, ...]


SCROBBLE_EXPORT = ExportFormat("user_scrobbles", "user_id,artist_id,scrobbles",
                               ("user_id", "artist_id", "scrobbles"))
ARTIST_EXPORT = ExportFormat("artist_list", "artist_id,artist_name", ("artist_id", "artist_name"))
EXPORTS = (SCROBBLE_EXPORT, ARTIST_EXPORT)


def kind_of(file_name: Column) -> Column:
    """The export kind: the folder name before the first slash."""
    return F.substring_index(file_name, "/", 1)


def _with_typed(staged: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Add typed values ``_t0``.. and ``_type_reason`` (null when the values
    are fine). Each step is its own column, so the regex split runs once per
    line and every generated expression stays small."""
    n = len(fmt.columns)
    df = staged
    for i in range(n):
        df = df.withColumn(f"_v{i}", unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))))
    if fmt is SCROBBLE_EXPORT:
        for i in range(n):
            df = df.withColumn(f"_t{i}", parse_long(F.col(f"_v{i}")))
        bad = [(F.trim(F.col(f"_v{i}")) != "") & F.col(f"_t{i}").isNull() for i in range(n)]
        any_bad = F.coalesce(bad[0] | bad[1] | bad[2], F.lit(False))
        return df.withColumn("_type_reason", F.when(any_bad, "bad_number")
                             .when(F.col("_t0").isNull(), "missing_user_id"))
    df = df.withColumn("_t0", parse_long(F.col("_v0"))).withColumn("_t1", F.col("_v1"))
    return df.withColumn("_type_reason", F.when(F.col("_t0").isNull(), "bad_artist_id"))


def classify_lines(lines: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Every line of ``fmt``'s files with an outcome: 'header', 'blank',
    'parsed' or 'quarantined', typed values and a quarantine reason."""
    mine = lines.where(kind_of(F.col("file_name")) == fmt.kind)
    staged = (mine.withColumn("_text", strip_line(F.col("line"), F.col("line_no") == 1))
              .withColumn("_well_formed", is_well_formed(F.col("_text")))
              .withColumn("_fields", raw_fields(F.col("_text"))))
    headers = (staged.where(F.col("line_no") == 1)
               .select("file_name", (F.col("_text") == F.lit(fmt.header)).alias("_header_ok")))
    typed = _with_typed(staged.join(headers, "file_name", "left"), fmt)
    reason = (F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), "bad_header")
              .when(~F.col("_well_formed"), "bad_quoting")
              .when(F.size(F.col("_fields")) != len(fmt.columns), "field_count")
              .otherwise(F.col("_type_reason")))
    outcome = (F.when(F.col("line_no") == 1, "header")
               .when(F.col("_text") == "", "blank")
               .when(F.col("_reason").isNull(), "parsed")
               .otherwise("quarantined"))
    classified = typed.withColumn("_reason", reason).withColumn("outcome", outcome)
    parsed = F.col("outcome") == "parsed"
    return classified.select(
        "file_name", "line_no", "line",
        *[F.when(parsed, F.col(f"_t{i}")).alias(c) for i, c in enumerate(fmt.columns)],
        "outcome", F.when(F.col("outcome") == "quarantined", F.col("_reason")).alias("reason"))


def parsed_rows(classified: DataFrame, fmt: ExportFormat) -> DataFrame:
    """The parsed lines as typed rows, keyed by file and line number."""
    cast = {"user_id": "long", "artist_id": "long", "scrobbles": "long", "artist_name": "string"}
    return (classified.where(F.col("outcome") == "parsed")
            .select("file_name", "line_no",
                    *[F.col(c).cast(cast[c]).alias(c) for c in fmt.columns]))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Quarantined lines with file, line number, text and reason."""
    return (classified.where(F.col("outcome") == "quarantined")
            .select("file_name", "line_no", "line", "reason"))


def line_report(classified: DataFrame) -> DataFrame:
    """Per file: kind, all lines, and blank, parsed and quarantined data lines."""
    def n(outcome: str) -> Column:
        return F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")

    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), n("blank"), n("parsed"), n("quarantined"))
            .select("file_name", kind_of(F.col("file_name")).alias("kind"), "n_lines",
                    "n_blank", "n_parsed", "n_quarantined"))
