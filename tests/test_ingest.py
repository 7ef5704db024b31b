"""CSV export parsing against an independent line-by-line parser, and the
ingest job's per-file accounting."""

from __future__ import annotations

import re

import duckdb
import pytest
from oracle import assert_same

from encore.plans import ingest as I

INT = re.compile(r"-?[0-9]+")


def split_fields(text: str):
    """RFC 4180 fields of one line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append(("q", "".join(buf)))
        else:
            k = text.find(",", i)
            raw = text[i:] if k < 0 else text[i:k]
            if '"' in raw:
                return None
            fields.append(("u", raw))
            i = len(text) if k < 0 else k
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(("u", ""))
            return fields


def as_long(value):
    t = value.strip(" ")
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def reference_parse(rows, kind):
    header = {"user_scrobbles": "user_id,artist_id,scrobbles", "artist_list": "artist_id,artist_name"}[kind]
    files: dict = {}
    for f, no, line in rows:
        if f.startswith(kind + "/"):
            files.setdefault(f, []).append((no, line))
    parsed, quarantined = set(), set()
    for f, lines in files.items():
        lines.sort()
        head = lines[0][1].rstrip("\r") if lines[0][1].endswith("\r") else lines[0][1]
        head = head[1:] if head.startswith("﻿") else head
        ok_header = lines[0][0] == 1 and head == header
        for no, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = split_fields(text) if ok_header else None
            want = 3 if kind == "user_scrobbles" else 2
            if fields is None or len(fields) != want:
                quarantined.add((f, no))
                continue
            vals = [(None if (q == "u" and v == "") else v) for q, v in fields]
            if kind == "user_scrobbles":
                typed = [None if (v is None or v.strip(" ") == "") else as_long(v) for v in vals]
                if any(v is not None and v.strip(" ") != "" and t is None for v, t in zip(vals, typed)) \
                        or typed[0] is None:
                    quarantined.add((f, no))
                    continue
                parsed.add((f, no, *typed))
            else:
                aid = as_long(vals[0]) if vals[0] is not None else None
                if aid is None:
                    quarantined.add((f, no))
                    continue
                parsed.add((f, no, aid, vals[1]))
    return parsed, quarantined


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsers_match_reference_parser(spark, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = duckdb.sql(f"SELECT * FROM '{data_dir}/csv_lines.parquet'").fetchall()
    for kind, query in (("user_scrobbles", I.parse_scrobble_csv), ("artist_list", I.parse_artist_csv)):
        parsed, _ = reference_parse(rows, kind)
        got = {tuple(r) for r in query(spark, data_dir).collect()}
        assert got == parsed, (kind, list(got - parsed)[:3], list(parsed - got)[:3])


def test_line_counts(spark, sf001):
    assert_same(I.csv_line_counts(spark, sf001), sf001, I.CSV_LINE_COUNTS_SQL)


def test_ingest_report_accounts_for_every_line(spark, sf001):
    rows = duckdb.sql(f"SELECT * FROM '{sf001}/csv_lines.parquet'").fetchall()
    report = {r["file_name"]: r for r in I.csv_exports_ingest(spark, sf001).collect()}
    for kind in ("user_scrobbles", "artist_list"):
        parsed, quarantined = reference_parse(rows, kind)
        for f, r in report.items():
            if not f.startswith(kind + "/"):
                continue
            assert r["kind"] == kind
            assert r["n_lines"] == 1 + r["n_blank"] + r["n_parsed"] + r["n_quarantined"]
            assert r["n_parsed"] == sum(1 for p in parsed if p[0] == f)
            assert r["n_quarantined"] == sum(1 for q in quarantined if q[0] == f)


def test_doubled_quotes_and_bad_header(spark):
    # made-up export lines for the test
    lines = spark.createDataFrame([
        ("artist_list/a.csv", 1, "﻿artist_id,artist_name\r"),
        ("artist_list/a.csv", 2, '7,"The ""Q"", Band"\r'),
        ("artist_list/a.csv", 3, "8,"),
        ("artist_list/a.csv", 4, '9,""'),
        ("artist_list/a.csv", 5, '10,"open'),
        ("artist_list/a.csv", 6, "\r"),
        ("artist_list/b.csv", 1, "id,name"),
        ("artist_list/b.csv", 2, "11,Fine"),
        ("user_scrobbles/c.csv", 1, "user_id,artist_id,scrobbles"),
        ("user_scrobbles/c.csv", 2, " 1 , 2 , 3 "),
        ("user_scrobbles/c.csv", 3, "1,2,12.0"),
        ("user_scrobbles/c.csv", 4, "1,,"),
        ("user_scrobbles/c.csv", 5, ",2,3"),
        ("user_scrobbles/c.csv", 6, "1,2,99999999999999999999"),
        ("user_scrobbles/c.csv", 7, "1;2;3"),
    ], "file_name string, line_no long, line string")
    from encore.sources import csv_exports as csv
    art = {r["line_no"]: r for r in csv.classify_lines(lines, csv.ARTIST_EXPORT).collect()
           if r["file_name"] == "artist_list/a.csv"}
    assert art[2]["artist_name"] == 'The "Q", Band' and art[2]["outcome"] == "parsed"
    assert art[3]["outcome"] == "parsed" and art[3]["artist_name"] is None
    assert art[4]["outcome"] == "parsed" and art[4]["artist_name"] == ""
    assert art[5]["reason"] == "bad_quoting"
    assert art[6]["outcome"] == "blank"
    b = [r for r in csv.classify_lines(lines, csv.ARTIST_EXPORT).collect() if r["file_name"].endswith("b.csv")]
    assert [r["reason"] for r in b if r["line_no"] == 2] == ["bad_header"]
    scr = {r["line_no"]: r for r in csv.classify_lines(lines, csv.SCROBBLE_EXPORT).collect()}
    assert (scr[2]["user_id"], scr[2]["artist_id"], scr[2]["scrobbles"]) == (1, 2, 3)
    assert scr[3]["reason"] == "bad_number"
    assert scr[4]["outcome"] == "parsed" and scr[4]["artist_id"] is None
    assert scr[5]["reason"] == "missing_user_id"
    assert scr[6]["reason"] == "bad_number"
    assert scr[7]["reason"] == "field_count"


def test_parser_keeps_malformed_lines(spark, tmp_path):
    # made-up export lines for the test
    lines = spark.createDataFrame([
        ("artist_list/a.csv", 1, "artist_id,artist_name"),
        ("artist_list/a.csv", 2, "7,Fine"),
        ("artist_list/a.csv", 3, '8,"open'),
    ], "file_name string, line_no long, line string")
    folder = str(tmp_path / "malformed")
    assert [r["artist_id"] for r in I.parse_export(lines, I.csv.ARTIST_EXPORT, folder).collect()] == [7]
    assert [r["line"] for r in spark.read.parquet(folder).collect()] == ['8,"open']
