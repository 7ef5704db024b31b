"""CSV files on disk: an exact round trip of typed rows, and quarantine of
malformed lines."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from encore.plans.ingest import parse_artist_csv, parse_scrobble_csv
from encore.sources.csv_files import read_artist_files, read_scrobble_files


def test_artist_round_trip(spark, sf001):
    rows = parse_artist_csv(spark, sf001).select("artist_id", "artist_name")
    out = os.path.join(tempfile.mkdtemp(prefix="encore-csv-"), "artists")
    rows.write.options(header=True, quote='"', escape='"').csv(out)
    back = read_artist_files(spark, out, tempfile.mkdtemp(prefix="encore-read-"))
    assert sorted(tuple(r) for r in back.rows.collect()) == sorted(tuple(r) for r in rows.collect())
    assert back.quarantine.count() == 0


def test_scrobble_round_trip(spark, sf001):
    rows = parse_scrobble_csv(spark, sf001).select("user_id", "artist_id", "scrobbles")
    out = os.path.join(tempfile.mkdtemp(prefix="encore-csv-"), "scrobbles")
    rows.write.options(header=True).csv(out)
    back = read_scrobble_files(spark, out, tempfile.mkdtemp(prefix="encore-read-"))
    assert Counter(tuple(r) for r in back.rows.collect()) == Counter(tuple(r) for r in rows.collect())


def test_malformed_lines_are_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="encore-csv-")
    # made-up export lines for the test
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write('artist_id,artist_name\n7,"The ""Q"", Band"\nid-8,Name\n9,Plain\n')
    got = read_artist_files(spark, folder, tempfile.mkdtemp(prefix="encore-read-"))
    assert sorted(tuple(r) for r in got.rows.collect()) == [(7, 'The "Q", Band'), (9, "Plain")]
    assert [r["line"] for r in got.quarantine.collect()] == ["id-8,Name"]
