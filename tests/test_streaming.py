"""Streaming jobs: several micro-batches, a stop and a restart, compared with
the whole-table result."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from oracle import assert_same, duckdb_rows

from encore.plans import streams as P
from encore.sources.tables import PLAY_EVENT_SCHEMA

N_FILES = 6


@pytest.fixture(scope="module")
def feed(sf001):
    """The listen log cut into files in arrival (received_at) order."""
    root = tempfile.mkdtemp(prefix="encore-feed-")
    parts = os.path.join(root, "parts")
    os.makedirs(parts)
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{sf001}/play_events.parquet'").fetchall()[0][0]
    size = -(-n // N_FILES)
    for i in range(N_FILES):
        con.execute(f"""COPY (SELECT * FROM read_parquet('{sf001}/play_events.parquet', file_row_number=true)
                              ORDER BY file_row_number LIMIT {size} OFFSET {i * size})
                        TO '{parts}/part-{i:03d}.parquet' (FORMAT parquet)""")
    return root, parts


PAIR = ["user_id", "artist_id"]


def _feed_rows(spark, folder, rows):
    """Adds one file of made-up listens: (event, listener, artist, played, received)."""
    day = datetime.datetime(2026, 3, 1, tzinfo=datetime.UTC)
    events = [(e, u, a, None, None if p is None else day + datetime.timedelta(p), day + datetime.timedelta(r), 1, "web")
              for e, u, a, p, r in rows]
    spark.createDataFrame(events, PLAY_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_daily_listener_sketch_within_bounds(spark, sf001):
    got = {(r["artist_id"], r["day"]): r["listeners"]
           for r in P.approx_daily_listeners_stream(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT artist_id, CAST(timezone('UTC', played_at) AS DATE), COUNT(DISTINCT user_id)
        FROM play_events WHERE artist_id IS NOT NULL AND played_at IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(a, d) for a, d, _ in exact}
    for a, d, n in exact:
        assert abs(got[(a, d)] - n) <= (1 if n < 20 else 0.05 * n)


def test_merge_matches_sql(spark, sf001):
    assert_same(P.scrobble_counts_merge(spark, sf001), sf001, P.SCROBBLE_COUNTS_MERGE_SQL)


def test_shares_match_sql(spark, sf001):
    assert_same(P.stream_popularity_shares(spark, sf001), sf001, P.STREAM_POPULARITY_SHARES_SQL)


def test_trending_artists(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert assert_same(P.trending_artists_stream(spark, folder), folder, P.TRENDING_ARTISTS_STREAM_SQL) > 0
