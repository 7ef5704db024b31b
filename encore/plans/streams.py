"""Streaming reports over the listen log, stated as their final result.

Each report runs its streaming job over the listen log until every file
present has been processed (an available-now trigger), into a fresh folder
under the session's shared folder, then reads the job's table. On a live
feed the same jobs run with a processing-time trigger and their tables are
read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.clean import clean_interactions
from encore.session import new_work_dir
from encore.sources.tables import read_scrobbles, table_path
from encore.streaming import listen_log as S


LISTENER_DAY = ["artist_id", "day", "user_id"]


def _job(spark: SparkSession, purpose: str) -> S.StreamJob:
    root = new_work_dir(spark, purpose)
    return S.StreamJob(f"{root}/table", f"{root}/checkpoint")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob, so the stream reads the table whether it is one Parquet file or
    # a folder of files that keeps growing.
    return S.event_stream(spark, table_path(data_dir, "play_events") + "*")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, the earliest-received copy, from the stream."""
    job = _job(spark, "dedup-events")
    S.dedup_events(_events(spark, data_dir), job)
    return S.read_events(spark, job)


STREAM_DEDUP_EVENTS_SQL = """
SELECT event_id, user_id, artist_id, track_name, played_at, received_at, ms_played, client
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS r FROM play_events)
WHERE r = 1
"""


def stream_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and last play time per (listener, artist) from the stream."""
    job = _job(spark, "play-counts")
    S.count_plays(_events(spark, data_dir), job, ["user_id", "artist_id"])
    return S.read_plays(spark, job, ["user_id", "artist_id"])


_VALID_SQL = """
WITH valid AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS r
                 FROM play_events WHERE artist_id IS NOT NULL) WHERE r = 1)
"""

_DATED_SQL = _VALID_SQL.replace("artist_id IS NOT NULL", "artist_id IS NOT NULL AND played_at IS NOT NULL")

STREAM_PLAY_COUNTS_SQL = _VALID_SQL + """
SELECT user_id, artist_id, COUNT(*) AS plays, MAX(played_at) AS last_played_at
FROM valid GROUP BY user_id, artist_id
"""


def stream_listener_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist, day the listen happened, and listener, from the stream."""
    job = _job(spark, "listener-days")
    S.count_plays(_events(spark, data_dir), job, LISTENER_DAY)
    return S.read_plays(spark, job, LISTENER_DAY).drop("last_played_at")


STREAM_LISTENER_DAYS_SQL = _DATED_SQL + """
SELECT artist_id, CAST(timezone('UTC', played_at) AS DATE) AS day, user_id, COUNT(*) AS plays
FROM valid GROUP BY 1, 2, 3
"""


def stream_artist_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per artist and day the listen happened."""
    return S.daily_plays(stream_listener_days(spark, data_dir))


STREAM_ARTIST_DAILY_PLAYS_SQL = _DATED_SQL + """
SELECT artist_id, CAST(timezone('UTC', played_at) AS DATE) AS day,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM valid GROUP BY 1, 2
"""


def trending_artists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten artists a day with unusually many listeners, next to the week before.

    An artist has one row a day here, however many listens it has."""
    daily = stream_artist_daily_plays(spark, data_dir).withColumn("n", F.unix_date("day"))
    week = Window.partitionBy("artist_id").orderBy("n").rangeBetween(-7, -1)
    usual = F.coalesce(F.sum("listeners").over(week), F.lit(0)) / 7
    trend = F.round((F.col("listeners") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 6)
    order = Window.partitionBy("day").orderBy(F.desc("trend"), "artist_id")
    return (daily.withColumn("usual", usual).withColumn("trend", trend).where("trend > 0")
            .withColumn("rank", F.row_number().over(order)).where("rank <= 10")
            .select("day", "rank", "artist_id", "listeners", "usual", "trend"))


TRENDING_ARTISTS_STREAM_SQL = _DATED_SQL + """
, daily AS (SELECT artist_id, CAST(timezone('UTC', played_at) AS DATE) AS day, COUNT(DISTINCT user_id) AS listeners
            FROM valid GROUP BY 1, 2),
usual AS (SELECT a.*, COALESCE((SELECT SUM(b.listeners) FROM daily b WHERE b.artist_id = a.artist_id
                                AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) / 7.0::DOUBLE AS usual FROM daily a),
trends AS (SELECT *, ROUND((listeners - usual) / SQRT(usual + 1), 6) AS trend FROM usual)
SELECT day, ROW_NUMBER() OVER (PARTITION BY day ORDER BY trend DESC, artist_id) AS rank, artist_id, listeners, usual, trend
FROM trends WHERE trend > 0 QUALIFY rank <= 10
"""


def stream_popularity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of all plays, kept current from the stream."""
    job = _job(spark, "artist-plays")
    S.count_plays(_events(spark, data_dir), job, ["artist_id"])
    return S.popularity_shares(S.read_plays(spark, job, ["artist_id"]))


STREAM_POPULARITY_SHARES_SQL = _VALID_SQL + """
SELECT artist_id, COUNT(*) AS plays, COUNT(*) / (SELECT COUNT(*) FROM valid)::DOUBLE AS share
FROM valid GROUP BY artist_id
"""


def approx_daily_listeners_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per artist and day from the stream."""
    job = _job(spark, "daily-listener-sketch")
    S.daily_listener_sketch(_events(spark, data_dir), job)
    return S.read_daily_listeners(spark, job)


def scrobble_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot play counts (largest clean count per pair) plus the plays
    streamed from the listen log; new pairs are added."""
    job = _job(spark, "merge-play-counts")
    snapshot = (clean_interactions(read_scrobbles(spark, data_dir))
                .groupBy("user_id", "artist_id").agg(F.max("scrobbles").alias("scrobbles")))
    S.merge_plays_into_counts(_events(spark, data_dir), snapshot, job)
    return S.read_merged_counts(spark, job)


SCROBBLE_COUNTS_MERGE_SQL = _VALID_SQL + """
, snap AS (
  SELECT user_id, artist_id, MAX(scrobbles) AS scrobbles FROM scrobble_counts
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles IS NOT NULL AND scrobbles > 0
  GROUP BY 1, 2),
plays AS (SELECT user_id, artist_id, COUNT(*) AS plays FROM valid GROUP BY 1, 2)
SELECT COALESCE(s.user_id, p.user_id) AS user_id, COALESCE(s.artist_id, p.artist_id) AS artist_id,
       CAST(COALESCE(s.scrobbles, 0) + COALESCE(p.plays, 0) AS BIGINT) AS scrobbles
FROM snap s FULL JOIN plays p ON s.user_id = p.user_id AND s.artist_id = p.artist_id
"""
