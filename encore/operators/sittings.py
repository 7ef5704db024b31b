"""Sittings: runs of one listener's listens without a long break.

Time is cut into slots much shorter than a break. Listens in one slot always
belong together, so whether a listener went on is decided from slots, of which a
day has few, and not from listens. An account that plays without end costs one
row a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpointed

BREAK_SECONDS = 1800
SLOTS_IN_BREAK = 30


def _slots(listens: DataFrame, break_seconds: float) -> DataFrame:
    slot_micros = int(break_seconds * 1_000_000 / SLOTS_IN_BREAK)
    return listens.withColumn("slot", F.floor(F.unix_micros("played_at") / slot_micros))


def _starts(slots: DataFrame, break_seconds: float) -> DataFrame:
    """``slots`` (user_id, slot, first, last, ...) with the start of the sitting they belong to."""
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opens = F.when(pause.isNull() | (pause > int(break_seconds * 1_000_000)), F.col("first"))
    return (slots.withColumn("opens", opens)
            .withColumn("started_at", F.last("opens", ignorenulls=True).over(by_time)).drop("opens"))


def sittings(listens: DataFrame, break_seconds: float = BREAK_SECONDS) -> DataFrame:
    """One row per sitting: user_id, started_at, last_played_at, n_listens, n_artists.

    ``listens`` has user_id, artist_id and played_at, one row per listen, with
    null only in artist_id. The next listen belongs to a sitting if it starts at most
    ``break_seconds`` after the one before.
    """
    cells = checkpointed(_slots(listens, break_seconds).groupBy("user_id", "slot", "artist_id").agg(
        F.min("played_at").alias("first"), F.max("played_at").alias("last"), F.count("*").alias("n")))
    slots = cells.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = _starts(slots, break_seconds).select("user_id", "slot", "started_at")
    return (cells.join(starts, ["user_id", "slot"]).groupBy("user_id", "started_at", "artist_id")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
            .groupBy("user_id", "started_at").agg(
                F.max("last").alias("last_played_at"), F.sum("n").alias("n_listens"), F.count("artist_id").alias("n_artists")))


def next_items(listens: DataFrame, k: int = 10, break_seconds: float = BREAK_SECONDS) -> DataFrame:
    """For every artist, the ``k`` that most listeners went on to in the same sitting.

    ``listens`` also has event_id, which orders listens of one time. Returns
    artist_id, rank, next_id and listeners: those who played next_id directly
    after the artist. Listens without an artist are passed over. Ties go to the
    artist with more listeners in all, then to the smaller id; so lists with
    few followers are filled with widely heard artists.
    """
    timed = checkpointed(_slots(listens, break_seconds).select(
        "user_id", "artist_id", "slot", "played_at", F.struct("played_at", "event_id").alias("at")))
    within = Window.partitionBy("user_id", "slot").orderBy("at")
    heard = timed.where(F.col("artist_id").isNotNull())
    in_slot = heard.select("user_id", F.lag("artist_id").over(within).alias("a"), F.col("artist_id").alias("b"))
    known = F.when(F.col("artist_id").isNotNull(), F.col("at"))
    slots = _starts(timed.groupBy("user_id", "slot").agg(
        F.min("played_at").alias("first"), F.max("played_at").alias("last"),
        F.min_by("artist_id", known).alias("b"), F.max_by("artist_id", known).alias("a")), break_seconds)
    before = Window.partitionBy("user_id", "started_at").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    between = slots.select("user_id", F.last("a", ignorenulls=True).over(before).alias("a"), "b")
    follows = (in_slot.union(between).where("a <> b").distinct()
               .groupBy(F.col("a").alias("artist_id"), F.col("b").alias("next_id")).agg(F.count("*").alias("listeners")))
    follows = checkpointed(follows)
    audience = checkpointed(heard.select("user_id", "artist_id").distinct()
                            .groupBy(F.col("artist_id").alias("next_id")).agg(F.count("*").alias("heard_by")))
    # An artist with f < k followers lacks k - f, which are among the 2k most heard.
    widely = [row.next_id for row in audience.orderBy(F.desc("heard_by"), "next_id").limit(2 * k).collect()]
    short = (audience.select(F.col("next_id").alias("artist_id"))
             .join(follows.groupBy("artist_id").agg(F.count("*").alias("f")).where(F.col("f") >= k), "artist_id", "left_anti"))
    fillers = (short.select("artist_id", F.explode(F.lit(widely).cast("array<bigint>")).alias("next_id"))
               .where("artist_id <> next_id").join(follows, ["artist_id", "next_id"], "left_anti")
               .withColumn("listeners", F.lit(0).cast("long")))
    order = Window.partitionBy("artist_id").orderBy(F.desc("listeners"), F.desc("heard_by"), "next_id")
    return (follows.union(fillers).join(audience, "next_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("artist_id", "rank", "next_id", "listeners"))
