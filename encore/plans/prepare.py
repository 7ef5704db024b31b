"""Reports that profile, clean and reshape the play counts and the catalogue.

Each function takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import name_key
from encore.operators import clean as ops
from encore.operators.indexing import dense_index
from encore.operators.near_names import near_names
from encore.operators.sampling import artist_subset as pick_artists
from encore.operators.split import history_size_buckets as size_buckets
from encore.plans.common import catalogue_ids, clean
from encore.sources.tables import read_artists, read_scrobbles

_CLEAN_CTE_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, artist_id, scrobbles FROM scrobble_counts
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles IS NOT NULL AND scrobbles > 0)
"""


def profile_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct and null counts, id ranges and 32-bit overflow counts."""
    return ops.profile_scrobbles(read_scrobbles(spark, data_dir))


PROFILE_SCROBBLES_SQL = """
SELECT COUNT(*) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM scrobble_counts)) AS n_distinct_rows,
  COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_users,
  COUNT(DISTINCT artist_id) + MAX(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS n_artists,
  MIN(user_id) AS min_user_id, MAX(user_id) AS max_user_id,
  MIN(artist_id) AS min_artist_id, MAX(artist_id) AS max_artist_id,
  COUNT(*) FILTER (WHERE artist_id IS NULL) AS n_null_artist,
  COUNT(*) FILTER (WHERE scrobbles IS NULL) AS n_null_scrobbles,
  COUNT(*) FILTER (WHERE scrobbles <= 0) AS n_nonpositive,
  COUNT(*) FILTER (WHERE user_id NOT BETWEEN -2147483648 AND 2147483647
                   OR artist_id NOT BETWEEN -2147483648 AND 2147483647) AS n_over_int32
FROM scrobble_counts
"""


def profile_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue profile and whether artist ids are unique."""
    return ops.profile_artists(read_artists(spark, data_dir))


PROFILE_ARTISTS_SQL = """
SELECT COUNT(*) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM artists)) AS n_distinct_rows,
  COUNT(DISTINCT artist_id) AS n_ids,
  (SELECT COUNT(*) FROM (SELECT artist_id FROM (SELECT DISTINCT artist_id, artist_name FROM artists)
                         GROUP BY artist_id HAVING COUNT(*) >= 2)) AS n_ids_several_names,
  COUNT(*) FILTER (WHERE artist_name IS NULL) AS n_null_names,
  COUNT(*) FILTER (WHERE artist_name = '') AS n_empty_names,
  MIN(artist_id) AS min_id, MAX(artist_id) AS max_id,
  COUNT(DISTINCT artist_id) = COUNT(*) AS ids_unique
FROM artists
"""


def scrobbles_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten play-count rows by listener, artist, count (nulls first)."""
    return ops.preview(read_scrobbles(spark, data_dir), ["user_id", "artist_id", "scrobbles"], 10)


SCROBBLES_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id NULLS FIRST, artist_id NULLS FIRST,
                               scrobbles NULLS FIRST) AS INTEGER) AS rank,
       user_id, artist_id, scrobbles
FROM scrobble_counts
ORDER BY user_id NULLS FIRST, artist_id NULLS FIRST, scrobbles NULLS FIRST
LIMIT 10
"""


def dedup_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts without whole-row repeats (differing counts both stay)."""
    return ops.distinct_rows(read_scrobbles(spark, data_dir))


DEDUP_SCROBBLES_SQL = "SELECT DISTINCT user_id, artist_id, scrobbles FROM scrobble_counts"


def dedup_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue without whole-row repeats; names compare exactly."""
    return ops.distinct_rows(read_artists(spark, data_dir))


DEDUP_ARTISTS_SQL = "SELECT DISTINCT artist_id, artist_name FROM artists"


def one_name_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per artist id (the smallest of its names)."""
    return ops.one_name_per_artist(read_artists(spark, data_dir))


ONE_NAME_PER_ARTIST_SQL = "SELECT artist_id, MIN(artist_name) AS artist_name FROM artists GROUP BY artist_id"


def enrich_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play counts with artist names; uncatalogued ones get null."""
    return ops.enrich(ops.distinct_rows(read_scrobbles(spark, data_dir)),
                      read_artists(spark, data_dir))


ENRICH_SCROBBLES_SQL = """
SELECT s.user_id, s.artist_id, s.scrobbles, a.artist_name
FROM (SELECT DISTINCT * FROM scrobble_counts) s
LEFT JOIN (SELECT DISTINCT * FROM artists) a ON s.artist_id = a.artist_id
"""


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input: distinct play counts with usable ids and count > 0."""
    return clean(spark, data_dir)


CLEAN_INTERACTIONS_SQL = _CLEAN_CTE_SQL + "SELECT * FROM clean"


def pair_weight_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per (listener, artist): the sum of the pair's clean counts."""
    return ops.pair_weight_sum(clean(spark, data_dir))


PAIR_WEIGHT_SUM_SQL = _CLEAN_CTE_SQL + """
SELECT user_id, artist_id, CAST(SUM(scrobbles) AS BIGINT) AS scrobbles FROM clean GROUP BY 1, 2
"""


def conflicting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose clean rows carry more than one count."""
    return ops.conflicting_pairs(clean(spark, data_dir))


CONFLICTING_PAIRS_SQL = _CLEAN_CTE_SQL + """
SELECT user_id, artist_id, COUNT(*) AS n_counts, MIN(scrobbles) AS min_scrobbles,
       MAX(scrobbles) AS max_scrobbles
FROM clean GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def uncatalogued_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played artists missing from the catalogue, with listeners and plays."""
    return ops.uncatalogued_artists(clean(spark, data_dir), read_artists(spark, data_dir))


UNCATALOGUED_ARTISTS_SQL = _CLEAN_CTE_SQL + """
SELECT artist_id, COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_rows,
       CAST(SUM(scrobbles) AS BIGINT) AS total_scrobbles
FROM clean WHERE artist_id NOT IN (SELECT artist_id FROM artists)
GROUP BY artist_id
"""


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's clean history as a sorted list of (artist, count)."""
    return (clean(spark, data_dir).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("artist_id", "scrobbles"))).alias("history"))
            .withColumn("n_items", F.size("history").cast("long")))


USER_HISTORIES_SQL = _CLEAN_CTE_SQL + """
SELECT user_id,
       list({'artist_id': artist_id, 'scrobbles': scrobbles} ORDER BY artist_id, scrobbles) AS history,
       COUNT(*) AS n_items
FROM clean GROUP BY user_id
"""


def history_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners and rows per history-size class ('1-4', '5-20', '21+')."""
    return size_buckets(clean(spark, data_dir))


HISTORY_SIZE_BUCKETS_SQL = _CLEAN_CTE_SQL + """
SELECT CASE WHEN n <= 4 THEN '1-4' WHEN n <= 20 THEN '5-20' ELSE '21+' END AS bucket,
       COUNT(*) AS n_users, CAST(SUM(n) AS BIGINT) AS n_rows
FROM (SELECT user_id, COUNT(*) AS n FROM clean GROUP BY user_id) GROUP BY 1
"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 32-bit indexes of listener ids and of artist ids, in id order.

    Listeners are those of the clean interactions; artists are those played
    or catalogued. Fails clearly if a kind has more ids than 32 bits hold.
    """
    interactions = clean(spark, data_dir)
    users = dense_index(interactions, "user_id", what="listeners").table
    artists = dense_index(interactions.select("artist_id")
                          .unionByName(catalogue_ids(spark, data_dir)), "artist_id",
                          what="artists").table
    return (users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "idx")
            .unionByName(artists.select(F.lit("artist").alias("kind"),
                                        F.col("artist_id").alias("id"), "idx")))


DENSE_ID_INDEX_SQL = _CLEAN_CTE_SQL + """
SELECT 'user' AS kind, user_id AS id, CAST(ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM clean)
UNION ALL
SELECT 'artist', artist_id, CAST(ROW_NUMBER() OVER (ORDER BY artist_id) - 1 AS INTEGER)
FROM (SELECT artist_id FROM clean UNION SELECT artist_id FROM artists)
"""


def artist_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (compared by NFC, trimmed, lower-cased key) held by several ids."""
    keyed = (read_artists(spark, data_dir).where(F.col("artist_name").isNotNull())
             .select("artist_id", name_key(F.col("artist_name")).alias("name_key"))
             .where(F.col("name_key") != ""))
    return (keyed.groupBy("name_key")
            .agg(F.countDistinct("artist_id").alias("n_ids"),
                 F.sort_array(F.collect_set("artist_id")).alias("ids"))
            .where(F.col("n_ids") >= 2))


ARTIST_NAME_COLLISIONS_SQL = """
WITH keyed AS (
  SELECT artist_id, lower(trim(nfc_normalize(artist_name))) AS name_key FROM artists
  WHERE artist_name IS NOT NULL)
SELECT name_key, COUNT(DISTINCT artist_id) AS n_ids, list(DISTINCT artist_id ORDER BY artist_id) AS ids
FROM keyed WHERE name_key <> '' GROUP BY name_key HAVING COUNT(DISTINCT artist_id) >= 2
"""


def near_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names that may be misspellings of one another, as each spelling splits an artist's plays."""
    return near_names(read_artists(spark, data_dir).select(name_key(F.col("artist_name")).alias("name_key")), "name_key")


def artist_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three played artists picked by seeded hash (seed 42), ranked 1..3."""
    return pick_artists(clean(spark, data_dir), k=3, seed=42)


ARTIST_SUBSET_SQL = _CLEAN_CTE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY md5('42:' || artist_id), artist_id) AS INTEGER) AS rank, artist_id
FROM (SELECT DISTINCT artist_id FROM clean)
ORDER BY rank LIMIT 3
"""


def clean_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows counted by what cleaning does to them: null listener, null
    artist, null count, non-positive count, repeat of a kept row, or kept."""
    return ops.dropped_row_report(read_scrobbles(spark, data_dir))


CLEAN_DROP_REPORT_SQL = """
WITH r AS (SELECT user_id, artist_id, scrobbles, COUNT(*) AS copies FROM scrobble_counts GROUP BY ALL),
c AS (SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN artist_id IS NULL THEN 'null_artist'
                     WHEN scrobbles IS NULL THEN 'null_scrobbles' WHEN scrobbles <= 0 THEN 'nonpositive_scrobbles'
                     ELSE 'ok' END AS cause FROM r)
SELECT SUM(copies) AS n_rows,
  SUM(CASE WHEN cause = 'null_user' THEN copies ELSE 0 END) AS null_user,
  SUM(CASE WHEN cause = 'null_artist' THEN copies ELSE 0 END) AS null_artist,
  SUM(CASE WHEN cause = 'null_scrobbles' THEN copies ELSE 0 END) AS null_scrobbles,
  SUM(CASE WHEN cause = 'nonpositive_scrobbles' THEN copies ELSE 0 END) AS nonpositive_scrobbles,
  SUM(CASE WHEN cause = 'ok' THEN copies - 1 ELSE 0 END) AS repeats,
  SUM(CASE WHEN cause = 'ok' THEN 1 ELSE 0 END) AS kept
FROM c
"""
