"""Shared first steps of the jobs: read, clean and split the play counts.

Every step is deterministic, so a job may recompute any of them after an
executor loss and get the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.clean import clean_interactions
from encore.operators.split import split_per_user
from encore.sources.tables import read_artists, read_scrobbles

SEED = 42

# DuckDB SQL for the clean interactions and the per-listener split, shared by
# the SQL statements of several jobs (as common table expressions).
CLEAN_SPLIT_CTE_SQL = """
clean AS (
  SELECT DISTINCT user_id, artist_id, scrobbles FROM scrobble_counts
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles IS NOT NULL AND scrobbles > 0),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY user_id) AS n,
         ROW_NUMBER() OVER (PARTITION BY user_id
           ORDER BY md5('42:' || user_id || ':' || artist_id), artist_id, scrobbles) AS rn
  FROM clean),
sized AS (SELECT *, CASE WHEN n <= 4 THEN n ELSE (9 * n) // 10 END AS t FROM ranked),
split AS (
  SELECT user_id, artist_id, scrobbles,
         CASE WHEN rn <= t THEN 'train'
              WHEN n - t <= 2 OR rn <= t + (n - t) // 2 THEN 'dev'
              ELSE 'test' END AS split
  FROM sized),
train AS (SELECT * FROM split WHERE split = 'train'),
shares AS (
  SELECT artist_id, SUM(scrobbles)::DOUBLE / (SELECT SUM(scrobbles) FROM train)::DOUBLE AS share
  FROM train GROUP BY artist_id),
catalogue AS (SELECT DISTINCT artist_id FROM artists)
"""


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions of the play-count table in ``data_dir``."""
    return clean_interactions(read_scrobbles(spark, data_dir))


def splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean interactions with their 'train' / 'dev' / 'test' split.

    The clean rows are kept first, since ranking hot listeners reads them more
    than once. The distinct spreads by whole row, so a listener with very many
    rows is not gathered in one task.
    Persisted (memory, spilling to disk): model fitting, scoring, sampling
    and evaluation all read it. Spark matches cached plans, so calling this
    again for the same folder reuses the same cached rows.
    """
    rows = clean(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return (split_per_user(rows, seed=seed)
            .persist(StorageLevel.MEMORY_AND_DISK))


def catalogue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogued artist ids."""
    return read_artists(spark, data_dir).select("artist_id").distinct()


def of_split(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name)
