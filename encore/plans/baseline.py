"""Splits, the popularity baseline and its evaluation.

Each function takes a session and the folder holding the tables. Splits come
from ``encore.operators.split``; popularity scores are each artist's share of
all training plays (0.0 for artists without training rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import evaluation as ev
from encore.operators.popularity import Popularity, PopularityModel
from encore.operators.sampling import sample_negatives
from encore.operators.split import scorable, split_summary as summarise
from encore.plans.common import CLEAN_SPLIT_CTE_SQL, SEED, catalogue_ids, clean, of_split, splits
from encore.sources.tables import read_artists

HELD_OUT = ("dev", "test")


def _with_cte(body: str) -> str:
    return "WITH " + CLEAN_SPLIT_CTE_SQL + body


def _popularity(split: DataFrame) -> PopularityModel:
    return Popularity().fit(of_split(split, "train"))


def _per_split(spark: SparkSession, rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per held-out split, even when ``rows`` has none for it."""
    names = spark.createDataFrame([(s,) for s in HELD_OUT], "split string")
    return names.join(rows, "split", "left").select("split", *value_cols)


def split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions with their split, about 90/5/5 per listener."""
    return splits(spark, data_dir)


SPLIT_PER_USER_SQL = _with_cte("SELECT user_id, artist_id, scrobbles, split FROM split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listeners, artists and total plays in each split."""
    return summarise(splits(spark, data_dir))


SPLIT_SUMMARY_SQL = _with_cte("""
SELECT split, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT artist_id) AS n_artists, CAST(SUM(scrobbles) AS BIGINT) AS total_scrobbles
FROM split GROUP BY split
""")


def cold_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose listener and artist both occur in train."""
    split = splits(spark, data_dir)
    held_out = split.where(F.col("split").isin(*HELD_OUT))
    return scorable(held_out, of_split(split, "train")).select(
        "user_id", "artist_id", "scrobbles", "split")


COLD_START_FILTER_SQL = _with_cte("""
SELECT user_id, artist_id, scrobbles, split FROM split
WHERE split IN ('dev', 'test')
  AND user_id IN (SELECT user_id FROM train) AND artist_id IN (SELECT artist_id FROM train)
""")


def popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training artist's share of all training plays."""
    return _popularity(splits(spark, data_dir)).shares


POPULARITY_FIT_SQL = _with_cte("SELECT artist_id, share FROM shares")


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by popularity; unseen artists score 0.0."""
    split = splits(spark, data_dir)
    held_out = split.where(F.col("split").isin(*HELD_OUT)).select("user_id", "artist_id", "split")
    return _popularity(split).transform(held_out)


POPULARITY_SCORE_SQL = _with_cte("""
SELECT s.user_id, s.artist_id, s.split, COALESCE(p.share, 0.0) AS score
FROM split s LEFT JOIN shares p USING (artist_id) WHERE s.split IN ('dev', 'test')
""")


def popularity_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest training shares, the baseline's list for everyone."""
    return _popularity(splits(spark, data_dir)).top(10)


POPULARITY_TOP_ARTISTS_SQL = _with_cte("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY share DESC, artist_id) AS INTEGER) AS rank, artist_id, share
FROM shares ORDER BY rank LIMIT 10
""")


def normalised_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out counts divided by the largest count of their split (float)."""
    held_out = splits(spark, data_dir).where(F.col("split").isin(*HELD_OUT))
    return ev.normalised_label(held_out, ["split"]).select(
        "user_id", "artist_id", "scrobbles", "split", "label")


NORMALISED_LABEL_SQL = _with_cte("""
SELECT user_id, artist_id, scrobbles, split,
       CAST(scrobbles / MAX(scrobbles) OVER (PARTITION BY split) AS FLOAT) AS label
FROM split WHERE split IN ('dev', 'test')
""")


def normalised_rmse_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of popularity shares against max-normalised labels per held-out
    split, on rows whose listener and artist occur in train."""
    split = splits(spark, data_dir)
    train = of_split(split, "train")
    labelled = ev.normalised_label(split.where(F.col("split").isin(*HELD_OUT)), ["split"])
    kept = scorable(labelled, train)
    scored = _popularity(split).transform(kept)
    return _per_split(spark, ev.rmse(scored, ["split"], prediction="score"), ["n_rows", "rmse"]) \
        .withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long"))


NORMALISED_RMSE_POPULARITY_SQL = _with_cte("""
, labelled AS (
  SELECT *, CAST(scrobbles / MAX(scrobbles) OVER (PARTITION BY split) AS FLOAT) AS label
  FROM split WHERE split IN ('dev', 'test')),
kept AS (
  SELECT l.*, COALESCE(p.share, 0.0) AS score FROM labelled l LEFT JOIN shares p USING (artist_id)
  WHERE l.user_id IN (SELECT user_id FROM train) AND l.artist_id IN (SELECT artist_id FROM train))
SELECT s.split, COUNT(k.split) AS n_rows, SQRT(AVG(POWER(k.score - CAST(k.label AS DOUBLE), 2))) AS rmse
FROM (VALUES ('dev'), ('test')) s(split) LEFT JOIN kept k USING (split) GROUP BY s.split
""")


def _needs(split_rows: DataFrame) -> DataFrame:
    return split_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))


def negative_samples(spark: SparkSession, data_dir: str, split_name: str = "dev") -> DataFrame:
    """Per listener, as many unplayed catalogue artists as they have rows in
    ``split_name``, drawn from seed 42; artists played in any split are excluded."""
    split = splits(spark, data_dir)
    return sample_negatives(_needs(of_split(split, split_name)), catalogue_ids(spark, data_dir),
                            split.select("user_id", "artist_id"), seed=SEED)


def negative_samples_scored_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampler that excludes only the listener's dev rows, so artists
    played in train can be drawn as negatives."""
    dev = of_split(splits(spark, data_dir), "dev")
    return sample_negatives(_needs(dev), catalogue_ids(spark, data_dir),
                            dev.select("user_id", "artist_id"), seed=SEED)


def _popularity_user_auc(spark: SparkSession, data_dir: str, split_names) -> DataFrame:
    """Per (split, listener) popularity AUC against every unplayed catalogue
    artist, all requested splits in one pass."""
    split = splits(spark, data_dir)
    model = _popularity(split)
    positives = model.transform(split.where(F.col("split").isin(*split_names))
                                .select("split", "user_id", "artist_id"))
    return ev.full_catalogue_auc(
        positives, model.shares.withColumnRenamed("share", "score"),
        catalogue_ids(spark, data_dir), split.select("user_id", "artist_id"), by=["split"])


def user_auc_popularity(spark: SparkSession, data_dir: str, split_name: str = "test") -> DataFrame:
    """Per-listener AUC of popularity on held-out rows against every
    catalogue artist the listener never played, with win/tie/pair counts."""
    per_user = _popularity_user_auc(spark, data_dir, [split_name])
    return ev.with_auc(per_user).select("user_id", "n_pos", "n_neg", "wins", "ties", "pairs", "auc")


_PAIR_COUNTS_SQL = """
, pos AS (SELECT s.user_id, s.split, COALESCE(p.share, 0.0) AS score
          FROM split s LEFT JOIN shares p USING (artist_id) WHERE s.split IN ('dev', 'test')),
played AS (SELECT DISTINCT user_id, artist_id FROM clean),
cat AS (SELECT c.artist_id, COALESCE(p.share, 0.0) AS score FROM catalogue c LEFT JOIN shares p USING (artist_id)),
n_cat AS (SELECT COUNT(*) AS n FROM cat),
cat_lvl AS (SELECT score, COUNT(*) AS eq, SUM(COUNT(*)) OVER (ORDER BY score) - COUNT(*) AS lt
            FROM cat GROUP BY score),
mine AS (SELECT pl.user_id, c.score FROM played pl JOIN cat c USING (artist_id)),
per_pos AS (
  SELECT p.user_id, p.split, p.score,
    (SELECT COALESCE(SUM(l.eq), 0) FROM cat_lvl l WHERE l.score < p.score)
      - (SELECT COUNT(*) FROM mine m WHERE m.user_id = p.user_id AND m.score < p.score) AS wins,
    (SELECT COALESCE(SUM(l.eq), 0) FROM cat_lvl l WHERE l.score = p.score)
      - (SELECT COUNT(*) FROM mine m WHERE m.user_id = p.user_id AND m.score = p.score) AS ties
  FROM pos p),
per_user AS (
  SELECT p.user_id, p.split, COUNT(*) AS n_pos,
         (SELECT n FROM n_cat) - (SELECT COUNT(*) FROM mine m WHERE m.user_id = p.user_id) AS n_neg,
         CAST(SUM(wins) AS BIGINT) AS wins, CAST(SUM(ties) AS BIGINT) AS ties
  FROM per_pos p GROUP BY p.user_id, p.split),
users AS (SELECT *, n_pos * n_neg AS pairs FROM per_user WHERE n_pos * n_neg > 0)
"""

USER_AUC_POPULARITY_SQL = _with_cte(_PAIR_COUNTS_SQL + """
SELECT user_id, n_pos, n_neg, wins, ties, pairs, wins / pairs AS auc FROM users WHERE split = 'test'
""")


def _mean_by_split(spark: SparkSession, data_dir: str, mode: str, tie_credit: float) -> DataFrame:
    per_user = _popularity_user_auc(spark, data_dir, HELD_OUT)
    if mode == "all_or_nothing":
        scored = (per_user.where(F.col("wins") > 0)
                  .withColumn("auc", F.expr("wins div pairs").cast("double")))
    else:
        scored = ev.with_auc(per_user, tie_credit)
    means = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n_users"),
                                        F.avg("auc").alias("mean_auc"))
    return (_per_split(spark, means, ["n_users", "mean_auc"])
            .withColumn("n_users", F.coalesce(F.col("n_users"), F.lit(0)).cast("long")))


def mean_auc_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-listener AUC of popularity on dev and test; ties earn nothing."""
    return _mean_by_split(spark, data_dir, "fraction", 0.0)


def mean_auc_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-listener AUC of popularity where a tie earns half a win."""
    return _mean_by_split(spark, data_dir, "fraction", 0.5)


def mean_auc_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with a win score 1 if every pair is won, else 0; listeners
    without a win are left out."""
    return _mean_by_split(spark, data_dir, "all_or_nothing", 0.0)


def _mean_sql(expr: str, where: str = "TRUE") -> str:
    return _with_cte(_PAIR_COUNTS_SQL + f"""
SELECT s.split, COUNT(u.user_id) AS n_users, AVG({expr}) AS mean_auc
FROM (VALUES ('dev'), ('test')) s(split) LEFT JOIN (SELECT * FROM users WHERE {where}) u USING (split)
GROUP BY s.split
""")


MEAN_AUC_POPULARITY_SQL = _mean_sql("u.wins / u.pairs")
MEAN_AUC_TEXTBOOK_SQL = _mean_sql("(u.wins + 0.5 * u.ties) / u.pairs")
MEAN_AUC_ALL_OR_NOTHING_SQL = _mean_sql("CAST(u.wins // u.pairs AS DOUBLE)", "wins > 0")


def popularity_test_sampled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity's mean per-listener AUC on test against one sampled
    unplayed catalogue artist per test row (seed 42, drawn once)."""
    split = splits(spark, data_dir)
    model = _popularity(split)
    test = of_split(split, "test").select("user_id", "artist_id")
    negatives = sample_negatives(_needs(test), catalogue_ids(spark, data_dir),
                                 split.select("user_id", "artist_id"), seed=SEED)
    per_user = ev.model_user_auc(model, test, negatives)
    return ev.mean_auc(per_user).select("n_users", "n_pairs", "mean_auc")


def heldout_report_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's test artists by name with the popularity score."""
    split = splits(spark, data_dir)
    scored = _popularity(split).transform(of_split(split, "test").select("user_id", "artist_id"))
    names = read_artists(spark, data_dir).distinct()
    return scored.join(names, "artist_id").select("user_id", "artist_id", "artist_name", "score")


HELDOUT_REPORT_POPULARITY_SQL = _with_cte("""
SELECT s.user_id, s.artist_id, a.artist_name, COALESCE(p.share, 0.0) AS score
FROM split s LEFT JOIN shares p USING (artist_id)
JOIN (SELECT DISTINCT artist_id, artist_name FROM artists) a USING (artist_id)
WHERE s.split = 'test'
""")
