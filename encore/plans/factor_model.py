"""Reports of the implicit-feedback factor model: factors, scores, top-k lists,
metrics, tuning and the final comparison with the popularity baseline.

The initial model is fitted on the training split with rank 10, 5
iterations, regularisation 0.01, alpha 1 and seed 42.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import evaluation as ev
from encore.operators.bootstrap import mean_intervals
from encore.operators.factor_model import INITIAL_PARAMS, FactorModel, fit_factor_model
from encore.operators.list_quality import list_quality, list_summary
from encore.operators.popularity import Popularity
from encore.operators.sampling import artist_subset, sample_negatives
from encore.operators.split import scorable
from encore.operators.top_lists import best_items
from encore.operators.tuning import summary_row
from encore.plans.common import SEED, catalogue_ids, clean, of_split, splits
from encore.plans.recommender import tuned_run, written_model
from encore.session import checkpointed, new_work_dir
from encore.sources.tables import read_artists

HELD_OUT = ("dev", "test")
LIST_LENGTH = 10


def initial_model(split: DataFrame, **overrides) -> FactorModel:
    params = {**INITIAL_PARAMS, **overrides}
    return fit_factor_model(of_split(split, "train"), seed=SEED, **params)


def als_fit_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener and artist factor vectors of the initial model (64-bit ids)."""
    return initial_model(splits(spark, data_dir)).factors()


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev and test rows scored by factor dot product; cold rows dropped."""
    split = splits(spark, data_dir)
    model = initial_model(split)
    return model.score(split.where(F.col("split").isin(*HELD_OUT)), "prediction").select(
        "user_id", "artist_id", "scrobbles", "split", "prediction")


def als_top_artists_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listener the ten best-scored artists, with names and
    ratings rounded to three places (half to even)."""
    model = initial_model(splits(spark, data_dir))
    names = read_artists(spark, data_dir).distinct()
    return (model.top_items(10).join(names, "artist_id")
            .select("user_id", "rank", "artist_id", "artist_name",
                    F.bround(F.col("score").cast("double"), 3).alias("rating")))


def als_top_users_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist the ten best-scored listeners, with the artist's name."""
    model = initial_model(splits(spark, data_dir))
    names = read_artists(spark, data_dir).distinct()
    return (model.top_users(10).join(names, "artist_id")
            .select("artist_id", "artist_name", "rank", "user_id",
                    F.col("score").cast("float").alias("rating")))


def als_top_users_for_artist_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scored listeners for three seeded-hash-picked artists."""
    interactions = clean(spark, data_dir)
    model = initial_model(splits(spark, data_dir))
    chosen = artist_subset(interactions, k=3, seed=SEED)
    return (model.top_users_for_items(chosen, 10)
            .select("artist_id", "rank", "user_id", F.col("score").cast("float").alias("rating")))


def als_top_artists_exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listener the ten best-scored artists they never played."""
    split = splits(spark, data_dir)
    model = initial_model(split)
    return (model.top_unseen_items(split.select("user_id", "artist_id"), 10)
            .select("user_id", "rank", "artist_id", F.col("score").cast("float").alias("score")))


def shared_negatives(spark: SparkSession, data_dir: str, split: DataFrame,
                     split_name: str) -> DataFrame:
    """One negative set per evaluated split: for each listener, as many
    unplayed catalogue artists as the model can score positives, seed 42."""
    scored = scorable(of_split(split, split_name), of_split(split, "train"))
    need = scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    return sample_negatives(need, catalogue_ids(spark, data_dir),
                            split.select("user_id", "artist_id"), seed=SEED)


def als_dev_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-listener dev AUC of the initial model against sampled
    unplayed artists."""
    split = splits(spark, data_dir)
    model = initial_model(split)
    negatives = shared_negatives(spark, data_dir, split, "dev")
    return summary_row(ev.model_user_auc(model, of_split(split, "dev"), negatives))


def _factor_rmse(model: FactorModel, split: DataFrame, split_name: str) -> DataFrame:
    labelled = ev.normalised_label(of_split(split, split_name), ["split"])
    scored = model.score(labelled, "prediction")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label").cast("double"), 2)))
                      .alias("rmse"))


def als_dev_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the initial model's scores against max-normalised dev counts."""
    split = splits(spark, data_dir)
    return _factor_rmse(initial_model(split), split, "dev")


def als_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The 16-point grid plus the initial model, scored by dev AUC. The chosen
    model is kept for the reports on test."""
    return spark.read.parquet(f"{tuned_run(spark, data_dir, grid)}/grid")


def model_comparison_on_test(spark: SparkSession, data_dir: str,
                             grid: dict | None = None) -> DataFrame:
    """Test AUC and RMSE of the tuned model next to popularity's test AUC,
    both AUCs against one shared negative set."""
    metrics = spark.read.parquet(f"{tuned_run(spark, data_dir, grid)}/metrics")
    return metrics.select("model", "metric", "n", "value")


def als_heldout_report(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Each listener's test artists by name, scored by the tuned model."""
    report = spark.read.parquet(f"{tuned_run(spark, data_dir, grid)}/heldout_report")
    return report.select("user_id", "artist_id", "artist_name", "score")


def _judged_lists(spark: SparkSession, run: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What listeners have in test only, and every model's written lists for them."""
    split = spark.read.parquet(f"{run}/splits").select("user_id", "artist_id", "scrobbles", "split")
    known = split.where("split <> 'test'").select("user_id", "artist_id")
    wanted = checkpointed(of_split(split, "test").select("user_id", "artist_id").distinct()
                          .join(known, ["user_id", "artist_id"], "left_anti"))
    judged = wanted.select("user_id").distinct()
    models = {"popularity": Popularity().fit(of_split(split, "train")).as_factors(judged),
              "initial": written_model(spark, run, "factors"), "tuned": written_model(spark, run, "chosen_factors")}
    folder = new_work_dir(spark, "top-ten-lists")

    def write(name: str) -> None:
        model = models[name]
        best_items(model.users.join(judged, "user_id", "left_semi"), model.items, LIST_LENGTH,
                   known).write.parquet(f"{folder}/{name}")

    # Lists take many short jobs one after the other, so the models' run side by side.
    with ThreadPool(len(models)) as pool:
        pool.map(inheritable_thread_target(spark)(write), models, chunksize=1)
    return wanted, {name: spark.read.parquet(f"{folder}/{name}") for name in models}


def top_ten_quality(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Precision, recall, NDCG and number of artists of every model's ten-artist
    lists, judged by the artists that listeners have in test only. The lists are
    written."""
    wanted, lists = _judged_lists(spark, tuned_run(spark, data_dir, grid))
    return reduce(DataFrame.union, [list_summary(table, wanted, LIST_LENGTH).select(F.lit(name).alias("model"), "*")
                                    for name, table in lists.items()])


def model_gap_confidence(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Mean gap between every two models in AUC, recall and NDCG on test, with
    its 95 % interval for listeners drawn anew."""
    run = tuned_run(spark, data_dir, grid)
    wanted, lists = _judged_lists(spark, run)
    splits_, negatives = spark.read.parquet(f"{run}/splits"), spark.read.parquet(f"{run}/negatives_test")
    scorers = {"popularity": Popularity().fit(of_split(splits_, "train")),
               "initial": written_model(spark, run, "factors"), "tuned": written_model(spark, run, "chosen_factors")}
    values = []
    for name, model in scorers.items():
        auc = ev.with_auc(ev.model_user_auc(model, of_split(splits_, "test"), negatives))
        quality = list_quality(lists[name], wanted, LIST_LENGTH)
        values += [table.select("user_id", F.lit(metric).alias("metric"), F.lit(name).alias("model"), F.col(metric).alias("value"))
                   for table, metric in ((auc, "auc"), (quality, "recall"), (quality, "ndcg"))]
    pairs = list(combinations(scorers, 2))
    gaps = checkpointed(
        reduce(DataFrame.union, values).groupBy("user_id", "metric").pivot("model", list(scorers)).agg(F.first("value"))
        .select("user_id", "metric", F.explode(F.array(*[
            F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), (F.col(b) - F.col(a)).alias("gap"))
            for a, b in pairs])).alias("pair")).select("user_id", "metric", "pair.*").where("gap is not null"))
    by = ["metric", "model_a", "model_b"]
    every = spark.createDataFrame([(metric, *pair) for metric in ("auc", "recall", "ndcg") for pair in pairs], by)
    return every.join(mean_intervals(gaps, by, "gap", "user_id"), by, "left").select(
        *by, F.coalesce("n", F.lit(0)).alias("n_users"), F.col("mean").alias("gap"), "low", "high")
