"""Ranking and regression metrics for recommenders, without pair blow-up.

Per-listener AUC compares every held-out (positive) row with every negative
artist. Materialising those pairs costs ``n_pos * n_neg`` per listener; here
both sides are instead counted per (listener, score) and a running sum of
negatives gives, for each positive, how many negatives score below it:

- wins  = sum over positives of the negatives scoring strictly lower,
- ties  = sum over positives of the negatives scoring equal,
- pairs = n_pos * n_neg.

``full_catalogue_auc`` goes further for models that give every listener the
same item scores (the popularity baseline): negatives are "the catalogue
minus the listener's own artists", so it counts the catalogue once, globally,
and subtracts the listener's own played artists, never listing negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.indexing import running_total, running_total_within_groups
from encore.session import checkpointed


def _usable(score: str):
    return F.col(score).isNotNull() & ~F.isnan(F.col(score))


def sampled_user_auc(positives: DataFrame, negatives: DataFrame, score: str = "score",
                     user_col: str = "user_id", at_most: int | None = None) -> DataFrame:
    """Per-listener wins, ties and pairs of positives against given negatives.

    ``positives`` and ``negatives`` hold (user, score) rows, together ``at_most``
    so many if that is known; repeats count.
    Returns one row per listener with at least one pair: n_pos, n_neg, wins,
    ties, pairs. NaN and null scores are dropped first.
    """
    def side(rows: DataFrame, p: int) -> DataFrame:
        return rows.where(_usable(score)).select(
            user_col, F.col(score).cast("double").alias("_s"),
            F.lit(p).alias("_p"), F.lit(1 - p).alias("_q"))

    both = side(positives, 1).unionByName(side(negatives, 0))
    per_score = both.groupBy(user_col, "_s").agg(F.sum("_p").alias("_p"), F.sum("_q").alias("_q"))
    counted = running_total_within_groups(per_score, user_col, "_s", "_q", out_col="_below", at_most=at_most)
    return (counted.groupBy(user_col)
            .agg(F.sum("_p").cast("long").alias("n_pos"),
                 F.sum("_q").cast("long").alias("n_neg"),
                 F.sum(F.col("_p") * F.col("_below")).cast("long").alias("wins"),
                 F.sum(F.col("_p") * F.col("_q")).cast("long").alias("ties"))
            .withColumn("pairs", F.col("n_pos") * F.col("n_neg"))
            .where(F.col("pairs") > 0))


def model_user_auc(model, positives: DataFrame, negatives: DataFrame,
                   user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """Per-listener AUC of any model against given negatives.

    ``model.transform`` adds ``score`` to (listener, artist) rows. Rows that it
    drops because it cannot score them count on neither side. Both sides are scored
    together and kept, since ranking reads them more than once.
    """
    pairs = reduce(DataFrame.unionByName, [rows.select(user_col, item_col, F.lit(positive).alias("_positive"))
                                           for rows, positive in ((positives, True), (negatives, False))])
    scored = checkpointed(model.transform(pairs).select(user_col, "_positive", "score"))
    return sampled_user_auc(scored.where("_positive"), scored.where("not _positive"), user_col=user_col,
                            at_most=scored.count())


def full_catalogue_auc(positives: DataFrame, item_scores: DataFrame, catalogue: DataFrame,
                       played: DataFrame, score: str = "score", user_col: str = "user_id",
                       item_col: str = "artist_id", by: list[str] | None = None) -> DataFrame:
    """Per-listener AUC of a listener-independent scorer against every
    catalogue item the listener never played.

    ``positives``: (user, item, score) held-out rows, repeats counted, plus
    any ``by`` columns (say, the split) that evaluate separately in one pass.
    ``item_scores``: (item, score) for every catalogue item (missing = 0.0).
    ``catalogue``: item ids (repeats allowed). ``played``: (user, item) of
    everything the listener played, in any split.

    For a positive scoring ``s``: wins = catalogue items scoring below ``s``
    minus the listener's played catalogue items scoring below ``s``; ties
    likewise with equality. Work is one pass over the catalogue plus one
    pass over each listener's own history.
    """
    keys = (by or []) + [user_col]
    cat = (catalogue.select(item_col).distinct()
           .join(item_scores.select(item_col, F.col(score).alias("_s")), item_col, "left")
           .withColumn("_s", F.coalesce(F.col("_s").cast("double"), F.lit(0.0))))
    n_cat = cat.count()
    pos = positives.select(*keys, F.col(score).cast("double").alias("_s"))
    # Distinct score values seen on either side, with the catalogue's count
    # at each; a running total over them gives "catalogue items below s".
    levels = (cat.groupBy("_s").agg(F.count(F.lit(1)).alias("_eq"))
              .unionByName(pos.select("_s").distinct().withColumn("_eq", F.lit(0).cast("long")))
              .groupBy("_s").agg(F.sum("_eq").alias("_eq")))
    levels = running_total(levels, "_s", "_eq", out_col="_lt")
    # The listener's own played catalogue items, once per evaluated group.
    mine = (played.select(user_col, item_col).distinct()
            .join(cat, item_col)
            .join(pos.select(*keys).distinct(), user_col)
            .select(*keys, "_s", F.lit(0).alias("_p"), F.lit(1).alias("_q")))
    both = (pos.select(*keys, "_s", F.lit(1).alias("_p"), F.lit(0).alias("_q"))
            .unionByName(mine)
            .withColumn("_g", F.struct(*keys))
            .groupBy("_g", "_s").agg(F.sum("_p").alias("_p"), F.sum("_q").alias("_q")))
    counted = (running_total_within_groups(both, "_g", "_s", "_q", out_col="_mine_lt")
               .join(levels, "_s"))
    per_user = (counted.groupBy("_g")
                .agg(F.sum("_p").cast("long").alias("n_pos"),
                     F.sum("_q").cast("long").alias("_n_mine"),
                     F.sum(F.col("_p") * (F.col("_lt") - F.col("_mine_lt")))
                     .cast("long").alias("wins"),
                     F.sum(F.col("_p") * (F.col("_eq") - F.col("_q"))).cast("long").alias("ties")))
    return (per_user.where(F.col("n_pos") > 0)
            .withColumn("n_neg", F.lit(n_cat) - F.col("_n_mine"))
            .withColumn("pairs", F.col("n_pos") * F.col("n_neg"))
            .where(F.col("pairs") > 0)
            .select(*[F.col(f"_g.{k}").alias(k) for k in keys],
                    "n_pos", "n_neg", "wins", "ties", "pairs"))


def with_auc(per_user: DataFrame, tie_credit: float = 0.0) -> DataFrame:
    """Add ``auc`` = (wins + tie_credit * ties) / pairs."""
    return per_user.withColumn(
        "auc", (F.col("wins") + F.lit(tie_credit) * F.col("ties")) / F.col("pairs"))


def mean_auc(per_user: DataFrame, mode: str = "fraction", tie_credit: float = 0.0) -> DataFrame:
    """One row: n_users and mean_auc (null when no user) over ``per_user``.

    ``mode='fraction'``: every listener with pairs counts, auc = (wins +
    tie_credit * ties) / pairs. ``mode='all_or_nothing'``: listeners without
    a win drop out and the rest score 1 only if every pair is won.
    """
    if mode == "all_or_nothing":
        scored = (per_user.where(F.col("wins") > 0)
                  .withColumn("auc", F.expr("wins div pairs").cast("double")))
    elif mode == "fraction":
        scored = with_auc(per_user, tie_credit)
    else:
        raise ValueError(f"unknown AUC mode {mode!r}")
    return scored.agg(F.count(F.lit(1)).alias("n_users"),
                      F.sum("pairs").cast("long").alias("n_pairs"),
                      F.avg("auc").alias("mean_auc"))


def normalised_label(rows: DataFrame, by: list[str], weight_col: str = "scrobbles",
                     label_col: str = "label", max_weight: int | None = None) -> DataFrame:
    """Add ``label`` = count / (largest count in the same ``by`` group) as float.

    The maximum is a grouped aggregate joined back on the group key; with
    few groups (splits) adaptive execution broadcasts it by measured size.
    ``max_weight`` divides by one fixed maximum instead (for example the
    largest count of all data), so labels of different splits compare.
    """
    if max_weight is not None:
        return rows.withColumn(label_col, (F.col(weight_col) / F.lit(max_weight)).cast("float"))
    maxima = rows.groupBy(*by).agg(F.max(weight_col).alias("_max"))
    return (rows.join(maxima, by)
            .withColumn(label_col, (F.col(weight_col) / F.col("_max")).cast("float"))
            .drop("_max"))


def rmse(scored: DataFrame, by: list[str], prediction: str = "prediction",
         label: str = "label") -> DataFrame:
    """Per group: n_rows and the root mean squared error (null on no rows)."""
    err = F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.sqrt(F.avg(err)).alias("rmse"))
