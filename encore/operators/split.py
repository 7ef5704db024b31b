"""Per-listener train/dev/test split that keeps every listener in train.

Each listener's rows are ordered by a seeded hash of (seed, listener, artist),
then artist and count, so the split is the same on any partitioning and
rerun. For a listener with ``n`` rows:

- ``n <= 4``: all rows are train;
- otherwise train takes ``floor(9n/10)`` rows and ``r = n - train`` remain;
- ``r <= 2``: the rest are dev; otherwise ``floor(r/2)`` are dev and the rest test.

So dev rows start at ``n = 5`` and test rows at ``n = 21``.

One window pass partitioned by listener computes both the row number and the
history size; a listener with an outsized history is ranked in parallel
ranges instead (``encore.operators.indexing.rank_within_groups``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import hex_prefix_to_long, seeded_md5
from encore.operators.indexing import rank_within_groups

SPLITS = ("train", "dev", "test")


def split_per_user(interactions: DataFrame, seed: int = 42, user_col: str = "user_id",
                   item_col: str = "artist_id", weight_col: str = "scrobbles",
                   split_col: str = "split") -> DataFrame:
    """Add ``split_col`` ('train', 'dev' or 'test') to every interaction row."""
    hashed = interactions.withColumn("_h", seeded_md5(seed, F.col(user_col), F.col(item_col)))
    ranked = rank_within_groups(hashed, user_col, [F.col("_h"), F.col(item_col), F.col(weight_col)],
                                sort_value=hex_prefix_to_long(F.col("_h")))
    n = F.col("_n")
    t = F.when(n <= 4, n).otherwise(F.expr("(9 * _n) div 10"))
    r = n - t
    split = (F.when(F.col("_rn") <= t, F.lit("train"))
             .when((r <= 2) | (F.col("_rn") <= t + F.floor(r / 2)), F.lit("dev"))
             .otherwise(F.lit("test")))
    return ranked.withColumn(split_col, split).drop("_rn", "_n", "_h")


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, listeners, artists and total plays in each split."""
    return (split.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.countDistinct("artist_id").alias("n_artists"),
                 F.sum("scrobbles").cast("long").alias("total_scrobbles")))


def history_size_buckets(interactions: DataFrame) -> DataFrame:
    """Listeners and rows per history-size class, which decides the split:
    '1-4' (train only), '5-20' (train and dev), '21+' (train, dev and test)."""
    sizes = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    bucket = (F.when(F.col("n") <= 4, "1-4").when(F.col("n") <= 20, "5-20").otherwise("21+"))
    return (sizes.withColumn("bucket", bucket).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").cast("long").alias("n_rows")))


def scorable(held_out: DataFrame, train: DataFrame, user_col: str = "user_id",
             item_col: str = "artist_id") -> DataFrame:
    """Held-out rows whose listener and artist both occur in train.

    Two semi-joins against the distinct train keys; Spark broadcasts the
    key sets when their measured size allows and shuffles otherwise.
    """
    users = train.select(user_col).distinct()
    items = train.select(item_col).distinct()
    return held_out.join(users, user_col, "left_semi").join(items, item_col, "left_semi")
