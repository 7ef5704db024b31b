"""Artists with overlapping audiences.

Two artists' common listeners are counted from listeners' own artists. A listener
with n artists gives n * n pairs, so these are not moved one by one: each of the
listener's artists gets one row with the others as a list of short numbers. Long
histories are dealt out: artists are put into blocks, and each artist meets each
block in a row of its own. The audience of a very popular artist is counted in
slices.

Artists are numbered from the largest audience to the smallest, so a number also
tells the size of the audience.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.indexing import dense_index
from encore.session import checkpointed

BLOCK = 256  # artists of one listener that are paired in one row, about
PAIRS = 4_000_000  # pairs counted at a time, about
AUDIENCE = 50_000  # listeners of one artist in a slice, about

# Workers get the functions of this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _similarity(shared, n, other_n):
    return shared / (n + other_n - shared)


def _count_shared(rows: pa.Table, k: int, first: np.ndarray, sizes: np.ndarray, audience: int) -> pa.Table:
    """Common listeners by pair; only the ``k`` best of artists that are in one slice."""
    others = rows["others"].combine_chunks()
    place = np.repeat(rows["place"].to_numpy().astype(np.int64), others.value_lengths().to_numpy())
    other = others.flatten().to_numpy()
    pairs, shared = np.unique((place << 32 | other)[place != other], return_counts=True)
    place, other = pairs >> 32, pairs & 0xFFFFFFFF
    n, other_n = (sizes[np.searchsorted(first, side, "right") - 1] for side in (place, other))
    order = np.lexsort((other, -shared, -_similarity(shared, n, other_n), place))
    place, other, shared = place[order], other[order], shared[order]
    kept = (np.arange(len(place)) - np.searchsorted(place, place) < k) | (n[order] > audience)
    return pa.table({"place": place[kept].astype(np.int32), "other": other[kept].astype(np.int32), "shared_listeners": shared[kept]})


def similar_items(plays: DataFrame, k: int = 10, user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """For every item, the ``k`` others whose users overlap most with its own.

    ``plays`` has distinct (user, item) pairs. Returns item, ``rank`` from 1,
    ``similar_id``, ``shared_listeners`` and ``similarity`` (common users over
    users of either). Ties go to more common users, then to the smaller id. Items
    that share no user with another have no row.
    """
    by_size = plays.groupBy(item_col).agg((-F.count("*")).alias("fewer")).select(F.struct("fewer", item_col).alias("by"))
    index = dense_index(by_size, "by", idx_col="place", sort_value=F.col("by.fewer"), what=item_col)
    placed = checkpointed(index.table.select(F.col(f"by.{item_col}").alias(item_col), (-F.col("by.fewer")).alias("n"), "place"))
    # One row for each different size, of which n plays have at most the root of 2n.
    steps = placed.groupBy("n").agg(F.min("place").alias("first")).orderBy("first").collect()
    first, sizes = (np.array([row[name] for row in steps], np.int64) for name in ("first", "n"))

    histories = plays.groupBy(user_col).agg(F.count("*").alias("n_items")).where("n_items > 1")
    n_pairs = histories.agg(F.sum(F.col("n_items").cast("double") * F.col("n_items"))).first()[0] or 0
    rows = (plays.join(placed, item_col).join(histories, user_col)
            .select(user_col, "place", F.ceil(F.col("n_items") / BLOCK).alias("blocks"), F.ceil(F.col("n") / AUDIENCE).alias("slices")))
    dealt = (rows.groupBy(user_col, F.pmod(F.hash("place"), "blocks").alias("block"))
             .agg(F.collect_list("place").alias("others")))
    slice_ = F.pmod(F.xxhash64(user_col), "slices")
    lists = (rows.withColumn("part", F.pmod(F.xxhash64("place", slice_), F.lit(1 + int(n_pairs // PAIRS))).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .join(dealt, [user_col, "block"]).select("part", "place", "others"))
    audience = AUDIENCE

    def count(part: pa.Table) -> pa.Table:
        return _count_shared(part, k, first, sizes, audience)

    pairs = (lists.groupBy("part").applyInArrow(count, "place int, other int, shared_listeners long")
             .groupBy("place", "other").agg(F.sum("shared_listeners").alias("shared_listeners")))
    other = placed.select(F.col(item_col).alias("similar_id"), F.col("n").alias("other_n"), F.col("place").alias("other"))
    scored = (pairs.join(placed, "place").join(other, "other")
              .withColumn("similarity", _similarity(F.col("shared_listeners"), F.col("n"), F.col("other_n"))))
    order = Window.partitionBy(item_col).orderBy(F.desc("similarity"), F.desc("shared_listeners"), "similar_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(item_col, "rank", "similar_id", "shared_listeners", "similarity"))
