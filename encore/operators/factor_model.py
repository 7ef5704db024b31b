"""Implicit-feedback matrix factorisation on MLlib ALS, keyed by 64-bit ids.

The model is that of Hu, Koren and Volinsky (2008): preference 1 for every
observed (listener, artist) row, confidence ``1 + alpha * count``. MLlib ALS
accepts only 32-bit ids, and listener or artist ids here are 64-bit, so both
sides are first numbered densely (``encore.operators.indexing``), the model is
fitted on the indexes, and every output is mapped back to the original ids.

A fitted model is two tables of vectors, one of listeners and one of artists, by
their own ids. They can be written and read like any table.

Block counts follow the number of ids (at least 10), so a fixed seed gives the
same factors on a cluster of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from encore.operators.indexing import DenseIndex, dense_index
from encore.operators.top_lists import best_items
from encore.session import checkpointed

IDS_PER_BLOCK = 100_000  # listeners or artists in one block of a fit
INITIAL_PARAMS = {"rank": 10, "max_iter": 5, "reg_param": 0.01, "alpha": 1.0}
UIDX, IIDX = "_uidx", "_iidx"


@dataclass
class FactorModel:
    """Vectors of a fitted model: tables (listener, features) and (artist, features)."""
    users: DataFrame
    items: DataFrame
    params: dict = field(default_factory=dict)

    @property
    def user_col(self) -> str:
        return self.users.columns[0]

    @property
    def item_col(self) -> str:
        return self.items.columns[0]

    def factors(self) -> DataFrame:
        """kind ('user' or 'artist'), id (64-bit), features array<float>."""
        users, items = (side.select(F.lit(kind).alias("kind"), F.col(side.columns[0]).alias("id"), "features")
                        for kind, side in (("user", self.users), ("artist", self.items)))
        return users.unionByName(items)

    @classmethod
    def of_factors(cls, factors: DataFrame, params: dict | None = None, user_col: str = "user_id",
                   item_col: str = "artist_id") -> FactorModel:
        """The model that ``factors`` came from."""
        users, items = (factors.where(F.col("kind") == kind).select(F.col("id").alias(name), "features")
                        for kind, name in (("user", user_col), ("artist", item_col)))
        return cls(users, items, params or {})

    def score(self, pairs: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add the factor dot product as ``prediction_col`` (double); rows the
        model cannot score (unknown listener or artist) are dropped."""
        joined = (pairs.join(self.users.withColumnRenamed("features", "_x"), self.user_col)
                  .join(self.items.withColumnRenamed("features", "_y"), self.item_col))

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x, y = (side.flatten().to_numpy().reshape(batch.num_rows, -1).T for side in batch.columns[-2:])
                    total = np.zeros(batch.num_rows)
                    for own, other in zip(x, y, strict=True):  # added up in one order for all
                        total += own.astype(np.float64) * other
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(total)], names)

        names = [*pairs.columns, prediction_col]
        schema = StructType([*pairs.schema.fields, StructField(prediction_col, DoubleType())])
        return joined.select(*pairs.columns, "_x", "_y").mapInArrow(products, schema)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """``score`` under the name that Spark's own models use."""
        return self.score(pairs, "score")

    def top_items(self, k: int = 10) -> DataFrame:
        """For every training listener, the ``k`` best-scored training artists
        (score descending, ties by smaller artist id)."""
        return best_items(self.users, self.items, k)

    def top_users(self, k: int = 10) -> DataFrame:
        """For every training artist, the ``k`` best-scored training listeners
        (score descending, ties by smaller listener id)."""
        return best_items(self.items, self.users, k)

    def top_users_for_items(self, items: DataFrame, k: int = 10) -> DataFrame:
        """Top ``k`` listeners for the given artists (unknown ones skipped,
        repeats counted once)."""
        chosen = items.select(self.item_col).distinct()
        return best_items(self.items.join(chosen, self.item_col, "left_semi"), self.users, k)

    def top_unseen_items(self, seen: DataFrame, k: int = 10) -> DataFrame:
        """For every training listener, the ``k`` best-scored training artists
        that are not in ``seen`` (user, item) pairs."""
        return best_items(self.users, self.items, k, seen)


def index_model_ids(train: DataFrame, user_col: str = "user_id",
                    item_col: str = "artist_id") -> tuple[DenseIndex, DenseIndex]:
    """Dense 32-bit indexes of the training listeners and artists.

    Fails with a clear message when either side has more ids than 32 bits
    can number. The small index tables are written, since every fit joins them
    before and after.
    """
    users = dense_index(train, user_col, idx_col=UIDX, what="listeners")
    items = dense_index(train, item_col, idx_col=IIDX, what="artists")
    return tuple(DenseIndex(checkpointed(side.table), side.count) for side in (users, items))


def indexed_rows(train: DataFrame, indexes: tuple[DenseIndex, DenseIndex], user_col: str = "user_id",
                 item_col: str = "artist_id", rating_col: str = "scrobbles") -> DataFrame:
    """``train`` as the rows that MLlib reads: both indexes and the count."""
    return (train.join(indexes[0].table, user_col).join(indexes[1].table, item_col)
            .select(UIDX, IIDX, F.col(rating_col).cast("float").alias("_r")))


def blocks_for(n_ids: int) -> int:
    """Blocks of a factor model with this many listeners or artists."""
    return max(10, -(-n_ids // IDS_PER_BLOCK))


def fit_factor_model(train: DataFrame, rank: int = 10, max_iter: int = 5,
                     reg_param: float = 0.01, alpha: float = 1.0, seed: int = 42,
                     user_col: str = "user_id", item_col: str = "artist_id",
                     rating_col: str = "scrobbles", num_blocks: int | None = None,
                     indexes: tuple[DenseIndex, DenseIndex] | None = None,
                     indexed: DataFrame | None = None) -> FactorModel:
    """Fit implicit ALS on ``train`` (user, item, count) rows.

    ``indexes`` lets several fits on the same training set share one pair
    of id maps (as a grid search does), and ``indexed`` their ``indexed_rows``.
    ``num_blocks`` (listener and artist
    blocks, so the tasks of each iteration) follows the number of ids. The
    blocks decide the random start, so the same rows and seed give the same
    factors on a cluster of any size.
    """
    rows = train.select(user_col, item_col, rating_col)
    if indexes is None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    users, items = indexes or index_model_ids(rows, user_col, item_col)
    num_blocks = num_blocks or blocks_for(max(users.count, items.count))
    data = indexed if indexed is not None else indexed_rows(rows, (users, items), user_col, item_col, rating_col)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha,
              implicitPrefs=True, coldStartStrategy="drop", seed=seed,
              userCol=UIDX, itemCol=IIDX, ratingCol="_r",
              numUserBlocks=num_blocks, numItemBlocks=num_blocks)
    try:
        model = als.fit(data)
    finally:
        if indexes is None:
            rows.unpersist()
    params = {"rank": rank, "max_iter": max_iter, "reg_param": reg_param, "alpha": alpha,
              "seed": seed, "num_blocks": num_blocks}
    own = [checkpointed(factors.withColumnRenamed("id", idx).join(side.table, idx).select(col, "features"))
           for factors, side, idx, col in ((model.userFactors, users, UIDX, user_col), (model.itemFactors, items, IIDX, item_col))]
    return FactorModel(*own, params)
