"""The popularity baseline: each artist's share of all training plays.

Every listener gets the same scores: an artist's summed training count over
the total. Artists without training rows score 0.0 and no row is dropped, so
the baseline can score anything the factor model cannot.

``Popularity`` and ``PopularityModel`` are Spark ML ``Estimator``/``Model``
classes, so they slot into the same evaluation code as the factor model.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasPredictionCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.factor_model import FactorModel
from encore.operators.ranking import top_k


class _PopularityParams(HasPredictionCol):
    itemCol = Param(Params._dummy(), "itemCol", "item id column", TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "play count column", TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(itemCol="artist_id", ratingCol="scrobbles", predictionCol="score")


class Popularity(Estimator, _PopularityParams):
    """Fit the baseline from training rows (item, count)."""

    @keyword_only
    def __init__(self, *, itemCol: str = "artist_id", ratingCol: str = "scrobbles",
                 predictionCol: str = "score"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopularityModel":
        item, rating = self.getOrDefault(self.itemCol), self.getOrDefault(self.ratingCol)
        per_item = dataset.groupBy(item).agg(F.sum(rating).alias("_plays"))
        # The total is one number; collecting it keeps the share a plain
        # division instead of a join against a one-row table.
        total = dataset.agg(F.sum(rating).alias("t")).collect()[0]["t"] or 0
        shares = per_item.select(
            F.col(item), (F.col("_plays").cast("double") / F.lit(float(total))).alias("share"))
        model = PopularityModel(shares, total)
        model._set(itemCol=item, ratingCol=rating,
                   predictionCol=self.getOrDefault(self.predictionCol))
        return model


class PopularityModel(Model, _PopularityParams):
    """Scores rows by their item's share; unknown items score 0.0."""

    def __init__(self, shares: DataFrame | None = None, total: int = 0):
        super().__init__()
        self.shares = shares
        self.total = total

    def _transform(self, dataset: DataFrame) -> DataFrame:
        item = self.getOrDefault(self.itemCol)
        pred = self.getOrDefault(self.predictionCol)
        return (dataset.join(self.shares, item, "left")
                .withColumn(pred, F.coalesce(F.col("share"), F.lit(0.0)))
                .drop("share")
                .select(*dataset.columns, pred))

    def as_factors(self, users: DataFrame) -> FactorModel:
        """The same scores as products of vectors with one component, for ``users``
        and the artists seen in training."""
        return FactorModel(users.withColumn("features", F.array(F.lit(1.0))),
                           self.shares.select(self.getOrDefault(self.itemCol), F.array("share").alias("features")))

    def top(self, k: int = 10) -> DataFrame:
        """The ``k`` largest shares, ties by smaller id, with rank 1..k.

        Planned as a top-k (each partition keeps its best ``k``)."""
        item = self.getOrDefault(self.itemCol)
        order = [F.col("share").desc(), F.col(item).asc()]
        return top_k(self.shares, order, k).select("rank", item, "share")
