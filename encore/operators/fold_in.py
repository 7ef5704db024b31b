"""New listener vectors for a fitted factor model, whose artist vectors stay.

With fixed artist vectors, the vector that fits a listener's counts best solves
one small linear system. Its terms are sums over the listener's rows, so Spark
adds them up before it shuffles, however many rows a listener has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from encore.operators.factor_model import FactorModel

# Workers get the functions of this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _solver(gram: np.ndarray, reg_param: float, user_col: str):
    rank = len(gram)
    upper = np.triu_indices(rank)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]])
            left = np.zeros((len(terms), rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = terms[:, 1 + rank:]
            left += gram + reg_param * terms[:, :1, None] * np.eye(rank)
            found = np.linalg.solve(left, terms[:, 1:1 + rank, None])[..., 0].astype(np.float32)
            features = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * rank, found.ravel())
            yield pa.record_batch([batch.column(0), features], [user_col, "features"])

    return solve


def fold_in(model: FactorModel, counts: DataFrame, rating_col: str = "scrobbles", reg_param: float = 0.01,
            alpha: float = 1.0) -> FactorModel:
    """``model`` with a new vector for every listener in ``counts``.

    ``counts`` has one row for a listener and artist. Rows of artists without a
    vector are left out; listeners without any other row get no vector.
    ``reg_param`` and ``alpha`` are those that the model was fitted with.
    """
    rank = model.items.select(F.max(F.size("features"))).first()[0] or 0
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    gram = np.zeros((rank, rank))
    for (i, j), total in zip(upper, model.items.agg(*[F.sum(y[i] * y[j]) for i, j in upper] or [F.lit(0)]).first(), strict=False):
        gram[i, j] = gram[j, i] = total
    weight = F.col(rating_col) * F.lit(float(alpha))
    terms = (counts.join(model.items, model.item_col).groupBy(model.user_col).agg(
        F.count("*").alias("n"), *[F.sum((1 + weight) * x).alias(f"b{i}") for i, x in enumerate(y)],
        *[F.sum(weight * y[i] * y[j]).alias(f"a{i}_{j}") for i, j in upper]))
    schema = StructType([counts.schema[model.user_col], StructField("features", ArrayType(FloatType()))])
    users = terms.mapInArrow(_solver(gram, reg_param, model.user_col), schema)
    return FactorModel(users, model.items, model.params)
