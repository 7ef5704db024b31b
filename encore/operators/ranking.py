"""Global top-k with a rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` (a total order), with their
    1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k: each partition keeps its best
    ``k`` rows and one task merges those, so the table is never sorted as a
    whole. The rank window then runs over at most ``k`` rows.
    """
    return (df.orderBy(*order).limit(k)
            .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")))
