"""The best items for every key when scores are dot products of two vectors.

A score is at most the product of the two vectors' lengths. Items are therefore
numbered from the longest vector to the shortest and cut into blocks, and rounds
of ever more blocks are scored. A key takes part in a round only if the longest
vector not yet scored could still reach its list, and takes from a block only
items that reach the last place of the list it has. Lists are exact: scores in
single precision choose with a margin, and what they choose is scored again.

Blocks of items meet slices of keys in tasks of bounded size, and a task returns
at most k items for a key, so the matrix of all scores is never held anywhere.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from encore.operators.indexing import dense_index
from encore.session import checkpointed

BLOCK = 8192  # items of a block
SLICE = 16_384  # keys of a slice
AT_ONCE = 256  # keys whose scores against a block are held at a time
MORE = 4  # each round scores this many times as many blocks as the one before
ROUNDING = 1e-9  # relative; sums of products may differ by so much with their order

# Workers get the functions of this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(features: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in features.chunks])
    return flat.to_numpy().astype(np.float64).reshape(len(features), -1)


def _best_of_block(keys: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items of a block for each key that reach its ``last`` score, without its ``seen`` places."""
    ids = keys.column_names[0], items.column_names[0]
    items = items.sort_by(ids[1])
    vectors, places = _rows(items["features"]), items["place"].to_numpy()
    column = np.empty(BLOCK, np.int64)
    column[places % BLOCK] = np.arange(len(places))
    longest = np.sqrt((vectors ** 2).sum(axis=1).max()) or 1.0
    scaled = np.ascontiguousarray((vectors / longest).T, np.float32)
    margin = 2 * (vectors.shape[1] + 8) * np.finfo(np.float32).eps
    found = []
    for start in range(0, keys.num_rows, AT_ONCE):
        part = keys.slice(start, AT_ONCE)
        own = _rows(part["features"])
        length = np.sqrt((own ** 2).sum(axis=1, keepdims=True))
        length[length == 0] = 1
        scores = (own / length).astype(np.float32) @ scaled
        seen = part["seen"].to_pylist()
        row = np.repeat(np.arange(len(seen)), [len(s or ()) for s in seen])
        scores[row, column[np.array([p % BLOCK for s in seen for p in s or ()], np.int64)]] = -np.inf
        least = part["last"].to_numpy().astype(np.float64) / (length[:, 0] * longest)
        new = np.isnan(least)
        if new.any():
            least[new] = np.partition(scores[new], -k, axis=1)[:, -k] if k < len(vectors) else -np.inf
        row, item = np.nonzero(scores >= (least - margin).astype(np.float32)[:, None])
        unseen = scores[row, item] > -np.inf
        row, item = row[unseen], item[unseen]
        # Added up in one order for all, so that equal vectors score the same.
        score = np.zeros(len(row))
        for axis in range(vectors.shape[1]):
            score += own[row, axis] * vectors[item, axis]
        order = np.lexsort((item, -score, row))
        row, item, score = row[order], item[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pa.table({ids[0]: part[ids[0]].take(pa.array(row[kept])), ids[1]: items[ids[1]].take(pa.array(item[kept])),
                               "score": score[kept]}))
    return pa.concat_tables(found)


def _length(features: str = "features"):
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def best_items(keys: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None) -> DataFrame:
    """For every key, the ``k`` items with the highest scores, without ``seen`` ones.

    ``keys`` and ``items`` have an id, named differently, and ``features``, arrays
    of numbers of one length; ids do not repeat. ``seen`` has both ids. Returns
    key, ``rank`` from 1, item and ``score``; ties go to the smaller item id.
    """
    key, item = ([name for name in side.columns if name != "features"][0] for side in (keys, items))
    index = dense_index(items.select(F.struct((-_length()).alias("shortness"), item).alias("by")), "by",
                        idx_col="place", sort_value=F.col("by.shortness"), what=item)
    placed = checkpointed(index.table.select(F.col(f"by.{item}").alias(item), (-F.col("by.shortness")).alias("length"), "place")
                          .join(items, item).withColumn("block", F.floor(F.col("place") / BLOCK)))
    longest = dict(placed.where(F.col("place") % BLOCK == 0).select("block", "length").collect())
    lengths = F.lit([longest[block] for block in sorted(longest)])
    pending = keys.select(key, "features", F.lit(None).cast("double").alias("last"))
    if not longest:
        return keys.select(key, F.lit(0).alias("rank"), F.lit(None).cast(items.schema[item].dataType).alias(item),
                           F.lit(0.0).alias("score")).where(F.lit(False))
    n_slices = -(-keys.count() // SLICE) or 1
    seen_places = None if seen is None else checkpointed(
        seen.select(key, item).distinct().join(placed.select(item, "place", "block"), item)
        .groupBy(key, "block").agg(F.collect_list("place").alias("seen")))
    schema = StructType([keys.schema[key], items.schema[item], StructField("score", DoubleType())])
    best, first, n_blocks = None, 0, 1
    while True:
        blocks = list(range(first, min(first + n_blocks, len(longest))))
        asked = (pending.withColumn("length", _length())
                 .withColumn("block", F.explode(F.lit(blocks).cast("array<bigint>")))
                 .where(F.col("last").isNull() | (F.col("last") <= F.col("length") * (1 + ROUNDING)
                                                  * F.element_at(lengths, F.col("block").cast("int") + 1)))
                 .withColumn("slice", F.pmod(F.hash(key), F.lit(n_slices))))
        asked = (asked.withColumn("seen", F.lit(None).cast("array<int>")) if seen_places is None
                 else asked.join(seen_places, [key, "block"], "left"))
        offered = (placed.where(F.col("block").between(blocks[0], blocks[-1]))
                   .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))))

        def score(a: pa.Table, b: pa.Table) -> pa.Table:
            if not (a.num_rows and b.num_rows):
                return pa.table({key: a[key].slice(0, 0), item: b[item].slice(0, 0), "score": pa.array([], pa.float64())})
            return _best_of_block(a, b, k)

        found = (asked.select(key, "features", "last", "seen", "slice", "block").groupBy("slice", "block")
                 .cogroup(offered.select(item, "features", "place", "slice", "block").groupBy("slice", "block"))
                 .applyInArrow(score, schema))
        order = Window.partitionBy(key).orderBy(F.col("score").desc(), item)
        best = checkpointed((found if best is None else best.drop("rank").union(found))
                            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        first += len(blocks)
        if first == len(longest):
            return best.select(key, "rank", item, "score")
        lists = best.where(F.col("rank") == k).select(key, F.col("score").alias("last"))
        reach = _length() * longest[first] * (1 + ROUNDING)
        pending = checkpointed(pending.drop("last").join(lists, key, "left")
                               .where(F.col("last").isNull() | (F.col("last") <= reach)).select(key, "features", "last"))
        if pending.isEmpty():
            return best.select(key, "rank", item, "score")
        n_blocks *= MORE
