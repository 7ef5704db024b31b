"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length 1 with a cosine of at least c lie within eps = sqrt(2 - 2c) of
each other. Vectors are sorted by the grid cells, eps wide, of their leading
principal components, so that the sequence is made of compact stretches. The
sequence is joined with itself by halving intervals: two intervals whose bounding
boxes are more than eps apart are skipped, small ones are compared.

Spark joins whole segments of the sequence so, from long intervals to short, and
gives each remaining pair of segments to a task, which goes on by the same rule.
A row travels once for every segment that may hold a neighbour. Tasks return the
number of links of each vector and the smallest vector it is joined to, never the
pairs, so large groups stay small.

Bounds are taken in a sketch: the leading components and the length of the rest.
Sketches lie no further apart than their vectors, so nothing is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.texts import column_function
from encore.llm.vectors import matrix, usable, widest
from encore.operators.indexing import dense_index
from encore.session import checkpointed

AXES_SAMPLE = 10_000  # vectors that the principal directions are fitted on
SORTED_AXES = 8  # leading components that the grid order uses
SKETCH_AXES = 24  # leading components compared before whole vectors
SEGMENT = 32_768  # vectors of a segment
BRANCHES = 16  # intervals that a longer one falls into
TILE = 1024  # vectors compared at once, on each side
ROUNDING = 1e-5  # allowed for in bounds, which use single precision


def principal_axes(vectors: DataFrame, vector: str, width: int) -> np.ndarray:
    """Directions as columns, by falling variance of a sample of AXES_SAMPLE vectors.

    Any directions at right angles give right results; these skip most.
    """
    sample = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(AXES_SAMPLE).toArrow()
    rows = unit(matrix(sample[vector].combine_chunks(), width))
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component first, so that squares stay in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sketches(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Components along ``axes`` and the length of what they leave out."""
    leading = rows @ axes
    rest = np.sqrt(np.maximum(0, 1 - (leading**2).sum(1)))
    return np.column_stack([leading, rest]).astype(np.float32)


class Groups:
    """Connected groups of numbered things; each group is named by a member."""

    def __init__(self, n: int):
        self.name = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            apart = self.name[a] != self.name[b]
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            x, y = self.name[a], self.name[b]
            np.minimum.at(self.name, np.maximum(x, y), np.minimum(x, y))
            while (self.name != self.name[self.name]).any():
                self.name = self.name[self.name]


def interval_join(left: np.ndarray, right: np.ndarray | None, eps: float,
                  compare: Callable[[slice, slice], None]) -> None:
    """Calls ``compare`` for all pairs of tiles that may hold sketches within ``eps``.

    Without ``right``, ``left`` is joined with itself and each pair of tiles comes once.
    """
    def boxes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(rows), TILE)
        return np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)

    (low_a, high_a), (low_b, high_b) = boxes(left), boxes(left if right is None else right)
    todo = [(0, len(low_a), 0, len(low_b))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        if right is None and b_end <= a:
            continue
        gap = np.maximum(low_a[a:a_end].min(0) - high_b[b:b_end].max(0), low_b[b:b_end].min(0) - high_a[a:a_end].max(0))
        if (np.maximum(gap, 0) ** 2).sum() > eps**2 + ROUNDING:
            continue
        if a_end - a == b_end - b == 1:
            compare(slice(a * TILE, a_end * TILE), slice(b * TILE, b_end * TILE))
            continue
        cuts = [(x, (x + x_end + 1) // 2, x_end) for x, x_end in ((a, a_end), (b, b_end))]
        todo += [(i, j, k, m) for i, j in zip(cuts[0], cuts[0][1:], strict=False) if i < j
                 for k, m in zip(cuts[1], cuts[1][1:], strict=False) if k < m]


def segment_join(axes: np.ndarray, least_cosine: float, segment_size: int) -> Callable[[pa.Table], pa.Table]:
    """The join of two segments, or of one with itself, as a function of their rows."""

    def link(rows: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy()
        _, order = np.unique(place, return_index=True)  # in grid order; repeated rows count once
        node, copies = (rows[name].to_numpy()[order] for name in ("node", "copies"))
        whole = unit(matrix(rows["vector"].combine_chunks(), len(axes))[order])
        segment = place[order] // segment_size
        middle = np.searchsorted(segment, segment[-1])  # 0: one segment with itself
        sketch = sketches(whole, axes[:, :SKETCH_AXES])
        groups, n_links = Groups(len(node)), np.zeros(len(node), np.int64)

        def compare(a: slice, b: slice) -> None:
            b = slice(b.start + middle, b.stop + middle)
            a_rows, b_rows = (np.arange(len(node))[s] for s in (a if not middle else slice(a.start, min(a.stop, middle)), b))
            may = sketch[a_rows] @ sketch[b_rows].T >= least_cosine - ROUNDING
            a_rows, b_rows = a_rows[may.any(1)], b_rows[may.any(0)]
            near = whole[a_rows] @ whole[b_rows].T >= least_cosine
            near &= a_rows[:, None] != b_rows
            n_links[a_rows] += near @ copies[b_rows]
            if a.start != b.start:
                n_links[b_rows] += copies[a_rows] @ near
            i, j = np.nonzero(near)
            groups.link(a_rows[i], b_rows[j])

        interval_join(sketch[:middle] if middle else sketch, sketch[middle:] if middle else None,
                      math.sqrt(2 - 2 * least_cosine), compare)
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, groups.name, node)
        linked = n_links > 0
        return pa.table({"node": node[linked], "n_links": n_links[linked], "least": least[groups.name][linked]})

    return link


def near_segments(boxes: DataFrame, n_segments: int, eps: float) -> DataFrame:
    """Pairs (a, b), a <= b, of segments whose boxes lie within ``eps``.

    ``boxes`` has ``segment`` and arrays ``low`` and ``high``. Pairs of long
    intervals are split into pairs of shorter ones, and far ones left out, until
    intervals are single segments.
    """
    spark, axes = boxes.sparkSession, range(SORTED_AXES + 1)
    span = 1
    while span < n_segments:
        span *= BRANCHES
    pairs = spark.createDataFrame([(0, 0)], "a long, b long")

    def children(side: str) -> Column:
        return F.explode(F.sequence(F.col(side) * BRANCHES, F.col(side) * BRANCHES + BRANCHES - 1)).alias(side)

    while span > 1:
        span //= BRANCHES
        level = boxes.groupBy(F.floor(F.col("segment") / span).alias("interval")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in axes]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in axes]).alias("high"))
        sides = [level.select(F.col("interval").alias(s), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}"))
                 for s in "ab"]
        gaps = [F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i])
                for i in axes]
        pairs = (pairs.select(children("a"), "b").select("a", children("b")).where("a <= b")
                 .join(sides[0], "a").join(sides[1], "b")
                 .where(sum(gap * gap for gap in gaps) <= eps**2 + ROUNDING).select("a", "b"))
    return pairs


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """Links of every vector to others with a cosine of at least ``least_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest id reachable by links, itself included) for
    every vector. Vectors that are null, zero, or have null or non-finite
    components link with nothing. Shorter vectors count as if zeros followed.
    Repeated rows count once. Ids are long numbers. ``least_cosine`` is above 0.
    """
    eps = math.sqrt(2 - 2 * least_cosine)
    nonzero = usable(vector) & F.exists(vector, lambda x: x != 0)
    kept = vectors.where(nonzero).select(F.col(vec_id).alias("node"), F.col(vector).alias("vector"))
    width = widest(kept, "vector")
    axes = principal_axes(kept, "vector", width)

    def leading(column: pa.Array) -> pa.Array:
        rows = sketches(unit(matrix(column, width)), axes[:, :SORTED_AXES])
        rows = np.pad(rows, ((0, 0), (0, SORTED_AXES + 1 - rows.shape[1])))
        return pa.array(list(rows), pa.list_(pa.float32()))

    # Equal vectors are one node with copies. Two hashes, 96 bits, tell vectors apart.
    digest = F.struct(F.xxhash64("vector").alias("x"), F.hash("vector").alias("y"))
    known = checkpointed(kept.select("node", digest.alias("digest"), column_function(leading, "array<float>")(
        F.col("vector")).alias("sketch")).dropDuplicates(["node", "digest"]))
    nodes = known.groupBy("digest").agg(F.min("node").alias("node"), F.count("*").alias("copies"),
                                        F.min("sketch").alias("sketch"))

    # The grid order as one number: cells, then a hash that spreads a crowded cell.
    cells = 2 + int(2 / eps)
    order = F.lit(0).cast("long")
    for i in range(SORTED_AXES):
        order = order * cells + F.floor((F.col("sketch")[i] + 1) / eps)
    order = order * (1 << 20) + F.pmod(F.hash("node"), F.lit(1 << 20))
    index = dense_index(nodes.select(F.struct(order.alias("order"), "node", "copies", "digest", "sketch").alias("key")),
                        "key", idx_col="place", sort_value=F.col("key.order"), what="vectors")
    placed = checkpointed(index.table.select("key.*", F.col("place").cast("long").alias("place")))
    segment = F.floor(F.col("place") / SEGMENT)
    boxes = placed.select(segment.alias("segment"), F.col("sketch").alias("low"), F.col("sketch").alias("high"))
    pairs = near_segments(boxes, -(-index.count // SEGMENT), eps)
    partners = pairs.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("segment"), "a", "b")
    members = (kept.withColumn("digest", digest).join(placed.select("node", "digest", "copies", "place"), ["node", "digest"])
               .withColumn("segment", segment).join(partners, "segment")
               .select("a", "b", "node", "copies", "place", "vector"))
    found = checkpointed(members.groupBy("a", "b").applyInArrow(
        segment_join(axes, least_cosine, SEGMENT), "node long, n_links long, least long"))

    component = connected_components(found.select("node", "least"), "node", "least")
    linked = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    described = (placed.select("digest", "node", "copies").join(linked, "node", "left").join(component, "node", "left")
                 .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id")))
    alone = vectors.where(~nonzero | F.col(vector).isNull()).select(vec_id).distinct()
    return (known.join(described, "digest").select(F.col("node").alias(vec_id), "n_links", "component_id")
            .union(alone.select(vec_id, F.lit(0).cast("long"), vec_id)))
