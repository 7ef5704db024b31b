"""Vector compression: short codes by product quantisation, learned over all rows.

Vectors are cut into equal parts. Each part has a codebook, learned with Lloyd's
rounds: assign every part to its nearest entry, then move each entry to the mean
of its parts. Components are whole numbers, so that sums do not depend on the
order of rows and every run gives the same codes.

Each batch of rows keeps a cover tree for every part. A node stands for all
points within a radius of its centre. If one entry is nearer to the centre than
any other by more than twice the radius, it is the nearest for all these points:
the node is assigned whole, and cumulative sums give its total. Only where that
is open do its children, and in the end its points, compare themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from encore.llm.texts import map_batches
from encore.llm.vectors import matrix, usable, widest
from encore.session import checkpointed

SCALE = 1024  # whole-number steps to a unit
LARGEST = 1 << 28  # of a scaled component, so that distances fit 64 bits
SHRINK = 1.3  # how much smaller a child's radius is than its parent's
LEAF = 32  # nodes of so many points have no children
CHILDREN = 64  # points outside the first so many children form one more


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points, by point and entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers up to 2**53 and multiply much faster.
    kind = np.float64 if 4 * points.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * (points @ entries.T)


class CoverTree(NamedTuple):
    """Points in tree order; node i holds those from first[i] to last[i], its centre first."""

    points: np.ndarray
    place: np.ndarray  # row of each point
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray  # first child; the others follow it
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        exact = points.astype(np.float64)

        def apart(rows: np.ndarray) -> np.ndarray:
            return np.sqrt(((exact[rows] - exact[rows[0]]) ** 2).sum(1))

        place = np.arange(len(points))
        nodes = [[0, len(points), apart(place).max(), 0, 0]]
        for node in nodes:  # grows while it is read
            first, last, radius = node[:3]
            if last - first <= LEAF or radius == 0:
                continue
            left, groups = place[first:last], []
            while len(left):
                distance = apart(left)
                near = distance <= (radius / SHRINK if len(groups) < CHILDREN else np.inf)
                groups.append((left[near], distance[near].max()))
                left = left[~near]
            if len(groups[-1][0]) == last - first:
                continue
            node[3:] = len(nodes), len(groups)
            place[first:last] = np.concatenate([rows for rows, _ in groups])
            for rows, reach in groups:
                nodes.append([first, first + len(rows), reach, 0, 0])
                first += len(rows)
        first, last, radius, child, children = zip(*nodes, strict=True)
        return cls(points[place], place, np.array(first), np.array(last), np.array(radius),
                   np.array(child), np.array(children))

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stretches of points with their nearest entry, ties to the first: (first, last, entry)."""
        nodes = np.array([0])
        while len(nodes):
            distance = np.sqrt(squared_distances(self.points[self.first[nodes]], entries))
            entry = distance.argmin(1)
            lead = np.full(len(nodes), np.inf)
            if len(entries) > 1:
                two = np.partition(distance, 1, axis=1)
                lead = two[:, 1] - two[:, 0] - 1e-9 * two[:, 1]  # less what rounding may add
            sure = lead > 2 * self.radius[nodes]
            yield self.first[nodes[sure]], self.last[nodes[sure]], entry[sure]
            nodes = nodes[~sure]
            leaves = nodes[self.children[nodes] == 0]
            single = _stretches(self.first[leaves], self.last[leaves] - self.first[leaves])
            yield single, single + 1, squared_distances(self.points[single], entries).argmin(1)
            nodes = _stretches(self.child[nodes], self.children[nodes])

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        n, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        running = np.concatenate([np.zeros_like(self.points[:1]), self.points.cumsum(0)])
        for first, last, entry in self.assign(entries):
            np.add.at(n, entry, last - first)
            np.add.at(total, entry, running[last] - running[first])
        return n, total

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each row."""
        found = np.zeros(len(self.points), np.int64)
        for first, last, entry in self.assign(entries):
            found[self.place[_stretches(first, last - first)]] = np.repeat(entry, last - first)
        rows = np.empty_like(self.points)
        rows[self.place] = self.points
        return found, ((rows - entries[found]) ** 2).sum(1)


def _stretches(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of all stretches."""
    return np.arange(length.sum()) + np.repeat(first - (length.cumsum() - length), length)


def _scaled(vectors: pa.Array, width: int) -> np.ndarray:
    numbers = np.floor(matrix(vectors, width) * SCALE)
    if np.abs(numbers).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} are not supported")
    return numbers.astype(np.int64)


class VectorCodes(NamedTuple):
    """Coded rows, and the codebooks by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             vec_id: str = "vec_id", vector: str = "embedding") -> VectorCodes:
    """Codes of all vectors, ``entries`` (256 at most) to a part.

    The rows keep their columns but the vector, and gain ``code`` (two hex digits
    a part) and ``error`` (squared distance to what the code stands for, in
    1/1024 steps), which replace columns of these names. Rows whose vector is
    null or has null or non-finite components are left out. Shorter vectors, and
    lengths that ``parts`` does not divide, are filled up with zeros. Codebooks
    start from the vectors of the smallest ids (with repeated ids, smaller
    vectors first) and an entry without points stays as it is. Components must
    lie within 262,144. A table without usable vectors gives no rows.
    """
    kept = vectors.where(usable(vector))
    width = -(-widest(kept, vector) // parts) * parts
    start = kept.select(vec_id, vector).orderBy(vec_id, vector).limit(entries).toArrow()[vector].combine_chunks()
    books = _scaled(start, width).reshape(len(start), parts, width // parts).swapaxes(0, 1)
    others = [field for field in kept.schema if field.name not in (vector, "code", "error")]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.split(_scaled(batch[vector], width), parts, axis=1)
                grown = batch.select([field.name for field in others]), [CoverTree.of(p) for p in points]
                yield pa.record_batch({"trees": pa.array([pickle.dumps(grown)], pa.binary())})

    # Trees are planted once and read in every round.
    trees = checkpointed(map_batches(kept, plant, StructType([StructField("trees", BinaryType())])))

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
        for batch in batches:
            for content in batch["trees"]:
                yield pickle.loads(content.as_buffer())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, forest in grown(batches):
            for part, tree in enumerate(forest):
                more = tree.totals(books[part])
                n[part] += more[0]
                total[part] += more[1]
        part, entry = np.nonzero(n)
        yield pa.record_batch({"part": part, "entry": entry, "n": n[part, entry],
                               "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    for _ in range(rounds if len(start) else 0):
        sums = map_batches(trees, add_up, "part long, entry long, n long, total array<long>")
        moved = books.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(
                F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(books.shape[2])]).collect():
            moved[part, entry] = np.array(total) // n
        books = moved

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, forest in grown(batches):
            entry, error = zip(*(tree.nearest(books[part]) for part, tree in enumerate(forest)), strict=True)
            digits = np.stack(entry, axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.record_batch([*rows.columns, pa.array(codes), pa.array(sum(error))],
                                  [*rows.schema.names, "code", "error"])

    schema = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])
    return VectorCodes(map_batches(trees, code, schema), books)
