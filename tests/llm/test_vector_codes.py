"""Vector codes against plain Lloyd rounds in whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from encore.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, code int"


def plain(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // parts)
    cut = {i: [tuple(math.floor(1024 * x) for x in (v + [0.0] * width * parts)[p * width:(p + 1) * width])
               for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for vector in cut.values():
                groups.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            for e, points in groups.items():
                book[e] = tuple(sum(column) // len(points) for column in zip(*points, strict=True))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def table(rng, size=8):
    """Loose vectors, tight groups, exact copies and unusable vectors, made up for the test."""
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(8)]
    vectors = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(150)]
    vectors += [[x + rng.gauss(0, 0.003) for x in rng.choice(centres)] for _ in range(300)] + [centres[0]] * 60
    vectors += [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [0.0] * size, [1.5], []]
    rng.shuffle(vectors)
    return [(i, None if v is None else [x if x is None else float(np.float32(x)) for x in v], "l", 0)
            for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [8, 7])
def test_codes_match_plain_lloyd(spark, size):
    rows = table(random.Random(size), size)
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=20)
    codes, books = plain(rows, 4, 20, 4)
    assert found.codebooks.tolist() == [[list(entry) for entry in book] for book in books]
    assert found.rows.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in found.rows.collect()} == codes


def test_tight_groups_are_assigned_whole():
    rng = np.random.default_rng(1)
    centres = rng.integers(-9000, 9000, (5, 16))
    points = centres[rng.integers(0, 5, 5000)] + rng.integers(-3, 4, (5000, 16))
    pieces = list(vector_codes.CoverTree.of(points).assign(centres))
    assert sum(len(first) for first, _, _ in pieces) < 20
    assert sum((last - first).sum() for first, last, _ in pieces) == 5000


def test_large_components_stay_exact():
    rng = np.random.default_rng(2)
    points, entries = (rng.integers(-2**28, 2**28, (n, 4)) for n in (40, 5))
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e, strict=True)) for e in entries] for p in points]
    assert vector_codes.squared_distances(points, entries).tolist() == expected


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, "a", 0)]):
        assert vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).rows.count() == 0
