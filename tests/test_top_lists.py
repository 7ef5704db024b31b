"""Lists of best items against all scores, with blocks small enough to need many."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from encore.operators import top_lists

KEYS, ITEMS = "user_id long, features array<float>", "artist_id long, features array<float>"


def vectors(rng: random.Random, n: int, first: int) -> list:
    """Small whole-number vectors, so that scores are exact and often tie; few are long."""
    return [(first + i, [float(rng.randint(-2, 3) * (9 if i % 17 == 0 else 1)) for _ in range(3)]) for i in range(n)]


@pytest.mark.parametrize("block", [16, top_lists.BLOCK])
def test_lists_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_lists, "BLOCK", block)
    monkeypatch.setattr(top_lists, "SLICE", 50)
    rng = random.Random(block)
    users, artists = vectors(rng, 120, 0), vectors(rng, 300, 2**40)
    seen = [(u, a) for u, _ in users for a, _ in rng.sample(artists, rng.choice([0, 5, 295]))]
    for played in (None, seen):
        table = None if played is None else spark.createDataFrame(played, "user_id long, artist_id long")
        found: dict = {}
        for user, rank, artist, score in top_lists.best_items(
                spark.createDataFrame(users, KEYS), spark.createDataFrame(artists, ITEMS), 10, table).collect():
            found.setdefault(user, {})[rank] = (artist, score)
        skip = set(played or [])
        for user, x in users:
            scored = sorted((-sum(map(float.__mul__, x, y)), a) for a, y in artists if (user, a) not in skip)[:10]
            assert found.get(user, {}) == {i: (a, -s) for i, (s, a) in enumerate(scored, 1)}


def test_blocks_of_short_vectors_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(top_lists, "BLOCK", 8)
    asked = []
    monkeypatch.setattr(top_lists, "checkpointed", lambda df: asked.append(df.columns) or df.checkpoint())
    artists = [(i, [100.0 / (i + 1), 1.0 / (i + 1)]) for i in range(400)]
    best = top_lists.best_items(spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 1.0])], KEYS),
                                spark.createDataFrame(artists, ITEMS), 5)
    assert [r.artist_id for r in best.where("user_id = 2").orderBy("rank").collect()] == [0, 1, 2, 3, 4]
    assert sum("rank" in columns for columns in asked) == 1  # one round of one block, out of 50


def test_no_items_and_no_keys(spark):
    some = spark.createDataFrame([(1, [1.0])], KEYS)
    assert top_lists.best_items(some, spark.createDataFrame([], ITEMS), 3).count() == 0
    assert top_lists.best_items(some.where("false"), spark.createDataFrame([(1, [1.0])], ITEMS), 3).count() == 0


def test_a_full_list_takes_only_what_reaches_its_last_score():
    keys = pa.table({"user_id": [1, 2], "features": [[1.0], [1.0]], "last": pa.array([7.0, None], pa.float64()),
                     "seen": pa.array([None, [8]], pa.list_(pa.int32()))})
    items = pa.table({"artist_id": list(range(10)), "features": [[float(i)] for i in range(10)], "place": list(range(10))})
    found = top_lists._best_of_block(keys, items, 5).to_pylist()
    assert [r["artist_id"] for r in found if r["user_id"] == 1] == [9, 8, 7]
    assert [r["artist_id"] for r in found if r["user_id"] == 2] == [9, 7, 6, 5, 4]
