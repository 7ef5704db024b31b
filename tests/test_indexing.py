"""Range-cut global orderings against brute force, forcing many ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from encore.operators import indexing


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(indexing, "TARGET_ROWS_PER_RANGE", 7)
    monkeypatch.setattr(indexing, "MAX_RANGES", 64)


def test_dense_index_numbers_in_key_order(spark, small_ranges):
    rng = random.Random(3)
    keys = [rng.randrange(-2**40, 2**40) for _ in range(300)]
    rows = [(k,) for k in keys] + [(k,) for k in keys[:50]] + [(None,)]
    df = spark.createDataFrame(rows, "id long")
    index = indexing.dense_index(df, "id")
    got = {r["id"]: r["idx"] for r in index.table.collect()}
    expected = {k: i for i, k in enumerate(sorted(set(keys)))}
    assert index.count == len(expected)
    assert got == expected


def test_dense_index_limit_fails_clearly(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    with pytest.raises(ValueError, match="exceed"):
        indexing.dense_index(df, "id", limit=5, what="listeners")


def test_hash_order_index_is_a_permutation(spark, small_ranges):
    df = spark.createDataFrame([(i * 7,) for i in range(200)], "artist_id long")
    index = indexing.hash_order_index(df, "artist_id", seed=42)
    got = sorted(r["pos"] for r in index.table.collect())
    assert got == list(range(200))
    order = [r["artist_id"] for r in index.table.orderBy("pos").collect()]
    assert order != sorted(order)


def test_running_total_matches_brute_force(spark, small_ranges):
    rng = random.Random(5)
    values = sorted({round(rng.uniform(-5, 5), 3) for _ in range(400)})
    rows = [(v, rng.randrange(0, 4)) for v in values]
    df = spark.createDataFrame(rows, "s double, w long")
    got = {r["s"]: r["below"] for r in indexing.running_total(df, "s", "w").collect()}
    running = 0
    for s, w in rows:
        assert got[s] == running
        running += w


def test_running_total_single_range(spark):
    df = spark.createDataFrame([(1.0, 2), (0.5, 3), (2.0, 1)], "s double, w long")
    got = {r["s"]: r["below"] for r in indexing.running_total(df, "s", "w").collect()}
    assert got == {0.5: 0, 1.0: 3, 2.0: 5}
    assert indexing.running_total(df.where(F.lit(False)), "s", "w").count() == 0


def test_split_with_hot_listeners_matches_sql(spark, sf001, monkeypatch):
    """Every listener above a tiny threshold takes the parallel-range path;
    the split must not change."""
    from oracle import assert_same

    from encore.operators.clean import clean_interactions
    from encore.operators.split import split_per_user
    from encore.plans.baseline import SPLIT_PER_USER_SQL
    from encore.sources.tables import read_scrobbles
    monkeypatch.setattr(indexing, "HOT_GROUP_ROWS", 30)
    monkeypatch.setattr(indexing, "TARGET_ROWS_PER_RANGE", 4)
    monkeypatch.setattr(indexing, "MAX_RANGES", 32)
    split = split_per_user(clean_interactions(read_scrobbles(spark, sf001)))
    assert_same(split.select("user_id", "artist_id", "scrobbles", "split"), sf001, SPLIT_PER_USER_SQL)


def test_running_total_within_hot_groups(spark, monkeypatch):
    monkeypatch.setattr(indexing, "HOT_GROUP_ROWS", 20)
    monkeypatch.setattr(indexing, "TARGET_ROWS_PER_RANGE", 6)
    monkeypatch.setattr(indexing, "MAX_RANGES", 32)
    rng = random.Random(9)
    rows = []
    for user, n in ((1, 150), (2, 5), (3, 60)):
        for s in sorted({round(rng.uniform(0, 1), 4) for _ in range(n)}):
            rows.append((user, s, rng.randrange(0, 3)))
    df = spark.createDataFrame(rows, "user_id long, s double, q long")
    got = {(r["user_id"], r["s"]): r["below"]
           for r in indexing.running_total_within_groups(df, "user_id", "s", "q").collect()}
    running: dict = {}
    for user, s, q in rows:
        assert got[(user, s)] == running.get(user, 0)
        running[user] = running.get(user, 0) + q


def test_auc_with_hot_listeners_matches_sql(spark, sf001, monkeypatch):
    from oracle import assert_same

    from encore.plans import baseline as B
    monkeypatch.setattr(indexing, "HOT_GROUP_ROWS", 30)
    monkeypatch.setattr(indexing, "TARGET_ROWS_PER_RANGE", 4)
    monkeypatch.setattr(indexing, "MAX_RANGES", 32)
    assert_same(B.user_auc_popularity(spark, sf001), sf001, B.USER_AUC_POPULARITY_SQL)


def test_negatives_with_hot_listeners_keep_counts(spark, sf001, monkeypatch):
    from encore.plans import baseline as B
    plain = sorted(tuple(r) for r in B.negative_samples(spark, sf001).collect())
    monkeypatch.setattr(indexing, "HOT_GROUP_ROWS", 20)
    monkeypatch.setattr(indexing, "TARGET_ROWS_PER_RANGE", 5)
    monkeypatch.setattr(indexing, "MAX_RANGES", 32)
    hot = sorted(tuple(r) for r in B.negative_samples(spark, sf001).collect())
    assert hot == plain


def test_a_known_bound_saves_the_search_for_hot_groups(spark, monkeypatch):
    rows = spark.createDataFrame([(1, s, 1) for s in range(9)] + [(2, 5, 1)], "k int, s int, v int")
    assert indexing._split_hot_groups(rows, "k", F.col("s"), at_most=10) == (rows, None)
    monkeypatch.setattr(indexing, "HOT_GROUP_ROWS", 5)
    found = indexing.running_total_within_groups(rows, "k", "s", "v", at_most=10)
    assert indexing._split_hot_groups(rows, "k", F.col("s"), at_most=10)[1].count() == 9
    assert sorted(r.below for r in found.collect()) == [0, 0, *range(1, 9)]
