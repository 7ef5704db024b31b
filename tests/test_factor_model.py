"""Laws of the factor model: the normal equations, scores as dot products,
top-k lists against brute force and exclusion of played artists."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators.factor_model import fit_factor_model
from encore.plans import factor_model as M
from encore.plans.common import of_split, splits


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    split = splits(spark, sf001).cache()
    model = M.initial_model(split)
    users = {r["user_id"]: np.array(r["features"], dtype=np.float64)
             for r in model.users.collect()}
    items = {r["artist_id"]: np.array(r["features"], dtype=np.float64)
             for r in model.items.collect()}
    train = [tuple(r) for r in of_split(split, "train").select("user_id", "artist_id", "scrobbles").collect()]
    played = {(r[0], r[1]) for r in split.select("user_id", "artist_id").collect()}
    return split, model, users, items, train, played


def test_user_vectors_solve_normal_equations(fitted):
    _, _, users, items, train, _ = fitted
    alpha, lam = 1.0, 0.01
    ids = sorted(items)
    y = np.stack([items[i] for i in ids])
    yty = y.T @ y
    by_user: dict = {}
    for u, a, w in train:
        by_user.setdefault(u, []).append((a, w))
    worst = 0.0
    for u, rows in by_user.items():
        a_mat = yty + lam * len(rows) * np.eye(y.shape[1])
        b = np.zeros(y.shape[1])
        for a, w in rows:
            v = items[a]
            a_mat += alpha * w * np.outer(v, v)
            b += (1 + alpha * w) * v
        x = users[u]
        worst = max(worst, np.linalg.norm(a_mat @ x - b) / max(np.linalg.norm(b), 1e-12))
    assert worst < 1e-4


def test_scores_are_dot_products(spark, sf001, fitted):
    split, model, users, items, _, _ = fitted
    scored = model.score(split.where("split = 'dev'"), "prediction").collect()
    assert scored
    for r in scored:
        expected = float(users[r["user_id"]] @ items[r["artist_id"]])
        assert abs(r["prediction"] - expected) < 1e-4 * max(1.0, abs(expected))


def test_top_items_match_brute_force(fitted):
    _, model, users, items, _, _ = fitted
    ids = np.array(sorted(items))
    y = np.stack([items[i] for i in ids])
    got: dict = {}
    for r in model.top_items(10).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["artist_id"], r["score"]))
    assert set(got) == set(users)
    for u, recs in got.items():
        scores = y @ users[u]
        recs.sort()
        kth = recs[-1][2]
        assert len(recs) == min(10, len(ids))
        # every kept score is at least every unkept score
        kept = {a for _, a, _ in recs}
        unkept = [s for a, s in zip(ids, scores) if a not in kept]
        assert not unkept or max(unkept) <= kth + 1e-5
        ranks = [s for _, _, s in recs]
        assert ranks == sorted(ranks, reverse=True)


def test_top_unseen_items_skip_played(fitted):
    _, model, users, items, _, played = fitted
    ids = np.array(sorted(items))
    y = np.stack([items[i] for i in ids])
    got: dict = {}
    seen_df = model.users.sparkSession.createDataFrame(sorted(played), "user_id long, artist_id long")
    for r in model.top_unseen_items(seen_df, 10).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["artist_id"], r["score"]))
    for u, recs in got.items():
        assert not any((u, a) in played for _, a, _ in recs)
        eligible = [(s, a) for a, s in zip(ids, y @ users[u]) if (u, a) not in played]
        assert len(recs) == min(10, len(eligible))
        recs.sort()
        kept = {a for _, a, _ in recs}
        unkept = [s for s, a in eligible if a not in kept]
        assert not unkept or max(unkept) <= recs[-1][2] + 1e-5


def test_factor_model_beats_popularity_on_dev(spark, sf001):
    from encore.plans.baseline import mean_auc_popularity
    als = M.als_dev_auc(spark, sf001).collect()[0]["mean_auc"]
    pop = [r for r in mean_auc_popularity(spark, sf001).collect() if r["split"] == "dev"][0]
    assert als > pop["mean_auc"]


def test_ids_beyond_32_bits_are_reindexed(spark):
    rows = [(2**40 + u, 2**35 + i, 1 + (u + i) % 3) for u in range(6) for i in range(5) if (u + i) % 2 == 0]
    train = spark.createDataFrame(rows, "user_id long, artist_id long, scrobbles long")
    model = fit_factor_model(train, rank=3, max_iter=2)
    ids = {r["id"] for r in model.factors().collect()}
    assert {u for u, _, _ in rows} | {a for _, a, _ in rows} == ids


def test_planted_taste_is_recovered(spark):
    """Listeners and artists in four made-up taste groups: the model must rank
    a held-out artist of the listener's own group above other artists."""
    from encore.operators.evaluation import mean_auc, model_user_auc
    from encore.operators.split import split_per_user
    rows = [(u, i, 1 + (u + i) % 5) for u in range(120) for i in range(120)
            if u % 4 == i % 4 and (u * 7 + i * 13) % 10 < 7]
    df = spark.createDataFrame(rows, "user_id long, artist_id long, scrobbles long")
    split = split_per_user(df).cache()
    model = fit_factor_model(of_split(split, "train"))
    dev = of_split(split, "dev")
    negatives = spark.createDataFrame(
        [(u, i) for u in range(120) for i in range(120) if u % 4 != i % 4 and (u + i) % 9 == 0],
        "user_id long, artist_id long")
    auc = mean_auc(model_user_auc(model, dev, negatives)).collect()[0]["mean_auc"]
    assert auc > 0.85


def test_top_users_match_brute_force(fitted):
    _, model, users, items, _, _ = fitted
    uids = np.array(sorted(users))
    x = np.stack([users[u] for u in uids])
    got: dict = {}
    for r in model.top_users(10).collect():
        got.setdefault(r["artist_id"], []).append((r["rank"], r["user_id"], r["score"]))
    assert set(got) == set(items)
    for a, recs in got.items():
        recs.sort()
        kept = {u for _, u, _ in recs}
        scores = x @ items[a]
        unkept = [s for u, s in zip(uids, scores) if u not in kept]
        assert len(recs) == min(10, len(uids))
        assert not unkept or max(unkept) <= recs[-1][2] + 1e-5


def test_subset_lists_chosen_artists(spark, sf001, fitted):
    from encore.plans.prepare import artist_subset
    chosen = {r["artist_id"] for r in artist_subset(spark, sf001).collect()}
    _, _, _, items, _, _ = fitted
    got = M.als_top_users_for_artist_subset(spark, sf001).collect()
    assert {r["artist_id"] for r in got} == chosen & set(items)
    for a in chosen & set(items):
        assert sorted(r["rank"] for r in got if r["artist_id"] == a) == list(range(1, 11))


def test_dev_rmse_matches_brute_force(spark, sf001, fitted):
    split, _, users, items, _, _ = fitted
    dev = [tuple(r) for r in split.where("split = 'dev'").select("user_id", "artist_id", "scrobbles").collect()]
    top = max(w for _, _, w in dev)
    errs = [(float(users[u] @ items[a]) - np.float32(w / top)) ** 2
            for u, a, w in dev if u in users and a in items]
    row = M.als_dev_rmse(spark, sf001).collect()[0]
    assert row["n_rows"] == len(errs)
    assert row["rmse"] == pytest.approx(float(np.sqrt(np.mean(errs))), rel=1e-5)


def test_ties_at_the_cut_go_to_smaller_ids(spark):
    """Made-up listeners and artists where artists 100..104 have identical
    rating columns, so the model gives them identical factors and every
    listener scores them equally; lists cut inside that tie must keep the
    smaller ids."""
    rows = [(u, i, 1 + (u * 3 + i) % 4) for u in range(30) for i in range(20) if (u + 2 * i) % 3 == 0]
    rows += [(u, c, 2) for u in range(0, 30, 2) for c in range(100, 105)]
    train = spark.createDataFrame(rows, "user_id long, artist_id long, scrobbles long")
    model = fit_factor_model(train, rank=4, max_iter=3)
    clones = {r["artist_id"]: tuple(r["features"]) for r in model.items.collect()
              if r["artist_id"] >= 100}
    assert len(set(clones.values())) == 1
    for k in (1, 3, 12, 22):
        lists: dict = {}
        for r in model.top_items(k).collect():
            lists.setdefault(r["user_id"], []).append((r["rank"], r["artist_id"]))
        for recs in lists.values():
            ids = [a for _, a in sorted(recs)]
            assert len(ids) == k
            listed = sorted(a for a in ids if a >= 100)
            assert listed == list(range(100, 100 + len(listed)))
    subset = spark.createDataFrame([(5,), (100,)], "artist_id long")
    for r in model.top_users_for_items(subset, 3).collect():
        assert 1 <= r["rank"] <= 3


def test_top_lists_leave_no_cached_tables(spark):
    rows = [(u, i, 1 + (u + i) % 3) for u in range(12) for i in range(15) if (u + i) % 3]
    train = spark.createDataFrame(rows, "user_id long, artist_id long, scrobbles long")
    model = fit_factor_model(train, rank=3, max_iter=2)
    model.top_items(3).count()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for _ in range(3):
        model.top_items(3).count()
        model.top_unseen_items(train, 3).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_unseen_list_of_a_listener_who_played_the_best_artists(spark):
    """A listener who played all but a few artists still gets exactly those."""
    rows = [(0, i, 50) for i in range(97)] + [(u, i, 1) for u in range(1, 9) for i in range(100) if (u + i) % 4 == 0]
    train = spark.createDataFrame(rows, "user_id long, artist_id long, scrobbles long")
    top = fit_factor_model(train, rank=3, max_iter=2).top_unseen_items(train, 10)
    assert {r["artist_id"] for r in top.where("user_id = 0").collect()} == {97, 98, 99}
    assert top.where("user_id = 1").count() == 10
