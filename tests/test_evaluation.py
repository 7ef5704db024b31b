"""Evaluation operators on tiny hand-computed tables, and tuning rules."""

from __future__ import annotations

import math

import pytest

from encore.operators import evaluation as ev

POS = [(1, 0.9), (1, 0.8), (2, 0.9), (2, 0.3), (3, 0.1), (4, 0.5), (5, 0.4)]
NEG = [(1, 0.1), (1, 0.2), (2, 0.5), (2, 0.1), (3, 0.7), (4, 0.5)]


@pytest.fixture
def per_user(spark):
    pos = spark.createDataFrame(POS, "user_id long, score double")
    neg = spark.createDataFrame(NEG, "user_id long, score double")
    return ev.sampled_user_auc(pos, neg)


def test_wins_ties_pairs(per_user):
    got = {r["user_id"]: (r["wins"], r["ties"], r["pairs"]) for r in per_user.collect()}
    assert got == {1: (4, 0, 4), 2: (3, 0, 4), 3: (0, 0, 1), 4: (0, 1, 1)}


def test_mean_auc_modes(per_user):
    assert ev.mean_auc(per_user).collect()[0]["mean_auc"] == pytest.approx(0.4375)
    assert ev.mean_auc(per_user, tie_credit=0.5).collect()[0]["mean_auc"] == pytest.approx(0.5625)
    assert ev.mean_auc(per_user, mode="all_or_nothing").collect()[0]["mean_auc"] == pytest.approx(0.5)


def test_small_positive_loses_to_larger_negative(spark):
    pos = spark.createDataFrame([(1, 0.0002)], "user_id long, score double")
    neg = spark.createDataFrame([(1, 0.05)], "user_id long, score double")
    row = ev.sampled_user_auc(pos, neg).collect()[0]
    assert (row["wins"], row["pairs"]) == (0, 1)


def test_no_user_gives_null_mean(spark):
    empty = spark.createDataFrame([], "user_id long, score double")
    row = ev.mean_auc(ev.sampled_user_auc(empty, empty)).collect()[0]
    assert row["n_users"] == 0 and row["mean_auc"] is None


def test_rmse_with_max_taken_before_drop(spark):
    rows = spark.createDataFrame([(1, 10, 0.5), (2, 5, 0.5), (3, 2, 0.1), (4, 20, None)],
                                 "user_id long, scrobbles long, prediction double")
    labelled = ev.normalised_label(rows.withColumn("split", rows.user_id * 0), ["split"])
    kept = labelled.where("prediction IS NOT NULL")
    row = ev.rmse(kept, ["split"]).collect()[0]
    assert row["n_rows"] == 3
    assert row["rmse"] == pytest.approx(0.144338, abs=1e-6)
    none = ev.rmse(kept.where("FALSE"), ["split"]).collect()
    assert none == []


def test_full_catalogue_auc_matches_brute_force(spark):
    scores = {1: 0.5, 2: 0.2, 3: 0.2, 4: 0.0, 5: 0.9, 6: 0.2}
    catalogue = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 6)], "artist_id long")
    item_scores = spark.createDataFrame(list(scores.items()), "artist_id long, score double")
    played = [(1, 1), (1, 2), (1, 7), (2, 5), (2, 3)]
    positives = [(1, 1), (1, 7), (2, 5), (2, 5)]
    got = {r["user_id"]: r for r in ev.full_catalogue_auc(
        spark.createDataFrame([(u, a, scores.get(a, 0.0)) for u, a in positives],
                              "user_id long, artist_id long, score double"),
        item_scores, catalogue,
        spark.createDataFrame(played, "user_id long, artist_id long")).collect()}
    for user in (1, 2):
        mine = {a for u, a in played if u == user}
        negs = [scores[a] for a in scores if a not in mine]
        pos = [scores.get(a, 0.0) for u, a in positives if u == user]
        assert got[user]["wins"] == sum(1 for p in pos for n in negs if p > n)
        assert got[user]["ties"] == sum(1 for p in pos for n in negs if p == n)
        assert got[user]["pairs"] == len(pos) * len(negs)


def test_label_with_fixed_maximum(spark):
    rows = spark.createDataFrame([(1, 10, "dev"), (2, 5, "test")],
                                 "user_id long, scrobbles long, split string")
    per_split = {r["user_id"]: r["label"] for r in ev.normalised_label(rows, ["split"]).collect()}
    fixed = {r["user_id"]: r["label"]
             for r in ev.normalised_label(rows, ["split"], max_weight=20).collect()}
    assert per_split == {1: 1.0, 2: 1.0}
    assert fixed == {1: 0.5, 2: 0.25}
