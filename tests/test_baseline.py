"""Splits, popularity baseline and AUC reports against their DuckDB
statements, plus properties of the negative sampler."""

from __future__ import annotations

import pytest
from oracle import assert_same, duckdb_rows

from encore.plans import baseline as B

CASES = [
    (B.split_per_user, B.SPLIT_PER_USER_SQL),
    (B.split_summary, B.SPLIT_SUMMARY_SQL),
    (B.cold_start_filter, B.COLD_START_FILTER_SQL),
    (B.popularity_fit, B.POPULARITY_FIT_SQL),
    (B.popularity_score, B.POPULARITY_SCORE_SQL),
    (B.popularity_top_artists, B.POPULARITY_TOP_ARTISTS_SQL),
    (B.normalised_label, B.NORMALISED_LABEL_SQL),
    (B.normalised_rmse_popularity, B.NORMALISED_RMSE_POPULARITY_SQL),
    (B.user_auc_popularity, B.USER_AUC_POPULARITY_SQL),
    (B.mean_auc_popularity, B.MEAN_AUC_POPULARITY_SQL),
    (B.mean_auc_textbook, B.MEAN_AUC_TEXTBOOK_SQL),
    (B.mean_auc_all_or_nothing, B.MEAN_AUC_ALL_OR_NOTHING_SQL),
    (B.heldout_report_popularity, B.HELDOUT_REPORT_POPULARITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def _check_negatives(neg, data_dir, exclusion_sql):
    rows = [tuple(r) for r in neg.collect()]
    assert len(rows) == len(set(rows)), "a listener got the same negative twice"
    _, expected = duckdb_rows(data_dir, exclusion_sql)
    want = {u: n for u, n in expected}
    got = {}
    for u, _ in rows:
        got[u] = got.get(u, 0) + 1
    assert got == {u: n for u, n in want.items() if n > 0}
    return rows


NEED_SQL = """
WITH """ + B.CLEAN_SPLIT_CTE_SQL + """
, need AS (SELECT user_id, COUNT(*) AS k FROM split WHERE split = 'dev' GROUP BY user_id),
excl AS (SELECT DISTINCT user_id, artist_id FROM {excl})
SELECT n.user_id, LEAST(n.k, (SELECT COUNT(*) FROM catalogue)
        - (SELECT COUNT(*) FROM excl e JOIN catalogue c USING (artist_id) WHERE e.user_id = n.user_id))
FROM need n
"""


def test_negative_samples_counts_and_exclusions(spark, sf001):
    neg = B.negative_samples(spark, sf001)
    rows = _check_negatives(neg, sf001, NEED_SQL.format(excl="clean"))
    _, cat = duckdb_rows(sf001, "SELECT DISTINCT artist_id FROM artists")
    cat = {c for (c,) in cat}
    assert all(a in cat for _, a in rows)
    clean_played = set(duckdb_rows(sf001, "SELECT DISTINCT user_id, artist_id FROM scrobble_counts "
                                          "WHERE scrobbles > 0 AND artist_id IS NOT NULL")[1])
    assert not (set(rows) & clean_played)
    # same seed, same rows
    assert sorted(rows) == sorted(tuple(r) for r in B.negative_samples(spark, sf001).collect())


def test_negative_samples_scored_only(spark, sf001):
    neg = B.negative_samples_scored_only(spark, sf001)
    _check_negatives(neg, sf001, NEED_SQL.format(excl="(SELECT * FROM split WHERE split = 'dev')"))


def test_negatives_spread_over_catalogue(spark, sf001):
    """Negatives are not drawn in id order: their ids cover the catalogue."""
    rows = [tuple(r) for r in B.negative_samples(spark, sf001).collect()]
    ids = sorted({a for _, a in rows})
    _, cat = duckdb_rows(sf001, "SELECT DISTINCT artist_id FROM artists")
    assert len(ids) > 0.5 * min(len(cat), len(rows))


def test_sampled_auc_close_to_full_auc(spark, sf001):
    sampled = B.popularity_test_sampled_auc(spark, sf001).collect()[0]
    full = [r for r in B.mean_auc_popularity(spark, sf001).collect() if r["split"] == "test"][0]
    assert sampled["n_users"] == full["n_users"]
    if sampled["n_users"] >= 200:
        assert abs(sampled["mean_auc"] - full["mean_auc"]) <= 0.05
