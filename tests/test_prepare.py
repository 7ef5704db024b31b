"""Preparation reports against their DuckDB statements, on two data sets:
the regular tables and the small copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest
from oracle import assert_same

from encore.plans import prepare as P

CASES = [
    (P.profile_scrobbles, P.PROFILE_SCROBBLES_SQL),
    (P.profile_artists, P.PROFILE_ARTISTS_SQL),
    (P.scrobbles_preview, P.SCROBBLES_PREVIEW_SQL),
    (P.dedup_scrobbles, P.DEDUP_SCROBBLES_SQL),
    (P.dedup_artists, P.DEDUP_ARTISTS_SQL),
    (P.enrich_scrobbles, P.ENRICH_SCROBBLES_SQL),
    (P.clean_interactions, P.CLEAN_INTERACTIONS_SQL),
    (P.clean_drop_report, P.CLEAN_DROP_REPORT_SQL),
    (P.pair_weight_sum, P.PAIR_WEIGHT_SUM_SQL),
    (P.conflicting_pairs, P.CONFLICTING_PAIRS_SQL),
    (P.uncatalogued_artists, P.UNCATALOGUED_ARTISTS_SQL),
    (P.user_histories, P.USER_HISTORIES_SQL),
    (P.history_size_buckets, P.HISTORY_SIZE_BUCKETS_SQL),
    (P.dense_id_index, P.DENSE_ID_INDEX_SQL),
    (P.artist_name_collisions, P.ARTIST_NAME_COLLISIONS_SQL),
    (P.artist_subset, P.ARTIST_SUBSET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_one_name_per_artist_picks_a_carried_name(spark, odd_dir):
    from encore.sources.tables import read_artists
    chosen = P.one_name_per_artist(spark, odd_dir).toDF("artist_id", "chosen")
    artists = read_artists(spark, odd_dir)
    assert chosen.count() == artists.select("artist_id").distinct().count()
    carried = (chosen.join(artists, "artist_id")
               .where("chosen <=> artist_name").select("artist_id").distinct().count())
    assert carried == chosen.count()
