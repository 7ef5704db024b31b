"""Empty tables, unusual white space and line ends, and repeatable factors."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.functions.csv_fields import strip_line
from encore.operators import clean
from encore.operators.factor_model import IDS_PER_BLOCK, blocks_for, fit_factor_model


def test_profiles_of_empty_tables_count_zero(spark):
    plays = spark.createDataFrame([], "user_id long, artist_id long, scrobbles long")
    artists = spark.createDataFrame([], "artist_id long, artist_name string")
    profile = clean.profile_scrobbles(plays).first()
    assert (profile.n_rows, profile.n_null_artist, profile.n_over_int32) == (0, 0, 0)
    catalogue = clean.profile_artists(artists).first()
    assert (catalogue.n_rows, catalogue.n_empty_names, catalogue.ids_unique) == (0, 0, True)
    assert set(clean.dropped_row_report(plays).first()) == {0}


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    assert [r[0] for r in lines.select(strip_line(F.col("line"), F.lit(False))).collect()] == ["a\r", "b", "c"]


def test_factors_do_not_depend_on_parallelism(spark):
    assert (blocks_for(1), blocks_for(40 * IDS_PER_BLOCK + 1)) == (10, 41)
    plays = spark.createDataFrame([(u, a, 1 + (u * a) % 7) for u in range(40) for a in range(u % 5, 30, 3)],
                                  "user_id long, artist_id long, scrobbles long")
    # The number of partitions is what a larger cluster changes in the input.
    few, many = (fit_factor_model(plays.repartition(n, "user_id"), rank=3) for n in (2, 13))
    assert few.params["num_blocks"] == many.params["num_blocks"] == 10
    first, second = (sorted((r.id, [round(x, 3) for x in r.features]) for r in m.factors().collect())
                     for m in (few, many))
    assert first == second
