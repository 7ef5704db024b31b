"""Cleaning, deduplication, enrichment and profiling of play counts.

Clean interactions are the model's input: the distinct whole rows of the play
count table whose listener, artist and count are all present and whose count
is positive. A pair carrying two different counts stays twice, as both rows
are distinct.

All operators are single aggregations or joins that Spark plans with partial
(map-side) aggregation, so a hot listener or artist is pre-combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows, null equal to null."""
    return df.distinct()


def is_clean(user_col: str = "user_id", item_col: str = "artist_id",
             weight_col: str = "scrobbles"):
    """Predicate of a usable interaction: ids and count present, count > 0."""
    return (F.col(user_col).isNotNull() & F.col(item_col).isNotNull()
            & F.col(weight_col).isNotNull() & (F.col(weight_col) > 0))


def clean_interactions(scrobbles: DataFrame, user_col: str = "user_id",
                       item_col: str = "artist_id", weight_col: str = "scrobbles") -> DataFrame:
    """Repeat-free play counts with null, zero and negative counts removed.

    The filter runs before the distinct, so the scan and the partial
    aggregation only see rows that can survive.
    """
    return (scrobbles.where(is_clean(user_col, item_col, weight_col))
            .select(user_col, item_col, weight_col).distinct())


def total(values: Column | str) -> Column:
    """Sum of whole numbers; 0 if there are no rows."""
    return F.coalesce(F.sum(values), F.lit(0)).cast("long")


def dropped_row_report(scrobbles: DataFrame) -> DataFrame:
    """One row counting input rows by what happens to them in cleaning.

    Causes are checked in order: null listener, null artist, null count,
    non-positive count, whole-row repeat; the rest are kept.
    """
    cause = (F.when(F.col("user_id").isNull(), "null_user")
             .when(F.col("artist_id").isNull(), "null_artist")
             .when(F.col("scrobbles").isNull(), "null_scrobbles")
             .when(F.col("scrobbles") <= 0, "nonpositive_scrobbles")
             .otherwise("ok"))
    per_row = (scrobbles.groupBy("user_id", "artist_id", "scrobbles")
               .agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("cause", cause))
    def copies_of(name: str):
        return total(F.when(F.col("cause") == name, F.col("copies")).otherwise(0)).alias(name)

    return per_row.agg(
        total("copies").alias("n_rows"),
        copies_of("null_user"), copies_of("null_artist"), copies_of("null_scrobbles"),
        copies_of("nonpositive_scrobbles"),
        total(F.when(F.col("cause") == "ok", F.col("copies") - 1).otherwise(0)).alias("repeats"),
        total(F.when(F.col("cause") == "ok", 1).otherwise(0)).alias("kept"),
    )


def pair_weight_sum(clean: DataFrame) -> DataFrame:
    """One row per (listener, artist): the sum of the pair's clean counts."""
    return (clean.groupBy("user_id", "artist_id")
            .agg(F.sum("scrobbles").cast("long").alias("scrobbles")))


def conflicting_pairs(clean: DataFrame) -> DataFrame:
    """Pairs with more than one clean count, which can straddle splits."""
    return (clean.groupBy("user_id", "artist_id")
            .agg(F.count(F.lit(1)).alias("n_counts"),
                 F.min("scrobbles").alias("min_scrobbles"),
                 F.max("scrobbles").alias("max_scrobbles"))
            .where(F.col("n_counts") >= 2))


def one_name_per_artist(artists: DataFrame) -> DataFrame:
    """One catalogue row per artist id, for lookups that must not multiply rows.

    The kept name is the smallest non-null name (null only when the id has
    no non-null name), so the choice is the same on every run.
    """
    return artists.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))


def enrich(interactions: DataFrame, artists: DataFrame) -> DataFrame:
    """Attach names with a left join: uncatalogued artists keep a null name;
    an id with two names doubles its rows."""
    return (interactions.join(artists.select("artist_id", "artist_name").distinct(),
                              "artist_id", "left")
            .select(*interactions.columns, "artist_name"))


def uncatalogued_artists(clean: DataFrame, artists: DataFrame) -> DataFrame:
    """Played artists that the catalogue lacks, with their listeners and plays."""
    missing = clean.join(artists.select("artist_id"), "artist_id", "left_anti")
    return (missing.groupBy("artist_id")
            .agg(F.countDistinct("user_id").alias("n_users"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sum("scrobbles").cast("long").alias("total_scrobbles")))


def profile_scrobbles(scrobbles: DataFrame) -> DataFrame:
    """Row and distinct counts, id ranges and counts of rows later steps drop.

    Two aggregation levels: whole rows are first grouped with their copy
    counts (partially aggregated before the shuffle), then one global pass
    over the distinct rows yields every figure. Distinct id counts treat null
    as one value.
    """
    def outside_int32(c):
        return (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)

    def copies_where(cond):
        return total(F.when(cond, F.col("copies")).otherwise(0))

    rows = scrobbles.groupBy("user_id", "artist_id", "scrobbles").agg(
        F.count(F.lit(1)).alias("copies"))
    return rows.agg(
        total("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        # count(DISTINCT struct(x)) keeps null as a value, unlike count(DISTINCT x).
        F.countDistinct(F.struct("user_id")).alias("n_users"),
        F.countDistinct(F.struct("artist_id")).alias("n_artists"),
        F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"),
        F.min("artist_id").alias("min_artist_id"), F.max("artist_id").alias("max_artist_id"),
        copies_where(F.col("artist_id").isNull()).alias("n_null_artist"),
        copies_where(F.col("scrobbles").isNull()).alias("n_null_scrobbles"),
        copies_where(F.col("scrobbles") <= 0).alias("n_nonpositive"),
        copies_where(outside_int32("user_id")
                     | (F.col("artist_id").isNotNull() & outside_int32("artist_id")))
        .alias("n_over_int32"),
    )


def profile_artists(artists: DataFrame) -> DataFrame:
    """Catalogue profile and the check that artist ids are unique.

    Rows are grouped per (id, name) with copy counts, then per id, then
    globally: three aggregation levels on one shuffle key, no joins.
    """
    rows = artists.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("copies"))
    per_id = rows.groupBy("artist_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_names"),
        F.sum(F.when(F.col("artist_name").isNull(), F.col("copies")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("artist_name") == "", F.col("copies")).otherwise(0)).alias("n_empty"))
    return per_id.agg(
        total("n_rows").alias("n_rows"),
        total("n_distinct_rows").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("n_names") >= 2).alias("n_ids_several_names"),
        total("n_null").alias("n_null_names"),
        total("n_empty").alias("n_empty_names"),
        F.min("artist_id").alias("min_id"), F.max("artist_id").alias("max_id"),
    ).withColumn("ids_unique", F.col("n_ids") == F.col("n_rows"))


def preview(df: DataFrame, order_cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with their rank from 1.

    Planned as a top-k: each partition keeps its best ``n`` before a single
    small merge, so the whole table is never sorted.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    return top_k(df, ordered, n).select("rank", *df.columns)
