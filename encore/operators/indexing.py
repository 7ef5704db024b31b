"""Global orderings without a single-partition sort.

A global ``row_number()`` or running sum over an unpartitioned window moves
every row into one task. These operators instead cut the ordering key into
ranges at approximate quantiles (a few hundred boundaries, collected to the
driver), number or sum rows within each range in parallel, and add per-range
offsets taken from a table with one row per range. The result is exact; only
the balance of the ranges is approximate.

All expressions are deterministic, so a recomputed partition after an
executor loss yields the same numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from encore.functions.hashing import hex_prefix_to_long, seeded_md5

INT32_MAX = 2147483647
# Rows per range aimed for when cutting an ordering into ranges, and the
# most ranges (also the resolution of the quantile probes).
TARGET_ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1024


@dataclass
class DenseIndex:
    """A numbering 0..count-1 of distinct keys, with the number of keys."""
    table: DataFrame
    count: int


def _range_of(value: Column, bounds: list) -> Column:
    """Index of the range holding ``value``: how many boundaries are <= it."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= value))


def _cut(df: DataFrame, sort_value: str) -> tuple[DataFrame, int, int]:
    """Add ``_range`` to ``df``; returns (df, row count, number of ranges).

    One pass computes the row count and ``MAX_RANGES - 1`` approximate
    quantiles of ``sort_value``; the number of ranges then follows from the
    row count and the boundaries are picked from the quantiles.
    """
    probs = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(sort_value, probs, 10 * MAX_RANGES).alias("q")).collect()[0]
    n_rows = row["n"]
    n_ranges = min(MAX_RANGES, max(1, -(-n_rows // TARGET_ROWS_PER_RANGE)))
    if n_ranges <= 1 or not row["q"]:
        return df.withColumn("_range", F.lit(0)), n_rows, 1
    step = MAX_RANGES / n_ranges
    picks = {row["q"][min(len(row["q"]) - 1, int(round(j * step)) - 1)] for j in range(1, n_ranges)}
    bounds = sorted(v for v in picks if v is not None)
    return df.withColumn("_range", _range_of(F.col(sort_value), bounds)), n_rows, len(bounds) + 1


def dense_index(keys: DataFrame, key: str, idx_col: str = "idx",
                order_by: list[Column] | None = None, sort_value: Column | None = None,
                limit: int | None = INT32_MAX, what: str = "keys") -> DenseIndex:
    """Number the distinct values of ``key`` 0, 1, 2, ... without gaps.

    By default numbers follow ascending ``key``. ``order_by`` gives another
    total order; ``sort_value`` must then be a numeric column that never
    decreases along it (used to cut the order into ranges). Raises a clear
    error when the count exceeds ``limit`` (32-bit by default).
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    order_by = order_by or [F.col(key)]
    distinct = distinct.withColumn("_sort", sort_value if sort_value is not None else F.col(key))
    ranged, total, n_ranges = _cut(distinct, "_sort")
    if n_ranges == 1:
        sizes = [{"_range": 0, "count": total}]
    else:
        sizes = ranged.groupBy("_range").count().orderBy("_range").collect()
    if limit is not None and total > limit:
        raise ValueError(
            f"{what}: {total} distinct values exceed the limit of {limit} indexes; "
            "32-bit model ids cannot hold them")
    offsets, running = [], 0
    for r in sizes:
        offsets.append((r["_range"], running))
        running += r["count"]
    offset_map = F.create_map(*[F.lit(v) for pair in offsets for v in pair]) if offsets else None
    w = Window.partitionBy("_range").orderBy(*order_by)
    numbered = ranged.withColumn(
        idx_col,
        (F.element_at(offset_map, F.col("_range")) + F.row_number().over(w) - 1).cast("int")
        if offset_map is not None else F.lit(None).cast("int"))
    return DenseIndex(numbered.select(key, idx_col), total)


def hash_order_index(keys: DataFrame, key: str, seed: int, idx_col: str = "pos") -> DenseIndex:
    """Dense numbering of ``key`` in a seeded pseudo-random order.

    The order is the hex MD5 of ``'<seed>:<key>'``, then ``key``; it spreads
    consecutive numbers over the whole key space.
    """
    h = seeded_md5(seed, F.col(key))
    return dense_index(keys, key, idx_col=idx_col, order_by=[h, F.col(key)],
                       sort_value=hex_prefix_to_long(h), limit=None)


def running_total(df: DataFrame, order_col: str, value_col: str,
                  out_col: str = "below") -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows whose ``order_col``
    is strictly smaller. ``order_col`` must be numeric and unique per row.

    Ranges are cut at approximate quantiles of ``order_col``; each range sums
    in parallel, and range offsets come from a one-row-per-range table.
    """
    ranged, _, n_ranges = _cut(df, order_col)
    if n_ranges == 1:
        sums = [{"_range": 0, "_s": 0}]
    else:
        sums = (ranged.groupBy("_range").agg(F.sum(value_col).alias("_s"))
                .orderBy("_range").collect())
    offsets, running = [], 0
    for r in sums:
        offsets.append((r["_range"], running))
        running += r["_s"] or 0
    if not offsets:
        return df.withColumn(out_col, F.lit(0).cast("long"))
    offset_map = F.create_map(*[F.lit(v) for pair in offsets for v in pair])
    w = (Window.partitionBy("_range").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn(
        out_col,
        F.element_at(offset_map, F.col("_range")) + F.coalesce(F.sum(value_col).over(w), F.lit(0)))
        .drop("_range"))


# Groups with more rows than this are ranked in parallel ranges instead of
# by one window task.
HOT_GROUP_ROWS = 5_000_000


def _split_hot_groups(df: DataFrame, key: str, sort_value: Column, at_most: int | None = None):
    """Separate rows of groups larger than ``HOT_GROUP_ROWS``. There are none
    if ``df`` is known to have ``at_most`` so many rows.

    Hot rows gain ``_range`` and ``_rg_size`` (the group's row count).

    Size bounds of what is collected and broadcast: at most
    rows / HOT_GROUP_ROWS hot keys, and at most rows / TARGET_ROWS_PER_RANGE
    ranges over all of them (each hot key gets ceil(n / TARGET_ROWS_PER_RANGE)).

    Returns (ordinary rows, hot rows with ``_range`` and ``_n``) or
    (df, None) when no group is hot. Hot groups are found by one partially
    aggregated count (there can be at most rows / HOT_GROUP_ROWS of them);
    each is cut into ranges at its own approximate quantiles of
    ``sort_value``.
    """
    if at_most is not None and at_most <= HOT_GROUP_ROWS:
        return df, None
    spark = df.sparkSession
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rg_size"))
           .where(F.col("_rg_size") > HOT_GROUP_ROWS).collect())
    if not hot:
        return df, None
    hot_keys = spark.createDataFrame([(r[key], r["_rg_size"]) for r in hot],
                                     df.select(key).schema.add("_rg_size", LongType()))
    ordinary = df.join(F.broadcast(hot_keys.select(key)), key, "left_anti")
    big = df.join(F.broadcast(hot_keys), key).withColumn("_rg_value", sort_value)
    probs = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    quantiles = big.groupBy(key).agg(
        F.percentile_approx("_rg_value", probs, 10 * MAX_RANGES).alias("q"),
        F.first("_rg_size").alias("n")).collect()
    bounds = []
    for r in quantiles:
        n_ranges = min(MAX_RANGES, max(1, -(-r["n"] // TARGET_ROWS_PER_RANGE)))
        step = MAX_RANGES / n_ranges
        picks = sorted({r["q"][min(len(r["q"]) - 1, int(round(j * step)) - 1)]
                        for j in range(1, n_ranges)} - {None})
        bounds.append((r[key], [float(b) for b in picks]))
    bounds_df = spark.createDataFrame(
        bounds, df.select(key).schema.add("_rg_bounds", ArrayType(DoubleType())))
    below = F.filter(F.col("_rg_bounds"), lambda b: b <= F.col("_rg_value"))
    ranged = (big.join(F.broadcast(bounds_df), key)
              .withColumn("_range", F.size(below))
              .drop("_rg_bounds", "_rg_value"))
    return ordinary, ranged


def _range_offsets(ranged: DataFrame, key: str, value: Column) -> DataFrame:
    """(key, _range, _off): the sum of ``value`` over earlier ranges of the key
    (a table with one row per hot key and range, built on the driver)."""
    spark = ranged.sparkSession
    sums = ranged.groupBy(key, "_range").agg(F.sum(value).alias("_s")).collect()
    rows, totals = [], {}
    for r in sorted(sums, key=lambda r: (r[key], r["_range"])):
        running = totals.get(r[key], 0)
        rows.append((r[key], r["_range"], running))
        totals[r[key]] = running + (r["_s"] or 0)
    schema = ranged.select(key).schema.add("_range", IntegerType()).add("_rg_offset", LongType())
    return spark.createDataFrame(rows, schema)


def rank_within_groups(df: DataFrame, key: str, order_by: list[Column], sort_value: Column,
                       rank_col: str = "_rn", size_col: str = "_n") -> DataFrame:
    """Add the 1-based rank of each row within its ``key`` group, following
    ``order_by``, and the group's size.

    Ordinary groups use one window partition each. A group larger than
    ``HOT_GROUP_ROWS`` is cut into ranges at its own approximate quantiles of
    ``sort_value`` (numeric, never decreasing along ``order_by``), numbered
    range by range in parallel and shifted by per-range offsets, so a key
    holding a third of all rows is spread over many tasks.
    """
    whole = Window.partitionBy(key).orderBy(*order_by)
    ordinary, ranged = _split_hot_groups(df, key, sort_value)

    def windowed(part: DataFrame) -> DataFrame:
        # Both functions share one partitioning and ordering: one sort, one
        # window operator.
        return part.select(
            "*", F.row_number().over(whole).alias(rank_col),
            F.count(F.lit(1)).over(
                whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            .alias(size_col))

    if ranged is None:
        return windowed(df)
    offsets = _range_offsets(ranged, key, F.lit(1))
    w = Window.partitionBy(key, "_range").orderBy(*order_by)
    numbered = (ranged.join(F.broadcast(offsets), [key, "_range"])
                .withColumn(rank_col, F.col("_rg_offset") + F.row_number().over(w))
                .withColumn(size_col, F.col("_rg_size")))
    out = windowed(ordinary)
    return out.unionByName(numbered.select(*out.columns))


def running_total_within_groups(df: DataFrame, key: str, order_col: str, value_col: str,
                                out_col: str = "below", at_most: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same ``key``
    whose ``order_col`` (numeric, unique within the key) is smaller.
    ``at_most`` is a bound on the rows of ``df``, if one is known.

    Ordinary groups use one window partition each; groups larger than
    ``HOT_GROUP_ROWS`` are summed in parallel ranges with per-range offsets.
    """
    before = (Window.partitionBy(key).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    ordinary, ranged = _split_hot_groups(df, key, F.col(order_col).cast("double"), at_most)

    def windowed(part: DataFrame) -> DataFrame:
        return part.withColumn(out_col, F.coalesce(F.sum(value_col).over(before), F.lit(0)))

    if ranged is None:
        return windowed(df)
    offsets = _range_offsets(ranged, key, F.col(value_col))
    w = (Window.partitionBy(key, "_range").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    summed = (ranged.join(F.broadcast(offsets), [key, "_range"])
              .withColumn(out_col, F.col("_rg_offset")
                          + F.coalesce(F.sum(value_col).over(w), F.lit(0))))
    out = windowed(ordinary)
    return out.unionByName(summed.select(*out.columns))
