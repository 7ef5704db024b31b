"""Seeded, partition-independent pseudo-random keys.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster would pick other rows. These helpers derive randomness from the row's
own values instead: the lowercase hex MD5 of ``'<seed>:<v1>:<v2>...'``. The
same input gives the same key on any partitioning, in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits turned into an integer: 15 hex digits fit a signed 64-bit long.
HEX_DIGITS = 15


def seeded_md5(seed: int | str, *cols: str | Column) -> Column:
    """Hex MD5 of the text ``'<seed>:<col1>:<col2>...'`` (decimal for numbers)."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str)
                                  else c.cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def hex_prefix_to_long(hex_col: Column, digits: int = HEX_DIGITS) -> Column:
    """The first ``digits`` hex digits of ``hex_col`` as a non-negative long."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("long")


def seeded_long(seed: int | str, *cols: str | Column) -> Column:
    """A pseudo-random non-negative long derived from ``seed`` and the columns."""
    return hex_prefix_to_long(seeded_md5(seed, *cols))
