"""Seeded random order and exact ranks within large groups.

Random picks must be reproducible across task retries, so the "random" order
is a seeded hash of the row's id rather than ``rand()``.

Ranking a group with a window sends the whole group to one task. Here a
group is split into ordered buckets by the high bits of the order key: each
bucket is ranked on its own, and the ranks of the buckets before it are
added from a small per-bucket count table. The result equals a
``row_number`` over the whole group, but no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**16 buckets per group: a group must exceed tens of billions of rows
# before one bucket reaches a million rows.
BUCKET_BITS = 16


def seeded_order(seed: str, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random sort key that depends only on seed and columns."""
    return F.xxhash64(F.lit(seed), *cols)


def rank_within(df: DataFrame, group_cols: Sequence[str], order_col: str, tie_col: str,
                rank_name: str = "rank", bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Adds ``rank_name``: 1-based position of each row in its group, ordered
    by the 64-bit ``order_col`` and then ``tie_col``, computed bucket-wise."""
    groups = list(group_cols)
    bucket = F.shiftright(F.col(order_col), 64 - bucket_bits)
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*groups, "__bucket").orderBy(order_col, tie_col)
    ranked = with_bucket.withColumn("__inner", F.row_number().over(inner))
    # Null groups are groups like any other.
    keys = [*groups, "__bucket"]
    offsets = offsets.select(*[F.col(c).alias(f"__of_{c}") for c in keys], "__offset")
    joined = ranked.join(offsets, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in keys], "inner")
    return joined.withColumn(rank_name, (F.col("__offset") + F.col("__inner")).cast("long")).drop(
        "__bucket", "__inner", "__offset", *[f"__of_{c}" for c in keys])
