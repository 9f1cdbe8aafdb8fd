"""Equi-joins that stay balanced when one key holds a large share of rows.

A crash-level join (units to property notes on ``crash_id``) meets the bulk
crash of an export: one ``crash_id`` can carry a tenth or more of all unit
rows.  A plain shuffle join sends all of them to one task.  ``salted_join``
finds such hot keys on each side first (their number is bounded by
``1 / hot_share`` per side, so the lists are safe to broadcast), spreads a
hot key's rows on the side where it is hot over ``salt_buckets`` tasks and
copies the matching rows of the other side to each bucket.  Other keys take
the ordinary shuffle join.  The output is the same multiset of pairs as an
inner join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float = 0.01) -> DataFrame:
    """Keys of ``df`` holding more than ``hot_share`` of its rows.  At most ``1 / hot_share`` keys qualify, so the
    result is safe to broadcast.  The row total is one scalar action; the
    per-key counts are a partial-then-final aggregation."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.count()
    return counts.where(F.col("_rows") > total * hot_share).select(*keys)


def _salted(df: DataFrame, buckets: int) -> DataFrame:
    """Spread rows over ``buckets`` by a hash of the whole row."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.withColumn("_salt", salt)


def _copied(df: DataFrame, buckets: int) -> DataFrame:
    """One copy of every row per bucket."""
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def salted_join(big: DataFrame, other: DataFrame, keys: Sequence[str],
                hot_share: float = 0.01, salt_buckets: int | None = None) -> DataFrame:
    """Inner equi-join of ``big`` and ``other`` on ``keys`` in which hot keys
    of either side are split over ``salt_buckets`` tasks (as many as a shuffle
    has partitions unless given).

    A key hot in ``big`` has its ``big`` rows spread over the buckets and its
    ``other`` rows copied to each; a key hot only in ``other`` the other way
    round.  Other keys take the ordinary shuffle join.  Output columns:
    ``keys``, then the other columns of ``big``, then those of ``other`` (as
    ``big.join(other, keys)``).
    """
    keys = list(keys)
    salt_buckets = salt_buckets or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_big = F.broadcast(hot_keys(big, keys, hot_share))
    hot_other = F.broadcast(hot_keys(other, keys, hot_share)
                            .join(hot_big, keys, "left_anti"))
    hot = hot_big.unionByName(hot_other)
    big_cols = [c for c in big.columns if c not in keys]
    other_cols = [c for c in other.columns if c not in keys]
    out = [*keys, *big_cols, *other_cols]

    cold = (big.join(hot, keys, "left_anti")
            .join(other.join(hot, keys, "left_anti"), keys))
    big_side_hot = (_salted(big.join(hot_big, keys, "left_semi"), salt_buckets)
                    .join(_copied(other.join(hot_big, keys, "left_semi"), salt_buckets),
                          keys + ["_salt"]))
    other_side_hot = (_copied(big.join(hot_other, keys, "left_semi"), salt_buckets)
                      .join(_salted(other.join(hot_other, keys, "left_semi"), salt_buckets),
                            keys + ["_salt"]))
    return (cold.select(*out)
            .unionByName(big_side_hot.select(*out))
            .unionByName(other_side_hot.select(*out)))
