"""Frequencies, deterministic rankings and top-k filters.

Every ranking here orders by count descending, then by the value ascending
(code point order) with NULL last, so ties always resolve the same way and
ranks are 1, 2, 3, ... without gaps or shared places.

Top-k results are computed with ``orderBy(...).limit(k)``, which Spark runs
as a per-partition top-k followed by a merge of at most ``k`` rows per
partition (``TakeOrderedAndProject``); only those ``k`` rows are ranked.
Ranking *every* group uses :func:`rank_rows`, which numbers a globally
sorted DataFrame without moving it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.session import materialize


def frequencies(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Rows per combination of ``cols``; NULL is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_order(values: Sequence[str], count_col: str = "n") -> list[Column]:
    """The shared tie-break: count descending, then values ascending, NULL last."""
    return [F.col(count_col).desc()] + [F.col(v).asc_nulls_last() for v in values]


def _number_small(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Number an already bounded DataFrame (at most k rows) in ``order``."""
    rnk = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.select(rnk.alias(rank_col), *df.columns)


def top_rows(df: DataFrame, order: list[Column], k: int,
             rank_col: str = "rnk") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with their 1-based rank.

    A tie at place ``k`` does not add rows.
    """
    return _number_small(df.orderBy(*order).limit(k), order, rank_col)


def top_values(df: DataFrame, col: str, k: int, count_col: str = "n",
               rank_col: str = "rnk") -> DataFrame:
    """The ``k`` most frequent values of ``col``: ``rnk, col, n``."""
    freq = frequencies(df, col, name=count_col)
    return top_rows(freq, count_order([col], count_col), k, rank_col)


def top_value(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """The single most frequent value of ``col`` and its count (no row when
    ``df`` is empty)."""
    freq = frequencies(df, col, name=count_col)
    return freq.orderBy(*count_order([col], count_col)).limit(1)


def rank_range(df: DataFrame, col: str, first: int, last: int,
               count_col: str = "n", rank_col: str = "rnk") -> DataFrame:
    """Values at frequency ranks ``first`` to ``last`` (1-based, inclusive)."""
    top = top_values(df, col, last, count_col, rank_col)
    return top.where(F.col(rank_col) >= first)


def keep_top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among its ``k`` most frequent values.

    NULL may take one of the ``k`` places, but its rows never match, as with
    SQL ``IN``.  The list has at most ``k`` rows, so broadcasting it is safe.
    """
    top = top_values(df, col, k).select(col)
    return df.join(F.broadcast(top), on=col, how="left_semi").select(*df.columns)


def top_value_per_group(df: DataFrame, group: str | Sequence[str], col: str,
                        count_col: str = "n") -> DataFrame:
    """For each group, the most frequent value of ``col`` and its count."""
    groups = [group] if isinstance(group, str) else list(group)
    return pick_top_per_group(frequencies(df, *groups, col, name=count_col),
                              groups, col, count_col)


def pick_top_per_group(freq: DataFrame, group: str | Sequence[str], col: str,
                       count_col: str = "n") -> DataFrame:
    """From a table of counts per (group, value), the top value per group.

    The pick is a ``row_number() == 1`` filter that Spark limits on both
    sides of the shuffle, so each task forwards one row per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    pos = F.row_number().over(
        Window.partitionBy(*groups).orderBy(*count_order([col], count_col)))
    return (freq.withColumn("_pos", pos).where(F.col("_pos") == 1)
            .select(*groups, col, count_col))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rnk") -> DataFrame:
    """Number every row of ``df`` in a total ``order`` (1, 2, 3, ...).

    The rows are range-partitioned and sorted, tagged with their partition
    and position and written once (so both passes below see exactly the same
    numbering), each
    partition's size is counted, and a row's rank is the number of rows in
    earlier partitions plus its position in its own.  Only one row per
    partition ever gathers in one place.  ``order`` must be total, or ranks
    among tied rows are arbitrary.
    """
    staged = materialize(df.orderBy(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_id", F.monotonically_increasing_id()), "ranked")
    # monotonically_increasing_id() puts the partition index in the upper
    # 31 bits and the row's position within the partition in the lower 33.
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (staged.join(F.broadcast(offsets), on="_part")
            .select((F.col("_offset") + local + 1).cast("bigint").alias(rank_col),
                    *df.columns))
