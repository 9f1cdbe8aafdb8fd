"""Counting, distinct attachment and first-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_unique(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """One row with the number of distinct combinations of ``cols``.

    Unlike ``count(DISTINCT ...)``, a NULL value counts as one value.
    """
    return count_rows(df.select(*cols).distinct(), name)


def attach_distinct(left: DataFrame, right: DataFrame, on: Sequence[str],
                    cols: Sequence[str], left_is_distinct: bool = True) -> DataFrame:
    """All columns of ``left`` plus ``cols`` of matching ``right`` rows, once
    per distinct combination (inner equi-join on ``on``; NULL keys never
    match).

    When ``left`` has no repeated rows (a clean table), the result equals
    ``left ⋈ right`` made distinct, but only the narrow side
    ``right[on + cols]`` is deduplicated, which avoids a second full-width
    aggregation over the joined rows.
    """
    on = list(on)
    narrow = right.select(*on, *cols).distinct()
    joined = left.join(narrow, on=on, how="inner").select(*left.columns, *cols)
    return joined if left_is_distinct else joined.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """The first row of each key when ordered by ``order`` ascending, NULL last.

    Written as a ``min`` over a struct, so the choice is a partial-then-final
    aggregation: a key holding a large share of all rows never lands whole in
    one task.  Returns ``keys`` followed by ``order``.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    best = F.min(F.struct(*parts)).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order])
