"""Approximate figures: distinct crashes per table, heavy-hitter ZIP codes and
age quartiles.  Each is a partial-then-final aggregation whose per-task
state is small (a sketch, or one count per ZIP)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.session import materialize


def approx_distinct_crashes(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """``tbl, crashes``: a HyperLogLog++ estimate of the distinct non-NULL
    ``crash_id`` of each table.  The sketch ignores repeats by construction,
    so raw tables are fine; ``rsd`` 0.01 keeps the error well inside 5 %."""
    parts = [df.agg(F.lit(name).alias("tbl"),
                    F.approx_count_distinct("crash_id", rsd).cast("double").alias("crashes"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def heavy_zip_codes(persons: DataFrame, share: float = 0.0075) -> DataFrame:
    """``drvr_zip, n``: non-NULL driver ZIPs holding at least ``share`` of the
    clean person rows.

    Counts per ZIP are exact: the aggregation combines per task before the
    shuffle, so it moves at most one row per ZIP and task -- less than a
    sketch's candidate lists would for ZIP-sized domains -- and an exact
    count is always inside any error bound.  The per-ZIP table (NULL ZIP
    included) is written once; the total is summed from it, so the
    persons are read a single time.  The cut-off between 0.5 % and 1 %
    keeps every ZIP of at least 1 % and none below 0.5 %.
    """
    counts = materialize(persons.groupBy("drvr_zip").agg(F.count(F.lit(1)).alias("n")),
                         "zip_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return (counts.where(F.col("drvr_zip").isNotNull() & (F.col("n") >= total * share))
            .select("drvr_zip", F.col("n").cast("double").alias("n")))


def approx_age_quartiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``prsn_injry_sev_id, q25, q50, q75`` from a Greenwald-Khanna summary
    of the non-NULL ages per severity (rank error at most 1 / ``accuracy``
    of the group).  Each quartile is an age occurring in the group; a group
    without ages gives NULL quartiles."""
    q = F.percentile_approx("prsn_age", [0.25, 0.5, 0.75], accuracy)
    return (persons.groupBy("prsn_injry_sev_id").agg(q.alias("_q"))
            .select("prsn_injry_sev_id",
                    *[F.col("_q")[i].cast("int").alias(name)
                      for i, name in enumerate(("q25", "q50", "q75"))]))
