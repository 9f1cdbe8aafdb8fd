"""The whole crash report: manifest -> clean tables -> eight answers -> one table.

Each input table is cleaned once and written (so the eight analyses read
clean Parquet instead of deduplicating again, and a lost executor never
loses a cleaned table), then every answer line becomes a row of
``analysis, rnk, grp, item, n``:

* ``rnk`` -- 1 for single-row answers and for the per-style answer, else
  the answer's rank;
* ``grp`` -- the body style for ``ethnicity_by_body_style``, else NULL;
* ``item`` -- the answered value (state, make, ethnicity or ZIP), NULL for
  pure counts and where the answered value is NULL;
* ``n`` -- the answer's count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.plans import analyses as A
from roadstats.sources.manifest import (
    clean_table_paths, read_manifest, write_clean_tables)

REPORT_COLUMNS = ("analysis", "rnk", "grp", "item", "n")


def _rows(df: DataFrame, name: str, rnk: Column | None = None,
          grp: Column | None = None, item: Column | None = None) -> DataFrame:
    text_null = F.lit(None).cast("string")
    return df.select(
        F.lit(name).alias("analysis"),
        (rnk if rnk is not None else F.lit(1)).cast("bigint").alias("rnk"),
        (grp if grp is not None else text_null).cast("string").alias("grp"),
        (item if item is not None else text_null).cast("string").alias("item"),
        F.col("n").cast("bigint").alias("n"))


def report(persons: DataFrame, units: DataFrame, charges: DataFrame,
           endorsements: DataFrame, damages: DataFrame) -> DataFrame:
    """All eight answers over clean tables, one row per answer line."""
    rnk = F.col("rnk")
    parts = [
        _rows(A.male_fatalities(persons), "male_fatalities"),
        _rows(A.two_wheeler_charges(units, charges), "two_wheeler_charges"),
        _rows(A.top_state_for_females(persons), "top_state_for_females",
              item=F.col("drvr_lic_state_id")),
        _rows(A.injury_makes_ranked(persons, units), "injury_makes_ranked",
              rnk=rnk, item=F.col("veh_make_id")),
        _rows(A.ethnicity_by_body_style(persons, units), "ethnicity_by_body_style",
              grp=F.col("veh_body_styl_id"), item=F.col("prsn_ethnicity_id")),
        _rows(A.alcohol_zip_codes(persons, charges), "alcohol_zip_codes",
              rnk=rnk, item=F.col("drvr_zip")),
        _rows(A.severe_insured_crashes(units, damages), "severe_insured_crashes"),
        _rows(A.speeding_makes(endorsements, charges, units, persons), "speeding_makes",
              rnk=rnk, item=F.col("veh_make_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_report(spark: SparkSession, manifest_path: str, work: str, out_path: str) -> DataFrame:
    """Load the export a manifest names, write its clean tables under
    ``work``, write the report to ``out_path`` (replacing an earlier run)
    and return the written report.  A rerun after a stop rewrites the same
    tables and the same report."""
    entries = read_manifest(spark, manifest_path)
    write_clean_tables(spark, entries, work)
    paths = clean_table_paths(entries, work)
    t = {kind: spark.read.parquet(path) for kind, path in paths.items()}
    answers = report(t["persons"], t["units"], t["charges"], t["endorsements"], t["damages"])
    answers.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)

