"""Publication of person records without telling who they are.

Identifiers go, age and ZIP code become coarse, and a record appears only if at
least `LEAST_PERSONS` persons share its attributes.  Where too few do, the ZIP area is
withheld first, and the whole record only if that isn't enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions.predicates import age_band
from roadstats.session import materialize
from roadstats.sources.tables import PERSON_KEY

LEAST_PERSONS = 10
#: Attributes by which a person could be recognised.
ATTRIBUTES = ("age_band", "prsn_gndr_id", "prsn_ethnicity_id", "zip3")

PUBLIC_PERSON_RELEASE_SQL = """
WITH coarse AS (
    SELECT CASE WHEN prsn_age IS NULL THEN 'unknown' WHEN prsn_age <= 15 THEN '0-15'
                WHEN prsn_age <= 24 THEN '16-24' WHEN prsn_age <= 44 THEN '25-44'
                WHEN prsn_age <= 64 THEN '45-64' ELSE '65+' END AS age_band,
           prsn_gndr_id, prsn_ethnicity_id, prsn_injry_sev_id,
           CASE WHEN regexp_matches(drvr_zip, '^[0-9]{5}') THEN substr(drvr_zip, 1, 3) END AS zip3,
           crash_id, unit_nbr, prsn_nbr
    FROM (SELECT DISTINCT * FROM persons) p),
area_size AS (
    SELECT age_band, prsn_gndr_id, prsn_ethnicity_id, zip3, count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS persons
    FROM coarse GROUP BY ALL),
wider AS (
    SELECT c.* REPLACE (CASE WHEN s.persons >= 10 THEN c.zip3 END AS zip3)
    FROM coarse c JOIN area_size s ON c.age_band = s.age_band AND c.prsn_gndr_id IS NOT DISTINCT FROM s.prsn_gndr_id
        AND c.prsn_ethnicity_id IS NOT DISTINCT FROM s.prsn_ethnicity_id AND c.zip3 IS NOT DISTINCT FROM s.zip3),
size AS (
    SELECT age_band, prsn_gndr_id, prsn_ethnicity_id, zip3, count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS persons
    FROM wider GROUP BY ALL)
SELECT w.age_band, w.prsn_gndr_id, w.prsn_ethnicity_id, w.zip3, w.prsn_injry_sev_id
FROM wider w JOIN size s ON w.age_band = s.age_band AND w.prsn_gndr_id IS NOT DISTINCT FROM s.prsn_gndr_id
    AND w.prsn_ethnicity_id IS NOT DISTINCT FROM s.prsn_ethnicity_id AND w.zip3 IS NOT DISTINCT FROM s.zip3
WHERE s.persons >= 10
"""


def coarse_persons(persons: DataFrame) -> DataFrame:
    """Person keys with the attributes that may be published."""
    zip3 = F.when(F.col("drvr_zip").rlike("^[0-9]{5}"), F.substring("drvr_zip", 1, 3))
    return persons.select(*PERSON_KEY, age_band("prsn_age").alias("age_band"), "prsn_gndr_id", "prsn_ethnicity_id",
                          zip3.alias("zip3"), "prsn_injry_sev_id")


def _in_small_group(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` with ``small``: whether fewer than ``least`` persons share the attributes.

    Only the small groups meet the rows in a join.  The large ones, which could fill a
    task, have no partner there, and adaptive execution may split their rows freely.
    """
    group = F.struct(*ATTRIBUTES)
    small = (rows.select(group.alias("group"), *PERSON_KEY).distinct().groupBy("group").agg(F.count("*").alias("persons"))
             .where(F.col("persons") < least).select("group", F.lit(True).alias("small")))
    return rows.withColumn("group", group).join(small, "group", "left").withColumn("small", F.col("small").isNotNull()).drop("group")


def release_persons(persons: DataFrame, out_dir: str, least: int = LEAST_PERSONS) -> DataFrame:
    """Write the records of clean ``persons`` that may be published and return them.

    ``out_dir/released`` gets a row for each released record, ``out_dir/report`` one row
    with ``clean_rows, released_rows, withheld_rows``.  A rerun replaces both.
    """
    spark = persons.sparkSession
    coarse = materialize(coarse_persons(persons), "coarse_persons")
    wider = materialize(_in_small_group(coarse, least).withColumn("zip3", F.when(~F.col("small"), F.col("zip3"))).drop("small"), "wider_persons")
    released = _in_small_group(wider, least).where("NOT small").select(*ATTRIBUTES, "prsn_injry_sev_id")
    released.write.mode("overwrite").parquet(f"{out_dir}/released")
    released = spark.read.parquet(f"{out_dir}/released")
    total, kept = coarse.count(), released.count()
    spark.createDataFrame([(total, kept, total - kept)], "clean_rows bigint, released_rows bigint, withheld_rows bigint").coalesce(
        1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return released


def read_release_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many clean rows were released and withheld."""
    return spark.read.parquet(f"{out_dir}/report")
