"""Validation of the crash tables: orphans, conflicting versions of a key
and malformed vehicle numbers, with quarantine tables for the rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import is_valid_vin
from roadstats.session import materialize
from roadstats.sources.tables import PERSON_KEY, UNIT_KEY

ORPHAN_PERSON_ROWS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr)
"""


def orphan_person_rows(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Clean person rows whose unit is missing from ``units`` (raw or clean).
    A NULL key never matches, so such rows are always orphans."""
    keys = units.select(*UNIT_KEY).distinct()
    return persons.join(keys, list(UNIT_KEY), "left_anti").select(*persons.columns)


PERSON_KEY_CONFLICTS_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr, count(*) AS versions
FROM (SELECT DISTINCT * FROM persons) p
GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(*) >= 2
"""


def person_key_conflicts(persons: DataFrame) -> DataFrame:
    """Person keys carried by two or more distinct clean rows."""
    versions = persons.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("versions"))
    return versions.where(F.col("versions") >= 2)


INVALID_VIN_UNITS_SQL = """
SELECT crash_id, unit_nbr, vin,
       CASE WHEN vin IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM (SELECT DISTINCT * FROM units) u
WHERE vin IS NULL OR NOT regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')
"""


def vin_reason(col: str = "vin") -> F.Column:
    """'missing', 'malformed' or NULL for a valid vehicle number."""
    vin = F.col(col)
    return (F.when(vin.isNull(), "missing")
            .when(~is_valid_vin(vin), "malformed"))


def invalid_vin_units(units: DataFrame) -> DataFrame:
    """Clean unit rows whose vin is missing or malformed, with the reason."""
    tagged = units.select("crash_id", "unit_nbr", "vin", vin_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def split_by_vin(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid unit rows, invalid rows with all columns and a reason)."""
    tagged = units.withColumn("reason", vin_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


def write_vin_quarantine(units: DataFrame, path: str) -> tuple[str, str]:
    """Write valid unit rows to ``path/valid`` (the clean table) and rejected
    rows, with their reason, to ``path/quarantine``.  The input is read and
    cleaned once; a rerun replaces the earlier output.  Returns the two
    folders."""
    places = f"{path}/valid", f"{path}/quarantine"
    for rows, place in zip(split_by_vin(materialize(units, "clean_units")), places, strict=True):
        rows.write.mode("overwrite").parquet(place)
    return places
