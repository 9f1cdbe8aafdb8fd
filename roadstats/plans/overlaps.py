"""What comes together: offences charged to one unit, and signs of alcohol in one crash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import matches, mentions, normalise_text
from roadstats.plans.profiles import WHITE_SPACE
from roadstats.sources.tables import UNIT_KEY

CHARGES_MADE_TOGETHER_SQL = f"""
WITH o AS (
    SELECT DISTINCT crash_id, unit_nbr,
           upper(regexp_replace(regexp_replace(charge, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '{WHITE_SPACE}+', ' ', 'g')) AS offence
    FROM charges WHERE charge IS NOT NULL),
n AS (SELECT offence, count(*) AS units FROM o GROUP BY offence),
b AS (SELECT a.offence AS offence_a, b.offence AS offence_b, count(*) AS units_both
      FROM o a JOIN o b ON a.crash_id = b.crash_id AND a.unit_nbr = b.unit_nbr AND a.offence < b.offence GROUP BY ALL)
SELECT offence_a, offence_b, units_both, x.units AS units_a, y.units AS units_b,
       units_both / x.units AS share_a, units_both / y.units AS share_b
FROM b JOIN n x ON x.offence = offence_a JOIN n y ON y.offence = offence_b
"""


def charges_made_together(charges: DataFrame) -> DataFrame:
    """Pairs of different offences that some unit is charged with both of.

    ``offence_a, offence_b`` (normalised texts, the smaller first), the units with both
    and with each, and how often each comes with the other.  A unit's repeated charges
    are reduced to its distinct offences before any pair is made.
    """
    held = charges.where("charge IS NOT NULL").select(*UNIT_KEY, normalise_text("charge").alias("offence")).distinct()
    units = held.groupBy("offence").agg(F.count("*").alias("units"))
    pairs = (held.withColumnRenamed("offence", "offence_a").join(held.withColumnRenamed("offence", "offence_b"), list(UNIT_KEY))
             .where("offence_a < offence_b").groupBy("offence_a", "offence_b").agg(F.count("*").alias("units_both")))
    return (pairs.join(units.toDF("offence_a", "units_a"), "offence_a").join(units.toDF("offence_b", "units_b"), "offence_b")
            .select("offence_a", "offence_b", "units_both", "units_a", "units_b",
                    (F.col("units_both") / F.col("units_a")).alias("share_a"), (F.col("units_both") / F.col("units_b")).alias("share_b")))


ALCOHOL_EVIDENCE_OVERLAP_SQL = """
WITH s AS (
    SELECT crash_id, lower(charge) LIKE '%alcohol%' AS charged_alcohol,
           lower(charge) LIKE '%intoxicated%' OR lower(charge) LIKE '%dwi%' AS charged_intoxicated, false AS factor, false AS tested FROM charges
    UNION ALL SELECT crash_id, false, false, lower(contrib_factr_1_id) LIKE '%alcohol%' OR lower(contrib_factr_1_id) LIKE '%drinking%', false FROM units
    UNION ALL SELECT crash_id, false, false, false, prsn_alc_rslt_id = 'POSITIVE' FROM persons),
c AS (SELECT crash_id, coalesce(bool_or(charged_alcohol), false) AS charged_alcohol, coalesce(bool_or(charged_intoxicated), false) AS charged_intoxicated,
             coalesce(bool_or(factor), false) AS factor, coalesce(bool_or(tested), false) AS tested FROM s GROUP BY crash_id)
SELECT charged_alcohol, charged_intoxicated, factor, tested, count(*) AS crashes FROM c GROUP BY ALL
"""


def alcohol_evidence_overlap(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Crashes by the signs of alcohol that they carry: in the text of a charge, in other
    words for it, in a unit's contributing factor, and in a person's test.

    Every table is reduced to a row for each crash and task before the tables meet."""
    signs = {
        "charged_alcohol": (charges, mentions("charge", "alcohol")),
        "charged_intoxicated": (charges, mentions("charge", "intoxicated") | mentions("charge", "dwi")),
        "factor": (units, mentions("contrib_factr_1_id", "alcohol") | mentions("contrib_factr_1_id", "drinking")),
        "tested": (persons, matches(prsn_alc_rslt_id="POSITIVE")),
    }
    seen = [table.select("crash_id", *[F.coalesce(sign, F.lit(False)).alias(name) if source is table else F.lit(False).alias(name)
                                       for name, (source, sign) in signs.items()]) for table in (units, persons, charges)]
    crashes = reduce(DataFrame.unionByName, seen).groupBy("crash_id").agg(*[F.bool_or(name).alias(name) for name in signs])
    return crashes.groupBy(*signs).agg(F.count("*").alias("crashes"))
