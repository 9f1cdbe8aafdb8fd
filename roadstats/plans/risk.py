"""How much likelier some persons are to be hurt than others.

Counts alone favour common values, so each value of an attribute gets a rate, the range
in which the true rate lies, and a comparison with everyone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.predicates import INJURY_LEVELS, is_in
from roadstats.plans.columns import value_counts
from roadstats.session import materialize
from roadstats.sources.tables import UNIT_KEY

PERSON_ATTRIBUTES = ("prsn_gndr_id", "prsn_ethnicity_id", "prsn_occpnt_pos_id")
UNIT_ATTRIBUTES = ("veh_body_styl_id", "veh_make_id", "veh_color_id", "contrib_factr_1_id")
#: Standard deviations on either side that hold 95 % of a normal distribution.
_Z = 1.96

_HURT = "prsn_injry_sev_id IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY', 'KILLED')"
INJURY_RISK_FACTORS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
cases AS (
    {" UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value, coalesce({_HURT}, false) AS hurt FROM p" for a in PERSON_ATTRIBUTES)}
    UNION ALL
    {" UNION ALL ".join(f"SELECT '{a}', value, coalesce({_HURT}, false) FROM (SELECT DISTINCT p.*, u.{a} AS value FROM p JOIN u USING (crash_id, unit_nbr)) x" for a in UNIT_ATTRIBUTES)}),
counts AS (SELECT attribute, value, count(*) AS cases, count(*) FILTER (WHERE hurt) AS hurt FROM cases GROUP BY attribute, value),
rates AS (
    SELECT *, hurt / cases AS rate, sum(cases) OVER a - cases AS others, sum(hurt) OVER a - hurt AS others_hurt
    FROM counts WINDOW a AS (PARTITION BY attribute))
SELECT attribute, value, cases, hurt, rate,
       (rate + 3.8416 / (2 * cases) - 1.96 * sqrt(rate * (1 - rate) / cases + 3.8416 / (4.0 * cases * cases))) / (1 + 3.8416 / cases) AS rate_low,
       (rate + 3.8416 / (2 * cases) + 1.96 * sqrt(rate * (1 - rate) / cases + 3.8416 / (4.0 * cases * cases))) / (1 + 3.8416 / cases) AS rate_high,
       CASE WHEN others_hurt > 0 THEN rate / (others_hurt / others) END AS relative_risk
FROM rates
"""


def _attribute_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """``attribute, value, cases, hurt``.

    A person counts once for each different value that the versions of their unit have.
    So persons are counted for each unit first, and meet its distinct values as numbers;
    no person row crosses the join, however many share a unit.  The values of a unit
    travel as one short list for each attribute, so each unit is one row as well.

    Persons are cleaned once: both counts read the few columns they need from a table
    written in between.
    """
    hurt = F.coalesce(is_in("prsn_injry_sev_id", INJURY_LEVELS), F.lit(False))
    cases = materialize(persons.select(*UNIT_KEY, *PERSON_ATTRIBUTES, hurt.alias("is_hurt")), "person_cases")
    own = value_counts(cases, PERSON_ATTRIBUTES, "is_hurt").select(
        "col", "value", F.col("n").alias("cases"), F.when(F.col("is_hurt"), F.col("n")).otherwise(0).alias("hurt"))
    in_unit = cases.groupBy(*UNIT_KEY).agg(F.count("*").alias("cases"), F.count_if("is_hurt").alias("hurt"))
    # Structs, since collect_set drops a bare NULL.
    values = units.groupBy(*UNIT_KEY).agg(*[F.collect_set(F.struct(F.col(a).alias("value"))).alias(a) for a in UNIT_ATTRIBUTES])
    lists = F.array(*[F.struct(F.lit(a).alias("col"), F.col(a).alias("values")) for a in UNIT_ATTRIBUTES])
    shared = values.join(in_unit, list(UNIT_KEY)).select("cases", "hurt", F.inline(lists)).select("col", F.inline("values"), "cases", "hurt")
    return (own.unionByName(shared).groupBy(F.col("col").alias("attribute"), "value")
            .agg(F.sum("cases").alias("cases"), F.sum("hurt").alias("hurt")))


def injury_risk_factors(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each attribute and value, NULL included, of clean persons and their units:
    ``cases``, ``hurt``, ``rate`` with its 95 % Wilson interval ``rate_low`` to
    ``rate_high``, and ``relative_risk``, the rate divided by that of the attribute's
    other cases (NULL if none of those is hurt)."""
    rate, n, z2 = F.col("hurt") / F.col("cases"), F.col("cases").cast("double"), _Z * _Z
    centre, reach = rate + z2 / (2 * n), _Z * F.sqrt(rate * (1 - rate) / n + z2 / (4 * n * n))
    attribute = Window.partitionBy("attribute")
    others, others_hurt = (F.sum(c).over(attribute) - F.col(c) for c in ("cases", "hurt"))
    counted = _attribute_counts(persons, units).select("*", others.alias("others"), others_hurt.alias("others_hurt"))
    return counted.select(
        "attribute", "value", "cases", "hurt", rate.alias("rate"), ((centre - reach) / (1 + z2 / n)).alias("rate_low"),
        ((centre + reach) / (1 + z2 / n)).alias("rate_high"),
        F.when(F.col("others_hurt") > 0, rate / (F.col("others_hurt") / F.col("others"))).alias("relative_risk"))
