"""Single-operator queries over the clean crash tables.

These are the building blocks of the analyses, each applied on its own:
projections, filters, joins, deduplication, counting and ranking.  They
take clean tables and return lazy DataFrames; each ``*_SQL`` constant
states the expected result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import (
    ENDORSEMENT_PLACEHOLDERS, MOTORCYCLE_STYLES, SEVERE_DAMAGE_LEVELS, any_in,
    is_in, matches, mentions, not_in)
from roadstats.operators.joins import salted_join
from roadstats.operators.ranking import (
    count_order, frequencies, keep_top_values, rank_range as rank_range_op,
    rank_rows, top_value as top_value_op, top_value_per_group as top_per_group_op,
    top_values)
from roadstats.operators.relations import (
    attach_distinct, count_rows as count_rows_op, count_unique, first_per_key)
from roadstats.session import materialize
from roadstats.sources.tables import UNIT_KEY, clean

KEY = list(UNIT_KEY)

PROJECT_COLUMNS_SQL = "SELECT crash_id, veh_make_id FROM (SELECT DISTINCT * FROM units) u"


def project_columns(units: DataFrame) -> DataFrame:
    """Crash and make of every clean unit row (a multiset)."""
    return units.select("crash_id", "veh_make_id")


FILTER_EQUALS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM persons) p
WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
"""


def filter_equals(persons: DataFrame) -> DataFrame:
    """Clean person rows exactly male and killed."""
    return persons.where(matches(prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"))


FILTER_SQL_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM persons) p WHERE prsn_gndr_id = 'FEMALE'
"""


def filter_sql(persons: DataFrame, predicate: str = "prsn_gndr_id = 'FEMALE'") -> DataFrame:
    """Clean person rows for which a SQL predicate text is true."""
    return persons.where(predicate)


FILTER_IN_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM units) u
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""


def filter_in(units: DataFrame, styles: tuple[str, ...] = MOTORCYCLE_STYLES) -> DataFrame:
    """Clean unit rows whose body style is in a literal list."""
    return units.where(is_in("veh_body_styl_id", styles))


FILTER_NOT_IN_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM endorsements) e
WHERE drvr_lic_endors_id NOT IN ('NONE', 'UNKNOWN', 'UNLICENSED')
"""


def filter_not_in(endorsements: DataFrame,
                  values: tuple[str, ...] = ENDORSEMENT_PLACEHOLDERS) -> DataFrame:
    """Clean endorsement rows outside the placeholder list (NULL dropped)."""
    return endorsements.where(not_in("drvr_lic_endors_id", values))


FILTER_ANY_IN_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM units) u
WHERE veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
   OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
"""


def filter_any_in(units: DataFrame,
                  levels: tuple[str, ...] = SEVERE_DAMAGE_LEVELS) -> DataFrame:
    """Clean unit rows with either damage scale at a severe level."""
    return units.where(any_in(["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"], levels))


FILTER_NOT_NULL_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM units) u WHERE fin_resp_type_id IS NOT NULL
"""


def filter_not_null(units: DataFrame) -> DataFrame:
    """Clean unit rows with any financial responsibility value."""
    return units.where(F.col("fin_resp_type_id").isNotNull())


TEXT_CONTAINS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM charges) c WHERE lower(charge) LIKE '%alcohol%'
"""


def text_contains(charges: DataFrame, word: str = "alcohol") -> DataFrame:
    """Clean charge rows whose text mentions ``word`` in any letter case."""
    return charges.where(mentions("charge", word))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM damages"


def dedup_rows(damages: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equal to NULL)."""
    return clean(damages)


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT * FROM persons) p"


def count_rows(persons: DataFrame) -> DataFrame:
    """Number of clean person rows."""
    return count_rows_op(persons)


JOIN_COMPOSITE_KEY_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges)
SELECT crash_id, unit_nbr, u.veh_make_id, c.charge FROM u JOIN c USING (crash_id, unit_nbr)
"""


def join_composite_key(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Every (clean unit, clean charge) pair of the same crash and unit."""
    return (units.select(*KEY, "veh_make_id")
            .join(charges.select(*KEY, "charge"), KEY)
            .select(*KEY, "veh_make_id", "charge"))


JOIN_SINGLE_KEY_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), d AS (SELECT DISTINCT * FROM damages)
SELECT crash_id, u.unit_nbr, d.damaged_property FROM u JOIN d USING (crash_id)
"""


def join_single_key(units: DataFrame, damages: DataFrame, hot_share: float = 0.01,
                    salt_buckets: int | None = None) -> DataFrame:
    """Every clean unit paired with every clean damage note of its crash.

    The crash key is skewed (a bulk crash carries a large share of all
    units), so hot crashes are salted over several tasks.  Both sides are
    written once, since finding hot crashes and splitting the join read them
    several times.
    """
    damages = materialize(damages, "clean_damages")
    keys = materialize(units.select("crash_id", "unit_nbr"), "unit_keys")
    return salted_join(keys, damages, ["crash_id"],
                       hot_share=hot_share, salt_buckets=salt_buckets)


JOIN_ATTACH_DISTINCT_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT DISTINCT p.*, u.veh_make_id FROM p JOIN u USING (crash_id, unit_nbr)
"""


def join_attach_distinct(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each clean person with the make of its unit, once per distinct make."""
    return attach_distinct(persons, units, KEY, ["veh_make_id"])


JOIN_CHAIN_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges), e AS (SELECT DISTINCT * FROM endorsements)
SELECT DISTINCT p.*, e.drvr_lic_endors_id, c.charge, u.veh_color_id, u.veh_make_id
FROM p JOIN u USING (crash_id, unit_nbr) JOIN c USING (crash_id, unit_nbr)
     JOIN e USING (crash_id, unit_nbr)
WHERE lower(c.charge) LIKE '%speed%'
"""


def join_chain(persons: DataFrame, units: DataFrame, charges: DataFrame,
               endorsements: DataFrame, word: str = "speed") -> DataFrame:
    """Endorsement, speeding charge, colour and make carried onto persons.

    The three narrow sides are reduced to distinct values per unit key and
    joined to each other first, so the full-width person rows take part in
    one join only and need no final deduplication.
    """
    speeding = charges.where(mentions("charge", word)).select(*KEY, "charge").distinct()
    endorsed = endorsements.select(*KEY, "drvr_lic_endors_id").distinct()
    looks = units.select(*KEY, "veh_color_id", "veh_make_id").distinct()
    attrs = endorsed.join(speeding, KEY).join(looks, KEY)
    return persons.join(attrs, KEY).select(
        *persons.columns, "drvr_lic_endors_id", "charge", "veh_color_id", "veh_make_id")


SEMI_JOIN_TOP_VALUES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
top AS (SELECT veh_color_id FROM u GROUP BY veh_color_id
        ORDER BY count(*) DESC, veh_color_id ASC NULLS LAST LIMIT 10)
SELECT * FROM u WHERE veh_color_id IN (SELECT veh_color_id FROM top)
"""


def semi_join_top_values(units: DataFrame, k: int = 10) -> DataFrame:
    """Clean unit rows in one of the ``k`` most frequent colours."""
    return keep_top_values(units, "veh_color_id", k)


GROUP_COUNT_SQL = """
SELECT drvr_lic_state_id, count(*) AS n FROM (SELECT DISTINCT * FROM persons) p
GROUP BY drvr_lic_state_id
"""


def group_count(persons: DataFrame) -> DataFrame:
    """Clean person rows per driver licence state."""
    return frequencies(persons, "drvr_lic_state_id")


GROUP_COUNT_MULTI_SQL = """
SELECT veh_body_styl_id, veh_color_id, count(*) AS n FROM (SELECT DISTINCT * FROM units) u
GROUP BY veh_body_styl_id, veh_color_id
"""


def group_count_multi(units: DataFrame) -> DataFrame:
    """Clean unit rows per (body style, colour)."""
    return frequencies(units, "veh_body_styl_id", "veh_color_id")


COUNT_DISTINCT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT drvr_zip FROM persons) z"


def count_distinct(persons: DataFrame) -> DataFrame:
    """Distinct driver ZIP values, NULL counting as one value."""
    return count_unique(persons, "drvr_zip")


DEDUP_BY_KEY_SQL = """
SELECT crash_id, unit_nbr, charge FROM (
  SELECT crash_id, unit_nbr, charge,
         row_number() OVER (PARTITION BY crash_id
                            ORDER BY unit_nbr ASC NULLS LAST, charge ASC NULLS LAST) AS pos
  FROM (SELECT DISTINCT * FROM charges) c
) t WHERE pos = 1
"""


def dedup_by_key(charges: DataFrame) -> DataFrame:
    """First charge row of each crash by unit number, then charge text."""
    return first_per_key(charges, ["crash_id"], ["unit_nbr", "charge"])


TOP_VALUE_PER_GROUP_SQL = """
WITH f AS (SELECT veh_make_id, veh_color_id, count(*) AS n
           FROM (SELECT DISTINCT * FROM units) u GROUP BY veh_make_id, veh_color_id)
SELECT veh_make_id, veh_color_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY veh_make_id
                               ORDER BY n DESC, veh_color_id ASC NULLS LAST) AS pos FROM f
) t WHERE pos = 1
"""


def top_value_per_group(units: DataFrame) -> DataFrame:
    """Most frequent colour of each make."""
    return top_per_group_op(units, "veh_make_id", "veh_color_id")


SORT_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS BIGINT) AS rnk,
       veh_make_id, count(*) AS n
FROM (SELECT DISTINCT * FROM units) u GROUP BY veh_make_id
"""


def sort_by_count(units: DataFrame) -> DataFrame:
    """Every make ranked by clean unit rows."""
    freq = frequencies(units, "veh_make_id")
    return rank_rows(freq, count_order(["veh_make_id"]))


SORT_MULTI_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY veh_body_styl_id ASC NULLS FIRST, count(*) DESC,
                                        veh_color_id ASC NULLS LAST) AS BIGINT) AS rnk,
       veh_body_styl_id, veh_color_id, count(*) AS n
FROM (SELECT DISTINCT * FROM units) u GROUP BY veh_body_styl_id, veh_color_id
"""


def sort_multi_key(units: DataFrame) -> DataFrame:
    """(Body style, colour) groups by style, then count within style."""
    freq = frequencies(units, "veh_body_styl_id", "veh_color_id")
    order = [F.col("veh_body_styl_id").asc_nulls_first(), F.col("n").desc(),
             F.col("veh_color_id").asc_nulls_last()]
    return rank_rows(freq, order)


TOP_VALUE_SQL = """
SELECT veh_color_id, count(*) AS n FROM (SELECT DISTINCT * FROM units) u
GROUP BY veh_color_id ORDER BY n DESC, veh_color_id ASC NULLS LAST LIMIT 1
"""


def top_value(units: DataFrame) -> DataFrame:
    """The single most frequent colour."""
    return top_value_op(units, "veh_color_id")


TOP_K_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_color_id ASC NULLS LAST) AS BIGINT) AS rnk,
       veh_color_id, count(*) AS n
FROM (SELECT DISTINCT * FROM units) u GROUP BY veh_color_id ORDER BY rnk LIMIT 10
"""


def top_k_values(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent colours, ranked."""
    return top_values(units, "veh_color_id", k)


RANK_RANGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS BIGINT) AS rnk,
         veh_make_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM units) u GROUP BY veh_make_id
) t WHERE rnk BETWEEN 5 AND 14
"""


def rank_range(units: DataFrame, first: int = 5, last: int = 14) -> DataFrame:
    """Makes at frequency ranks ``first`` to ``last``."""
    return rank_range_op(units, "veh_make_id", first, last)
