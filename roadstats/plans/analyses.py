"""The eight crash analyses and their close variants.

Every function takes *clean* tables (see :func:`roadstats.sources.tables.clean`)
and returns a lazy DataFrame.  Each analysis counts at its own grain -- person
rows, unit-charge pairs, distinct person and value combinations -- and the
docstrings say which.

Plans carry no full-width rows through a shuffle join and never list pairs.
Either both sides are first counted per unit key (and the value being
counted) and the join multiplies counts, or one side is reduced to a single
row per unit, and the person rows meet it as they are: few persons share a
unit, so combining them first would cost a shuffle and hardly save a row.
Because a clean table has no repeated rows, both give exactly the counts of
the distinct joined combinations.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import (
    ENDORSEMENT_PLACEHOLDERS, INJURY_LEVELS, MOTORCYCLE_STYLES,
    SEVERE_DAMAGE_LEVELS, any_in, is_in, matches, mentions, not_in)
from roadstats.operators.ranking import (
    count_order, pick_top_per_group, top_rows)
from roadstats.operators.relations import count_rows
from roadstats.session import materialize
from roadstats.sources.tables import PERSON_KEY, UNIT_KEY

KEY = list(UNIT_KEY)


def rows_per_key(df: DataFrame, *cols: str, name: str = "_w", combined: bool = True) -> DataFrame:
    """Clean rows per unit key (and ``cols``), the weight a join multiplies.

    Without ``combined`` each row stays, with weight 1.  That saves a shuffle
    where the other side of the join has one row per unit, so that even a unit
    with many rows is not multiplied.
    """
    if not combined:
        return df.select(*KEY, *cols, F.lit(1).alias(name))
    return df.groupBy(*KEY, *cols).agg(F.count(F.lit(1)).alias(name))


def weighted_counts(weighted: DataFrame, *cols: str, weight: str = "_w",
                    name: str = "n") -> DataFrame:
    return weighted.groupBy(*cols).agg(F.sum(weight).cast("bigint").alias(name))


# --------------------------------------------------------------------------
MALE_FATALITIES_SQL = """
SELECT count(*) AS n
FROM (SELECT DISTINCT * FROM persons) p
WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
"""


def male_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows of males killed (two in one crash count twice)."""
    return count_rows(persons.where(matches(prsn_gndr_id="MALE",
                                            prsn_injry_sev_id="KILLED")))


MALE_FATALITY_CRASHES_SQL = """
SELECT count(DISTINCT crash_id) AS n
FROM (SELECT DISTINCT * FROM persons) p
WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
"""


def male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Distinct crashes with at least one male killed.

    Existence does not depend on repeated rows, so ``persons`` may be raw.
    """
    killed = persons.where(matches(prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"))
    return count_rows(killed.select("crash_id").distinct())


# --------------------------------------------------------------------------
TWO_WHEELER_CHARGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges)
SELECT count(*) AS n
FROM u JOIN c USING (crash_id, unit_nbr)
WHERE u.veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""


def two_wheeler_charges(units: DataFrame, charges: DataFrame,
                        styles: tuple[str, ...] = MOTORCYCLE_STYLES) -> DataFrame:
    """Pairs (motorcycle unit row, charge row) of the same unit key.

    Both sides are counted per key before the join, so a unit with many
    charges, or a crash with many units, never fans out in a shuffle.
    """
    bikes = rows_per_key(units.where(is_in("veh_body_styl_id", styles)), name="_u")
    booked = rows_per_key(charges, name="_c")
    pairs = bikes.join(booked, KEY).select((F.col("_u") * F.col("_c")).alias("_p"))
    return pairs.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("n"))


BOOKED_TWO_WHEELERS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges)
SELECT count(*) AS n FROM (
  SELECT DISTINCT crash_id, unit_nbr FROM u
  WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
) b
WHERE EXISTS (SELECT 1 FROM c WHERE c.crash_id = b.crash_id AND c.unit_nbr = b.unit_nbr)
"""


def booked_two_wheelers(units: DataFrame, charges: DataFrame,
                        styles: tuple[str, ...] = MOTORCYCLE_STYLES) -> DataFrame:
    """Distinct motorcycle units with at least one charge row."""
    bikes = units.where(is_in("veh_body_styl_id", styles)).select(*KEY).distinct()
    return count_rows(bikes.join(charges.select(*KEY), KEY, "left_semi"))


# --------------------------------------------------------------------------
TOP_STATE_FOR_FEMALES_SQL = """
SELECT drvr_lic_state_id, count(*) AS n
FROM (SELECT DISTINCT * FROM persons) p
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
ORDER BY n DESC, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
"""


def top_state_for_females(persons: DataFrame) -> DataFrame:
    """Licence state with most female person rows (NULL may win)."""
    females = persons.where(matches(prsn_gndr_id="FEMALE"))
    freq = females.groupBy("drvr_lic_state_id").agg(F.count(F.lit(1)).alias("n"))
    return freq.orderBy(*count_order(["drvr_lic_state_id"])).limit(1)


TOP_STATE_FOR_FEMALE_CRASHES_SQL = """
SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crashes
FROM persons
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
ORDER BY crashes DESC, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
"""


def top_state_for_female_crashes(persons: DataFrame) -> DataFrame:
    """Licence state with most distinct crashes involving a female person."""
    females = (persons.where(matches(prsn_gndr_id="FEMALE"))
               .select("drvr_lic_state_id", "crash_id").distinct())
    freq = females.groupBy("drvr_lic_state_id").agg(
        F.count(F.lit(1)).alias("crashes"))
    return freq.orderBy(*count_order(["drvr_lic_state_id"], "crashes")).limit(1)


# --------------------------------------------------------------------------
def _ranked_makes_sql(first: int, last: int) -> str:
    return f"""
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
hurt AS (
  SELECT DISTINCT p.*, u.veh_make_id FROM p JOIN u USING (crash_id, unit_nbr)
  WHERE p.prsn_injry_sev_id IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY',
                                'INCAPACITATING INJURY', 'KILLED')
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS BIGINT) AS rnk,
         veh_make_id, count(*) AS n
  FROM hurt GROUP BY veh_make_id
)
SELECT rnk, veh_make_id, n FROM ranked WHERE rnk BETWEEN {first} AND {last} ORDER BY rnk
"""


INJURY_MAKES_RANKED_SQL = _ranked_makes_sql(5, 14)
INJURY_MAKES_RANKED_5_TO_15_SQL = _ranked_makes_sql(5, 15)


def injury_makes_ranked(persons: DataFrame, units: DataFrame, first: int = 5,
                        last: int = 14,
                        levels: tuple[str, ...] = INJURY_LEVELS) -> DataFrame:
    """Makes at ranks ``first``..``last`` by distinct (hurt person row, make)
    combinations; a NULL make holds a rank."""
    hurt = rows_per_key(persons.where(is_in("prsn_injry_sev_id", levels)))
    makes = units.select(*KEY, "veh_make_id").distinct()
    freq = weighted_counts(hurt.join(makes, KEY), "veh_make_id")
    top = top_rows(freq, count_order(["veh_make_id"]), last)
    return top.where(F.col("rnk") >= first)


# --------------------------------------------------------------------------
ETHNICITY_BY_BODY_STYLE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
riders AS (SELECT DISTINCT p.*, u.veh_body_styl_id FROM p JOIN u USING (crash_id, unit_nbr)),
ranked AS (
  SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS n,
         row_number() OVER (PARTITION BY veh_body_styl_id
                            ORDER BY count(*) DESC, prsn_ethnicity_id ASC NULLS LAST) AS pos
  FROM riders GROUP BY veh_body_styl_id, prsn_ethnicity_id
)
SELECT veh_body_styl_id, prsn_ethnicity_id, n FROM ranked WHERE pos = 1
"""


def ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicity most frequent among distinct
    (person row, body style) combinations."""
    riders = rows_per_key(persons, "prsn_ethnicity_id", combined=False)
    # Most units have one style.  A struct, since collect_set drops a bare NULL.
    styles = units.groupBy(*KEY).agg(F.collect_set(F.struct("veh_body_styl_id")).alias("_styles"))
    by_styles = weighted_counts(riders.join(styles, KEY), "_styles", "prsn_ethnicity_id", name="_w")
    freq = weighted_counts(by_styles.select("prsn_ethnicity_id", "_w", F.inline("_styles")),
                           "veh_body_styl_id", "prsn_ethnicity_id")
    return pick_top_per_group(freq, "veh_body_styl_id", "prsn_ethnicity_id")


# --------------------------------------------------------------------------
ALCOHOL_ZIP_CODES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), c AS (SELECT DISTINCT * FROM charges),
charged AS (
  SELECT DISTINCT p.*, c.charge FROM p JOIN c USING (crash_id, unit_nbr)
  WHERE lower(c.charge) LIKE '%alcohol%'
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, drvr_zip ASC NULLS LAST) AS BIGINT) AS rnk,
       drvr_zip, count(*) AS n
FROM charged GROUP BY drvr_zip ORDER BY rnk LIMIT 5
"""


def alcohol_zip_codes(persons: DataFrame, charges: DataFrame, k: int = 5,
                      word: str = "alcohol") -> DataFrame:
    """Top ``k`` driver ZIPs by distinct (person row, alcohol charge text)
    pairs of the person's unit; a NULL ZIP holds a rank."""
    texts = rows_per_key(charges.where(mentions("charge", word)).select(*KEY, "charge").distinct())
    freq = weighted_counts(persons.join(texts, KEY), "drvr_zip")
    return top_rows(freq, count_order(["drvr_zip"]), k)


ALCOHOL_CRASH_ZIP_CODES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), c AS (SELECT DISTINCT * FROM charges),
alc AS (SELECT DISTINCT crash_id, unit_nbr FROM c WHERE lower(charge) LIKE '%alcohol%'),
counted AS (
  SELECT drvr_zip, count(DISTINCT crash_id) AS crashes
  FROM p JOIN alc USING (crash_id, unit_nbr)
  WHERE drvr_zip IS NOT NULL
  GROUP BY drvr_zip
)
SELECT CAST(row_number() OVER (ORDER BY crashes DESC, drvr_zip ASC NULLS LAST) AS BIGINT) AS rnk,
       drvr_zip, crashes
FROM counted ORDER BY rnk LIMIT 5
"""


def alcohol_crash_zip_codes(persons: DataFrame, charges: DataFrame, k: int = 5,
                            word: str = "alcohol") -> DataFrame:
    """Top ``k`` non-NULL driver ZIPs by distinct crashes in which a person
    with that ZIP sat in an alcohol-charged unit."""
    units = charges.where(mentions("charge", word)).select(*KEY).distinct()
    zips = (persons.where(F.col("drvr_zip").isNotNull())
            .select(*KEY, "drvr_zip").distinct()
            .join(units, KEY, "left_semi")
            .select("drvr_zip", "crash_id").distinct())
    freq = zips.groupBy("drvr_zip").agg(F.count(F.lit(1)).alias("crashes"))
    return top_rows(freq, count_order(["drvr_zip"], "crashes"), k)


CHARGED_PERSON_ZIP_CODES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), c AS (SELECT DISTINCT * FROM charges),
named AS (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM c WHERE lower(charge) LIKE '%alcohol%'),
charged AS (SELECT p.* FROM p JOIN named USING (crash_id, unit_nbr, prsn_nbr))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, drvr_zip ASC NULLS LAST) AS BIGINT) AS rnk,
       drvr_zip, count(*) AS n
FROM charged GROUP BY drvr_zip ORDER BY rnk LIMIT 5
"""


def charged_person_zip_codes(persons: DataFrame, charges: DataFrame, k: int = 5,
                             word: str = "alcohol") -> DataFrame:
    """Top ``k`` driver ZIPs by clean person rows that an alcohol-related
    charge names (same crash, unit and person number); a person with several
    such charges counts once, and a charge without a person number names
    nobody.  A NULL ZIP holds a rank."""
    named = (charges.where(mentions("charge", word))
             .select(*PERSON_KEY).distinct())
    people = persons.groupBy(*PERSON_KEY, "drvr_zip").agg(F.count(F.lit(1)).alias("_w"))
    freq = weighted_counts(people.join(named, list(PERSON_KEY)), "drvr_zip")
    return top_rows(freq, count_order(["drvr_zip"]), k)


# --------------------------------------------------------------------------
SEVERE_INSURED_CRASHES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), d AS (SELECT DISTINCT * FROM damages)
SELECT count(DISTINCT crash_id) AS n
FROM u JOIN d USING (crash_id)
WHERE lower(d.damaged_property) LIKE '%no damage%'
  AND u.fin_resp_type_id IS NOT NULL
  AND (u.veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR u.veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
"""


def severe_insured_crashes(units: DataFrame, damages: DataFrame,
                           levels: tuple[str, ...] = SEVERE_DAMAGE_LEVELS,
                           note: str = "no damage") -> DataFrame:
    """Distinct crashes with a "no damage" property note and an insured unit
    damaged at a severe level.

    Only existence matters, so each side is reduced to distinct crash ids
    before they meet: the bulk crash contributes one row per side.
    """
    severe = (units.where(any_in(["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"], levels)
                          & F.col("fin_resp_type_id").isNotNull())
              .select("crash_id").distinct())
    noted = damages.where(mentions("damaged_property", note)).select("crash_id").distinct()
    return count_rows(severe.join(noted, "crash_id"))


# --------------------------------------------------------------------------
SPEEDING_MAKES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges), e AS (SELECT DISTINCT * FROM endorsements),
vehicles AS (
  SELECT DISTINCT u.*, e.drvr_lic_endors_id, c.charge
  FROM u JOIN c USING (crash_id, unit_nbr) JOIN e USING (crash_id, unit_nbr)
  WHERE lower(c.charge) LIKE '%speed%'
    AND e.drvr_lic_endors_id NOT IN ('NONE', 'UNKNOWN', 'UNLICENSED')
), colours AS (
  SELECT veh_color_id, count(*) AS n FROM vehicles
  GROUP BY veh_color_id ORDER BY n DESC, veh_color_id ASC NULLS LAST LIMIT 10
), drivers AS (
  SELECT DISTINCT p.*, v.drvr_lic_endors_id, v.charge, v.veh_color_id, v.veh_make_id
  FROM p JOIN vehicles v USING (crash_id, unit_nbr)
  WHERE v.veh_color_id IN (SELECT veh_color_id FROM colours)
), states AS (
  SELECT drvr_lic_state_id, count(*) AS n FROM drivers
  GROUP BY drvr_lic_state_id ORDER BY n DESC, drvr_lic_state_id ASC NULLS LAST LIMIT 25
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS BIGINT) AS rnk,
       veh_make_id, count(*) AS n
FROM drivers WHERE drvr_lic_state_id IN (SELECT drvr_lic_state_id FROM states)
GROUP BY veh_make_id ORDER BY rnk LIMIT 5
"""


def speeding_makes(endorsements: DataFrame, charges: DataFrame, units: DataFrame,
                   persons: DataFrame, top_colours: int = 10, top_states: int = 25,
                   k: int = 5, word: str = "speed",
                   placeholders: tuple[str, ...] = ENDORSEMENT_PLACEHOLDERS) -> DataFrame:
    """Top ``k`` makes among endorsed speeding units in the ``top_colours``
    colours, counting persons licensed in the ``top_states`` states.

    V are the distinct (unit row, endorsement, speeding charge) combinations;
    the colours are ranked by V rows.  D are the distinct (person row,
    endorsement, charge, colour, make) combinations over V rows in those
    colours; states are ranked by D rows and makes by D rows in those states.

    Neither V nor D is built at full width.  Charges and endorsements only
    multiply, so V is kept as one row per (unit key, colour, make) with its
    clean unit rows and its offences, the pairs of charge and endorsement.
    It holds endorsed speeding units only and is written once, since the
    colours are ranked on it first.  What a unit has in those colours then
    travels as one list, at most an entry for each colour and make, to the
    person rows of that unit.  The weights per state and make are written
    too, as states and makes are both ranked on them; the colour and state
    lists are bounded (10 and 25 rows) and broadcast.
    """
    speeding = charges.where(mentions("charge", word)).select(*KEY, "charge").distinct()
    endorsed = (endorsements.where(not_in("drvr_lic_endors_id", placeholders))
                .select(*KEY, "drvr_lic_endors_id").distinct())
    offences = (rows_per_key(speeding, name="_c").join(rows_per_key(endorsed, name="_e"), KEY)
                .select(*KEY, (F.col("_c") * F.col("_e")).alias("_offences")))
    vehicles = rows_per_key(units, "veh_color_id", "veh_make_id", name="_u")
    v = materialize(vehicles.join(offences, KEY), "speeding_vehicles")

    colour_counts = weighted_counts(
        v.select("veh_color_id", (F.col("_u") * F.col("_offences")).alias("_w")), "veh_color_id")
    colours = top_rows(colour_counts, count_order(["veh_color_id"]), top_colours)
    coloured = (v.join(F.broadcast(colours.select("veh_color_id")), "veh_color_id", "left_semi")
                .groupBy(*KEY).agg(F.collect_list(F.struct("veh_make_id", "_offences")).alias("_vehicles")))

    drivers = rows_per_key(persons, "drvr_lic_state_id", name="_p", combined=False)
    # Stored small, the list would be broadcast, yet it grows with the units.
    by_vehicles = weighted_counts(drivers.join(coloured.hint("merge"), KEY), "_vehicles", "drvr_lic_state_id",
                                  weight="_p", name="_p")
    d = (by_vehicles.select("drvr_lic_state_id", "_p", F.inline("_vehicles"))
         .select("drvr_lic_state_id", "veh_make_id", (F.col("_p") * F.col("_offences")).alias("w")))
    weights = materialize(weighted_counts(d, "drvr_lic_state_id", "veh_make_id", weight="w", name="w"),
                          "speeding_weights")

    state_counts = weighted_counts(weights, "drvr_lic_state_id", weight="w")
    states = top_rows(state_counts, count_order(["drvr_lic_state_id"]), top_states)
    kept = weights.join(F.broadcast(states.select("drvr_lic_state_id")),
                        "drvr_lic_state_id", "left_semi")
    makes = weighted_counts(kept, "veh_make_id", weight="w")
    return top_rows(makes, count_order(["veh_make_id"]), k)
