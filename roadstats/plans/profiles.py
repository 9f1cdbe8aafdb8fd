"""Profiles of the crash tables: rankings, cross-tabulations, per-crash
summaries and counts by time.

Functions take clean tables unless they say a raw table gives the same
answer (distinct keys and existence tests do not depend on repeated rows).
Each ``*_SQL`` constant states the result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import (
    INJURED_ONLY, SEVERE_DAMAGE_LEVELS, age_band, any_in, matches,
    mentions, normalise_text)
from roadstats.functions.times import utc_hour, utc_month
from roadstats.operators.ranking import (
    count_order, frequencies, pick_top_per_group, rank_rows, top_rows)
from roadstats.operators.relations import count_rows
from roadstats.plans.analyses import KEY, rows_per_key, weighted_counts

FATALITIES_BY_MAKE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
killed AS (SELECT DISTINCT p.*, u.veh_make_id FROM p JOIN u USING (crash_id, unit_nbr)
           WHERE p.prsn_injry_sev_id = 'KILLED')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, veh_make_id ASC NULLS LAST) AS BIGINT) AS rnk,
       veh_make_id, count(*) AS n
FROM killed GROUP BY veh_make_id
"""


def fatalities_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every make ranked by distinct (killed person row, make) combinations."""
    killed = rows_per_key(persons.where(matches(prsn_injry_sev_id="KILLED")))
    makes = units.select(*KEY, "veh_make_id").distinct()
    freq = weighted_counts(killed.join(makes, KEY), "veh_make_id")
    return rank_rows(freq, count_order(["veh_make_id"]))


INJURY_SEVERITY_BY_BODY_STYLE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
riders AS (SELECT DISTINCT p.*, u.veh_body_styl_id FROM p JOIN u USING (crash_id, unit_nbr))
SELECT veh_body_styl_id, prsn_injry_sev_id, count(*) AS n
FROM riders GROUP BY veh_body_styl_id, prsn_injry_sev_id
"""


def injury_severity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (person row, body style) combinations per style and severity."""
    riders = rows_per_key(persons, "prsn_injry_sev_id")
    styles = units.select(*KEY, "veh_body_styl_id").distinct()
    return weighted_counts(riders.join(styles, KEY), "veh_body_styl_id",
                           "prsn_injry_sev_id")


CRASH_PERSON_COUNTS_SQL = """
SELECT crash_id, count(*) AS persons,
       count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed,
       count(*) FILTER (WHERE prsn_injry_sev_id IN
           ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY')) AS injured
FROM (SELECT DISTINCT * FROM persons) p GROUP BY crash_id
"""


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def crash_person_counts(persons: DataFrame) -> DataFrame:
    """Per crash: clean person rows, killed and injured.  The aggregation is
    partial per task first, so the bulk crash is summed in pieces."""
    sev = F.col("prsn_injry_sev_id")
    return persons.groupBy("crash_id").agg(
        F.count(F.lit(1)).alias("persons"),
        _count_if(sev == "KILLED").alias("killed"),
        _count_if(sev.isin(list(INJURED_ONLY))).alias("injured"))


ALCOHOL_CRASH_COUNT_SQL = """
SELECT count(DISTINCT crash_id) AS n FROM charges WHERE lower(charge) LIKE '%alcohol%'
"""


def alcohol_crash_count(charges: DataFrame, word: str = "alcohol") -> DataFrame:
    """Distinct crashes with an alcohol-related charge text (raw or clean)."""
    return count_rows(charges.where(mentions("charge", word)).select("crash_id").distinct())


SPEEDING_DRIVER_STATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), c AS (SELECT DISTINCT * FROM charges),
charged AS (SELECT DISTINCT p.*, c.charge FROM p JOIN c USING (crash_id, unit_nbr)
            WHERE lower(c.charge) LIKE '%speed%')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, drvr_lic_state_id ASC NULLS LAST) AS BIGINT) AS rnk,
       drvr_lic_state_id, count(*) AS n
FROM charged GROUP BY drvr_lic_state_id ORDER BY rnk LIMIT 25
"""


def speeding_driver_states(persons: DataFrame, charges: DataFrame, k: int = 25,
                           word: str = "speed") -> DataFrame:
    """Top ``k`` licence states by distinct (person row, speeding charge text)
    pairs of the person's unit."""
    people = rows_per_key(persons, "drvr_lic_state_id")
    texts = charges.where(mentions("charge", word)).select(*KEY, "charge").distinct()
    freq = weighted_counts(people.join(texts, KEY), "drvr_lic_state_id")
    return top_rows(freq, count_order(["drvr_lic_state_id"]), k)


TOP_MAKE_PER_STATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
riders AS (SELECT DISTINCT p.*, u.veh_make_id FROM p JOIN u USING (crash_id, unit_nbr)),
f AS (SELECT drvr_lic_state_id, veh_make_id, count(*) AS n FROM riders
      GROUP BY drvr_lic_state_id, veh_make_id)
SELECT drvr_lic_state_id, veh_make_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY drvr_lic_state_id
                               ORDER BY n DESC, veh_make_id ASC NULLS LAST) AS pos FROM f
) t WHERE pos = 1
"""


def top_make_per_state(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence state, the make most frequent among distinct
    (person row, make) combinations."""
    people = rows_per_key(persons, "drvr_lic_state_id")
    makes = units.select(*KEY, "veh_make_id").distinct()
    freq = weighted_counts(people.join(makes, KEY), "drvr_lic_state_id", "veh_make_id")
    return pick_top_per_group(freq, "drvr_lic_state_id", "veh_make_id")


TOP_CHARGE_PER_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges),
f AS (SELECT u.veh_body_styl_id, c.charge, count(*) AS n
      FROM u JOIN c USING (crash_id, unit_nbr) GROUP BY u.veh_body_styl_id, c.charge)
SELECT veh_body_styl_id, charge, n FROM (
  SELECT *, row_number() OVER (PARTITION BY veh_body_styl_id
                               ORDER BY n DESC, charge ASC NULLS LAST) AS pos FROM f
) t WHERE pos = 1
"""


def top_charge_per_body_style(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per body style, the charge text most often paired with its units.
    Pairs are counted as products of per-key counts, never materialised."""
    styles = rows_per_key(units, "veh_body_styl_id", name="_u")
    texts = rows_per_key(charges, "charge", name="_c")
    pairs = styles.join(texts, KEY).withColumn("_w", F.col("_u") * F.col("_c"))
    freq = weighted_counts(pairs, "veh_body_styl_id", "charge")
    return pick_top_per_group(freq, "veh_body_styl_id", "charge")


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT units, count(*) AS crashes FROM (
  SELECT crash_id, count(DISTINCT unit_nbr) AS units FROM units GROUP BY crash_id
) k GROUP BY units
"""


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """Crashes per number of distinct units (raw or clean input)."""
    per_crash = (units.select("crash_id", "unit_nbr").distinct()
                 .groupBy("crash_id").agg(F.count(F.lit(1)).alias("units")))
    return per_crash.groupBy("units").agg(F.count(F.lit(1)).alias("crashes"))


CHARGES_PER_UNIT_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, crash_id, unit_nbr) AS BIGINT) AS rnk,
       crash_id, unit_nbr, count(*) AS n
FROM (SELECT DISTINCT * FROM charges) c GROUP BY crash_id, unit_nbr ORDER BY rnk LIMIT 20
"""


def charges_per_unit_top(charges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` units with most clean charge rows."""
    freq = frequencies(charges, *KEY)
    order = [F.col("n").desc(), F.col("crash_id").asc(), F.col("unit_nbr").asc()]
    return top_rows(freq, order, k)


UNINSURED_SEVERE_UNITS_SQL = """
SELECT veh_make_id, count(*) AS n FROM (SELECT DISTINCT * FROM units) u
WHERE (veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND (fin_resp_type_id IS NULL OR fin_resp_type_id = 'NA')
GROUP BY veh_make_id
"""


def uninsured_severe_units(units: DataFrame,
                           levels: tuple[str, ...] = SEVERE_DAMAGE_LEVELS) -> DataFrame:
    """Per make, clean units severely damaged without insurance proof."""
    fin = F.col("fin_resp_type_id")
    kept = units.where(any_in(["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"], levels)
                       & (fin.isNull() | (fin == "NA")))
    return frequencies(kept, "veh_make_id")


RESTRICTION_PROFILE_SQL = """
SELECT drvr_lic_restric_id, count(*) AS n,
       count(DISTINCT (crash_id, unit_nbr)) AS units
FROM (SELECT DISTINCT * FROM restrictions) r GROUP BY drvr_lic_restric_id
"""


def restriction_profile(restrictions: DataFrame) -> DataFrame:
    """Clean restriction rows and distinct units per restriction value.

    Two plain aggregations instead of a distinct aggregate: rows per
    (value, unit), then per value.
    """
    per_unit = restrictions.groupBy("drvr_lic_restric_id", *KEY).agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_unit.groupBy("drvr_lic_restric_id").agg(
        F.sum("_rows").cast("bigint").alias("n"), F.count(F.lit(1)).alias("units"))


ENDORSEMENT_PROFILE_OF_SPEEDERS_SQL = """
WITH s AS (SELECT DISTINCT crash_id, unit_nbr FROM charges WHERE lower(charge) LIKE '%speed%')
SELECT e.drvr_lic_endors_id, count(DISTINCT (s.crash_id, s.unit_nbr)) AS units
FROM s JOIN endorsements e USING (crash_id, unit_nbr)
GROUP BY e.drvr_lic_endors_id
"""


def endorsement_profile_of_speeders(charges: DataFrame, endorsements: DataFrame,
                                    word: str = "speed") -> DataFrame:
    """Distinct speeding units per endorsement value (raw or clean input)."""
    speeding = charges.where(mentions("charge", word)).select(*KEY).distinct()
    pairs = (endorsements.select(*KEY, "drvr_lic_endors_id").distinct()
             .join(speeding, KEY, "left_semi"))
    return frequencies(pairs, "drvr_lic_endors_id", name="units")


CRASHES_PER_MONTH_SQL = """
SELECT strftime(timezone('UTC', crash_ts), '%Y-%m') AS month, count(DISTINCT crash_id) AS crashes
FROM units WHERE crash_ts IS NOT NULL GROUP BY month
"""


def crashes_per_month(units: DataFrame) -> DataFrame:
    """Distinct crashes per UTC calendar month of crash time (raw or clean)."""
    months = (units.where(F.col("crash_ts").isNotNull())
              .select(utc_month("crash_ts").alias("month"), "crash_id").distinct())
    return frequencies(months, "month", name="crashes")


UNLICENSED_DRIVER_SEVERITY_SQL = """
SELECT prsn_injry_sev_id, count(*) AS n FROM (SELECT DISTINCT * FROM persons) p
WHERE drvr_lic_type_id = 'UNLICENSED' GROUP BY prsn_injry_sev_id
"""


def unlicensed_driver_severity(persons: DataFrame) -> DataFrame:
    """Severity of clean person rows with an unlicensed driver licence type."""
    return frequencies(persons.where(matches(drvr_lic_type_id="UNLICENSED")),
                       "prsn_injry_sev_id")


# Unicode white space as one regular-expression class (the Java ``(?U)\s``).
#: A character of white space, for DuckDB.
WHITE_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"
CHARGE_TEXT_COUNTS_SQL = f"""
SELECT upper(regexp_replace(regexp_replace(charge, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'),
                            '{WHITE_SPACE}+', ' ', 'g')) AS charge_norm,
       count(*) AS n
FROM (SELECT DISTINCT * FROM charges) c GROUP BY charge_norm
"""


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Clean charge rows per normalised text (trimmed, spaces collapsed,
    upper-cased)."""
    return frequencies(charges.select(normalise_text("charge").alias("charge_norm")),
                       "charge_norm")


KILLED_BY_AGE_BAND_SQL = """
SELECT CASE WHEN prsn_age IS NULL THEN 'unknown' WHEN prsn_age <= 15 THEN '0-15'
            WHEN prsn_age <= 24 THEN '16-24' WHEN prsn_age <= 44 THEN '25-44'
            WHEN prsn_age <= 64 THEN '45-64' ELSE '65+' END AS age_band,
       count(*) AS n
FROM (SELECT DISTINCT * FROM persons) p WHERE prsn_injry_sev_id = 'KILLED' GROUP BY age_band
"""


def killed_by_age_band(persons: DataFrame) -> DataFrame:
    """Killed clean person rows per age band."""
    killed = persons.where(matches(prsn_injry_sev_id="KILLED"))
    return frequencies(killed.select(age_band("prsn_age").alias("age_band")), "age_band")


CRASH_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), p AS (SELECT DISTINCT * FROM persons),
c AS (SELECT DISTINCT * FROM charges),
ua AS (SELECT crash_id, min(crash_ts) AS crash_ts, count(DISTINCT unit_nbr) AS units
       FROM u GROUP BY crash_id),
pa AS (SELECT crash_id, count(*) AS persons,
              count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed
       FROM p GROUP BY crash_id),
ca AS (SELECT crash_id, count(*) AS charges,
              bool_or(lower(charge) LIKE '%alcohol%') AS alcohol,
              bool_or(lower(charge) LIKE '%speed%') AS speeding
       FROM c GROUP BY crash_id)
SELECT ua.crash_id, ua.crash_ts, ua.units,
       coalesce(pa.persons, 0) AS persons, coalesce(pa.killed, 0) AS killed,
       coalesce(ca.charges, 0) AS charges,
       coalesce(ca.alcohol, false) AS alcohol, coalesce(ca.speeding, false) AS speeding
FROM ua LEFT JOIN pa USING (crash_id) LEFT JOIN ca USING (crash_id)
"""


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per crash of the units table with unit, person and charge
    figures.  Each table is aggregated per crash on its own (partial
    aggregation splits the bulk crash), then the one-row-per-crash results
    are joined."""
    ua = units.groupBy("crash_id").agg(
        F.min("crash_ts").alias("crash_ts"),
        F.count_distinct("unit_nbr").alias("units"))
    pa = persons.groupBy("crash_id").agg(
        F.count(F.lit(1)).alias("persons"),
        _count_if(F.col("prsn_injry_sev_id") == "KILLED").alias("killed"))
    ca = charges.groupBy("crash_id").agg(
        F.count(F.lit(1)).alias("charges"),
        F.bool_or(mentions("charge", "alcohol")).alias("alcohol"),
        F.bool_or(mentions("charge", "speed")).alias("speeding"))
    zero = F.lit(0).cast("bigint")
    return (ua.join(pa, "crash_id", "left").join(ca, "crash_id", "left")
            .select("crash_id", "crash_ts", "units",
                    F.coalesce("persons", zero).alias("persons"),
                    F.coalesce("killed", zero).alias("killed"),
                    F.coalesce("charges", zero).alias("charges"),
                    F.coalesce("alcohol", F.lit(False)).alias("alcohol"),
                    F.coalesce("speeding", F.lit(False)).alias("speeding")))



def crash_times(units: DataFrame) -> DataFrame:
    """``crash_id, crash_ts``: the earliest non-NULL crash time of each crash
    (resent unit rows may disagree); crashes without any time are absent."""
    return (units.where(F.col("crash_ts").isNotNull())
            .groupBy("crash_id").agg(F.min("crash_ts").alias("crash_ts")))


FATALITIES_BY_HOUR_SQL = """
WITH t AS (SELECT crash_id, min(crash_ts) AS crash_ts FROM units
           WHERE crash_ts IS NOT NULL GROUP BY crash_id),
k AS (SELECT crash_id, count(*) AS killed FROM (SELECT DISTINCT * FROM persons) p
      WHERE prsn_injry_sev_id = 'KILLED' GROUP BY crash_id)
SELECT CAST(hour(timezone('UTC', t.crash_ts)) AS INTEGER) AS hour, count(*) AS crashes,
       CAST(coalesce(sum(k.killed), 0) AS BIGINT) AS killed
FROM t LEFT JOIN k USING (crash_id) GROUP BY hour
"""


def fatalities_by_hour(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per UTC hour of day of the crash time: crashes, and clean person rows
    killed in them.  Both sides are reduced to one row per crash first."""
    times = crash_times(units).select("crash_id", utc_hour("crash_ts").alias("hour"))
    killed = (persons.where(matches(prsn_injry_sev_id="KILLED"))
              .groupBy("crash_id").agg(F.count(F.lit(1)).alias("_k")))
    return (times.join(killed, "crash_id", "left").groupBy("hour")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("killed")))


DEATH_DELAY_BANDS_SQL = """
WITH t AS (SELECT crash_id, min(crash_ts) AS crash_ts FROM units
           WHERE crash_ts IS NOT NULL GROUP BY crash_id),
k AS (SELECT p.prsn_death_ts, t.crash_ts
      FROM (SELECT DISTINCT * FROM persons) p LEFT JOIN t USING (crash_id)
      WHERE p.prsn_injry_sev_id = 'KILLED'),
d AS (SELECT CASE WHEN prsn_death_ts IS NULL OR crash_ts IS NULL THEN 'unknown'
                  WHEN epoch(prsn_death_ts) - epoch(crash_ts) < 0 THEN 'before crash'
                  WHEN epoch(prsn_death_ts) - epoch(crash_ts) < 3600 THEN 'under 1 hour'
                  WHEN epoch(prsn_death_ts) - epoch(crash_ts) < 86400 THEN '1 to 24 hours'
                  WHEN epoch(prsn_death_ts) - epoch(crash_ts) < 7 * 86400 THEN '1 to 7 days'
                  ELSE 'over 7 days' END AS delay_band FROM k)
SELECT delay_band, count(*) AS n FROM d GROUP BY delay_band
"""


def death_delay_bands(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Killed clean person rows by the time from crash to death: under 1
    hour, 1 to 24 hours, 1 to 7 days, over 7 days; 'unknown' without a death
    or crash time, 'before crash' for inconsistent records."""
    # Counted first, so a crash with a large share of the killed joins as a few rows.
    killed = (persons.where(matches(prsn_injry_sev_id="KILLED")).groupBy("crash_id", "prsn_death_ts")
              .agg(F.count(F.lit(1)).alias("killed")))
    delay = F.unix_seconds("prsn_death_ts") - F.unix_seconds("crash_ts")
    band = (F.when(F.col("prsn_death_ts").isNull() | F.col("crash_ts").isNull(), "unknown")
            .when(delay < 0, "before crash")
            .when(delay < 3600, "under 1 hour")
            .when(delay < 86400, "1 to 24 hours")
            .when(delay < 7 * 86400, "1 to 7 days")
            .otherwise("over 7 days"))
    joined = killed.join(crash_times(units), "crash_id", "left")
    return joined.groupBy(band.alias("delay_band")).agg(F.sum("killed").alias("n"))


# Injury severity codes from most to least severe; a crash takes the most
# severe code among its persons.  Other values (UNKNOWN, spelling variants,
# NULL) do not rank.
SEVERITY_ORDER = ("KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY",
                  "POSSIBLE INJURY", "NOT INJURED")


def _severity_rank(col: str) -> Column:
    rank = F.lit(None).cast("int")
    for i, code in enumerate(reversed(SEVERITY_ORDER), start=1):
        rank = F.when(F.col(col) == code, F.lit(i)).otherwise(rank)
    return rank


def _severity_label(rank: Column) -> Column:
    label = F.lit(None).cast("string")
    for i, code in enumerate(reversed(SEVERITY_ORDER), start=1):
        label = F.when(rank == i, F.lit(code)).otherwise(label)
    return label


WORST_INJURY_PER_CRASH_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons),
r AS (SELECT crash_id, CASE prsn_injry_sev_id WHEN 'KILLED' THEN 5
                            WHEN 'INCAPACITATING INJURY' THEN 4
                            WHEN 'NON-INCAPACITATING INJURY' THEN 3
                            WHEN 'POSSIBLE INJURY' THEN 2 WHEN 'NOT INJURED' THEN 1 END AS rk
      FROM p)
SELECT crash_id,
       CASE max(rk) WHEN 5 THEN 'KILLED' WHEN 4 THEN 'INCAPACITATING INJURY'
                    WHEN 3 THEN 'NON-INCAPACITATING INJURY' WHEN 2 THEN 'POSSIBLE INJURY'
                    WHEN 1 THEN 'NOT INJURED' END AS worst_injury,
       count(*) AS persons
FROM r GROUP BY crash_id
"""


def worst_injury_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash of clean persons: the most severe injury code among its
    person rows (NULL when none carries a ranked code) and the number of
    clean person rows.  One partial-then-final aggregation per crash."""
    per_crash = persons.groupBy("crash_id").agg(
        F.max(_severity_rank("prsn_injry_sev_id")).alias("_rank"),
        F.count(F.lit(1)).alias("persons"))
    return per_crash.select("crash_id", _severity_label(F.col("_rank")).alias("worst_injury"),
                            "persons")


CRASH_SEVERITY_PROFILE_SQL = f"""
SELECT worst_injury, count(*) AS crashes, sum(persons) AS persons
FROM ({WORST_INJURY_PER_CRASH_SQL}) w GROUP BY worst_injury
"""


def crash_severity_profile(persons: DataFrame) -> DataFrame:
    """Crashes and clean person rows per crash severity (the worst injury of
    the crash); NULL is the group of crashes without a ranked code."""
    return (worst_injury_per_crash(persons).groupBy("worst_injury")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.sum("persons").cast("bigint").alias("persons")))


FATAL_CRASH_FACTORS_SQL = """
WITH fatal AS (SELECT DISTINCT crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, contrib_factr_1_id ASC NULLS LAST) AS BIGINT) AS rnk,
       contrib_factr_1_id, count(*) AS n
FROM (SELECT DISTINCT * FROM units) u
WHERE crash_id IN (SELECT crash_id FROM fatal)
GROUP BY contrib_factr_1_id ORDER BY rnk LIMIT 10
"""


def fatal_crash_factors(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent first contributing factors among clean units
    of crashes in which at least one person was killed, counted by unit rows.

    ``persons`` may be raw: only the distinct crash ids with a killed person
    are used.  Units are counted per (crash, factor) before they meet those
    ids, so a crash with a large share of all units arrives at the semi-join
    as one row per factor and task, never as its whole set of rows.
    """
    fatal = persons.where(matches(prsn_injry_sev_id="KILLED")).select("crash_id").distinct()
    per_crash = units.groupBy("crash_id", "contrib_factr_1_id").agg(
        F.count(F.lit(1)).alias("_w"))
    in_fatal = per_crash.join(fatal, "crash_id", "left_semi")
    counts = weighted_counts(in_fatal, "contrib_factr_1_id")
    return top_rows(counts, count_order(["contrib_factr_1_id"]), k)
